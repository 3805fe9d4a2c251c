"""tidelake: event reporting and file ingestion as plain Spark DataFrame jobs.

Every public function takes and returns DataFrames (or Columns), so jobs compose
with ``DataFrame.transform`` and Catalyst plans each one end to end.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

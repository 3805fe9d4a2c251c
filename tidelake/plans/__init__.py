"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults are the
standard run's settings, so it can be scheduled as is or called with other values.
"""

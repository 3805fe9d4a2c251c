"""Writers: staged CSV, report and user tables, text datasets, partitioned tables, zones."""

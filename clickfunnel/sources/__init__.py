"""Sources and sinks: raw log scans, stored tables, partitioned and run-versioned Parquet, CSV."""

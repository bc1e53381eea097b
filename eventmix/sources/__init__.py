"""Sources and sinks: Parquet tables, daily CSV event files, the day-partitioned store."""

"""Sources and sinks: typed Parquet reads, JDBC, delimited files, run tables."""

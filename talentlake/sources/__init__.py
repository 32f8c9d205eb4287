"""Sources and sinks: the landing area, CSV files, Parquet work tables and JDBC."""

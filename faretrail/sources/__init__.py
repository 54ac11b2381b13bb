"""Sources and sinks: Parquet datasets, catalog tables, the landing directory, its CSV exports and JDBC."""

"""Table sources and sinks: Parquet, CSV and HTML files, the catalog and JDBC."""

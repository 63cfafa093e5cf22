"""Data sources and sinks: source table definitions and Parquet, catalog and JDBC stores."""

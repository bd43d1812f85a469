"""Reading tables: folders of Parquet files, catalog tables and JDBC sources."""

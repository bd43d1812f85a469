"""Read-only reports and extracts. Each query takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder holding one Parquet table per name (part_source.parquet, ...).
"""

"""Column expressions. Every function here takes and returns pyspark Columns (or names)."""

"""spoolhouse: Spark-native lakehouse loading for a pipe-fabrication business.

The package lands operational tables (full and incremental extracts), captures
database change logs with resumable bookmarks, normalises and enriches landed
rows (including the factored-diameter-inch workload metric), cleans free-text
model names and loads curated tables by overwrite, append, upsert or sync.

Layout:
  functions/  Column -> Column expressions (positions, names, sizes, text rules)
  operators/  DataFrame -> DataFrame building blocks (normalise, lookups, merge, ...)
  sources/    reading tables, JDBC sources and "read if present"
  sinks/      appends, overwrites, in-place replacement and schema widening
  plans/      read-only reports and extracts over a folder of tables
  jobs/       stateful runs: ingest, curation, change capture, name clean-up
  streaming/  Structured Streaming versions of capture and curation
  ml/         learned helpers built on Spark ML
"""

__version__ = "0.1.0"

"""Purging landing tables: repeated rows and old versions go, and many small files become few."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spoolhouse.sinks.tables import replace_table


def purge_landing(spark: SparkSession, table: str, key: str, cursor: str, retention: dt.timedelta = dt.timedelta(days=30),
                  batch: str = "ingested_at") -> int:
    """Rewrite a landing table without what no later load needs; returns the rows that stay.

    Equal rows become one. Of these stay all of batches within the retention, the newest version of each key, and
    the rows that hold the greatest cursor, so a later ingest finds the same high-water mark.
    """
    rows = spark.table(table).distinct()
    version = F.struct(F.col(f"`{batch}`").alias("batch"), F.col(f"`{cursor}`").alias("cursor"))
    newest = spark.table(table).groupBy(F.struct(F.col(f"`{key}`")).alias("__key")).agg(F.max(version).alias("__newest"))
    ends = spark.table(table).agg(F.max(F.col(f"`{batch}`")).alias("__last"), F.max(F.col(f"`{cursor}`")).alias("__mark"))
    micros = int(retention / dt.timedelta(microseconds=1))
    recent = F.unix_micros(F.col(f"`{batch}`")) >= F.unix_micros("__last") - micros
    needed = recent | version.eqNullSafe(F.col("__newest")) | (F.col(f"`{cursor}`") == F.col("__mark"))
    kept = (rows.withColumn("__key", F.struct(F.col(f"`{key}`"))).join(newest, "__key").join(F.broadcast(ends))  # one row
            .where(F.coalesce(needed, F.lit(False))).select(*[F.col(f"`{c}`") for c in rows.columns]))
    return replace_table(kept.hint("rebalance"), table)

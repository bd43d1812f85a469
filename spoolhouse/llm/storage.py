"""Intermediate tables in the shared folder, and rows in id order over many partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.session import checkpoint_root


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a fresh folder, not yet made, below the session's shared folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the shared folder and read back: later steps don't recompute it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_ranges(ids: DataFrame, column: str, rows_per_range: int) -> list[int]:
    """Upper bounds (inclusive) that cut the ids into ranges of about `rows_per_range` rows.

    The list has one number for each range but the last, so its size is the row count
    divided by `rows_per_range`.
    """
    rows = ids.filter(F.col(column).isNotNull()).count()
    parts = rows // rows_per_range + 1
    if parts < 2:
        return []
    cuts = ids.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts)
    return sorted({int(c) for c in cuts})


def range_number(column: str, bounds: list[int]) -> Column:
    """The number of the range an id falls in: how many bounds lie below it (null: 0)."""
    if not bounds:
        return F.lit(0)
    below = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column)))
    return F.when(F.col(column).isNull(), 0).otherwise(below)

"""Comparing two large sets of changes by count and hash sum per range of log positions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions with the same first bytes are one range.
RANGE_BYTES = 6


def position_range(position: Column) -> Column:
    return F.coalesce(F.substring(position, 1, RANGE_BYTES), F.lit(b""))


def up_to(changes: DataFrame, upper: Mapping[str, bytes]) -> DataFrame:
    """The changes of the named instances, each up to its own position."""
    ends = changes.sparkSession.createDataFrame(list(upper.items()), "name string, upper binary")
    inside = (changes["cdc_table_name"] == ends["name"]) & (changes["start_lsn"] <= ends["upper"])
    return changes.join(F.broadcast(ends), inside, "left_semi")


def range_digests(changes: DataFrame) -> DataFrame:
    """name, part, n and digest of the distinct changes (cdc_table_name, start_lsn, seqval, operation)."""
    own = F.xxhash64("start_lsn", "seqval", "operation").cast("decimal(38,0)")
    return (changes.distinct().groupBy(F.col("cdc_table_name").alias("name"), position_range(F.col("start_lsn")).alias("part"))
            .agg(F.count("*").alias("n"), F.sum(own).alias("digest")))


def differing_ranges(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """name and part of every range with a wanted change in which the two sets aren't equal."""
    ours, theirs = range_digests(wanted), range_digests(stored).withColumnsRenamed({"n": "n_stored", "digest": "stored"})
    same = F.col("n").eqNullSafe(F.col("n_stored")) & F.col("digest").eqNullSafe(F.col("stored"))
    return ours.join(theirs, ["name", "part"], "left").where(~same).select("name", "part")

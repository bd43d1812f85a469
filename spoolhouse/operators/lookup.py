"""Lookup joins: exact-match (equi) lookups and closed-interval (band) lookups.

Band lookups are not run as nested-loop joins. Each band is spread over the
fixed-width buckets it touches, and rows join on their bucket with the interval
test as a residual condition, so Spark can use a hash join. The bucket width is
the widest band, which bounds the spread table to at most two rows per band.
The spread table is broadcast only when its row count is checked to be small.

One very wide band would put all narrow ones into a few buckets. Then each band
is filed under buckets of its own size instead, powers of two as in an interval
tree, and each distinct value looks into one bucket of every size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000
#: Bands that share a bucket before sizes are kept apart, and how many powers of two below the widest band are.
CROWDED, LEVELS = 256, 40


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def equi_lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                keep: list[str]) -> DataFrame:
    """Left join on exact equality; adds only the `keep` columns of `dim`.

    Unmatched rows stay with NULLs; a key with several dim rows yields one row per
    match. NULL keys never match. The join strategy is left to Spark's optimizer.
    """
    key = "__lookup_key"
    right = dim.select(_q(right_on).alias(key), *[_q(c) for c in keep])
    joined = df.join(right, _q(left_on) == F.col(key), "left")
    return joined.drop(key)


def band_stats(bands: DataFrame, lo: str, hi: str) -> tuple[int, float | None]:
    """(number of usable bands, widest band) — one small aggregate."""
    usable = bands.where(_q(lo).isNotNull() & _q(hi).isNotNull() & (_q(lo) <= _q(hi)))
    row = usable.agg(F.count(F.lit(1)).alias("n"), F.max(_q(hi) - _q(lo)).alias("w")).first()
    return int(row["n"]), (float(row["w"]) if row["w"] is not None else None)


def spread_bands(bands: DataFrame, lo: str, hi: str, width: float) -> DataFrame:
    """One row per (band, bucket touched); bands with NULL or inverted bounds never match."""
    usable = bands.where(_q(lo).isNotNull() & _q(hi).isNotNull() & (_q(lo) <= _q(hi)))
    w = F.lit(width)
    return usable.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(_q(lo) / w), F.floor(_q(hi) / w))))


def file_by_size(bands: DataFrame, lo: str, hi: str, widest: float) -> DataFrame:
    """`bands` with __level and __bucket: the few buckets of 2**__level that cover each band.

    Bands with NULL or inverted bounds never match; the narrowest share one level.
    """
    usable = bands.where(_q(lo).isNotNull() & _q(hi).isNotNull() & (_q(lo) <= _q(hi)))
    lowest = math.ceil(math.log2(widest)) - LEVELS
    level = F.greatest(F.ceil(F.log2((_q(hi) - _q(lo)).cast("double"))).cast("int"), F.lit(lowest))
    width = F.pow(F.lit(2.0), F.col("__level"))
    return usable.withColumn("__level", level).withColumn(
        "__bucket", F.explode(F.sequence(F.floor(_q(lo) / width), F.floor(_q(hi) / width))))


def tree_lookup(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str,
                keep: dict[str, str], widest: float) -> DataFrame:
    """What :func:`band_lookup` returns, for bands of very different widths."""
    filed = file_by_size(bands, lo, hi, widest).select(
        "__level", "__bucket", _q(lo).alias("__lo"), _q(hi).alias("__hi"), *[_q(src).alias(dst) for src, dst in keep.items()])
    levels = [r["__level"] for r in filed.select("__level").distinct().collect()]  # LEVELS + 1 at most
    v = F.col("__value")
    values = (df.select(_q(value).alias("__value")).where(v.isNotNull()).distinct()
              .withColumn("__level", F.explode(F.array(*map(F.lit, levels))))
              .withColumn("__bucket", F.floor(v / F.pow(F.lit(2.0), F.col("__level")))))
    found = (values.join(filed, ["__level", "__bucket"]).where((F.col("__lo") <= v) & (v <= F.col("__hi")))
             .select("__value", *[_q(dst) for dst in keep.values()]))
    return df.join(found, _q(value) == F.col("__value"), "left").drop("__value")


def band_lookup(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str,
                keep: dict[str, str], broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join rows to every band with lo <= value <= hi (both ends included).

    `keep` maps band columns to output names. Rows in no band (NULL value, gaps)
    stay once with NULLs; a value in several bands gives one row per band.
    """
    n, widest = band_stats(bands, lo, hi)
    width = widest if widest and widest > 0 else 1.0
    spread = spread_bands(bands, lo, hi, width).select(
        F.col("__bucket"), _q(lo).alias("__lo"), _q(hi).alias("__hi"),
        *[_q(src).alias(dst) for src, dst in keep.items()])
    if n > CROWDED and not spread.groupBy("__bucket").count().where(F.col("count") > CROWDED).isEmpty() and widest:
        return tree_lookup(df, bands, value, lo, hi, keep, widest)
    if 2 * n <= broadcast_max_rows:
        spread = F.broadcast(spread)
    v = _q(value)
    cond = ((F.floor(v / F.lit(width)) == F.col("__bucket"))
            & (F.col("__lo") <= v) & (v <= F.col("__hi")))
    return df.join(spread, cond, "left").drop("__bucket", "__lo", "__hi")

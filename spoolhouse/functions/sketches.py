"""Approximate distinct counts with mergeable HLL sketches.

`hll_sketch_agg` keeps a compact binary sketch per group (partial aggregation
friendly, no wide codegen buffers). Its update ignores empty strings, so text is
prefixed with one constant character first; doubles are keyed by their text
form (after folding -0.0 into 0.0) and timestamps by their microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# lgK = 14: relative standard error about 0.8%, so 5% is beyond six standard errors.
DEFAULT_LG_K = 14


def sketch_key(c: Column, dtype: T.DataType) -> Column:
    """A value the sketch accepts, one-to-one with the distinct non-NULL values of `c`."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit("s"), c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.concat(F.lit("d"), (c + F.lit(0.0)).cast("string"))
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit(b"b"), c)
    return F.concat(F.lit("v"), c.cast("string"))


def approx_distinct(c: Column, dtype: T.DataType, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of `c`."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(c, dtype), lg_k))

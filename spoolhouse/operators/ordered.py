"""Values carried along an order: the state before a change, as-of joins, nearest values, exact medians.

Each of these looks at rows that come earlier or later in a key's order. A key may own a third of
all rows, so its rows are cut into chunks that keep the order: windows run within a chunk, and
one row per chunk carries what the chunks before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_ORDER = ("start_lsn", "seqval", "operation")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def log_chunk(position: str = "start_lsn", size: int = 6) -> Column:
    """Chunks of a change log: positions with the same first bytes."""
    return F.coalesce(F.substring(_q(position), 1, size), F.lit(b""))


def carry(rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, chunk: Column, out: str,
          descending: bool = False) -> DataFrame:
    """`rows` with `out`: the last non-NULL `value` before each row in the order of its key.

    NULL keys form a group. `chunk` must not fall where `order` rises. With `descending`, the order
    runs backwards, so `out` comes from the rows after.
    """
    c = rows.select("*", F.struct(*map(_q, key)).alias("__key"), chunk.alias("__chunk"), value.alias("__value"))
    c = c.repartition("__key", "__chunk")
    turn = (lambda name: F.desc(name)) if descending else (lambda name: F.asc(name))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("__key", "__chunk").orderBy(*[turn(o) for o in order])
    place = F.when(F.col("__value").isNotNull(), F.struct(*map(_q, order)))
    chunks = c.groupBy("__key", "__chunk").agg((F.min_by if descending else F.max_by)("__value", place).alias("__last"))
    across = Window.partitionBy("__key").orderBy(turn("__chunk"))
    chunks = chunks.select("__key", "__chunk", F.last("__last", ignorenulls=True).over(before(across)).alias("__carried"))
    c = c.withColumn("__here", F.last("__value", ignorenulls=True).over(before(within))).join(chunks, ["__key", "__chunk"])
    return c.select(*map(_q, rows.columns), F.coalesce("__here", "__carried").alias(out))


def as_of(left: DataFrame, right: DataFrame, key: str, values: Sequence[str], order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """`left` with the `values` of the last `right` row of the same key that comes before it (NULL if none).

    A right row at the very same place doesn't come before. NULL keys match nothing.
    """
    ours = left.select(_q(key).alias("__on"), *[_q(o).alias(f"__o{i}") for i, o in enumerate(order)], F.lit(0).alias("__side"),
                       F.struct("*").alias("__left"), F.lit(None).alias("__right"))
    theirs = right.where(_q(key).isNotNull()).select(
        _q(key).alias("__on"), *[_q(o).alias(f"__o{i}") for i, o in enumerate(order)], F.lit(1).alias("__side"),
        F.lit(None).alias("__left"), F.struct(*map(_q, values)).alias("__right"))
    both = carry(ours.unionByName(theirs), ["__on"], [*(f"__o{i}" for i in range(len(order))), "__side"], F.col("__right"),
                 log_chunk("__o0"), "__found")
    return both.where("__side = 0").select("__left.*", *[F.col(f"__found.{v}").alias(v) for v in values])


def nearest_values(values: DataFrame, listed: DataFrame, column: str, width: float = 1.0) -> DataFrame:
    """value and nearest: for each distinct number in `values`, the least distant one in `listed`, the smaller of two.

    Both have `column`; NULL and NaN don't count. Numbers within `width` are sorted together.
    """
    real = lambda df: df.select(_q(column).cast("double").alias("value")).where("value IS NOT NULL AND NOT isnan(value)").distinct()
    both = real(values).withColumn("asked", F.lit(True)).unionByName(real(listed).withColumn("asked", F.lit(False)))
    known, chunk = F.when(~F.col("asked"), F.col("value")), F.floor(F.col("value") / F.lit(width))
    both = both.withColumn("side", F.col("asked").cast("int"))
    both = carry(both, [], ["value", "side"], known, chunk, "below")
    both = carry(both.withColumn("side", -F.col("side")), [], ["value", "side"], known, chunk, "above", descending=True)
    nearer = F.col("above").isNull() | (F.col("value") - F.col("below") <= F.col("above") - F.col("value"))
    return both.where("asked").select("value", F.when(F.col("below").isNotNull() & nearer, F.col("below")).otherwise(F.col("above")).alias("nearest"))


def exact_median(rows: DataFrame, key: str, value: str, width: float = 1.0) -> DataFrame:
    """key and median: the middle value of each key, the mean of two if their number is even; NULLs don't count.

    Values within `width` are sorted together, once each however often they occur.
    """
    counts = (rows.where(_q(value).isNotNull()).groupBy(F.struct(_q(key).alias(key)).alias("k"), _q(value).alias("v")).agg(F.count("*").alias("n"))
              .withColumn("chunk", F.floor(F.col("v") / F.lit(width))))
    chunks = counts.groupBy("k", "chunk").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("k").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("k", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                           F.sum("size").over(Window.partitionBy("k")).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("k", "chunk").orderBy("v"))
    ranked = counts.join(chunks, ["k", "chunk"]).withColumn("upto", upto)
    middle = lambda place: ((F.col("upto") - F.col("n") < place) & (place <= F.col("upto"))).cast("int")
    share = middle(F.expr("(total + 1) div 2")) + middle(F.expr("total div 2 + 1"))
    return ranked.groupBy("k").agg((F.sum(F.when(share > 0, F.col("v") * share)) / 2).alias("median")).select(f"k.{key}", "median")

"""Keeping one row per key without windowing over whole key groups.

"Newest row per key" is a max over a struct (ordering fields first), which
Spark computes with partial aggregation before the shuffle; a hot key therefore
costs one row per map task instead of one giant sort in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_KEY = ("capture_instance", "start_lsn", "seqval", "operation")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest `order_by` values (NULL lowest).

    Remaining ties are broken by the other columns, so the result is deterministic;
    exact repeats collapse. Column order is preserved. Rows with a NULL key are
    dropped, or with `drop_null_keys=False` kept as distinct rows (NULL never
    matches NULL, so such rows are not versions of one key).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    src = df
    for k in keys:
        src = src.where(_q(k).isNotNull())
    packed = F.struct(*[_q(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[_q(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = src.groupBy(*[_q(k) for k in keys]).agg(F.max(packed).alias("__best"))
    names = {c: f"__best.o{i}" for i, c in enumerate(order_by)}
    names.update({c: f"__best.r{i}" for i, c in enumerate(rest)})
    best = agg.select([(_q(c) if c in keys else F.col(names[c])).alias(c) for c in df.columns])
    if drop_null_keys:
        return best
    any_null = None
    for k in keys:
        cond = _q(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return best.unionByName(df.where(any_null).distinct())


def distinct_changes(changes: DataFrame, key: Sequence[str] = CHANGE_KEY) -> DataFrame:
    """One row per (capture_instance, start_lsn, seqval, operation); copies collapse.

    Rows equal on that key are copies of one change, so a whole-row distinct gives
    the same rows as de-duplicating on the key, and runs as a hash aggregate rather
    than a sort-based one. Select only the needed columns first.
    """
    missing = [k for k in key if k not in changes.columns]
    if missing:
        raise ValueError(f"change rows lack key columns {missing}")
    return changes.distinct()

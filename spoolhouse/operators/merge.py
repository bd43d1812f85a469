"""Merge loads without a transactional table format: upsert and sync as joins.

`merge` joins target and source on the key with presence flags, so a source
NULL still overwrites a target value, target-only columns keep their values on
a match, and NULL keys never match. Each output row carries the action that
produced it, which `merge_metrics` counts. Source keys must be unique (use
`latest_per_key` first); merge keys of curated tables are unique by design, so
the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "__merge_action"
INSERTED, UPDATED, UNTOUCHED, DELETED = "inserted", "updated", "untouched", "deleted"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _has_null_key(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = _q(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def merge_with_actions(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       delete_missing: bool = False) -> DataFrame:
    """Merged rows plus an action column; deleted target rows are kept, tagged 'deleted'.

    Output columns: the target's columns, then source-only columns, then the action.
    Rows with a NULL key never match, so they bypass the join instead of all hashing
    to one shuffle partition: source ones are inserted, target ones are untouched
    (or deleted by a sync).
    """
    keys = list(keys)
    t_cols = target.columns
    s_only = [c for c in source.columns if c not in t_cols]
    null_key = _has_null_key(keys)
    t = (target.where(~null_key).select([_q(c).alias(f"t__{c}") for c in t_cols])
         .withColumn("__in_t", F.lit(True)))
    s = (source.where(~null_key).select([_q(c).alias(f"s__{c}") for c in source.columns])
         .withColumn("__in_s", F.lit(True)))
    cond = None
    for k in keys:
        eq = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    cols = []
    for c in t_cols:
        if c in source.columns:
            cols.append(F.when(in_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        else:
            cols.append(F.col(f"t__{c}").alias(c))
    cols += [F.col(f"s__{c}").alias(c) for c in s_only]
    missing = F.lit(DELETED if delete_missing else UNTOUCHED)
    action = F.when(in_s & in_t, F.lit(UPDATED)).when(in_s, F.lit(INSERTED)).otherwise(missing)
    matched = joined.select(*cols, action.alias(ACTION))
    target_nulls = target.where(null_key).select(
        *[_q(c) for c in t_cols], *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in s_only],
        missing.alias(ACTION))
    source_nulls = source.where(null_key).select(
        *[(_q(c) if c in source.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)) for c in t_cols],
        *[_q(c) for c in s_only], F.lit(INSERTED).alias(ACTION))
    return matched.unionByName(target_nulls).unionByName(source_nulls)


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          delete_missing: bool = False) -> DataFrame:
    """Upsert `source` into `target`; with `delete_missing`, also drop target rows the source lacks."""
    rows = merge_with_actions(target, source, keys, delete_missing)
    if delete_missing:
        rows = rows.where(F.col(ACTION) != DELETED)
    return rows.drop(ACTION)


def merge_metrics(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  delete_missing: bool = False) -> dict[str, int]:
    """Rows inserted, updated, deleted and untouched by a merge (one aggregate job)."""
    rows = merge_with_actions(target, source, keys, delete_missing)
    counts = rows.groupBy(ACTION).count().collect()
    found = {r[ACTION]: int(r["count"]) for r in counts}
    return {a: found.get(a, 0) for a in (INSERTED, UPDATED, DELETED, UNTOUCHED)}


def keep_target_columns(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`source` with the columns only `target` has, taken from the target row of the same key."""
    extra = [c for c in target.columns if c not in source.columns]
    if not extra:
        return source
    return source.join(target.select(*keys, *extra).dropna(how="any", subset=list(keys)).dropDuplicates(list(keys)), list(keys), "left")


def replace_key_groups(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert where a key may own several rows: every target row of a source key is replaced.

    Columns that only the target has keep their values on a match. Target rows with a NULL
    key are kept without entering the anti-join.
    """
    keys = list(keys)
    source = keep_target_columns(target, source, keys)
    null_key = _has_null_key(keys)
    source_keys = source.select(*keys).dropna(how="any").distinct()
    kept = target.where(~null_key).join(source_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(target.where(null_key)).unionByName(source, allowMissingColumns=True)

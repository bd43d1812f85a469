"""Tables kept in ranges of an integer key, so that a merge rewrites only the ranges it touches.

A range is a partition of the catalog table with a fixed number of consecutive keys, so its size
is bounded however large the table grows, and new keys open new ranges. A merge reads the touched
partitions, writes their new rows once to a fresh folder, and then points each partition there.
Until its switch a range shows its old rows, and a merge that stopped half-way can simply run
again. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.merge import ACTION, DELETED, INSERTED, UNTOUCHED, UPDATED, merge_with_actions, replace_key_groups
from spoolhouse.sinks.tables import _metrics, _observed, fresh_folder, keep_newest, subfolders, widen_table

RANGE = "key_range"
#: The range of rows without a key.
NO_KEY = -1 << 62
_ABSENT = "absent"
_GROUP = "__group"


def range_of(key: str, width: int) -> Column:
    """The number of the range that a key falls in."""
    return F.coalesce(F.floor(F.col(f"`{key}`") / width), F.lit(NO_KEY)).cast("long")


def _layout(spark: SparkSession, name: str) -> tuple[str, int]:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if "range.key" not in found:
        raise ValueError(f"{name} isn't kept in key ranges")
    return found["range.key"], int(found["range.width"])


def create_ranges(df: DataFrame, name: str, key: str, width: int) -> int:
    """Create a table of `df` with `width` consecutive keys to a range; returns its rows."""
    if not isinstance(df.schema[key].dataType, T.IntegralType):
        raise ValueError(f"key ranges need whole numbers, {key} is {df.schema[key].dataType.simpleString()}")
    data, obs = _observed(df.withColumn(RANGE, range_of(key, width)).hint("rebalance", F.col(RANGE)))
    data.write.partitionBy(RANGE).format("parquet").saveAsTable(name)
    df.sparkSession.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('range.key' = '{key}', 'range.width' = '{width}')")
    return _metrics(obs).get("rows", 0)


def read_ranges(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows, without their range numbers."""
    return spark.table(name).drop(RANGE)


def _switch(spark: SparkSession, name: str, rows: DataFrame, touched: list[int], metrics: list[Column]) -> dict[str, int]:
    """Make `rows` (with RANGE) the only rows of the `touched` ranges."""
    widen_table(spark, name, rows.drop(ACTION).schema)
    folder = fresh_folder(spark, name)
    data, obs = _observed(rows, metrics)
    if ACTION in rows.columns:
        data = data.where(~F.col(ACTION).isin(DELETED, _ABSENT)).drop(ACTION)
    data.hint("rebalance", F.col(RANGE)).write.partitionBy(RANGE).parquet(folder)
    filled = {int(f.partition("=")[2]) for f in subfolders(spark, folder) if f.startswith(f"{RANGE}=")}
    stored = {int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for r in touched:
        spec, place = f"PARTITION ({RANGE} = {r})", f"{folder}/{RANGE}={r}"
        if r in filled:
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{place}'" if r in stored else f"ALTER TABLE {name} ADD {spec} LOCATION '{place}'")
            keep_newest(spark, f"{folder.rpartition('__')[0]}/{r}", place)
        elif r in stored:
            spark.sql(f"ALTER TABLE {name} DROP {spec}")
    spark.catalog.refreshTable(name)
    return _metrics(obs)


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Count and hash sum of the rows of each range."""
    own = F.xxhash64(*[F.struct(F.col(f"`{c}`")) for c in columns])
    return rows.groupBy(RANGE).agg(F.count("*").alias("n"), F.sum(own.cast("decimal(38,0)")).alias("digest"))


def merge_ranges(source: DataFrame, name: str, delete_missing: bool = False, deleted: str | None = None) -> dict[str, int]:
    """Merge `source` into a ranged table, rewriting touched ranges only; the rows are those of `merge`.

    An upsert touches the ranges of its keys. With `delete_missing` the source is the table's whole new
    content, and the ranges whose count or hash sum differs from it are touched. `deleted` names a boolean
    column of the source: where it is true, the key's stored row is deleted. Keys are unique in
    both. Returns the number of rewritten `ranges` and, within these, rows by action.

    The range numbers of the touched ranges come to the driver, one for each partition to switch.
    """
    spark = source.sparkSession
    key, width = _layout(spark, name)
    source = source.withColumn(RANGE, range_of(key, width))
    stored = spark.table(name)
    if delete_missing:
        shared = [c for c in stored.columns if c != RANGE]
        columns = [c for c in shared if c in source.columns]
        new, old = _digests(source, columns), _digests(stored, columns).withColumnsRenamed({"n": "n_old", "digest": "old"})
        same = F.col("n").eqNullSafe(F.col("n_old")) & F.col("digest").eqNullSafe(F.col("old"))
        if set(source.columns) - set(stored.columns):
            same = F.lit(False)
        touched = new.join(old, RANGE, "full_outer").where(~same).select(RANGE)
    else:
        touched = source.select(RANGE).distinct()
    touched = sorted(r[0] for r in touched.collect())
    if not touched:
        return {"ranges": 0, INSERTED: 0, UPDATED: 0, DELETED: 0, UNTOUCHED: 0}
    inside = F.col(RANGE).isin(touched)
    gone = F.coalesce(F.col(deleted), F.lit(False)) if deleted else None
    old = stored.where(inside)
    if delete_missing:
        source = source.where(inside)
    merged = merge_with_actions(old, source, [key], delete_missing)
    if deleted:
        merged = merged.withColumn(ACTION, F.when(gone & (F.col(ACTION) == UPDATED), DELETED).when(gone & (F.col(ACTION) == INSERTED), _ABSENT)
                                   .otherwise(F.col(ACTION))).drop(deleted)
    counts = [F.count_if(F.col(ACTION) == a).alias(a) for a in (INSERTED, UPDATED, DELETED, UNTOUCHED)]
    got = _switch(spark, name, merged, touched, counts)
    return {"ranges": len(touched), **{a: got.get(a, 0) for a in (INSERTED, UPDATED, DELETED, UNTOUCHED)}}


def replace_groups(source: DataFrame, name: str) -> int:
    """Put the rows of `source` in place of all stored rows of their keys, of which there may be several; returns the rewritten ranges."""
    spark = source.sparkSession
    key, width = _layout(spark, name)
    source = source.withColumn(RANGE, range_of(key, width))
    touched = sorted(r[0] for r in source.select(RANGE).distinct().collect())
    if touched:
        _switch(spark, name, replace_key_groups(spark.table(name).where(F.col(RANGE).isin(touched)), source, [key]), touched, [])
    return len(touched)


def keep_newest_rows(source: DataFrame, name: str, order: list[str]) -> list[int]:
    """Store of each key the row that is last by `order`, among stored and new ones; returns the touched ranges.

    The outcome doesn't depend on the order in which rows arrive, or on how often. Rows without a
    key count as versions of one row.
    """
    spark = source.sparkSession
    key, width = _layout(spark, name)
    source = source.withColumn(RANGE, range_of(key, width))
    touched = sorted(r[0] for r in source.select(RANGE).distinct().collect())
    if touched:
        both = spark.table(name).where(F.col(RANGE).isin(touched)).unionByName(source)
        newest = latest_per_key(both.withColumn(_GROUP, F.struct(F.col(f"`{key}`"))), [_GROUP], order).drop(_GROUP)
        _switch(spark, name, newest, touched, [])
    return touched


def replace_ranges(rows: DataFrame, name: str, touched: list[int]) -> None:
    """Make `rows`, which have RANGE, the only rows of the `touched` ranges of a table that is partitioned by RANGE."""
    if touched:
        _switch(rows.sparkSession, name, rows, touched, [])

"""Row state rebuilt from change logs: net changes, point-in-time snapshots, SCD2 history.

"Last change per key in log order" is a max over struct(start_lsn, seqval, ...),
computed with partial aggregation, so a key that owns a large share of the log
does not land in one task. The SCD2 history needs each change's successor; it
windows over (key, position chunk) and stitches chunk boundaries through a small
per-chunk aggregate, so a hot key is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.operators.cdc import DELETE, INSERT, LINEAGE, captured_columns_of

ORDER = ("start_lsn", "seqval", "operation")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def last_change_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key: the last change in log order, with its operation, position and values."""
    last = F.max(F.struct(*[_q(c) for c in ORDER], *[_q(v).alias(f"v{i}") for i, v in enumerate(values)]))
    g = changes.groupBy(*[_q(k) for k in keys]).agg(last.alias("__last"))
    return g.select(*[_q(k) for k in keys], *[F.col(f"__last.{c}").alias(c) for c in ORDER],
                    *[F.col(f"__last.v{i}").alias(v) for i, v in enumerate(values)])


def net_changes(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Collapse each key's changes into its final effect, as a net-change read returns.

    net_operation: 1 when the last change is a delete, else 2 when the first is an
    insert, else 4. Keys inserted and deleted inside the range disappear. Copies of a change count once.

    Rows are dealt out by key and position chunk first: a task that reads the log would hold most of its
    rows to compare them, while a chunk is small and a hot key has many.
    """
    chunk = F.coalesce(F.substring("start_lsn", 1, 6), F.lit(b""))
    changes = changes.repartition(*[_q(k) for k in keys], chunk)
    first = F.min(F.struct(*[_q(c) for c in ORDER])).alias("__first")
    last = F.max(F.struct(*[_q(c) for c in ORDER], *[_q(v).alias(f"v{i}") for i, v in enumerate(values)])).alias("__last")
    g = changes.groupBy(*[_q(k) for k in keys]).agg(first, last)
    first_op, last_op = F.col("__first.operation"), F.col("__last.operation")
    kept = g.where(~((first_op == INSERT) & (last_op == DELETE)))
    net = F.when(last_op == DELETE, F.lit(DELETE)).when(first_op == INSERT, F.lit(INSERT)).otherwise(F.lit(4))
    return kept.select(*[_q(k) for k in keys], net.cast("int").alias("net_operation"),
                       F.col("__last.start_lsn").alias("last_start_lsn"),
                       *[F.col(f"__last.v{i}").alias(v) for i, v in enumerate(values)])


def snapshot(changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Current state per key: the last change's values, keys whose last change is a delete removed."""
    last = last_change_per_key(changes, [key], values)
    return last.where(F.col("operation") != DELETE).select(key, *values, F.col("start_lsn").alias("as_of_lsn"))


def replicate(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Current rows of every captured source table, rebuilt from the changes of all its instances.

    Per source table and non-NULL Id whose last change isn't a delete: each column as the latest
    change since the last delete left it, among instances that capture the column. An instance
    without a column list in the registry captures every column.
    """
    lists = {r["cdc_table_name"]: r["source_column_names"]
             for r in registry.select("cdc_table_name", "source_column_names").collect()}
    place, deleted = F.struct("start_lsn", "seqval", "cdc_table_name"), F.col("operation") == DELETE
    values = [c for c in captured_columns_of(changes) if c != "Id" and c not in LINEAGE]
    newest = []
    for i, column in enumerate(values):
        capturing = [name for name, columns in lists.items() if columns is None or column in columns]
        newest.append(F.max(F.when(~deleted & F.col("cdc_table_name").isin(*capturing),
                                   F.struct(place.alias("at"), _q(column).alias("value")))).alias(f"v{i}"))
    rows = changes.where(F.col("Id").isNotNull()).groupBy("source_table_name", "Id").agg(
        F.max(place).alias("last"), F.max(F.when(deleted, place)).alias("gone"), *newest)
    since = lambda at: F.col("gone").isNull() | (at > F.col("gone"))
    return rows.where(since(F.col("last"))).select(
        "source_table_name", "Id",
        *[F.when(since(F.col(f"v{i}.at")), F.col(f"v{i}.value")).alias(c) for i, c in enumerate(values)],
        F.col("last.start_lsn").alias("last_lsn"))


def scd2_history(changes: DataFrame, key: str, values: Sequence[str], valid_from: str = "valid_from",
                 chunk_bytes: int = 6) -> DataFrame:
    """One version per insert or update: valid from its commit time until the key's next change.

    `changes` holds operation 1/2/4 changes with a `valid_from` column; exact repeats count once.
    Output: key, version, values, valid_from, valid_to, is_current, ended_by_delete.

    Rows are partitioned once, by key and by chunk (the first `chunk_bytes` bytes of the position);
    the distinct, the windows, the chunk totals and the final join all use that partitioning. Any
    prefix length gives the same result, since a key's chunks are ordered like their positions.
    """
    order = [F.col(c) for c in ORDER]
    # Neither column is ever NULL, so NULL keys form one group in the join as they do in the windows.
    c = changes.select("*", F.struct(_q(key)).alias("__key"),
                       F.coalesce(F.substring("start_lsn", 1, chunk_bytes), F.lit(b"")).alias("__chunk"))
    c = distinct = c.repartition("__key", "__chunk").distinct()
    within = Window.partitionBy("__key", "__chunk").orderBy(*order)
    c = (c.withColumn("__next_from", F.lead(valid_from).over(within))
          .withColumn("__next_op", F.lead("operation").over(within))
          .withColumn("__has_next", F.lead(F.lit(True)).over(within).isNotNull())
          .withColumn("__versions_before",
                      F.sum(F.when(F.col("operation") != DELETE, 1).otherwise(0)).over(
                          within.rowsBetween(Window.unboundedPreceding, 0))))
    chunks = distinct.groupBy("__key", "__chunk").agg(
        F.min(F.struct(*order, F.col(valid_from).alias("vf"))).alias("__first"),
        F.sum(F.when(F.col("operation") != DELETE, 1).otherwise(0)).alias("__n"))
    across = Window.partitionBy("__key").orderBy("__chunk")
    chunks = chunks.select(
        "__key", "__chunk",
        F.lead("__first").over(across).alias("__next_chunk_first"),
        (F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias("__offset"))
    j = c.join(chunks, ["__key", "__chunk"])
    has_next = F.col("__has_next") | F.col("__next_chunk_first").isNotNull()
    next_op = F.when(F.col("__has_next"), F.col("__next_op")).otherwise(F.col("__next_chunk_first.operation"))
    next_from = F.when(F.col("__has_next"), F.col("__next_from")).otherwise(F.col("__next_chunk_first.vf"))
    versions = j.where(F.col("operation") != DELETE)
    return versions.select(
        _q(key), (F.col("__offset") + F.col("__versions_before")).cast("int").alias("version"),
        *[_q(v) for v in values], F.col(valid_from).alias("valid_from"),
        F.when(has_next, next_from).alias("valid_to"),
        (~has_next).alias("is_current"),
        (has_next & (next_op == DELETE)).alias("ended_by_delete"))

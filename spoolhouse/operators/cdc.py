"""Change-data capture over exported change logs and catalogs.

A change log is any DataFrame with a capture instance, a binary commit position
(start_lsn), a sequence value, an operation code (1 delete, 2 insert, 3 update
before-image, 4 update after-image), an update mask and the captured columns.
Nothing here depends on one database: catalogs arrive as DataFrames.

Capture plans one window per instance: (bookmark, upper], or [first position,
upper] on a first run, with upper fixed for the whole run. Bookmarks are an
append-only history; the latest update wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.functions.lsn import lsn_from_text, lsn_text, normalize_lsn_text
from spoolhouse.operators.dedupe import distinct_changes

ENVELOPE = ("start_lsn", "end_lsn", "seqval", "operation", "update_mask")
LINEAGE = ("source_table_name", "cdc_table_name", "destination_table")
STORE_KEY = ("cdc_table_name", "start_lsn", "seqval", "operation")
ROW_CHANGES = (1, 2, 4)
DELETE, INSERT, BEFORE_IMAGE, AFTER_IMAGE = 1, 2, 3, 4
BROADCAST_MAX_ROWS = 100_000

BOOKMARK_SCHEMA = T.StructType([
    T.StructField("cdc_table_name", T.StringType(), False),
    T.StructField("last_end_lsn_hex", T.StringType(), True),
    T.StructField("updated_at", T.TimestampType(), True)])


def captured_columns_of(change_log: DataFrame) -> list[str]:
    """Columns of a change log other than the instance and the five log fields, in order."""
    return [c for c in change_log.columns if c != "capture_instance" and c not in ENVELOPE]


def check_envelope(columns: Sequence[str]) -> None:
    """Captured names may not clash with the envelope or lineage column names."""
    clash = sorted({c.lower() for c in columns} & {c.lower() for c in (*ENVELOPE, *LINEAGE, "ingested_at")})
    if clash:
        raise ValueError(f"captured columns clash with envelope columns: {clash}")


def discover_instances(change_tables: DataFrame, source_objects: DataFrame) -> DataFrame:
    """Capture instances on user tables: schema, table, instance, first position, net support."""
    user = source_objects.where(F.col("is_ms_shipped") == 0)
    j = change_tables.join(user, change_tables["source_object_id"] == user["object_id"], "inner")
    return j.select(F.col("schema_name").alias("source_schema"), F.col("table_name").alias("source_table"),
                    "capture_instance", change_tables["start_lsn"], "supports_net_changes")


def captured_column_lists(captured_columns: DataFrame, change_tables: DataFrame) -> DataFrame:
    """Per known instance, its captured column names ordered by source position, then name."""
    known = change_tables.select("capture_instance").distinct()
    cols = (captured_columns.join(known, "capture_instance", "left_semi")
            .dropDuplicates(["capture_instance", "column_name"]))
    ordered = F.array_sort(F.collect_list(F.struct("column_id", "column_name")))
    return cols.groupBy("capture_instance").agg(
        F.transform(ordered, lambda x: x["column_name"]).alias("source_column_names"))


def destination_name(namespace: str, schema: Column, table: Column) -> Column:
    """'<namespace>.<schema>_<table>__changes' with schema and table lower-cased."""
    return F.concat(F.lit(f"{namespace}."), F.lower(schema), F.lit("_"), F.lower(table), F.lit("__changes"))


def build_registry(instances: DataFrame, column_lists: DataFrame, namespace: str = "dbo") -> DataFrame:
    """One registry row per instance, with its column list (NULL if none) and destination."""
    j = instances.join(column_lists, "capture_instance", "left")
    return j.select(
        F.concat_ws(".", "source_schema", "source_table").alias("source_table_name"),
        F.col("capture_instance").alias("cdc_table_name"),
        "source_column_names",
        F.lit(False).alias("query_built"),
        "source_schema", "source_table", "supports_net_changes",
        destination_name(namespace, F.col("source_schema"), F.col("source_table")).alias("destination_table"))


def destination_collisions(registry: DataFrame) -> DataFrame:
    """Destinations shared by several instances, and whether they come from one table."""
    g = registry.groupBy("destination_table").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sort_array(F.collect_list("cdc_table_name")).alias("instances"),
        F.count_distinct(F.struct("source_schema", "source_table")).alias("__tables"))
    return (g.where(F.col("__n") >= 2)
            .select("destination_table", "instances", (F.col("__tables") == 1).alias("same_table")))


def assert_no_collisions(registry: DataFrame) -> None:
    """Fail when instances of different source tables would write one destination."""
    bad = destination_collisions(registry).where(~F.col("same_table")).collect()
    if bad:
        raise ValueError(f"different source tables share change destinations: "
                         f"{[(r['destination_table'], r['instances']) for r in bad]}")


def current_bookmarks(bookmarks: DataFrame) -> DataFrame:
    """Latest bookmark per instance (greatest updated_at, then greatest position), normalised."""
    b = bookmarks.select("cdc_table_name", normalize_lsn_text("last_end_lsn_hex").alias("pos"), "updated_at")
    best = b.groupBy("cdc_table_name").agg(F.max(F.struct("updated_at", "pos")).alias("w"))
    return best.select("cdc_table_name", F.col("w.pos").alias("last_end_lsn"), F.col("w.updated_at").alias("updated_at"))


def log_bounds(change_log: DataFrame) -> DataFrame:
    """Per instance: first position, row count, and the global last position."""
    per = change_log.groupBy("capture_instance").agg(
        F.min("start_lsn").alias("min_lsn"), F.max("start_lsn").alias("__max"),
        F.count(F.lit(1)).alias("rows"))
    # One row per instance, so a global window over this aggregate is small.
    return per.select("capture_instance", "min_lsn",
                      F.max("__max").over(Window.partitionBy()).alias("max_lsn"), "rows")


@dataclass(frozen=True)
class WindowPlan:
    """Read window of one capture instance for one run."""

    cdc_table_name: str
    first_run: bool
    lower: bytes | None
    upper: bytes | None
    bookmark: bytes | None
    last: bytes | None = None

    @property
    def skipped(self) -> bool:
        return self.lower is None or self.upper is None

    def whole(self) -> WindowPlan:
        """The same plan reading everything up to its upper position, whatever the bookmark says."""
        return self if self.skipped else replace(self, first_run=True, lower=b"", last=None)


PLAN_SCHEMA = T.StructType([
    T.StructField("cdc_table_name", T.StringType()), T.StructField("first_run", T.BooleanType()),
    T.StructField("lower", T.BinaryType()), T.StructField("upper", T.BinaryType()),
    T.StructField("bookmark", T.BinaryType())])


def _positions(change_log: DataFrame) -> dict[str, tuple[bytes, bytes]]:
    rows = change_log.groupBy("capture_instance").agg(F.min("start_lsn").alias("lo"), F.max("start_lsn").alias("hi"))
    return {r["capture_instance"]: (bytes(r["lo"]), bytes(r["hi"])) for r in rows.dropna().collect()}


def plan_windows(instances: DataFrame | Sequence[str], change_log: DataFrame,
                 bookmarks: DataFrame) -> list[WindowPlan]:
    """Plan every instance's window from its bookmark and the log's positions.

    Only instances without a bookmark need their first position. For the others the log is read
    from the lowest bookmark on; all of it only if nothing lies there. Bounds, instances and
    bookmarks have one row per instance and are combined on the driver.
    """
    marks = {r["cdc_table_name"]: bytes(r["bookmark"]) for r in current_bookmarks(bookmarks).select(
        "cdc_table_name", lsn_from_text("last_end_lsn").alias("bookmark")).dropna().collect()}
    if isinstance(instances, DataFrame):
        instances = [r["capture_instance"] for r in instances.select("capture_instance").collect()]
    names = sorted(set(instances))
    new, known = [n for n in names if n not in marks], [marks[n] for n in names if n in marks]
    bounds = {}
    if known:
        recent = F.col("start_lsn") >= F.lit(min(known))
        bounds = _positions(change_log.where(recent | F.col("capture_instance").isin(*new) if new else recent))
    if not known or all(hi < min(known) for _, hi in bounds.values()):
        bounds = _positions(change_log)
    upper = max((hi for _, hi in bounds.values()), default=None)
    plans = []
    for name in names:
        bookmark = marks.get(name)
        first_lsn, last_lsn = bounds.get(name, (None, bookmark))
        plans.append(WindowPlan(name, bookmark is None, first_lsn if bookmark is None else bookmark, upper,
                                bookmark, last_lsn))
    return plans


def plans_frame(spark: SparkSession, plans: Sequence[WindowPlan]) -> DataFrame:
    """Window plans as a small DataFrame (one row per instance)."""
    return spark.createDataFrame(
        [(p.cdc_table_name, p.first_run, p.lower, p.upper, p.bookmark) for p in plans], PLAN_SCHEMA)


def plan_report(spark: SparkSession, plans: Sequence[WindowPlan]) -> DataFrame:
    """The plan as text positions: cdc_table_name, first_run, lower_lsn, upper_lsn, skipped."""
    df = plans_frame(spark, plans)
    return df.select("cdc_table_name", "first_run", lsn_text("lower").alias("lower_lsn"),
                     lsn_text("upper").alias("upper_lsn"),
                     (F.col("lower").isNull() | F.col("upper").isNull()).alias("skipped"))


def window_is_empty(p: WindowPlan) -> bool:
    """True when the window cannot hold a change of its instance: skipped, an empty range, or
    no position of the instance above the bookmark (when the instance's last position is known)."""
    if p.skipped:
        return True
    top = min(p.upper, p.last) if p.last is not None else p.upper
    return p.lower >= top if not p.first_run else p.lower > top


WINDOW_SCHEMA = T.StructType([
    T.StructField("cdc_table_name", T.StringType()), T.StructField("first_run", T.BooleanType()),
    T.StructField("lower", T.BinaryType()), T.StructField("upper", T.BinaryType()),
    T.StructField("source_table_name", T.StringType()), T.StructField("destination_table", T.StringType())])


def routes_of(registry: DataFrame) -> dict[str, tuple[str, str]]:
    """Instance -> (source_table_name, destination_table), from the (small) registry."""
    return {r["cdc_table_name"]: (r["source_table_name"], r["destination_table"])
            for r in registry.select("cdc_table_name", "source_table_name", "destination_table").collect()}


def window_changes(change_log: DataFrame, plans: Sequence[WindowPlan],
                   registry: DataFrame | Mapping[str, tuple[str, str]]) -> DataFrame:
    """Distinct row changes (operations 1, 2, 4) of planned instances inside their windows.

    Output: captured columns as stored, the five log fields, then source_table_name,
    cdc_table_name and destination_table. Operations and masks are not interpreted.
    The window table (one row per instance) is built on the driver and broadcast.
    """
    spark = change_log.sparkSession
    captured = captured_columns_of(change_log)
    check_envelope(captured)
    routes = registry if isinstance(registry, Mapping) else routes_of(registry)
    planned = [p for p in plans if not window_is_empty(p) and p.cdc_table_name in routes]
    if not planned:
        schema = change_log.select(*captured, *ENVELOPE).schema
        for name in LINEAGE:
            schema = schema.add(name, T.StringType())
        return spark.createDataFrame([], schema)
    windows = spark.createDataFrame(
        [(p.cdc_table_name, p.first_run, p.lower, p.upper, *routes[p.cdc_table_name]) for p in planned],
        WINDOW_SCHEMA)
    if len(planned) <= BROADCAST_MAX_ROWS:
        windows = F.broadcast(windows)
    floor_lsn = min(p.lower for p in planned)
    ceil_lsn = max(p.upper for p in planned)
    log = (change_log.where(F.col("operation").isin(*ROW_CHANGES))
           .where((F.col("start_lsn") >= F.lit(floor_lsn)) & (F.col("start_lsn") <= F.lit(ceil_lsn))))
    j = log.join(windows, log["capture_instance"] == windows["cdc_table_name"], "inner")
    inside = (((F.col("start_lsn") > F.col("lower")) | (F.col("first_run") & (F.col("start_lsn") == F.col("lower"))))
              & (F.col("start_lsn") <= F.col("upper")))
    rows = j.where(inside).select(*captured, *ENVELOPE, *LINEAGE)
    # Dealt out by key first: copies are few, so a task that reads the log would hold nearly all its rows to
    # compare them, and a join with stored changes needs no other shuffle.
    return distinct_changes(rows.repartition(*STORE_KEY), STORE_KEY)


def bookmark_rows(spark: SparkSession, plans: Sequence[WindowPlan], run_time: dt.datetime) -> DataFrame:
    """Rows a run appends to the bookmark history: each planned instance moves to its upper bound.

    A bookmark already above the upper bound is kept, so positions never move back.
    """
    rows = []
    for p in plans:
        if p.skipped:
            continue
        pos = max(p.upper, p.bookmark) if p.bookmark is not None else p.upper
        rows.append((p.cdc_table_name, "0x" + pos.hex(), run_time))
    return spark.createDataFrame(rows, BOOKMARK_SCHEMA)


def row_changes(change_log: DataFrame, instance: str | None = None) -> DataFrame:
    """Distinct insert, update-after and delete changes, optionally of one instance."""
    log = change_log.where(F.col("operation").isin(*ROW_CHANGES))
    if instance is not None:
        log = log.where(F.col("capture_instance") == instance)
    return distinct_changes(log)

"""Change-capture reports, extracts and row-state rebuilds over an exported change log.

Every report that counts changes first collapses exact copies: rows equal on
(capture_instance, start_lsn, seqval, operation) are the same change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.functions.lsn import lsn_text
from spoolhouse.functions.sketches import approx_distinct
from spoolhouse.functions.timestamps import hour_of, seconds_between, utc_date, utc_text, newest_value
from spoolhouse.operators import cdc as C
from spoolhouse.operators import history as H
from spoolhouse.operators.dedupe import CHANGE_KEY, distinct_changes, latest_per_key
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.sqlparts import (
    CAPTURED_SQL, COLUMN_LISTS_SQL, CURRENT_BOOKMARKS_SQL, DISTINCT_CHANGES_SQL, INSTANCES_SQL, NO_BOOKMARKS_SQL,
    REGISTRY_SQL, ROW_CHANGES_SQL, lsn_sql, window_changes_sql, window_plan_sql)

PARTS_INSTANCE = "dbo_Parts"
# Captured Parts columns besides the Id key, in change-table order.
PARTS_VALUES = ("JobNumber", "PartModelName", "OutsideDiameter", "PartMaterialThickness",
                "MaterialGroup", "Quantity", "Status", "ModifiedDT")
ALL_VALUES = ("JobNumber", "PartModelName", "OutsideDiameter", "PartMaterialThickness", "MaterialGroup",
              "Quantity", "Status", "Notes", "JobName", "SpoolName", "ModifiedDT")
SNAPSHOT_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# --- catalog, registry, bookmarks and windows -------------------------------------------

def cdc_discover_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture instances on user tables with schema, table, first position and net support."""
    t = Tables(spark, tables_dir)
    found = C.discover_instances(t.change_tables, t.source_objects)
    return found.select("source_schema", "source_table", "capture_instance",
                        lsn_text("start_lsn").alias("start_lsn"), "supports_net_changes")


def cdc_captured_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known instance's captured column names in source-table order."""
    t = Tables(spark, tables_dir)
    return C.captured_column_lists(t.captured_columns, t.change_tables)


def registry(spark: SparkSession, tables_dir: str, namespace: str = "dbo") -> DataFrame:
    """The change-capture registry of a tables folder (not stored)."""
    t = Tables(spark, tables_dir)
    return C.build_registry(C.discover_instances(t.change_tables, t.source_objects),
                            C.captured_column_lists(t.captured_columns, t.change_tables), namespace)


def cdc_registry_preview(spark: SparkSession, tables_dir: str, namespace: str = "dbo") -> DataFrame:
    """The change-capture registry (not stored), failing on cross-table destination collisions."""
    reg = registry(spark, tables_dir, namespace)
    C.assert_no_collisions(reg)
    return reg


def cdc_destination_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations more than one instance would write, and whether they share a source table."""
    return C.destination_collisions(registry(spark, tables_dir))


def cdc_log_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instance's first position and row count, with the global last position."""
    b = C.log_bounds(Tables(spark, tables_dir).change_log)
    return b.select("capture_instance", lsn_text("min_lsn").alias("min_lsn"),
                    lsn_text("max_lsn").alias("max_lsn"), "rows")


def cdc_current_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instance's current read position from the bookmark history."""
    return C.current_bookmarks(Tables(spark, tables_dir).cdc_bookmarks)


def plans_for(spark: SparkSession, tables_dir: str, bookmarks: DataFrame | None = None,
              change_log: DataFrame | None = None) -> list[C.WindowPlan]:
    """Window plans of the discovered instances, from the given or stored bookmarks and log."""
    t = Tables(spark, tables_dir)
    instances = C.discover_instances(t.change_tables, t.source_objects)
    return C.plan_windows(instances, change_log if change_log is not None else t.change_log,
                          bookmarks if bookmarks is not None else t.cdc_bookmarks)


def cdc_window_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instance's read window from its bookmark or first change up to the log maximum."""
    return C.plan_report(spark, plans_for(spark, tables_dir))


def routes(spark: SparkSession, tables_dir: str, namespace: str = "dbo") -> dict[str, tuple[str, str]]:
    """Instance -> (source_table_name, destination_table) for the discovered instances."""
    t = Tables(spark, tables_dir)
    found = C.discover_instances(t.change_tables, t.source_objects).select(
        F.col("capture_instance").alias("cdc_table_name"),
        F.concat_ws(".", "source_schema", "source_table").alias("source_table_name"),
        C.destination_name(namespace, F.col("source_schema"), F.col("source_table")).alias("destination_table"))
    return C.routes_of(found)


def cdc_window_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes inside each planned window in the change-table envelope."""
    t = Tables(spark, tables_dir)
    paths = routes(spark, tables_dir)
    plans = C.plan_windows(list(paths), t.change_log, t.cdc_bookmarks)
    return C.window_changes(t.change_log, plans, paths)


def cdc_advance_bookmarks(spark: SparkSession, tables_dir: str,
                          run_time: dt.datetime = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bookmark rows a capture run appends after storing its windows."""
    return C.bookmark_rows(spark, plans_for(spark, tables_dir), run_time)


# --- volume and quality reports ---------------------------------------------------------

def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, distinct keys and position range per instance and operation."""
    ch = distinct_changes(Tables(spark, tables_dir).change_log.select(
        "capture_instance", "start_lsn", "seqval", "operation", "Id"))
    g = ch.groupBy("capture_instance", "operation").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("Id").alias("keys"),
        F.min("start_lsn").alias("lo"), F.max("start_lsn").alias("hi"))
    return g.select("capture_instance", "operation", "changes", "keys",
                    lsn_text("lo").alias("first_lsn"), lsn_text("hi").alias("last_lsn"))


def cdc_changes_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts changes per trimmed job number: changes, parts touched and deletes."""
    log = Tables(spark, tables_dir).change_log.select(
        "capture_instance", "start_lsn", "seqval", "operation", "Id", "JobNumber")
    ch = C.row_changes(log, PARTS_INSTANCE)
    return ch.groupBy(F.trim("JobNumber").alias("job_number")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("Id").alias("parts"),
        F.count(F.when(F.col("operation") == C.DELETE, 1)).alias("deletes"))


def _timed_changes(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    t = Tables(spark, tables_dir)
    ch = distinct_changes(t.change_log.select("capture_instance", "start_lsn", "seqval", "operation", *cols))
    mapping = t.lsn_time_mapping.select("start_lsn", "tran_begin_time", "tran_end_time")
    return ch.join(mapping, "start_lsn", "inner")


def cdc_changes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates, deletes and transactions per instance and UTC commit hour."""
    ch = _timed_changes(spark, tables_dir, [])
    op = F.col("operation")
    return ch.groupBy("capture_instance", hour_of("tran_end_time").alias("hour")).agg(
        F.count(F.when(op == C.INSERT, 1)).alias("inserts"),
        F.count(F.when(op == C.AFTER_IMAGE, 1)).alias("updates"),
        F.count(F.when(op == C.DELETE, 1)).alias("deletes"),
        F.count_distinct("start_lsn").alias("transactions"))


def cdc_distinct_keys_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes and approximate distinct changed keys per instance and UTC commit day."""
    ch = _timed_changes(spark, tables_dir, ["Id"])
    return ch.groupBy("capture_instance", utc_date("tran_end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), approx_distinct(F.col("Id"), T.LongType()).alias("approx_keys"))


def _key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).change_log.select("capture_instance", "start_lsn", "seqval", "operation", "Id")
    ch = C.row_changes(log).where(F.col("Id").isNotNull())
    return ch.groupBy("capture_instance", "Id").agg(F.count(F.lit(1)).alias("changes"))


def cdc_hot_keys_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most changed source rows per instance (ties by Id), with their share."""
    counts = _key_counts(spark, tables_dir)
    per = Window.partitionBy("capture_instance")
    ranked = counts.withColumn("rank", F.row_number().over(per.orderBy(F.col("changes").desc(), "Id")))
    totals = counts.groupBy("capture_instance").agg(F.sum("changes").alias("__total"))
    top = ranked.where(F.col("rank") <= k)
    return top.join(totals, "capture_instance").select(
        "capture_instance", F.col("rank").cast("int"), "Id", "changes",
        (F.col("changes") / F.col("__total")).alias("share"))


def cdc_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Source rows holding at least `min_share` of their instance's changes."""
    counts = _key_counts(spark, tables_dir)
    totals = counts.groupBy("capture_instance").agg(F.sum("changes").alias("__total"))
    j = counts.join(totals, "capture_instance")
    return (j.where(F.col("changes") >= F.col("__total") * F.lit(min_share))
            .select("capture_instance", "Id", F.col("changes").alias("approx_changes"),
                    (F.col("changes") / F.col("__total")).alias("share")))


def cdc_export_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and disagreeing position groups per instance in the exported log.

    Rows are partitioned once by their change key, which serves both the grouping of whole rows
    and that of positions; only one row per instance and task is shuffled after that.
    """
    log = Tables(spark, tables_dir).change_log.where(F.col("capture_instance").isNotNull())
    groups = log.repartition(*CHANGE_KEY).groupBy(*[_q(c) for c in log.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per_key = groups.groupBy(*CHANGE_KEY).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__versions"))
    return per_key.groupBy("capture_instance").agg(
        F.sum("__n").alias("rows"), F.sum("__versions").alias("distinct_rows"),
        (F.sum("__n") - F.sum("__versions")).alias("repeated"),
        F.count(F.when(F.col("__versions") > 1, 1)).alias("conflicting"))


def cdc_transaction_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed transaction: row changes, instances touched and duration in seconds."""
    t = Tables(spark, tables_dir)
    ch = C.row_changes(t.change_log.select("capture_instance", "start_lsn", "seqval", "operation"))
    per = ch.groupBy("start_lsn").agg(F.count(F.lit(1)).alias("changes"),
                                      F.count_distinct("capture_instance").alias("instances"))
    m = t.lsn_time_mapping
    j = m.join(per, "start_lsn", "left")
    return j.select(lsn_text("start_lsn").alias("start_lsn"),
                    F.coalesce("changes", F.lit(0)).alias("changes"),
                    F.coalesce("instances", F.lit(0)).alias("instances"),
                    seconds_between("tran_begin_time", "tran_end_time").alias("duration_seconds"))


def cdc_unmapped_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change positions with no commit-time entry, which time-based jobs would miss."""
    t = Tables(spark, tables_dir)
    per = t.change_log.groupBy("capture_instance", "start_lsn").agg(F.count(F.lit(1)).alias("rows"))
    missing = per.join(t.lsn_time_mapping.select("start_lsn"), "start_lsn", "left_anti")
    return missing.select("capture_instance", lsn_text("start_lsn").alias("start_lsn"), "rows")


def txn_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 99th percentile of transaction duration."""
    m = Tables(spark, tables_dir).lsn_time_mapping
    d = m.select(utc_date("tran_end_time").alias("day"),
                 seconds_between("tran_begin_time", "tran_end_time").alias("s"))
    q = F.percentile_approx("s", [0.5, 0.99], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("transactions"), q.alias("q")).select(
        "day", "transactions", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p99_seconds"))


# --- column-level change reports --------------------------------------------------------

def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def cdc_update_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each update pair, the captured columns whose before and after values differ.

    Update images are hash-partitioned once by (instance, position, sequence value);
    that partitioning already satisfies both de-duplications and the pairing join,
    so the log is shuffled once and no aggregate has to sort.
    """
    t = Tables(spark, tables_dir)
    log = t.change_log
    values = C.captured_columns_of(log)
    key = ["capture_instance", "start_lsn", "seqval"]
    op = F.col("operation")
    images = log.where(op.isin(C.BEFORE_IMAGE, C.AFTER_IMAGE)).repartition(*key)
    before = images.where(op == C.BEFORE_IMAGE).select(*key, *[_q(v).alias(f"b__{v}") for v in values]).distinct()
    after = images.where(op == C.AFTER_IMAGE).select(*key, *[_q(v).alias(f"a__{v}") for v in values]).distinct()
    pairs = before.join(after, key, "inner")
    types = {f.name: f.dataType for f in log.schema.fields}
    cells = F.explode(F.array(*[
        F.struct(F.lit(v).alias("column_name"),
                 (~F.col(f"b__{v}").eqNullSafe(F.col(f"a__{v}"))).alias("differs"),
                 _as_text(F.col(f"b__{v}"), types[v]).alias("old_value"),
                 _as_text(F.col(f"a__{v}"), types[v]).alias("new_value"))
        for v in values]))
    long = pairs.select(*key, F.col("a__Id").alias("Id"), cells.alias("c")).where(F.col("c.differs"))
    captured = t.captured_columns.select("capture_instance", "column_name").distinct()
    j = long.join(F.broadcast(captured) if captured.count() <= C.BROADCAST_MAX_ROWS else captured,
                  (long["capture_instance"] == captured["capture_instance"]) & (F.col("c.column_name") == captured["column_name"]),
                  "left_semi")
    return j.select("capture_instance", "Id", "start_lsn", "seqval", F.col("c.column_name").alias("column_name"),
                    F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value"))


def _mask_bit(mask: Column, ordinal: Column) -> Column:
    """Bit (ordinal-1) of a binary mask, counted from the least significant bit of its last byte."""
    idx = ordinal - 1
    byte_pos = F.length(mask) - F.floor(idx / 8)
    byte = F.conv(F.hex(mask.substr(byte_pos, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), idx % 8)) % 2
    return F.when((byte_pos >= 1) & (bit == 1), 1).otherwise(0)


def cdc_update_mask_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and captured column, how many after-images flag that column as updated."""
    t = Tables(spark, tables_dir)
    after = (t.change_log.where(F.col("operation") == C.AFTER_IMAGE)
             .select("capture_instance", "start_lsn", "seqval", "update_mask")
             .dropDuplicates(["capture_instance", "start_lsn", "seqval"]))
    # Masks repeat heavily: count each distinct mask once before fanning out to columns.
    masks = after.groupBy("capture_instance", "update_mask").agg(F.count(F.lit(1)).alias("__n"))
    totals = masks.groupBy("capture_instance").agg(F.sum("__n").alias("updates"))
    cols = t.captured_columns.select("capture_instance", "column_name", "column_ordinal").distinct()
    flagged = (masks.join(cols, "capture_instance")
               .groupBy("capture_instance", "column_name", "column_ordinal")
               .agg(F.sum(_mask_bit(F.col("update_mask"), F.col("column_ordinal")) * F.col("__n")).alias("updates_flagged")))
    return flagged.join(totals, "capture_instance").select(
        "capture_instance", "column_name", "column_ordinal",
        F.col("updates_flagged").cast("bigint").alias("updates_flagged"), "updates")


# --- row state rebuilt from the log -----------------------------------------------------

def cdc_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net effect per (instance, Id) over all captured row changes."""
    log = Tables(spark, tables_dir).change_log
    return H.net_changes(log.where(F.col("operation").isin(*C.ROW_CHANGES)), ["capture_instance", "Id"], list(ALL_VALUES))


def _parts_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).change_log
    return C.row_changes(log.select("capture_instance", "start_lsn", "seqval", "operation", "Id", *PARTS_VALUES),
                         PARTS_INSTANCE)


def cdc_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """State of captured Parts rows as of a commit time, from the change log alone."""
    t = Tables(spark, tables_dir)
    committed = t.lsn_time_mapping.where(F.col("tran_end_time") <= F.lit(as_of)).select("start_lsn")
    ch = _parts_changes(spark, tables_dir).join(committed, "start_lsn", "left_semi")
    return H.snapshot(ch, "Id", list(PARTS_VALUES))


def cdc_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned Parts history: one version per insert or update, valid until the next change."""
    t = Tables(spark, tables_dir)
    times = t.lsn_time_mapping.select("start_lsn", F.col("tran_end_time").alias("valid_from"))
    log = t.change_log.where((F.col("capture_instance") == PARTS_INSTANCE) & F.col("operation").isin(*C.ROW_CHANGES))
    ch = log.select("start_lsn", "seqval", "operation", "Id", *PARTS_VALUES).join(times, "start_lsn", "left")
    return H.scd2_history(ch, "Id", list(PARTS_VALUES))


def cdc_apply_since_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed Parts image brought up to date with the Parts changes committed after the last batch."""
    t = Tables(spark, tables_dir)
    landing = t.part_landing
    source_cols = [c for c in landing.columns if c != "ingested_at"]
    base = latest_per_key(landing, ["Id"], ["ingested_at", "ModifiedDT"]).select(*source_cols)
    cutoff = newest_value(landing, "ingested_at")
    later = t.lsn_time_mapping.where(F.col("tran_end_time") > F.lit(cutoff)).select("start_lsn")
    ch = _parts_changes(spark, tables_dir).join(later, "start_lsn", "left_semi")
    last = H.last_change_per_key(ch, ["Id"], list(PARTS_VALUES))
    b = base.select([_q(c).alias(f"b__{c}") for c in source_cols])
    l = last.select(F.lit(True).alias("changed"), *[_q(c).alias(f"c__{c}") for c in last.columns])
    j = b.join(l, F.col("b__Id").eqNullSafe(F.col("c__Id")), "full_outer")
    changed = F.coalesce("changed", F.lit(False))
    out = j.where(~(changed & (F.col("c__operation") == C.DELETE)))
    cols = []
    for c in source_cols:
        if c == "Id":
            cols.append(F.coalesce("c__Id", "b__Id").alias("Id"))
        elif c in PARTS_VALUES:
            cols.append(F.when(changed, F.col(f"c__{c}")).otherwise(F.col(f"b__{c}")).alias(c))
        else:
            cols.append(F.col(f"b__{c}").alias(c))
    return out.select(cols)


# --- forecasting ------------------------------------------------------------------------

HOUR_US = 3_600_000_000


def hourly_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row changes per instance and commit hour, up to the log's last hour; empty hours are zero."""
    ch = _timed_changes(spark, tables_dir, []).where(F.col("operation").isin(*C.ROW_CHANGES))
    counts = ch.groupBy("capture_instance", hour_of("tran_end_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"))
    end = counts.agg(F.max("hour").alias("hi"))
    span = counts.groupBy("capture_instance").agg(F.min("hour").alias("lo")).crossJoin(F.broadcast(end))  # one row
    grid = span.select("capture_instance", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(counts, ["capture_instance", "hour"], "left").select(
        "capture_instance", "hour", F.coalesce("changes", F.lit(0)).alias("changes"))


def change_volume_forecast(spark: SparkSession, tables_dir: str, horizon_hours: int = 24,
                           half_life_days: float = 7) -> DataFrame:
    """Forecast of row changes per instance for the hours after the log's last one.

    The forecast is the mean of the same hour of day over the whole history, a day counting half
    as much for every `half_life_days` it lies back. Hours without history are forecast as zero.
    """
    series = hourly_change_series(spark, tables_dir)
    last = newest_value(series, "hour")
    if last is None:
        return series.select("capture_instance", "hour", F.col("changes").cast("double").alias("forecast_changes"),
                             F.lit(0).cast("long").alias("history_days"))
    back = ((F.unix_micros(F.lit(last)) - F.unix_micros("hour")) / HOUR_US).cast("long")
    weight = F.pow(F.lit(0.5), F.floor(F.col("back") / 24) / half_life_days)
    seasonal = (series.withColumn("back", back)
                .groupBy("capture_instance", F.pmod(-F.col("back"), F.lit(24)).alias("slot"))
                .agg((F.sum(weight * F.col("changes")) / F.sum(weight)).alias("mean"), F.count(F.lit(1)).alias("days")))
    targets = series.select("capture_instance").distinct().select(
        "capture_instance", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("h"))
    targets = targets.select("capture_instance", F.pmod("h", F.lit(24)).cast("long").alias("slot"),
                             F.timestamp_micros(F.unix_micros(F.lit(last)) + F.col("h") * F.lit(HOUR_US)).alias("hour"))
    return targets.join(seasonal, ["capture_instance", "slot"], "left").select(
        "capture_instance", "hour", F.coalesce("mean", F.lit(0.0)).alias("forecast_changes"),
        F.coalesce("days", F.lit(0)).alias("history_days"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_PARTS_ROW_CHANGES_SQL = (f"SELECT DISTINCT Id, start_lsn, seqval, operation, {', '.join(PARTS_VALUES)} FROM change_log "
                          f"WHERE capture_instance = '{PARTS_INSTANCE}' AND operation IN (1, 2, 4)")
_HOUR_SQL = "timezone('UTC', date_trunc('hour', timezone('UTC', m.tran_end_time)))"
_DAY_SQL = "CAST(timezone('UTC', m.tran_end_time) AS DATE)"
_SECONDS_SQL = "CAST(epoch_us(tran_end_time) - epoch_us(tran_begin_time) AS DOUBLE) / 1e6"


def _text_sql(col: str, kind: str) -> str:
    if kind == "timestamp":
        return (f"strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
                f"THEN '.' || lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")
    return f"CAST({col} AS VARCHAR)"


_VALUE_KINDS = {"ModifiedDT": "timestamp"}

DISCOVERED_INSTANCES_SQL = f"""
SELECT source_schema, source_table, capture_instance, {lsn_sql('start_lsn')} AS start_lsn, supports_net_changes
FROM ({INSTANCES_SQL})"""
CAPTURED_COLUMN_LISTS_SQL = COLUMN_LISTS_SQL
CHANGE_REGISTRY_SQL = REGISTRY_SQL
DESTINATION_COLLISIONS_SQL = f"""
SELECT destination_table, list(cdc_table_name ORDER BY cdc_table_name) AS instances,
       count(DISTINCT (source_schema, source_table)) = 1 AS same_table
FROM ({REGISTRY_SQL}) GROUP BY destination_table HAVING count(*) >= 2"""
LOG_BOUNDS_SQL = f"""
SELECT capture_instance, {lsn_sql('min(start_lsn)')} AS min_lsn,
       {lsn_sql('(SELECT max(start_lsn) FROM change_log)')} AS max_lsn, count(*) AS rows
FROM change_log GROUP BY capture_instance"""
CURRENT_BOOKMARK_POSITIONS_SQL = CURRENT_BOOKMARKS_SQL
WINDOW_PLAN_SQL = f"""
SELECT cdc_table_name, first_run, {lsn_sql('lower')} AS lower_lsn, {lsn_sql('upper')} AS upper_lsn, skipped
FROM ({window_plan_sql()})"""
WINDOW_CHANGES_SQL = window_changes_sql()
FULL_LOG_CHANGES_SQL = window_changes_sql(NO_BOOKMARKS_SQL)
ADVANCED_BOOKMARKS_SQL = f"""
SELECT cdc_table_name, {lsn_sql('greatest(upper, bookmark)')} AS last_end_lsn_hex,
       TIMESTAMPTZ '2026-04-06 00:00:00+00' AS updated_at
FROM ({window_plan_sql()}) WHERE NOT skipped"""
CAPTURE_REPORT_SQL = f"""
WITH p AS ({window_plan_sql()}),
     n AS (SELECT cdc_table_name, count(*) AS n FROM ({window_changes_sql()}) GROUP BY 1)
SELECT p.cdc_table_name, r.destination_table, CASE WHEN p.skipped THEN NULL ELSE coalesce(n.n, 0) END AS rows_appended,
       NOT p.skipped AS bookmark_advanced
FROM p JOIN ({REGISTRY_SQL}) r USING (cdc_table_name) LEFT JOIN n USING (cdc_table_name)"""
CHANGE_COUNTS_SQL = f"""
SELECT capture_instance, operation, count(*) AS changes, count(DISTINCT Id) AS keys,
       {lsn_sql('min(start_lsn)')} AS first_lsn, {lsn_sql('max(start_lsn)')} AS last_lsn
FROM ({DISTINCT_CHANGES_SQL}) GROUP BY ALL"""
CHANGES_BY_JOB_SQL = f"""
SELECT trim(JobNumber, ' ') AS job_number, count(*) AS changes, count(DISTINCT Id) AS parts,
       count(*) FILTER (WHERE operation = 1) AS deletes
FROM ({ROW_CHANGES_SQL}) WHERE capture_instance = '{PARTS_INSTANCE}' GROUP BY 1"""
CHANGES_PER_HOUR_SQL = f"""
SELECT c.capture_instance, {_HOUR_SQL} AS hour,
       count(*) FILTER (WHERE c.operation = 2) AS inserts, count(*) FILTER (WHERE c.operation = 4) AS updates,
       count(*) FILTER (WHERE c.operation = 1) AS deletes, count(DISTINCT c.start_lsn) AS transactions
FROM ({DISTINCT_CHANGES_SQL}) c JOIN lsn_time_mapping m ON c.start_lsn = m.start_lsn GROUP BY ALL"""
HOT_KEYS_SQL = f"""
WITH k AS (SELECT capture_instance, Id, count(*) AS changes FROM ({ROW_CHANGES_SQL}) WHERE Id IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY capture_instance ORDER BY changes DESC, Id) AS rank,
                  sum(changes) OVER (PARTITION BY capture_instance) AS total FROM k)
SELECT capture_instance, CAST(rank AS INTEGER) AS rank, Id, changes, changes / total AS share FROM r WHERE rank <= 10"""
HEAVY_HITTERS_SQL = f"""
WITH k AS (SELECT capture_instance, Id, count(*) AS changes FROM ({ROW_CHANGES_SQL}) WHERE Id IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, sum(changes) OVER (PARTITION BY capture_instance) AS total FROM k)
SELECT capture_instance, Id, changes AS approx_changes, changes / total AS share FROM r WHERE changes >= total * 0.01"""
EXPORT_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM change_log),
     c AS (SELECT capture_instance, count(*) FILTER (WHERE n > 1) AS conflicting
           FROM (SELECT capture_instance, start_lsn, seqval, operation, count(*) AS n FROM d GROUP BY ALL) GROUP BY 1)
SELECT a.capture_instance, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS repeated, c.conflicting
FROM (SELECT capture_instance, count(*) AS rows FROM change_log GROUP BY 1) a
JOIN (SELECT capture_instance, count(*) AS distinct_rows FROM d GROUP BY 1) b USING (capture_instance)
JOIN c USING (capture_instance)"""
TRANSACTION_SIZES_SQL = f"""
WITH c AS (SELECT start_lsn, count(*) AS changes, count(DISTINCT capture_instance) AS instances
           FROM ({ROW_CHANGES_SQL}) GROUP BY 1)
SELECT {lsn_sql('m.start_lsn')} AS start_lsn, coalesce(c.changes, 0) AS changes, coalesce(c.instances, 0) AS instances,
       {_SECONDS_SQL} AS duration_seconds
FROM lsn_time_mapping m LEFT JOIN c ON c.start_lsn = m.start_lsn"""
UNMAPPED_CHANGES_SQL = f"""
SELECT capture_instance, {lsn_sql('start_lsn')} AS start_lsn, count(*) AS rows FROM change_log c
WHERE NOT EXISTS (SELECT 1 FROM lsn_time_mapping m WHERE m.start_lsn = c.start_lsn) GROUP BY capture_instance, c.start_lsn"""


def _diff_branch(col: str) -> str:
    kind = _VALUE_KINDS.get(col, "value")
    return f"""
SELECT p.capture_instance, p.a_Id AS Id, p.start_lsn, p.seqval, '{col}' AS column_name,
       {_text_sql(f'p.b_{col}', kind)} AS old_value, {_text_sql(f'p.a_{col}', kind)} AS new_value
FROM pairs p WHERE p.b_{col} IS DISTINCT FROM p.a_{col}
  AND EXISTS (SELECT 1 FROM captured_columns cc WHERE cc.capture_instance = p.capture_instance AND cc.column_name = '{col}')"""


_DIFF_COLS = [c.strip() for c in CAPTURED_SQL.split(",")]
UPDATE_DIFFS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM change_log WHERE operation = 3),
     a AS (SELECT DISTINCT * FROM change_log WHERE operation = 4),
     pairs AS (SELECT b.capture_instance, b.start_lsn, b.seqval,
                      {', '.join(f'b.{c} AS b_{c}, a.{c} AS a_{c}' for c in _DIFF_COLS)}
               FROM b JOIN a ON a.capture_instance = b.capture_instance AND a.start_lsn = b.start_lsn
                            AND a.seqval = b.seqval)
{' UNION ALL '.join(_diff_branch(c) for c in _DIFF_COLS)}"""
UPDATE_MASK_COLUMNS_SQL = """
WITH a AS (SELECT DISTINCT capture_instance, start_lsn, seqval, update_mask FROM change_log WHERE operation = 4),
     t AS (SELECT capture_instance, count(*) AS updates FROM a GROUP BY 1),
     cc AS (SELECT DISTINCT capture_instance, column_name, column_ordinal FROM captured_columns),
     x AS (SELECT cc.capture_instance, cc.column_name, cc.column_ordinal, a.update_mask,
                  octet_length(a.update_mask) - (cc.column_ordinal - 1) // 8 AS pos
           FROM cc JOIN a ON a.capture_instance = cc.capture_instance)
SELECT x.capture_instance, x.column_name, x.column_ordinal,
       sum(CASE WHEN x.pos >= 1 AND ((CAST('0x' || substr(hex(x.update_mask), 2 * x.pos - 1, 2) AS INTEGER)
                  >> ((x.column_ordinal - 1) % 8)) & 1) = 1 THEN 1 ELSE 0 END) AS updates_flagged, t.updates
FROM x JOIN t ON t.capture_instance = x.capture_instance GROUP BY x.capture_instance, x.column_name, x.column_ordinal, t.updates"""
_ALL_VALUES_SQL = ", ".join(ALL_VALUES)
NET_CHANGES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY capture_instance, Id ORDER BY start_lsn, seqval, operation) AS rf,
                  row_number() OVER (PARTITION BY capture_instance, Id ORDER BY start_lsn DESC, seqval DESC,
                                     operation DESC) AS rl
           FROM ({ROW_CHANGES_SQL}))
SELECT l.capture_instance, l.Id,
       CAST(CASE WHEN l.operation = 1 THEN 1 WHEN f.operation = 2 THEN 2 ELSE 4 END AS INTEGER) AS net_operation,
       l.start_lsn AS last_start_lsn, {', '.join('l.' + v for v in ALL_VALUES)}
FROM r l JOIN r f ON f.capture_instance = l.capture_instance AND f.Id IS NOT DISTINCT FROM l.Id AND f.rf = 1
WHERE l.rl = 1 AND NOT (f.operation = 2 AND l.operation = 1)"""


def _snapshot_sql(changes: str) -> str:
    return f"""
SELECT Id, {', '.join(PARTS_VALUES)}, start_lsn AS as_of_lsn FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY start_lsn DESC, seqval DESC, operation DESC) AS rn
  FROM ({changes})) WHERE rn = 1 AND operation <> 1"""


SNAPSHOT_AS_OF_SQL = _snapshot_sql(
    f"SELECT * FROM ({_PARTS_ROW_CHANGES_SQL}) WHERE start_lsn IN "
    f"(SELECT start_lsn FROM lsn_time_mapping WHERE tran_end_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')")
CURRENT_SNAPSHOT_SQL = _snapshot_sql(_PARTS_ROW_CHANGES_SQL)
SCD2_HISTORY_SQL = f"""
WITH t AS (SELECT c.*, m.tran_end_time AS valid_from FROM ({_PARTS_ROW_CHANGES_SQL}) c
           LEFT JOIN lsn_time_mapping m ON m.start_lsn = c.start_lsn),
     w AS (SELECT *, lead(valid_from) OVER o AS next_from, lead(operation) OVER o AS next_op,
                  lead(1) OVER o AS has_next,
                  sum(CASE WHEN operation <> 1 THEN 1 ELSE 0 END) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
           FROM t WINDOW o AS (PARTITION BY Id ORDER BY start_lsn, seqval, operation))
SELECT Id, CAST(ver AS INTEGER) AS version, {', '.join(PARTS_VALUES)}, valid_from,
       CASE WHEN has_next IS NOT NULL THEN next_from END AS valid_to, has_next IS NULL AS is_current,
       coalesce(has_next IS NOT NULL AND next_op = 1, false) AS ended_by_delete
FROM w WHERE operation <> 1"""
_LANDED_SQL_FOR_APPLY = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY ingested_at DESC, "
                         "ModifiedDT DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM part_landing) WHERE Id IS NOT NULL) WHERE rn = 1")
APPLIED_SINCE_LANDING_SQL = f"""
WITH base AS ({_LANDED_SQL_FOR_APPLY}),
     ch AS (SELECT * FROM ({_PARTS_ROW_CHANGES_SQL}) WHERE start_lsn IN
            (SELECT start_lsn FROM lsn_time_mapping WHERE tran_end_time > (SELECT max(ingested_at) FROM part_landing))),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY start_lsn DESC, seqval DESC,
                                                          operation DESC) AS rn FROM ch) WHERE rn = 1)
SELECT coalesce(l.Id, b.Id) AS Id,
       {', '.join(f'CASE WHEN l.Id IS NOT NULL THEN l.{c} ELSE b.{c} END AS {c}' for c in PARTS_VALUES if c != 'ModifiedDT')},
       b.Notes, b.CreatedDT, CASE WHEN l.Id IS NOT NULL THEN l.ModifiedDT ELSE b.ModifiedDT END AS ModifiedDT
FROM base b FULL OUTER JOIN last l ON l.Id = b.Id
WHERE l.Id IS NULL OR l.operation <> 1"""

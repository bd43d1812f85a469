"""Loads that store tables: curation, merges, snapshots, registries.

Each query runs in a fresh work area (a catalog database under the session's
checkpoint folder), stores what the job stores, and returns the stored table
read back, or the run report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.functions.timestamps import newest_value
from spoolhouse.jobs import curate as K
from spoolhouse.jobs.capture import store_registry
from spoolhouse.jobs.ingest import high_water_mark as mark_of, ingest_table, resolve_column
from spoolhouse.jobs.registry import TableSpec, read_registry
from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.enrich import enrich_if_possible, size_pairs
from spoolhouse.operators.merge import ACTION, DELETED, INSERTED, UNTOUCHED, UPDATED, merge_with_actions
from spoolhouse.operators.normalize import normalize, stamp
from spoolhouse.plans.cdc import registry as cdc_registry
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.sqlparts import (
    NORMALIZED_JOBS_SQL, normalized_landing_sql, REGISTRY_SQL, curated_parts_sql, latest_per_id_sql)
from spoolhouse.session import new_workspace
from spoolhouse.sinks.ranges import create_ranges, merge_ranges, read_ranges
from spoolhouse.sinks.tables import replace_table

RUN_TIME = dt.datetime(2026, 4, 6, 6, 0, tzinfo=dt.timezone.utc)
#: Consecutive part ids that a merge rewrites together.
PARTS_PER_RANGE = 1 << 17
PARTS = TableSpec("Parts", "parts", "merge", "ModifiedDT", "Id")
# Source name recorded in the refresh log of a curation run.
REFRESH_SOURCE = "operations_db"

# Source and landing names of the operational tables in a tables folder.
SOURCES = {"Parts": "part_source", "Jobs": "job_source"}
LANDINGS = {"raw__parts": "part_landing"}


def lookups(t: Tables) -> K.Lookups:
    """The pipe-size and wall-band lookups of a tables folder."""
    return K.Lookups(t.pipe_sizes, t.wall_bands)


def curate_parts(spark: SparkSession, tables_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Curate all landed Parts rows into the analysis table (first curated version)."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "curate_parts")
    target = ws.table("parts")
    K.curate_table(spark, t.part_landing, PARTS, target, lookups(t))
    K.record_refresh(spark, ws.table("refresh_log"), REFRESH_SOURCE, run_time)
    return spark.table(target)


REPORT_SCHEMA = T.StructType([T.StructField("destination_table", T.StringType()),
                              T.StructField("action", T.StringType()),
                              T.StructField("rows_loaded", T.LongType())])


def curate_registry(spark: SparkSession, tables_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Registry-driven curation of every landed table, then one refresh-log row."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "curate_registry")

    def landing(spec: TableSpec) -> DataFrame | None:
        name = LANDINGS.get(spec.landing_table)
        return getattr(t, name) if name else None

    results = K.curate_registry(spark, t.load_registry, landing, lambda s: ws.table(s.destination_table),
                                lookups(t), ws.table("refresh_log"), REFRESH_SOURCE, run_time)
    return spark.createDataFrame([(r.destination_table, r.action, r.rows_loaded) for r in results],
                                 REPORT_SCHEMA)


def curate_jobs_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs snapshot curated by overwrite: the curated table equals the newest batch, normalised."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "curate_jobs")
    target = ws.table("jobs")
    spec = TableSpec("Jobs", "jobs", "overwrite")
    K.curate_table(spark, t.job_source, spec, target, None)
    return spark.table(target)


def curate_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay landed Parts batches one upsert run at a time; ends equal to one curation."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "replay")
    target = ws.table("parts")
    K.replay_batches(spark, t.part_landing, target, "Id", lookups(t))
    return spark.table(target)


SYNC_SCHEMA = T.StructType([T.StructField("action", T.StringType()), T.StructField("rows", T.LongType())])


def parts_full_sync(spark: SparkSession, tables_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Sync curated Parts to a full source snapshot; report inserted, updated and deleted ids."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "full_sync")
    target = ws.table("parts")
    K.curate_table(spark, t.part_landing, PARTS, target, lookups(t))
    snapshot = normalize(stamp(t.part_source, run_time))
    source = latest_per_key(snapshot, ["id"], ["ingested_at", "modified_dt"])
    current = spark.table(target)
    ids = merge_with_actions(current.select("id").distinct(), source.select("id"), ["id"], delete_missing=True)
    counts = {r[ACTION]: r["count"] for r in ids.groupBy(ACTION).count().collect()}
    synced = enrich_if_possible(source, size_pairs(t.pipe_sizes), t.wall_bands)
    replace_table(synced, target)
    return spark.createDataFrame([(a, int(counts.get(a, 0))) for a in (INSERTED, UPDATED, DELETED)], SYNC_SCHEMA)


def _earlier_and_newest(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Curated state of the batches before the newest one, and the newest batch, per id."""
    landed = normalize(t.part_landing)
    newest = newest_value(landed, "ingested_at")
    order = ["ingested_at", "modified_dt"]
    earlier = latest_per_key(landed.where(F.col("ingested_at") < F.lit(newest)), ["id"], order,
                             drop_null_keys=False)
    latest = latest_per_key(landed.where(F.col("ingested_at") == F.lit(newest)), ["id"], order,
                            drop_null_keys=False)
    return earlier, latest


def _merge_newest(spark: SparkSession, tables_dir: str, delete_missing: bool, label: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, label)
    target = ws.table("parts")
    earlier, latest = _earlier_and_newest(t)
    create_ranges(earlier, target, "id", PARTS_PER_RANGE)
    merge_ranges(latest, target, delete_missing)
    return read_ranges(spark, target)


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest landed Parts batch into the curated state of the earlier batches."""
    return _merge_newest(spark, tables_dir, False, "merge_upsert")


def merge_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the curated Parts state to the newest batch: upsert, and delete keys it lacks."""
    return _merge_newest(spark, tables_dir, True, "merge_sync")


METRICS_SCHEMA = T.StructType([T.StructField("mode", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("inserted", "updated", "deleted", "untouched")])


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, updated, deleted and left untouched by an upsert and a sync of the newest batch."""
    earlier, latest = _earlier_and_newest(Tables(spark, tables_dir))
    rows = []
    for mode, delete in (("upsert", False), ("sync", True)):
        tagged = merge_with_actions(earlier, latest, ["id"], delete)
        found = {r[ACTION]: int(r["count"]) for r in tagged.groupBy(ACTION).count().collect()}
        rows.append((mode, *[found.get(a, 0) for a in (INSERTED, UPDATED, DELETED, UNTOUCHED)]))
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def raw_ingest_full_snapshot(spark: SparkSession, tables_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Land a full read of the Jobs source as a new batch of raw__jobs (created on first run)."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "ingest_jobs")
    landing = ws.table("raw__jobs")
    ingest_table(spark, t.job_source, landing, None, run_time, "jobs")
    stored = spark.table(landing)
    return stored.where(F.col("ingested_at") == F.lit(run_time).cast("timestamp"))


MARK_SCHEMA = T.StructType([T.StructField("destination_table", T.StringType()),
                            T.StructField("cursor_column", T.StringType()),
                            T.StructField("mark", T.TimestampType())])


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-water mark of each registry table's cursor in its landing table."""
    t = Tables(spark, tables_dir)
    rows = []
    for spec in read_registry(t.load_registry):
        if not spec.cursor:
            continue
        name = LANDINGS.get(spec.landing_table)
        landing = getattr(t, name) if name else None
        column = resolve_column(landing.columns, spec.cursor) if landing is not None else None
        _, mark = mark_of(landing, spec.cursor)
        rows.append((spec.destination_table, column, mark))
    return spark.createDataFrame(rows, MARK_SCHEMA)


def cdc_registry_build(spark: SparkSession, tables_dir: str, namespace: str = "dbo") -> DataFrame:
    """Build and store the change-capture registry once; fails on cross-table collisions."""
    ws = new_workspace(spark, "cdc_registry")
    table = ws.table("cdc_table_registry")
    store_registry(cdc_registry(spark, tables_dir, namespace), table)
    return spark.table(table)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_NEWEST = "(SELECT max(ingested_at) FROM part_landing)"
_NORMALIZED = normalized_landing_sql("part_landing")
CURATED_PARTS_SQL = curated_parts_sql()
CURATED_JOBS_SQL = NORMALIZED_JOBS_SQL
_EARLIER_SQL = latest_per_id_sql(f"SELECT * FROM ({_NORMALIZED}) WHERE ingested_at < {_NEWEST}")
_NEWEST_SQL = latest_per_id_sql(f"SELECT * FROM ({_NORMALIZED}) WHERE ingested_at = {_NEWEST}")
UPSERTED_PARTS_SQL = f"""
SELECT * FROM ({_NEWEST_SQL})
UNION ALL
SELECT * FROM ({_EARLIER_SQL}) t WHERE t.id NOT IN (SELECT id FROM ({_NEWEST_SQL}))"""
SYNCED_PARTS_SQL = _NEWEST_SQL
MERGE_COUNTS_SQL = f"""
WITH t AS ({_EARLIER_SQL}), s AS ({_NEWEST_SQL}),
     c AS (SELECT count(*) FILTER (WHERE t.id IS NULL) AS inserted,
                  count(*) FILTER (WHERE t.id IS NOT NULL AND s.id IS NOT NULL) AS updated,
                  count(*) FILTER (WHERE s.id IS NULL) AS missing
           FROM s FULL OUTER JOIN t ON s.id = t.id)
SELECT 'upsert' AS mode, inserted, updated, 0::BIGINT AS deleted, missing AS untouched FROM c
UNION ALL
SELECT 'sync', inserted, updated, missing, 0::BIGINT FROM c"""
FULL_SYNC_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT id FROM ({CURATED_PARTS_SQL})), s AS (SELECT DISTINCT Id AS id FROM part_source)
SELECT 'inserted' AS action, count(*) AS rows FROM s WHERE id NOT IN (SELECT id FROM t)
UNION ALL SELECT 'updated', count(*) FROM s WHERE id IN (SELECT id FROM t)
UNION ALL SELECT 'deleted', count(*) FROM t WHERE id NOT IN (SELECT id FROM s)"""
REGISTRY_CURATION_SQL = f"""
SELECT destination_table, CASE WHEN destination_table = 'parts' THEN load_type ELSE 'skipped' END AS action,
       CASE WHEN destination_table = 'parts' THEN (SELECT count(*) FROM ({CURATED_PARTS_SQL})) END AS rows_loaded
FROM load_registry"""
JOBS_SNAPSHOT_BATCH_SQL = "SELECT *, TIMESTAMPTZ '2026-04-06 06:00:00+00' AS ingested_at FROM job_source"
LANDING_MARKS_SQL = """
SELECT destination_table,
       CASE WHEN destination_table = 'parts' THEN 'ModifiedDT' END AS cursor_column,
       CASE WHEN destination_table = 'parts' THEN (SELECT max(ModifiedDT) FROM part_landing) END AS mark
FROM load_registry WHERE incremental_column IS NOT NULL"""
STORED_REGISTRY_SQL = REGISTRY_SQL

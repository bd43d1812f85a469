"""Streaming queries over a tables folder: each streams a stored table through its job
until all available input is processed, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.operators.enrich import size_pairs
from spoolhouse.plans.cdc import PARTS_INSTANCE, PARTS_VALUES
from spoolhouse.plans.cdc import CHANGES_PER_HOUR_SQL, CURRENT_SNAPSHOT_SQL
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.loads import CURATED_PARTS_SQL
from spoolhouse.plans.sqlparts import normalized_landing_sql, enriched_sql
from spoolhouse.session import new_workspace
from spoolhouse.sinks.ranges import read_ranges
from spoolhouse.streaming import jobs as S


def _source(tables_dir: str, name: str) -> S.Source:
    return tables_dir, f"{name}.parquet", S.BATCH_BYTES


def cdc_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change counts per instance by commit time, kept current as changes stream in."""
    ws = new_workspace(spark, "stream_hourly")
    out = f"{ws.location}/transaction_counts"
    t = Tables(spark, tables_dir)
    S.stream_transaction_counts(spark, _source(tables_dir, "change_log"), t.lsn_time_mapping, out,
                                f"{ws.location}/_checkpoints/hourly")
    return S.hourly_counts(spark, out)


def cdc_stream_late_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change counts emitted once final under an event-time watermark; too-late changes drop."""
    ws = new_workspace(spark, "stream_watermark")
    out = f"{ws.location}/final_hours"
    t = Tables(spark, tables_dir)
    S.stream_final_hours(spark, _source(tables_dir, "change_log"), t.lsn_time_mapping, out,
                         f"{ws.location}/_checkpoints/final_hours")
    return spark.read.parquet(out)


def cdc_stream_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live current-state table of captured Parts rows, applied from the streamed log."""
    ws = new_workspace(spark, "stream_snapshot")
    table = ws.table("parts_current")
    S.stream_snapshot(spark, _source(tables_dir, "change_log"), PARTS_INSTANCE, "Id", PARTS_VALUES,
                      table, f"{ws.location}/_checkpoints/snapshot")
    return read_ranges(spark, table)


def landing_stream_curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously curate streamed landing rows into the curated Parts table by upsert."""
    ws = new_workspace(spark, "stream_curate")
    table = ws.table("parts")
    t = Tables(spark, tables_dir)
    S.stream_curate(spark, _source(tables_dir, "part_landing"), size_pairs(t.pipe_sizes), t.wall_bands,
                    table, f"{ws.location}/_checkpoints/curate")
    return spark.table(table)


def parts_stream_fdi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming enrichment of landed Parts rows with size, wall, material factors and FDI."""
    ws = new_workspace(spark, "stream_fdi")
    out = f"{ws.location}/parts_fdi"
    t = Tables(spark, tables_dir)
    S.stream_enrich(spark, _source(tables_dir, "part_landing"), size_pairs(t.pipe_sizes), t.wall_bands,
                    out, f"{ws.location}/_checkpoints/fdi")
    return spark.read.parquet(out)


def cdc_stream_job_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job's live parts and factored-diameter total, kept current as part changes stream in."""
    ws = new_workspace(spark, "stream_workload")
    t = Tables(spark, tables_dir)
    S.stream_job_workload(spark, _source(tables_dir, "change_log"), PARTS_INSTANCE, size_pairs(t.pipe_sizes), t.wall_bands,
                          ws.table("parts_last"), ws.table("job_totals"), f"{ws.location}/_checkpoints/workload")
    return S.job_workload(spark, ws.table("job_totals"))


# --- reference SQL (DuckDB): each stream ends equal to its batch counterpart -------------

STREAMED_HOURLY_COUNTS_SQL = CHANGES_PER_HOUR_SQL
STREAMED_SNAPSHOT_SQL = CURRENT_SNAPSHOT_SQL
STREAM_CURATED_PARTS_SQL = CURATED_PARTS_SQL
STREAM_ENRICHED_ROWS_SQL = enriched_sql(normalized_landing_sql("part_landing"))
_LIVE_PARTS_SQL = f"""
SELECT Id AS id, trim(JobNumber, ' ') AS job_number, OutsideDiameter AS outside_diameter, PartMaterialThickness AS part_material_thickness,
       MaterialGroup AS material_group FROM ({CURRENT_SNAPSHOT_SQL}) WHERE Id IS NOT NULL"""
STREAMED_JOB_WORKLOAD_SQL = f"""
SELECT job_number, count(DISTINCT id) AS parts, sum(CAST(factored_diameter_inch AS DOUBLE)) AS fdi_sum FROM ({enriched_sql(_LIVE_PARTS_SQL)}) GROUP BY 1"""

"""Curation: normalise landed tables and load curated tables by their registry load type.

Load types (validated for every registry row before anything is written):
  overwrite  the curated table becomes the newest landed batch, normalised;
  append     only landed rows newer than the curated table's newest ingest time are added;
  merge      the newest landed row per key is upserted; for sync sources, curated rows
             whose key is no longer landed are deleted.
A first load of any type writes the prepared rows. The factored-diameter columns
are added for enrichment sources (Parts) when their three input columns exist.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.functions.names import snake_case
from spoolhouse.functions.timestamps import newest_value
from spoolhouse.jobs.ingest import newest_reported
from spoolhouse.jobs.registry import TableSpec, read_registry, validate
from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.enrich import enrich_if_possible, size_pairs
from spoolhouse.operators.merge import keep_target_columns, replace_key_groups
from spoolhouse.operators.normalize import normalize
from spoolhouse.sinks.tables import append_table, overwrite_table, replace_table
from spoolhouse.sources.tables import read_catalog_or_none

BATCH = "ingested_at"
ENRICH_SOURCES = frozenset({"Parts"})
SYNC_SOURCES = frozenset({"Parts"})

REFRESH_SCHEMA = T.StructType([T.StructField("source_name", T.StringType()),
                               T.StructField("refresh_date_time", T.TimestampType())])


@dataclass(frozen=True)
class Lookups:
    """Enrichment lookups: raw pipe-size labels and wall-thickness bands."""

    pipe_sizes: DataFrame
    wall_bands: DataFrame

    @property
    def pairs(self) -> DataFrame:
        return size_pairs(self.pipe_sizes)


def resolve_key(spec: TableSpec, columns: list[str]) -> str:
    """Merge key: key (else cursor) as named, else its snake_case form, else 'id'."""
    name = spec.key or spec.cursor
    if not name:
        raise ValueError(f"merge load of {spec.destination_table} needs a key column")
    for candidate in (name, snake_case(name), "id"):
        if candidate in columns:
            return candidate
    raise ValueError(f"merge key {name!r} not found for {spec.destination_table}")


def newest_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest landed batch (greatest ingest time)."""
    newest = newest_value(df, BATCH)
    return df.where(F.col(BATCH) == F.lit(newest)) if newest is not None else df


def prepare(landing: DataFrame, spec: TableSpec, lookups: Lookups | None,
            key: str | None, sync: bool = False) -> DataFrame:
    """Normalise; for merges keep the newest row per key; then enrich enrichment sources.

    Without a cursor every batch is a full read, so a sync takes the newest one only: rows
    that the source has lost since are not in it.
    """
    df = normalize(landing)
    if sync and spec.load_type == "merge" and not spec.cursor and BATCH in df.columns:
        df = newest_batch(df)
    if spec.load_type == "merge" and key is not None:
        cursor = snake_case(spec.cursor) if spec.cursor else None
        order = [c for c in (BATCH, cursor) if c and c in df.columns and c != key]
        df = latest_per_key(df, [key], order)
    elif spec.load_type == "overwrite" and not spec.cursor and BATCH in df.columns:
        df = newest_batch(df)
    if lookups is not None and spec.source_table in ENRICH_SOURCES:
        df = enrich_if_possible(df, lookups.pairs, lookups.wall_bands)
    return df


@dataclass(frozen=True)
class CurateResult:
    """Report of one registry table curated by a run."""

    destination_table: str
    action: str
    rows_loaded: int | None


def load(spark: SparkSession, prepared: DataFrame, target: str, spec: TableSpec,
         key: str | None, sync: bool) -> int:
    """Write prepared rows by load type; returns the rows in the curated table afterwards."""
    existing = read_catalog_or_none(spark, target)
    if existing is None or spec.load_type == "overwrite":
        return overwrite_table(prepared, target) if existing is None else replace_table(prepared, target)
    if spec.load_type == "append":
        newest = newest_value(existing, BATCH) if BATCH in existing.columns else None
        rows = prepared if newest is None else prepared.where(F.col(BATCH) > F.lit(newest))
        append_table(rows, target)
        return spark.table(target).count()
    merged = keep_target_columns(existing, prepared, [key]) if sync else replace_key_groups(existing, prepared, [key])
    return replace_table(merged, target)


def curate_table(spark: SparkSession, landing: DataFrame, spec: TableSpec, target: str,
                 lookups: Lookups | None, sync_sources=SYNC_SOURCES) -> CurateResult:
    """Normalise, prepare and load one landed table by its spec; returns the run report."""
    validate([spec])
    key = resolve_key(spec, normalize(landing.limit(0)).columns) if spec.load_type == "merge" else None
    prepared = prepare(landing, spec, lookups, key, spec.source_table in sync_sources)
    rows = load(spark, prepared, target, spec, key, spec.source_table in sync_sources)
    return CurateResult(spec.destination_table, spec.load_type, rows)


def record_refresh(spark: SparkSession, refresh_table: str, source_name: str, run_time: dt.datetime) -> None:
    """Append one (source name, run time) row to the refresh log."""
    append_table(spark.createDataFrame([(source_name, run_time)], REFRESH_SCHEMA), refresh_table)


def curate_registry(spark: SparkSession, registry: DataFrame,
                    landing: Callable[[TableSpec], DataFrame | None],
                    target: Callable[[TableSpec], str], lookups: Lookups | None,
                    refresh_table: str, source_name: str, run_time: dt.datetime,
                    sync_sources=SYNC_SOURCES, ingest_report: DataFrame | None = None) -> list[CurateResult]:
    """Curate every registry table; missing landings are skipped; one refresh row at the end.

    Every row is validated (load type, and merge key against the landed columns)
    before the first write. With an ingest report, each table is loaded from its newest reported
    batch alone, even an empty one: a table emptied at its source is then emptied by an overwrite.
    """
    specs = read_registry(registry)
    validate(specs)
    landed = {s.destination_table: landing(s) for s in specs}
    for name, batch in (newest_reported(ingest_report) if ingest_report is not None else {}).items():
        if landed.get(name) is not None:
            landed[name] = landed[name].where(F.col(BATCH) == F.lit(batch))
    keys = {}
    for s in specs:
        df = landed[s.destination_table]
        if df is not None and s.load_type == "merge":
            keys[s.destination_table] = resolve_key(s, normalize(df.limit(0)).columns)
    results = []
    for s in specs:
        df = landed[s.destination_table]
        if df is None:
            results.append(CurateResult(s.destination_table, "skipped", None))
            continue
        prepared = prepare(df, s, lookups, keys.get(s.destination_table), s.source_table in sync_sources)
        rows = load(spark, prepared, target(s), s, keys.get(s.destination_table),
                    s.source_table in sync_sources)
        results.append(CurateResult(s.destination_table, s.load_type, rows))
    record_refresh(spark, refresh_table, source_name, run_time)
    return results


def replay_batches(spark: SparkSession, landing: DataFrame, target: str, key: str,
                   lookups: Lookups | None, source_table: str = "Parts") -> int:
    """Upsert landed batches one run per batch, in ingest order, storing the table after each run."""
    batches = sorted(r[0] for r in landing.select(F.unix_micros(BATCH)).distinct().collect())
    spec = TableSpec(source_table, target, "merge", "ModifiedDT", key)
    rows = 0
    for batch in batches:
        prepared = prepare(landing.where(F.col(BATCH) == F.timestamp_micros(F.lit(batch))), spec, lookups, snake_case(key))
        existing = read_catalog_or_none(spark, target)
        if existing is None:
            rows = overwrite_table(prepared, target)
        else:
            rows = replace_table(replace_key_groups(existing, prepared, [snake_case(key)]), target)
    return rows

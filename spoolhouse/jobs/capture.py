"""Change capture runs: store each instance's window of changes, then advance its bookmark.

Each destination of the registry is a catalog table of that name. All of them keep their files in
one store folder, a folder for each table, so a run reads the log once and appends every window in
one write. Rows per instance are counted during that write.

Restart safety: a run that stored its changes but stopped before its bookmarks plans the same
windows again; rows whose (cdc_table_name, start_lsn, seqval, operation) is stored already are
left out, so nothing is stored twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.operators import cdc as C
from spoolhouse.operators.digests import differing_ranges, position_range, up_to
from spoolhouse.sinks.tables import append_path, append_table, replace_table, table_location, widen_table
from spoolhouse.sources.tables import read_catalog_or_empty, read_path_or_none

STORE_KEY = C.STORE_KEY
KEY_SCHEMA = "cdc_table_name string, start_lsn binary, seqval binary, operation int"
#: So many differing ranges are listed on the driver and broadcast; more are joined as a table.
FEW_RANGES = 1000
#: Column that names a change table's folder in the store: a digest, since names may hold any sign.
FOLDER = "change_table"


@dataclass(frozen=True)
class CaptureResult:
    """Report of one capture instance in a run."""

    cdc_table_name: str
    destination_table: str
    rows_appended: int | None
    bookmark_advanced: bool


def store_registry(registry: DataFrame, table: str) -> int:
    """Replace the stored change registry (one write), failing on cross-table collisions."""
    C.assert_no_collisions(registry)
    return replace_table(registry, table)


def catalog_name(destination: str) -> str:
    """A destination '<database>.<table>' quoted for the catalog."""
    return ".".join(f"`{part}`" for part in destination.split(".", 1))


def _folder(store: str, destination: str) -> str:
    return f"{store}/{FOLDER}={hashlib.md5(destination.encode()).hexdigest()}"


def check_names(spark: SparkSession, destinations: Iterable[str], store: str) -> None:
    """Fail if a destination is already a catalog table whose rows lie elsewhere than in `store`."""
    for name in set(destinations):
        table = catalog_name(name)
        if spark.catalog.tableExists(table):
            location = table_location(spark, table).rstrip("/")
            if not location.endswith(urlparse(_folder(store, name)).path):
                raise ValueError(f"{name} is already a table, kept in {location}")


def register_tables(spark: SparkSession, destinations: Iterable[str], store: str, written: T.StructType) -> None:
    """Give each destination with rows in `store` its catalog table, with all columns `written` to it."""
    columns = T.StructType([f for f in written if f.name != FOLDER])
    for name in sorted(set(destinations)):
        table = catalog_name(name)
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
            widen_table(spark, table, columns)
        elif read_path_or_none(spark, _folder(store, name)) is not None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
            spark.catalog.createTable(table, path=_folder(store, name), source="parquet")


def change_rows(spark: SparkSession, destinations: Iterable[str]) -> DataFrame:
    """All rows of the change tables of these names, without their ingest time."""
    tables = [spark.table(catalog_name(n)) for n in sorted(set(destinations)) if spark.catalog.tableExists(catalog_name(n))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).drop("ingested_at")


def stored_keys(spark: SparkSession, store: str, known: DataFrame | None = None) -> DataFrame | None:
    """The keys of all stored changes, and of those in `known`; None if nothing is stored.

    The columns are given, so no file is opened to learn them.
    """
    found = read_path_or_none(spark, store, schema=f"{KEY_SCHEMA}, {FOLDER} string")
    keys = [k.select(*STORE_KEY) for k in (found, known) if k is not None]
    return reduce(DataFrame.union, keys) if keys else None


def late_changes(change_log: DataFrame, plans: list[C.WindowPlan], routes: dict[str, tuple[str, str]],
                 stored: DataFrame, arrived: DataFrame | None = None) -> DataFrame | None:
    """Changes at or below their instance's bookmark that aren't stored; None if there are none.

    Counts and hash sums tell in which ranges of positions the log and the store differ. Only
    those ranges are joined. If `arrived` holds the changes that earlier runs didn't see, only these
    can be late: they alone are compared, with what is stored between the same positions.
    """
    passed = [replace(p.whole(), upper=p.bookmark) for p in plans if p.bookmark is not None and p.cdc_table_name in routes]
    if not passed:
        return None
    if arrived is not None:
        place = F.col("start_lsn")
        ends = arrived.where(place <= F.lit(max(p.bookmark for p in passed))).agg(F.min(place), F.max(place)).first()
        if ends[0] is None:
            return None
        changes = C.window_changes(arrived, passed, routes)
        return changes.join(stored.where(place.between(*map(F.lit, ends))), list(STORE_KEY), "left_anti").select(*changes.columns)
    changes = C.window_changes(change_log, passed, routes)
    ranges = differing_ranges(changes.select(*STORE_KEY), up_to(stored, {p.cdc_table_name: p.upper for p in passed}))
    some = ranges.limit(FEW_RANGES + 1).collect()
    if not some:
        return None
    if len(some) <= FEW_RANGES:
        ranges = F.broadcast(change_log.sparkSession.createDataFrame(some, ranges.schema))
    within = lambda rows: rows.join(ranges, [rows["cdc_table_name"] == ranges["name"], position_range(rows["start_lsn"]) == ranges["part"]], "left_semi")
    return within(changes).join(within(stored), list(STORE_KEY), "left_anti").select(*changes.columns)


def store_windows(spark: SparkSession, change_log: DataFrame, routes: dict[str, tuple[str, str]],
                  plans: list[C.WindowPlan], store: str, run_time: dt.datetime,
                  known: DataFrame | None = None, late: bool = False, arrived: DataFrame | None = None) -> dict[str, int]:
    """Append the changes in the planned windows that aren't stored yet; returns rows appended per instance.

    `known` holds keys (STORE_KEY) of changes that are stored elsewhere. With `late`, changes that
    the bookmarks have passed are stored too (see `late_changes`).
    """
    stored = stored_keys(spark, store, known)
    older = late_changes(change_log, plans, routes, stored, arrived) if late and stored is not None else None
    planned = [p for p in plans if not C.window_is_empty(p) and p.cdc_table_name in routes]
    if not planned and older is None:
        return {}
    # What bookmarks haven't passed arrived after they were set; only a new instance can have older changes.
    log = change_log if arrived is None or any(p.first_run for p in planned) else arrived
    rows = C.window_changes(log, planned, routes)
    columns = rows.columns
    if stored is not None and planned:
        floor_lsn = min(p.lower for p in planned)
        rows = rows.join(stored.where(F.col("start_lsn") >= F.lit(floor_lsn)), list(STORE_KEY), "left_anti").select(*columns)
    if older is not None:
        rows = rows.unionByName(older)
    names = [p.cdc_table_name for p in plans if p.cdc_table_name in routes] if older is not None else [p.cdc_table_name for p in planned]
    return append_changes(spark, rows, {n: routes[n][1] for n in names}, store, run_time)


def append_changes(spark: SparkSession, changes: DataFrame, destinations: dict[str, str], store: str, run_time: dt.datetime) -> dict[str, int]:
    """Append changes to the change tables of their instances in one write; returns rows appended per instance."""
    check_names(spark, destinations.values(), store)
    stamped = (changes.withColumn("ingested_at", F.lit(run_time).cast("timestamp"))
               .withColumn(FOLDER, F.md5("destination_table")))
    names = list(destinations)
    counts = [F.count_if(F.col("cdc_table_name") == name).alias(f"n{i}") for i, name in enumerate(names)]
    got = append_path(stamped, store, [FOLDER], counts)
    register_tables(spark, destinations.values(), store, stamped.schema)
    return {name: got.get(f"n{i}", 0) for i, name in enumerate(names)}


def advance_bookmarks(spark: SparkSession, plans: list[C.WindowPlan], bookmark_table: str,
                      run_time: dt.datetime) -> int:
    """Append one bookmark row per planned instance (after its changes are stored)."""
    rows = C.bookmark_rows(spark, plans, run_time)
    return append_table(rows, bookmark_table, probe=not any(not p.skipped for p in plans))


def capture(spark: SparkSession, change_log: DataFrame, registry: DataFrame | dict[str, tuple[str, str]],
            bookmark_table: str, store: str, run_time: dt.datetime, advance: bool = True,
            late: bool = False, known: DataFrame | None = None, arrived: DataFrame | None = None) -> list[CaptureResult]:
    """One capture run over every registry instance; `advance=False` stops before the bookmarks.

    `registry` is the stored registry, or its routes (instance -> source name, destination);
    `store` is the folder that holds the change tables' files. A change that becomes visible only
    after its instance's bookmark has passed it is stored by a run with `late`, which compares
    counts and hash sums of the log and of all that is stored (and of `known`, see `store_windows`).
    A caller that knows which changes became visible since the last run that advanced its bookmarks
    gives them as `arrived`; then a run compares and shuffles these alone, however long the log is.
    """
    routes = registry if isinstance(registry, dict) else C.routes_of(registry)
    bookmarks = read_catalog_or_empty(spark, bookmark_table, C.BOOKMARK_SCHEMA)
    plans = C.plan_windows(list(routes), change_log, bookmarks)
    counts = store_windows(spark, change_log, routes, plans, store, run_time, known, late, arrived)
    if advance:
        advance_bookmarks(spark, plans, bookmark_table, run_time)
    return [CaptureResult(p.cdc_table_name, routes[p.cdc_table_name][1],
                          None if p.skipped else counts.get(p.cdc_table_name, 0),
                          advance and not p.skipped) for p in plans]

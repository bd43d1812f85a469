"""A full refresh of all registry tables side by side, in which a table whose source can't be read fails alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.jobs.curate import BATCH, Lookups, load, prepare, record_refresh, resolve_key
from spoolhouse.jobs.ingest import REPORT_SCHEMA, ingest_table
from spoolhouse.jobs.registry import TableSpec, read_registry, validate
from spoolhouse.operators.normalize import normalize
from spoolhouse.sinks.tables import append_table

FAILURES = "run_time timestamp, destination_table string, reason string"


@dataclass(frozen=True)
class TableRefresh:
    """What a run did to one registry table; `reason` says why its source could not be read."""

    destination_table: str
    rows_landed: int | None
    rows_curated: int
    reason: str | None = None

    @property
    def status(self) -> str:
        return "loaded" if self.reason is None else "failed"


def refresh_tables(spark: SparkSession, registry: DataFrame, sources: dict[str, Callable[[], DataFrame]], landing: Callable[[TableSpec], str],
                   target: Callable[[TableSpec], str], lookups: Lookups | None, report_table: str, failure_table: str, refresh_table: str,
                   source_name: str, run_time: dt.datetime, threads: int = 4) -> list[TableRefresh]:
    """Land and curate every registry table, `threads` at a time, each in a scheduler pool of its own name.

    The whole registry is validated first. If a source can't be read, its table keeps all it had,
    the reason goes to `failure_table`, and the next run lands what this one missed; the others
    load as usual. Ingest reports are written for landed tables, the refresh log only if none failed. An error after
    landing isn't a failed source: it is raised once the other tables are done.
    """
    specs = read_registry(registry)
    validate(specs)

    def rows_in(table: str) -> int:
        return spark.table(table).count() if spark.catalog.tableExists(table) else 0

    def refresh(spec: TableSpec) -> TableRefresh:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", spec.destination_table)
        try:
            landed = ingest_table(spark, sources[spec.source_table](), landing(spec), spec.cursor, run_time, spec.destination_table)
        except Exception as reason:
            return TableRefresh(spec.destination_table, None, rows_in(target(spec)), f"{type(reason).__name__}: {reason}"[:1000])
        batch = spark.table(landing(spec)).where(F.col(BATCH) == F.lit(run_time).cast("timestamp"))
        key = resolve_key(spec, normalize(batch.limit(0)).columns) if spec.load_type == "merge" else None
        load(spark, prepare(batch, spec, lookups, key), target(spec), spec, key, sync=False)
        return TableRefresh(spec.destination_table, landed.rows_landed, rows_in(target(spec)))

    with ThreadPoolExecutor(threads) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(refresh), spec) for spec in specs]
    done = [r.result() for r in running]
    reports = [(run_time, r.destination_table, r.rows_landed) for r in done if r.reason is None]
    failures = [(run_time, r.destination_table, r.reason) for r in done if r.reason is not None]
    append_table(spark.createDataFrame(reports, REPORT_SCHEMA), report_table)
    append_table(spark.createDataFrame(failures, FAILURES), failure_table)
    if not failures:
        record_refresh(spark, refresh_table, source_name, run_time)
    return done

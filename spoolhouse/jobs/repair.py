"""Repair of change tables after stops and late commits: missing changes are stored, repeated copies removed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.timestamps import utc_date
from spoolhouse.jobs.capture import FOLDER, STORE_KEY, append_changes, register_tables
from spoolhouse.operators import cdc as C
from spoolhouse.sources.tables import read_path_or_none


def find_faults(wanted: DataFrame, stored: DataFrame, times: DataFrame) -> DataFrame:
    """Per instance and day: wanted and stored changes, missing ones, repeated copies, and stored ones that aren't wanted.

    `wanted` holds each change once; `stored` a row per copy; `times` maps start_lsn to tran_end_time.
    """
    copies = stored.groupBy(*STORE_KEY).agg(F.count("*").alias("copies"))
    both = wanted.select(*STORE_KEY, F.lit(True).alias("is_wanted")).join(copies, list(STORE_KEY), "full_outer")
    days = times.select("start_lsn", utc_date("tran_end_time").alias("day"))
    is_wanted, copies = F.col("is_wanted").isNotNull(), F.col("copies")
    return both.join(days, "start_lsn", "left").groupBy("cdc_table_name", "day").agg(
        F.count_if(is_wanted).alias("wanted"), F.count("copies").alias("stored"), F.count_if(is_wanted & copies.isNull()).alias("missing"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("repeated"), F.count_if(~is_wanted).alias("unknown"))


def repair_change_tables(spark: SparkSession, change_log: DataFrame, routes: dict[str, tuple[str, str]], times: DataFrame,
                         store: str, run_time: dt.datetime) -> DataFrame:
    """Store what the log has and the change tables lack, and keep the earliest copy of each stored change.

    Returns what was wrong before (see `find_faults`), one row per instance and day. Only change
    tables with repeated copies are rewritten. Bookmarks play no part and stay as they are.
    """
    bookmarks = spark.createDataFrame([], C.BOOKMARK_SCHEMA)
    plans = C.plan_windows(list(routes), change_log, bookmarks)
    wanted = C.window_changes(change_log, plans, routes)
    stored = read_path_or_none(spark, store)
    if stored is None:
        stored = wanted.limit(0).withColumns({FOLDER: F.lit(""), "ingested_at": F.lit(run_time)})
    # Faults show in the keys alone, so only these are shuffled to find them.
    keys = C.window_changes(change_log.select("capture_instance", *C.ENVELOPE), plans, routes)
    found = find_faults(keys, stored, times).collect()  # a row per instance and day
    faults = spark.createDataFrame(found, "cdc_table_name string, day date, wanted bigint, stored bigint, missing bigint, repeated bigint, unknown bigint")

    repeated = sorted({r.cdc_table_name for r in found if r.repeated})
    if repeated:
        folders = stored.where(F.col("cdc_table_name").isin(repeated)).select(FOLDER).distinct()
        first = F.row_number().over(Window.partitionBy(*STORE_KEY).orderBy("ingested_at"))
        kept = stored.join(folders, FOLDER, "left_semi").withColumn("copy", first).where("copy = 1").drop("copy")
        # The new files replace a table's old ones only when all are written.
        (kept.select(*stored.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(FOLDER).parquet(store))
        register_tables(spark, [destination for _, destination in routes.values()], store, stored.schema)
    lacking = {r.cdc_table_name for r in found if r.missing}
    if lacking:
        stored = read_path_or_none(spark, store)
        rows = wanted.where(F.col("cdc_table_name").isin(sorted(lacking)))
        if stored is not None:
            rows = rows.join(stored.select(*STORE_KEY), list(STORE_KEY), "left_anti").select(*wanted.columns)
        append_changes(spark, rows, {name: routes[name][1] for name in sorted(lacking)}, store, run_time)
    return faults

"""Upkeep of curated parts: daily changes, corrected lookups, suggested sizes, lead times, jobs as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.sizes import parse_size, parse_size_or_fraction
from spoolhouse.functions.timestamps import seconds_between, utc_date
from spoolhouse.jobs import curate as K
from spoolhouse.jobs.restate import concerned_parts, corrected_diameters, restate_sizes
from spoolhouse.operators import cdc as C
from spoolhouse.operators import history as H
from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.enrich import size_pairs
from spoolhouse.operators.ordered import LOG_ORDER, as_of, carry, exact_median, log_chunk, nearest_values
from spoolhouse.plans.cdc import PARTS_INSTANCE, PARTS_VALUES, SCD2_HISTORY_SQL
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.loads import PARTS, PARTS_PER_RANGE, lookups
from spoolhouse.plans.sqlparts import CAPTURED_SQL, curated_parts_sql, parse_size_sql
from spoolhouse.session import new_workspace
from spoolhouse.sinks.ranges import create_ranges, read_ranges
from spoolhouse.sinks.tables import append_table, overwrite_table
from spoolhouse.sinks.versions import VersionedTable

JOBS_INSTANCE = "dbo_Jobs"
LOADS = "day date, inserted bigint, updated bigint, deleted bigint, rows_after bigint"


def _part_changes(t: Tables) -> DataFrame:
    log = t.change_log.select("capture_instance", *LOG_ORDER, "Id", *PARTS_VALUES)
    return C.row_changes(log, PARTS_INSTANCE).drop("capture_instance").where(F.col("Id").isNotNull())


def cdc_apply_daily(spark: SparkSession, tables_dir: str, keys_per_bucket: int = PARTS_PER_RANGE) -> DataFrame:
    """Keep a current Parts table by applying each day's changes as one load; what every load did."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "apply_daily")
    report, pending = ws.table("loads"), ws.table("pending")
    first = t.part_landing.agg(F.min("ingested_at").alias("start"))
    landed = t.part_landing.join(F.broadcast(first), F.col("ingested_at") == F.col("start"), "left_semi")
    parts = VersionedTable(ws.table("parts"), "Id", landed.select("Id").distinct().count() // keys_per_bucket + 1)
    rows = parts.create(latest_per_key(landed, ["Id"], ["ModifiedDT"]).select("Id", *PARTS_VALUES))

    times = t.lsn_time_mapping.join(F.broadcast(first), F.col("tran_end_time") > F.col("start")).select("start_lsn", utc_date("tran_end_time").alias("day"))
    log = t.change_log.where((F.col("capture_instance") == PARTS_INSTANCE) & F.col("operation").isin(*C.ROW_CHANGES) & F.col("Id").isNotNull())
    # Copies of a change don't alter which is last, so they needn't be removed first.
    changes = log.select(*LOG_ORDER, "Id", *PARTS_VALUES).join(times, "start_lsn").repartition("day", "Id")
    last = H.last_change_per_key(changes, ["day", "Id"], list(PARTS_VALUES))
    # The day's last changes are worked out once for all loads, which then read one partition each.
    last.select("Id", *PARTS_VALUES, (F.col("operation") == C.DELETE).alias("gone"), "day").hint("rebalance", F.col("day")).write.partitionBy(
        "day").format("parquet").saveAsTable(pending)
    append_table(spark.createDataFrame([], LOADS), report)
    changes = spark.table(pending)
    for load, day in enumerate(sorted(r.day for r in changes.select("day").distinct().collect()), 1):
        done = parts.merge(changes.where(F.col("day") == F.lit(day)).drop("day"), load, deleted="gone")
        rows += done["inserted"] - done["deleted"]
        append_table(spark.createDataFrame([(day, done["inserted"], done["updated"], done["deleted"], rows)], LOADS), report, probe=False)
    return spark.table(report)


def fdi_restate_sizes(spark: SparkSession, tables_dir: str, keys_per_range: int = PARTS_PER_RANGE) -> DataFrame:
    """Restate the curated parts for a size lookup that reads fractions; workload of the concerned jobs before and after."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "restate_sizes")
    parts = ws.table("parts")
    create_ranges(K.prepare(t.part_landing, PARTS, lookups(t), "id"), parts, "id", keys_per_range)
    old, new = size_pairs(t.pipe_sizes), size_pairs(t.pipe_sizes, parse=parse_size_or_fraction)
    job = F.struct("job_number").alias("job")
    total = F.sum(F.col("factored_diameter_inch").cast("double"))
    concerned = concerned_parts(spark, parts, corrected_diameters(old, new)).groupBy(job).agg(F.count_distinct("id").alias("restated_parts"))
    before = read_ranges(spark, parts).groupBy(job).agg(total.alias("fdi_before")).join(concerned, "job")
    overwrite_table(before, ws.table("before"))
    restate_sizes(spark, parts, old, new, t.wall_bands)
    after = read_ranges(spark, parts).groupBy(job).agg(total.alias("fdi_after"))
    return spark.table(ws.table("before")).join(after, "job").select("job.job_number", "restated_parts", "fdi_before", "fdi_after")


def nearest_pipe_size(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """For every part whose diameter isn't listed: the nearest listed one and, within the tolerance, its size."""
    t = Tables(spark, tables_dir)
    sizes = t.pipe_sizes.where("od_in IS NOT NULL AND NOT isnan(od_in)").groupBy("od_in").agg(F.min(parse_size("nps")).alias("nps"))
    parts = t.part_source.select("Id", "OutsideDiameter").where("OutsideDiameter IS NOT NULL AND NOT isnan(OutsideDiameter)")
    found = nearest_values(parts, sizes.withColumnRenamed("od_in", "OutsideDiameter"), "OutsideDiameter")
    found = found.where("nearest IS NULL OR value <> nearest").join(sizes, F.col("nearest") == F.col("od_in"), "left")
    difference = F.col("OutsideDiameter") - F.col("nearest")
    return parts.join(found, F.col("OutsideDiameter") == F.col("value")).select(
        "Id", "OutsideDiameter", F.col("nearest").alias("nearest_od"), difference.alias("difference"),
        F.when(F.abs(difference) <= tolerance, F.col("nps")).alias("suggested_nps"))


def part_status_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long parts stay in each status, how many are in it, and how often they come back to it."""
    t = Tables(spark, tables_dir)
    times = t.lsn_time_mapping.select("start_lsn", F.col("tran_end_time").alias("valid_from")).dropna()
    changes = _part_changes(t).select(*LOG_ORDER, "Id", F.trim("Status").alias("status")).join(times, "start_lsn")
    gone = F.col("operation") == C.DELETE
    state = F.struct(gone.alias("gone"), F.when(~gone, F.col("status")).alias("status"))
    changes = carry(changes, ["Id"], LOG_ORDER, state, log_chunk(), "previous")
    # A stay begins where the state changes and ends where it next does. A part first seen in an update was there before.
    turns = changes.where(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(state)).withColumn(
        "timed", F.col("previous").isNotNull() | (F.col("operation") != C.AFTER_IMAGE)).drop("previous")
    stays = H.scd2_history(turns, "Id", ["status", "timed"])
    stays = stays.withColumn("hours", F.when(F.col("timed") & ~F.col("is_current"), seconds_between("valid_from", "valid_to") / 3600))
    per_part = stays.groupBy("Id", "status").agg(F.count("hours").alias("timed"), F.sum("hours").alias("hours"),
                                                 F.count_if("is_current").alias("open"), (F.count("*") - 1).alias("returns"))
    totals = per_part.groupBy("status").agg(F.sum("timed").alias("timed_stays"), F.sum("hours").alias("hours"), F.sum("open").alias("open_stays"),
                                            F.sum("returns").alias("returns"))
    medians = exact_median(stays, "status", "hours").withColumnRenamed("status", "of")
    return totals.join(medians, F.col("status").eqNullSafe(F.col("of")), "left").select(
        "status", "timed_stays", F.when(F.col("timed_stays") > 0, F.col("hours") / F.col("timed_stays")).alias("avg_hours"),
        F.col("median").alias("median_hours"), "open_stays", "returns")


def parts_history_with_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part version with its job's name and status as they were when the version began."""
    t = Tables(spark, tables_dir)
    times = t.lsn_time_mapping.select("start_lsn", F.col("tran_end_time").alias("valid_from"))
    changes = _part_changes(t).select(*LOG_ORDER, "Id", F.trim("JobNumber").alias("job_number")).join(times, "start_lsn", "left")
    versions = H.scd2_history(changes, "Id", ["job_number", *LOG_ORDER])
    kept = F.col("operation") != C.DELETE
    jobs = C.row_changes(t.change_log, JOBS_INSTANCE).select(
        *LOG_ORDER, F.trim("JobNumber").alias("job_number"), F.when(kept, F.trim("JobName")).alias("job_name"), F.when(kept, F.trim("Status")).alias("job_status"))
    return as_of(versions, jobs, "job_number", ["job_name", "job_status"]).select(
        "Id", "version", "job_number", "job_name", "job_status", "valid_from", "valid_to")


# --- reference SQL (DuckDB) -------------------------------------------------------------

_CHANGES_SQL = f"""SELECT DISTINCT start_lsn, seqval, operation, {CAPTURED_SQL} FROM change_log
WHERE operation IN (1, 2, 4) AND capture_instance = """
_TIMED_SQL = f"SELECT c.*, m.tran_end_time FROM ({_CHANGES_SQL} 'dbo_Parts') c JOIN lsn_time_mapping m USING (start_lsn) WHERE Id IS NOT NULL"
# Which ids exist after each day: the first batch, then the newest change up to that day.
DAILY_LOADS_SQL = f"""
WITH c AS (SELECT *, CAST(timezone('UTC', tran_end_time) AS DATE) AS day FROM ({_TIMED_SQL}) WHERE tran_end_time > (SELECT min(ingested_at) FROM part_landing)),
     l AS (SELECT day, Id, max_by(operation, (start_lsn, seqval, operation)) <> 1 AS there FROM c GROUP BY ALL),
     s AS (SELECT l.*, coalesce(lag(there) OVER (PARTITION BY Id ORDER BY day),
                                Id IN (SELECT Id FROM part_landing WHERE ingested_at = (SELECT min(ingested_at) FROM part_landing))) AS was FROM l),
     d AS (SELECT day, count(*) FILTER (there AND NOT was) AS inserted, count(*) FILTER (there AND was) AS updated,
                  count(*) FILTER (was AND NOT there) AS deleted FROM s GROUP BY day)
SELECT *, CAST((SELECT count(DISTINCT Id) FROM part_landing WHERE ingested_at = (SELECT min(ingested_at) FROM part_landing))
               + sum(inserted - deleted) OVER (ORDER BY day) AS BIGINT) AS rows_after FROM d"""
_LABEL_SQL = "regexp_replace(replace(nps, '\"', ''), '^\\s+|\\s+$', '', 'g')"
_FRACTION_SQL = f"""coalesce({parse_size_sql('nps')}, CASE WHEN regexp_full_match({_LABEL_SQL}, '([0-9]+-)?[0-9]+/0*[1-9][0-9]*') THEN
  CAST(coalesce(TRY_CAST(nullif(regexp_extract({_LABEL_SQL}, '^([0-9]+)-', 1), '') AS DOUBLE), 0)
       + CAST(regexp_extract({_LABEL_SQL}, '([0-9]+)/([0-9]+)$', 1) AS DOUBLE) / CAST(regexp_extract({_LABEL_SQL}, '([0-9]+)/([0-9]+)$', 2) AS DOUBLE) AS FLOAT) END)"""
_CORRECTED_PARTS_SQL = curated_parts_sql().replace(parse_size_sql("nps"), _FRACTION_SQL)
RESTATED_JOBS_SQL = f"""
WITH o AS ({curated_parts_sql()}), n AS ({_CORRECTED_PARTS_SQL}),
     x AS (SELECT DISTINCT id, job_number FROM ((SELECT * FROM o EXCEPT ALL SELECT * FROM n) UNION ALL (SELECT * FROM n EXCEPT ALL SELECT * FROM o))),
     r AS (SELECT job_number, count(*) AS restated_parts FROM x GROUP BY 1)
SELECT r.*, (SELECT sum(CAST(factored_diameter_inch AS DOUBLE)) FROM o WHERE o.job_number IS NOT DISTINCT FROM r.job_number) AS fdi_before,
       (SELECT sum(CAST(factored_diameter_inch AS DOUBLE)) FROM n WHERE n.job_number IS NOT DISTINCT FROM r.job_number) AS fdi_after FROM r"""
NEAREST_SIZES_SQL = f"""
WITH l AS (SELECT od_in, min({parse_size_sql('nps')}) AS nps FROM pipe_sizes WHERE od_in IS NOT NULL AND NOT isnan(od_in) GROUP BY 1),
     p AS (SELECT Id, OutsideDiameter AS v FROM part_source WHERE v IS NOT NULL AND NOT isnan(v) AND v NOT IN (SELECT od_in FROM l)),
     n AS (SELECT DISTINCT ON (v) v, od_in, nps FROM (SELECT DISTINCT v FROM p) LEFT JOIN l ON true ORDER BY v, abs(v - od_in), od_in)
SELECT Id, v AS OutsideDiameter, od_in AS nearest_od, v - od_in AS difference, CASE WHEN abs(v - od_in) <= 0.1 THEN nps END AS suggested_nps
FROM p JOIN n USING (v)"""
STATUS_TIMES_SQL = f"""
WITH c AS (SELECT Id, start_lsn, seqval, operation, tran_end_time AS t, trim(Status, ' ') AS status FROM ({_TIMED_SQL})),
     p AS (SELECT *, lag(operation) OVER w AS op_before, lag(status) OVER w AS status_before, row_number() OVER w AS n FROM c
           WINDOW w AS (PARTITION BY Id ORDER BY start_lsn, seqval, operation)),
     b AS (SELECT *, lead(t) OVER (PARTITION BY Id ORDER BY n) AS until, lead(n) OVER (PARTITION BY Id ORDER BY n) IS NULL AS open FROM p
           WHERE n = 1 OR (operation = 1) <> (op_before = 1) OR (operation <> 1 AND status IS DISTINCT FROM status_before)),
     s AS (SELECT *, CASE WHEN NOT open AND NOT (n = 1 AND operation = 4) THEN (epoch_us(until) - epoch_us(t)) / 3.6e9 END AS hours,
                  row_number() OVER (PARTITION BY Id, status ORDER BY n) AS nth FROM b WHERE operation <> 1)
SELECT status, count(hours) AS timed_stays, avg(hours) AS avg_hours, median(hours) AS median_hours, count(*) FILTER (open) AS open_stays,
       count(*) FILTER (nth > 1) AS returns FROM s GROUP BY status"""
VERSIONS_WITH_JOBS_SQL = f"""
WITH h AS ({SCD2_HISTORY_SQL.replace("SELECT Id, CAST(ver", "SELECT start_lsn, seqval, operation, Id, CAST(ver")}),
     v AS (SELECT *, trim(JobNumber, ' ') AS job_number FROM h WHERE Id IS NOT NULL),
     j AS (SELECT start_lsn, seqval, operation, trim(JobNumber, ' ') AS job_number, trim(JobName, ' ') AS job_name, trim(Status, ' ') AS job_status
           FROM ({_CHANGES_SQL} 'dbo_Jobs'))
SELECT v.Id, v.version, v.job_number, CASE WHEN m.last.operation <> 1 THEN m.last.job_name END AS job_name,
       CASE WHEN m.last.operation <> 1 THEN m.last.job_status END AS job_status, v.valid_from, v.valid_to
FROM v LEFT JOIN (SELECT v.Id, v.version, max_by(j, (j.start_lsn, j.seqval, j.operation)) AS last FROM v JOIN j USING (job_number)
                  WHERE (j.start_lsn, j.seqval, j.operation) < (v.start_lsn, v.seqval, v.operation) GROUP BY ALL) m USING (Id, version)"""

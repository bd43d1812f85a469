"""Reports over time: capture delay, and the flow of fabrication work through statuses and jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.timestamps import seconds_between, utc_date
from spoolhouse.operators import cdc as C
from spoolhouse.operators.enrich import factored_diameter, size_pairs
from spoolhouse.plans.cdc import PARTS_INSTANCE
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.sqlparts import enriched_sql

FDI_INPUTS = ("outside_diameter", "part_material_thickness", "material_group")


def week_of(time: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.date_sub(F.next_day(utc_date(time), "Mon"), 7)


def with_fdi_total(rows: DataFrame, t: Tables) -> DataFrame:
    """`rows` with `fdi`, the sum over all matching sizes and bands; every row stays one row.

    It is worked out once per distinct combination of the inputs.
    """
    inputs = rows.select(*FDI_INPUTS).distinct()
    totals = (factored_diameter(inputs, size_pairs(t.pipe_sizes), t.wall_bands).groupBy(*FDI_INPUTS)
              .agg(F.sum(F.col("factored_diameter_inch").cast("double")).alias("fdi"))
              .where(F.col("fdi").isNotNull()))  # so none of the inputs is NULL
    return rows.join(totals, list(FDI_INPUTS), "left")


def cdc_capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a change's commit to its first storage, per instance and commit day."""
    t = Tables(spark, tables_dir)
    first = t.stored_changes.groupBy("cdc_table_name", "start_lsn", "seqval", "operation").agg(
        F.min("ingested_at").alias("ingested_at"))
    timed = first.join(t.lsn_time_mapping.select("start_lsn", "tran_end_time"), "start_lsn")
    delay = seconds_between("tran_end_time", "ingested_at")
    return timed.groupBy("cdc_table_name", utc_date("tran_end_time").alias("day")).agg(
        F.count("*").alias("changes"), F.avg(delay).alias("avg_delay_seconds"), F.max(delay).alias("max_delay_seconds"))


def _part_image() -> Column:
    return F.struct(F.trim("JobNumber").alias("job_number"), F.trim("Status").alias("status"),
                    F.col("OutsideDiameter").alias("outside_diameter"),
                    F.col("PartMaterialThickness").alias("part_material_thickness"),
                    F.col("MaterialGroup").alias("material_group"))


def _part_changes(t: Tables) -> DataFrame:
    """Changes of parts with commit times, copies left in."""
    log = t.change_log.where(F.col("capture_instance") == PARTS_INSTANCE)
    return (log.select("start_lsn", "seqval", "operation", "Id", _part_image().alias("part"))
            .join(t.lsn_time_mapping.select("start_lsn", "tran_end_time"), "start_lsn"))


def fdi_status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts, and their factored diameter inches, that moved from one status to another in each week."""
    t = Tables(spark, tables_dir)
    image = lambda operation: F.max(F.when(F.col("operation") == operation, F.col("part")))
    changes = _part_changes(t).groupBy("start_lsn", "seqval", week_of("tran_end_time").alias("week")).agg(
        image(C.INSERT).alias("new"), image(C.BEFORE_IMAGE).alias("old"), image(C.AFTER_IMAGE).alias("now"))
    updated = F.col("old").isNotNull() & F.col("now").isNotNull() & ~F.col("old.status").eqNullSafe(F.col("now.status"))
    moves = F.array(F.struct(F.col("new").isNotNull().alias("moved"), F.lit(None).cast("string").alias("from_status"), F.col("new").alias("part")),
                    F.struct(updated.alias("moved"), F.col("old.status").alias("from_status"), F.col("now").alias("part")))
    moved = changes.select("week", F.explode(moves).alias("m")).where("m.moved").select("week", "m.from_status", "m.part.*")
    return with_fdi_total(moved, t).groupBy("week", "from_status", F.col("status").alias("to_status")).agg(
        F.count("*").alias("moves"), F.sum("fdi").alias("fdi_sum"))


def job_fdi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts and factored diameter inches of every job at the end of each week.

    A part counts from the first week on with the values it had before its first change, so an
    edit alone doesn't raise a total. Each part gives one row per span of weeks without a change;
    spans are summed per job before they are spread over their weeks.
    """
    t = Tables(spark, tables_dir)
    row_change = F.col("operation").isin(*C.ROW_CHANGES)
    change = F.when(row_change, F.struct("operation", "part"))
    # Dealt out first: few rows share a change, so a task that reads the log would hold nearly all its rows to group them.
    changes = _part_changes(t).where(F.col("Id").isNotNull()).repartition("Id", "start_lsn", "seqval").groupBy(
        "Id", "start_lsn", "seqval", week_of("tran_end_time").alias("week")).agg(
        F.min(change).alias("first"), F.max(change).alias("last"),
        F.max(F.when(F.col("operation") == C.BEFORE_IMAGE, F.col("part"))).alias("before")).where("last IS NOT NULL")
    weekly = changes.groupBy("Id", "week").agg(F.min(F.struct("start_lsn", "seqval", "first", "before")).alias("first"),
                                               F.max(F.struct("start_lsn", "seqval", "last")).alias("last"))
    # One row per part and week with a change, so a part's window is short however often it changes.
    part = Window.partitionBy("Id")
    by_week = part.orderBy("week")
    ends = t.lsn_time_mapping.agg(week_of(F.min("tran_end_time")).alias("lo"), F.date_add(week_of(F.max("tran_end_time")), 7).alias("hi"))
    states = weekly.select(
        "week", F.lead("week").over(by_week).alias("next"), F.lag("week").over(by_week).isNull().alias("opens"),
        F.min("first").over(part).alias("first"), F.max("last").over(by_week)["last"].alias("last")).crossJoin(F.broadcast(ends))  # one row
    first_op = F.col("first.first.operation")
    original = F.when(first_op == C.DELETE, F.col("first.first.part")).when(first_op == C.AFTER_IMAGE, F.col("first.before"))
    spans = F.array(
        F.struct(F.col("lo").alias("start"), F.col("week").alias("end"), F.when(F.col("opens"), original).alias("part")),
        F.struct(F.col("week").alias("start"), F.coalesce("next", "hi").alias("end"),
                 F.when(F.col("last.operation") != C.DELETE, F.col("last.part")).alias("part")))
    held = states.select(F.explode(spans).alias("s")).where("s.part IS NOT NULL AND s.start < s.end").select("s.start", "s.end", "s.part.*")
    sums = with_fdi_total(held, t).groupBy("job_number", "start", "end").agg(F.count("*").alias("parts"), F.sum("fdi").alias("fdi"))
    weeks = F.explode(F.sequence("start", F.date_sub("end", 7), F.expr("INTERVAL 7 DAYS"))).alias("week")
    return sums.select("job_number", "parts", "fdi", weeks).groupBy("week", "job_number").agg(
        F.sum("parts").alias("parts"), F.sum("fdi").alias("fdi_sum"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_WEEK = "CAST(date_trunc('week', timezone('UTC', {})) AS DATE)"
_PART = ("trim(JobNumber, ' ') AS job_number, trim(Status, ' ') AS status, OutsideDiameter AS outside_diameter, "
         "PartMaterialThickness AS part_material_thickness, MaterialGroup AS material_group")
_PARTS_LOG = (f"SELECT DISTINCT Id, start_lsn, seqval, operation, {_PART}, tran_end_time FROM change_log "
              f"JOIN lsn_time_mapping USING (start_lsn) WHERE capture_instance = '{PARTS_INSTANCE}'")

CAPTURE_DELAYS_SQL = """
SELECT cdc_table_name, CAST(timezone('UTC', tran_end_time) AS DATE) AS day, count(*) AS changes,
       avg((epoch_us(stored) - epoch_us(tran_end_time)) / 1e6) AS avg_delay_seconds,
       max((epoch_us(stored) - epoch_us(tran_end_time)) / 1e6) AS max_delay_seconds
FROM (SELECT cdc_table_name, start_lsn, seqval, operation, min(ingested_at) AS stored FROM stored_changes GROUP BY ALL)
JOIN lsn_time_mapping USING (start_lsn) GROUP BY 1, 2"""
_MOVES = f"""
SELECT row_number() OVER () AS move, * FROM (
  SELECT n.*, NULL AS from_status FROM ({_PARTS_LOG}) n WHERE operation = 2
  UNION ALL
  SELECT n.*, o.status FROM ({_PARTS_LOG}) n JOIN ({_PARTS_LOG}) o USING (start_lsn, seqval)
  WHERE n.operation = 4 AND o.operation = 3 AND n.status IS DISTINCT FROM o.status)"""
STATUS_FLOW_SQL = f"""
WITH m AS MATERIALIZED ({_MOVES})
SELECT {_WEEK.format('tran_end_time')} AS week, from_status, status AS to_status, count(DISTINCT move) AS moves,
       sum(CAST(factored_diameter_inch AS DOUBLE)) AS fdi_sum
FROM ({enriched_sql('SELECT * FROM m')}) GROUP BY 1, 2, 3"""
JOB_WORKLOAD_WEEKS_SQL = f"""
WITH log AS MATERIALIZED ({_PARTS_LOG} AND Id IS NOT NULL),
     weeks AS (SELECT CAST(unnest(generate_series({_WEEK.format('min(tran_end_time)')}, {_WEEK.format('max(tran_end_time)')},
                                                  INTERVAL 7 DAYS)) AS DATE) AS week FROM lsn_time_mapping),
     firsts AS (SELECT * FROM log WHERE operation IN (1, 2, 4)
                QUALIFY row_number() OVER (PARTITION BY Id ORDER BY start_lsn, seqval) = 1),
     states AS (
       SELECT w.week, l.* FROM weeks w JOIN log l ON {_WEEK.format('l.tran_end_time')} <= w.week AND l.operation IN (1, 2, 4)
       QUALIFY row_number() OVER (PARTITION BY w.week, l.Id ORDER BY l.start_lsn DESC, l.seqval DESC) = 1),
     earlier AS (
       SELECT w.week, l.* FROM weeks w, firsts f JOIN log l ON l.Id = f.Id AND l.start_lsn = f.start_lsn AND l.seqval = f.seqval
         AND l.operation = CASE f.operation WHEN 4 THEN 3 WHEN 1 THEN 1 END
       WHERE NOT EXISTS (SELECT 1 FROM states s WHERE s.week = w.week AND s.Id = f.Id)),
     held AS MATERIALIZED (SELECT * FROM states WHERE operation <> 1 UNION ALL SELECT * FROM earlier)
SELECT week, job_number, count(DISTINCT Id) AS parts, sum(CAST(factored_diameter_inch AS DOUBLE)) AS fdi_sum
FROM ({enriched_sql('SELECT * FROM held')}) GROUP BY 1, 2"""

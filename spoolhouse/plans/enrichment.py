"""Factored-diameter (FDI) reports over the Parts source and the two lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.materials import keyword_factor
from spoolhouse.functions.sizes import parse_size
from spoolhouse.operators.enrich import attach_size, attach_wall_factor, fdi, size_pairs
from spoolhouse.operators.lookup import band_stats, spread_bands
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans.sqlparts import PAIRS_SQL, material_factor_sql, parse_size_sql


def parse_size_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct non-NULL size label with its parsed size."""
    sizes = Tables(spark, tables_dir).pipe_sizes
    return (sizes.where(F.col("nps").isNotNull()).select("nps").distinct()
            .select("nps", parse_size("nps").alias("nps_numeric")))


def size_lookup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The diameter-to-size lookup: distinct (od_in, nps_numeric) pairs."""
    return size_pairs(Tables(spark, tables_dir).pipe_sizes)


def od_size_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part with the nominal size of every exactly matching diameter pair."""
    t = Tables(spark, tables_dir)
    parts = t.part_source.select("Id", "OutsideDiameter")
    return attach_size(parts, size_pairs(t.pipe_sizes), "OutsideDiameter")


def wall_band_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part with the wall factor of every closed band holding its thickness."""
    t = Tables(spark, tables_dir)
    parts = t.part_source.select("Id", "PartMaterialThickness")
    return attach_wall_factor(parts, t.wall_bands, "PartMaterialThickness")


def material_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's trimmed material text and its keyword material factor."""
    parts = Tables(spark, tables_dir).part_source
    return parts.select("Id", F.trim("MaterialGroup").alias("material_group"),
                        keyword_factor("MaterialGroup").alias("material_factor"))


def enriched_parts(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """part_source rows with the four FDI columns (one row per lookup combination)."""
    t = Tables(spark, tables_dir)
    cols = ["Id", "OutsideDiameter", "PartMaterialThickness", "MaterialGroup", *(extra or [])]
    parts = t.part_source.select(*dict.fromkeys(cols))
    out = attach_size(parts, size_pairs(t.pipe_sizes), "OutsideDiameter")
    out = attach_wall_factor(out, t.wall_bands, "PartMaterialThickness")
    out = out.withColumn("material_factor", keyword_factor("MaterialGroup"))
    return out.withColumn("factored_diameter_inch",
                          fdi(F.col("nps_numeric"), F.col("part_wall_factor"), F.col("material_factor")))


def factored_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FDI of every part: nominal size x wall factor x material factor."""
    return enriched_parts(spark, tables_dir).select(
        "Id", "nps_numeric", "part_wall_factor", "material_factor", "factored_diameter_inch")


def _totals(df: DataFrame) -> list:
    value = F.col("factored_diameter_inch")
    return [F.count(F.lit(1)).alias("parts"),
            F.count(value).alias("with_value"),
            F.sum(value.cast("double")).alias("fdi_sum")]


def fdi_by_material_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total FDI per trimmed material group: the fabrication workload summary."""
    rows = enriched_parts(spark, tables_dir)
    return (rows.groupBy(F.trim("MaterialGroup").alias("material_group")).agg(*_totals(rows)))


def _job_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs = Tables(spark, tables_dir).job_source
    return jobs.select(F.trim("JobNumber").alias("job_number"), F.trim("JobName").alias("job_name"))


def fdi_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total FDI and part counts per trimmed job number, with the job's name."""
    rows = enriched_parts(spark, tables_dir, ["JobNumber"])
    totals = rows.groupBy(F.trim("JobNumber").alias("job_number")).agg(*_totals(rows))
    names = _job_names(spark, tables_dir)
    joined = totals.join(names, "job_number", "left")
    return joined.select("job_number", "job_name", "parts", "with_value", "fdi_sum")


def fdi_top_jobs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k jobs with the largest total FDI (ties by job number, NULL job last)."""
    totals = fdi_by_job(spark, tables_dir).where(F.col("fdi_sum").isNotNull())
    order = Window.orderBy(F.col("fdi_sum").desc(), F.col("job_number").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "job_number", "fdi_sum"))


def fdi_quantiles_by_material(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of FDI per material factor class."""
    rows = enriched_parts(spark, tables_dir).where(F.col("factored_diameter_inch").isNotNull())
    value = F.col("factored_diameter_inch")
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (rows.groupBy("material_factor")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("material_factor", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def fdi_unmatched_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts counted by which FDI input is missing (size, parsable size, band, material)."""
    t = Tables(spark, tables_dir)
    parts = t.part_source.select("Id", "OutsideDiameter", "PartMaterialThickness", "MaterialGroup")
    pairs = size_pairs(t.pipe_sizes).where(F.col("od_in").isNotNull())
    per_diameter = pairs.groupBy("od_in").agg(F.count(F.col("nps_numeric")).alias("parsed"))
    with_size = parts.join(per_diameter, parts["OutsideDiameter"] == per_diameter["od_in"], "left")
    banded = attach_wall_factor(with_size, t.wall_bands, "PartMaterialThickness")
    per_part = banded.groupBy("Id", "od_in", "parsed", "MaterialGroup").agg(
        F.count("part_wall_factor").alias("bands"))
    flags = per_part.select(
        F.col("od_in").isNull().alias("no_size"),
        (F.col("od_in").isNotNull() & (F.col("parsed") == 0)).alias("unparsed_size"),
        (F.col("bands") == 0).alias("no_band"),
        keyword_factor("MaterialGroup").isNull().alias("no_material"))
    return flags.groupBy("no_size", "unparsed_size", "no_band", "no_material").agg(
        F.count(F.lit(1)).alias("parts"))


def parts_with_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts with their job's name and status, matched on trimmed job numbers."""
    t = Tables(spark, tables_dir)
    parts = t.part_source.select("Id", F.trim("JobNumber").alias("job_number"))
    jobs = t.job_source.select(F.trim("JobNumber").alias("job_number"), F.trim("JobName").alias("job_name"),
                               F.trim("Status").alias("job_status"))
    return parts.join(jobs, "job_number", "left").select("Id", "job_number", "job_name", "job_status")


def lookup_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in the enrichment lookups: NULL diameters, unreadable labels, conflicts, bad bands.

    Overlapping bands are found with the bucketed band join against the bands
    themselves, so only bands sharing a bucket are compared.
    """
    t = Tables(spark, tables_dir)
    sizes = t.pipe_sizes
    bands = t.wall_bands
    null_d = sizes.where(F.col("od_in").isNull()).select(
        F.lit("null_diameter").alias("kind"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("other_value"), F.col("nps").alias("label"))
    unparsed = (sizes.where(F.col("nps").isNotNull()).select("nps").distinct()
                .where(parse_size("nps").isNull())
                .select(F.lit("unparsed_label").alias("kind"), F.lit(None).cast("double").alias("value"),
                        F.lit(None).cast("double").alias("other_value"), F.col("nps").alias("label")))
    pairs = size_pairs(sizes).where(F.col("od_in").isNotNull())
    ambiguous = (pairs.groupBy("od_in").agg(F.count(F.lit(1)).alias("sizes")).where(F.col("sizes") >= 2)
                 .select(F.lit("ambiguous_diameter").alias("kind"), F.col("od_in").alias("value"),
                         F.lit(None).cast("double").alias("other_value"), F.lit(None).cast("string").alias("label")))
    inverted = bands.where(F.col("wall_min_in") > F.col("wall_max_in")).select(
        F.lit("inverted_band").alias("kind"), F.col("wall_min_in").alias("value"),
        F.lit(None).cast("double").alias("other_value"), F.lit(None).cast("string").alias("label"))
    _, widest = band_stats(bands, "wall_min_in", "wall_max_in")
    width = widest if widest and widest > 0 else 1.0
    spread = spread_bands(bands, "wall_min_in", "wall_max_in", width)
    a = spread.select(F.col("__bucket").alias("b"), F.col("wall_min_in").alias("a_lo"), F.col("wall_max_in").alias("a_hi"))
    b = spread.select(F.col("__bucket").alias("b"), F.col("wall_min_in").alias("b_lo"), F.col("wall_max_in").alias("b_hi"))
    overlap = (a.join(b, "b").where((F.col("a_lo") < F.col("b_lo")) & (F.col("b_lo") <= F.col("a_hi")))
               .select("a_lo", "b_lo").distinct()
               .select(F.lit("overlapping_bands").alias("kind"), F.col("a_lo").alias("value"),
                       F.col("b_lo").alias("other_value"), F.lit(None).cast("string").alias("label")))
    return null_d.unionByName(unparsed).unionByName(ambiguous).unionByName(inverted).unionByName(overlap)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_FDI_ROWS_SQL = f"""
SELECT p.Id, p.JobNumber, p.MaterialGroup, s.nps_numeric, b.wall_factor AS part_wall_factor,
       {material_factor_sql('p.MaterialGroup')} AS material_factor,
       CAST(CAST(s.nps_numeric AS DOUBLE) * b.wall_factor * {material_factor_sql('p.MaterialGroup')} AS FLOAT)
         AS factored_diameter_inch
FROM part_source p
LEFT JOIN ({PAIRS_SQL}) s ON p.OutsideDiameter = s.od_in
LEFT JOIN wall_bands b ON p.PartMaterialThickness >= b.wall_min_in AND p.PartMaterialThickness <= b.wall_max_in"""

PARSED_SIZE_LABELS_SQL = f"SELECT nps, {parse_size_sql('nps')} AS nps_numeric FROM (SELECT DISTINCT nps FROM pipe_sizes WHERE nps IS NOT NULL)"
SIZE_LOOKUP_PAIRS_SQL = PAIRS_SQL
OD_SIZE_MATCHES_SQL = f"""
SELECT p.Id, p.OutsideDiameter, s.nps_numeric FROM part_source p LEFT JOIN ({PAIRS_SQL}) s ON p.OutsideDiameter = s.od_in"""
WALL_BAND_MATCHES_SQL = """
SELECT p.Id, p.PartMaterialThickness, b.wall_factor AS part_wall_factor FROM part_source p
LEFT JOIN wall_bands b ON p.PartMaterialThickness >= b.wall_min_in AND p.PartMaterialThickness <= b.wall_max_in"""
MATERIAL_FACTORS_SQL = f"""
SELECT Id, trim(MaterialGroup, ' ') AS material_group, {material_factor_sql('MaterialGroup')} AS material_factor FROM part_source"""
FACTORED_DIAMETERS_SQL = f"SELECT Id, nps_numeric, part_wall_factor, material_factor, factored_diameter_inch FROM ({_FDI_ROWS_SQL})"
FDI_TOTALS_BY_MATERIAL_SQL = f"""
SELECT trim(MaterialGroup, ' ') AS material_group, count(*) AS parts, count(factored_diameter_inch) AS with_value,
       sum(CAST(factored_diameter_inch AS DOUBLE)) AS fdi_sum
FROM ({_FDI_ROWS_SQL}) GROUP BY 1"""
FDI_TOTALS_BY_JOB_SQL = f"""
WITH t AS (SELECT trim(JobNumber, ' ') AS job_number, count(*) AS parts, count(factored_diameter_inch) AS with_value,
                  sum(CAST(factored_diameter_inch AS DOUBLE)) AS fdi_sum FROM ({_FDI_ROWS_SQL}) GROUP BY 1),
     j AS (SELECT trim(JobNumber, ' ') AS job_number, trim(JobName, ' ') AS job_name FROM job_source)
SELECT t.job_number, j.job_name, t.parts, t.with_value, t.fdi_sum FROM t LEFT JOIN j ON t.job_number = j.job_number"""
FDI_TOP_JOBS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, job_number, fdi_sum FROM (
  SELECT job_number, fdi_sum, row_number() OVER (ORDER BY fdi_sum DESC, job_number ASC NULLS LAST) AS rank
  FROM ({FDI_TOTALS_BY_JOB_SQL}) WHERE fdi_sum IS NOT NULL) WHERE rank <= 10"""
FDI_UNMATCHED_REASONS_SQL = f"""
WITH d AS (SELECT od_in, count(nps_numeric) AS parsed FROM ({PAIRS_SQL}) WHERE od_in IS NOT NULL GROUP BY od_in),
     f AS (SELECT d.od_in IS NULL AS no_size, d.od_in IS NOT NULL AND d.parsed = 0 AS unparsed_size,
                  NOT EXISTS (SELECT 1 FROM wall_bands b WHERE p.PartMaterialThickness >= b.wall_min_in
                              AND p.PartMaterialThickness <= b.wall_max_in) AS no_band,
                  {material_factor_sql('p.MaterialGroup')} IS NULL AS no_material
           FROM part_source p LEFT JOIN d ON p.OutsideDiameter = d.od_in)
SELECT no_size, unparsed_size, no_band, no_material, count(*) AS parts FROM f GROUP BY ALL"""
PARTS_WITH_JOBS_SQL = """
SELECT p.Id, trim(p.JobNumber, ' ') AS job_number, trim(j.JobName, ' ') AS job_name, trim(j.Status, ' ') AS job_status
FROM part_source p LEFT JOIN job_source j ON trim(p.JobNumber, ' ') = trim(j.JobNumber, ' ')"""
LOOKUP_FINDINGS_SQL = f"""
SELECT 'null_diameter' AS kind, NULL::DOUBLE AS value, NULL::DOUBLE AS other_value, nps AS label FROM pipe_sizes WHERE od_in IS NULL
UNION ALL
SELECT 'unparsed_label', NULL, NULL, nps FROM (SELECT DISTINCT nps FROM pipe_sizes WHERE nps IS NOT NULL) WHERE {parse_size_sql('nps')} IS NULL
UNION ALL
SELECT 'ambiguous_diameter', od_in, NULL, NULL FROM ({PAIRS_SQL}) WHERE od_in IS NOT NULL GROUP BY od_in HAVING count(*) >= 2
UNION ALL
SELECT 'inverted_band', wall_min_in, NULL, NULL FROM wall_bands WHERE wall_min_in > wall_max_in
UNION ALL
SELECT 'overlapping_bands', a.wall_min_in, b.wall_min_in, NULL FROM wall_bands a JOIN wall_bands b
  ON a.wall_min_in < b.wall_min_in AND b.wall_min_in <= a.wall_max_in AND b.wall_min_in <= b.wall_max_in"""

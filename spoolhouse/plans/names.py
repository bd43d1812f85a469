"""Model-name cleaning reports and material-text learning over the Parts source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.text import STOP_WORDS, clean_name, clean_name_steps
from spoolhouse.ml.material import predict_unrecognised, train_material_model
from spoolhouse.plans.inputs import Tables


def name_clean_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each intermediate result of the cleaning chain, one column per rule."""
    parts = Tables(spark, tables_dir).part_source
    steps = clean_name_steps(F.col("PartModelName"), STOP_WORDS)
    return parts.select("Id", *[s.alias(f"step{i + 1}") for i, s in enumerate(steps)])


def model_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts, raw spellings and jobs behind each cleaned model name."""
    parts = Tables(spark, tables_dir).part_source
    cleaned = parts.select(clean_name("PartModelName").alias("cleaned_name"), "PartModelName",
                           F.trim("JobNumber").alias("job"))
    return cleaned.groupBy("cleaned_name").agg(
        F.count(F.lit(1)).alias("parts"), F.count_distinct("PartModelName").alias("raw_spellings"),
        F.count_distinct("job").alias("job_count"))


def fuzzy_key(cleaned: Column) -> Column:
    """A spelling-insensitive key for a cleaned name; numbers and word boundaries stay exact.

    Lower-case, ASCII words only, look-alike sounds folded (ph->f, ck/q/c->k, z->s), no vowels
    after a word's first letter, and no doubled letters.
    """
    s = F.trim(F.regexp_replace(F.lower(cleaned), r"[^a-z0-9]+", " "))
    s = F.regexp_replace(s, "ph", "f")
    s = F.regexp_replace(s, "ck|q|c", "k")
    s = F.regexp_replace(s, "z", "s")
    s = F.regexp_replace(s, r"(?<=[a-z0-9])[aeiouy]", "")
    return F.regexp_replace(s, r"([a-z])\1+", "$1")


def near_names(names: DataFrame, letters_per_edit: int = 6) -> DataFrame:
    """cleaned_name and the representative of its group, for distinct `names` (cleaned_name, parts).

    Names with one key are candidates. The commonest of them represents those within one edit
    per `letters_per_edit` letters, at least one; any other name represents itself.
    """
    keyed = names.withColumn("group_key", fuzzy_key(F.col("cleaned_name")))
    common = keyed.groupBy("group_key").agg(F.min(F.struct(-F.col("parts"), "cleaned_name")).alias("s")).select(
        "group_key", F.col("s.cleaned_name").alias("common"))
    edits = F.levenshtein(F.lower("cleaned_name"), F.lower("common"))
    near = edits <= F.greatest(F.lit(1), F.floor(F.length("common") / letters_per_edit))
    return keyed.join(common, "group_key").select("cleaned_name", F.when(near, F.col("common")).otherwise(F.col("cleaned_name")).alias("representative"))


def model_name_fuzzy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate cleaned names grouped: parts, raw spellings and cleaned variants per group."""
    parts = Tables(spark, tables_dir).part_source
    cleaned = parts.select(clean_name("PartModelName").alias("cleaned_name"), "PartModelName",
                           F.trim("JobNumber").alias("job")).where("cleaned_name != ''")
    groups = near_names(cleaned.groupBy("cleaned_name").agg(F.count(F.lit(1)).alias("parts")))
    return cleaned.join(groups, "cleaned_name").groupBy("representative").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count_distinct("PartModelName").alias("raw_spellings"),
        F.count_distinct("cleaned_name").alias("cleaned_variants"),
        F.count_distinct("job").alias("job_count"))


def material_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material factor class predicted for material texts no keyword rule recognises.

    Trained with Spark ML on the parts whose class the keyword rules settle.
    """
    parts = Tables(spark, tables_dir).part_source
    model = train_material_model(parts)
    return predict_unrecognised(model, parts)

"""Prepare the documents table for training: five stages, each written before the next one reads it.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.llm import langid, neardup, packing, repeats, secret_scan
from spoolhouse.llm.queries import documents, tokenizer_json
from spoolhouse.llm.storage import stored


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """`docs` with its own columns of these names renamed, and the names to give them back."""
    back = {f"_own_{c}": c for c in docs.columns if c in names}
    return docs.withColumnsRenamed({c: own for own, c in back.items()}), back


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled documents have.

    These are null texts, texts without a letter, and texts whose n-grams are far less likely
    than those of labelled documents: other scripts and languages, and letter junk. The model
    learns from the documents that have a `lang`, and a third of them, held out, sets the
    limit; if none has, all with a letter stay.
    """
    parts = langid.held_out(docs.select("doc_id", "text", "lang"))
    model = langid.train(parts.filter("NOT held_out"))
    if not model["langs"]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    least = langid.least_fit(parts.filter("held_out"), model)
    own, back = set_aside(docs, "_fit")
    known = langid.fits(own, model).filter((F.col("_fit") > float("-inf")) & (F.col("_fit") >= least))
    return known.drop("_fit").withColumnsRenamed(back).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of least id of each group, on five-word shingles at a similarity of 0.8.

    Null and empty texts belong to no group and stay. Of rows with equal id and text one row stays
    if its id is the least, as often as it is given.
    """
    own, back = set_aside(docs, "n_shingles", "component_id", "kept")
    kept = neardup.near_duplicates(own, words=5, percent=80).filter("kept")
    return kept.drop("n_shingles", "component_id", "kept").withColumnsRenamed(back).select(*docs.columns)


def with_text_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; documents with nothing left go."""
    return with_text_length(repeats.remove_repeats(docs)).filter(F.trim("text") != "")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay, null, empty and repeated ones unchanged in number."""
    return with_text_length(secret_scan.redact_documents(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every text that is left with its length bucket and batch, null and repeated rows included."""
    return packing.pack_documents(docs, tokenizer_json(), with_text=True)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

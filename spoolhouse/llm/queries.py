"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

The tokenizer file is found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.llm import langid, lexicon, neardup, packing, passages, repeats, resampling, secret_scan, simhash, tokenstore

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every passage of 200 bytes or more that occurs elsewhere leaves of each document."""
    return repeats.removal_report(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on pairs of words at a similarity of 0.8."""
    found = neardup.near_duplicates(documents(spark, tables_dir).select("doc_id", "text"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def lexicon_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    return lexicon.encode_documents(documents(spark, tables_dir), tokenizer_json())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out third."""
    docs = langid.held_out(documents(spark, tables_dir))
    model = langid.train(docs.filter(F.col("doc_id").isNotNull() & ~F.col("held_out")))
    return langid.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's length bucket and batch, for training with the least padding."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_json())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, how an edit and another document compare, and its close neighbours."""
    return simhash.fingerprints_with_neighbours(documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read every document back."""
    docs = documents(spark, tables_dir)
    folder = tokenstore.token_folder(docs)
    return tokenstore.read_tokens(tokenstore.write_tokens(docs, tokenizer_json(), END_ID, folder), folder)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document."""
    return secret_scan.scan(documents(spark, tables_dir))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight by the words of the benchmark texts, and the rank of the tenth that is drawn by it."""
    return resampling.importance_ranks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def repeated_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 13-word sequences that one with a smaller id has."""
    return passages.removal_report(documents(spark, tables_dir))

"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"
DIGIT = re.compile(r"\d")


def gram_buckets(texts: list[str], orders=ORDERS, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, one row for each order and one column for each character.

    Returns them with the column at which each text begins. Texts are lower-cased and padded
    with zeros, so no n-gram spans two texts.
    """
    pad = "\0" * max(orders)
    texts = [t.lower() + pad for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    rows, h = [], np.zeros(len(codes), np.uint32)
    for n in range(max(orders)):
        h = h * np.uint32(0x01000193) + np.append(codes[n:], np.zeros(n, np.uint32)) + np.uint32(1)
        if n + 1 in orders:
            rows.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - buckets.bit_length() + 1))
    return np.stack(rows), starts


def _parts(texts: list[str], most_chars: int = 1 << 19) -> Iterator[slice]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most_chars:
            yield slice(first, i)
            first, size = i, 0
        size += len(t)
    if texts:
        yield slice(first, len(texts))


def train(labelled: DataFrame, orders=ORDERS, buckets: int = BUCKETS, smoothing: float = 0.5) -> dict:
    """Learn from all rows of `labelled` (text, lang); rows with a null in either don't count.

    Returns the languages and their log-probability matrix (languages by buckets), whose size
    depends on the number of languages and buckets only. Without rows there are no languages.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for b in batches:
            texts, langs = b.column(0).to_pylist(), np.array(b.column(1).to_pylist(), object)
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                docs[lang] = docs.get(lang, 0) + len(own)
                for part in _parts(own):
                    grams, _ = gram_buckets(own[part], orders, buckets)
                    total[lang] = total.get(lang, 0) + np.bincount(grams.ravel(), minlength=buckets)
        for lang, n in total.items():
            full = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(full) + 1)), pa.array(np.append(full, -1)), pa.array(np.append(n[full], docs[lang]))],
                ["lang", "bucket", "n"])

    rows = (labelled.select("text", "lang").dropna().mapInArrow(counts, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows.lang.unique())
    matrix, prior = np.full((len(langs), buckets), smoothing), np.zeros(len(langs))
    for i, lang in enumerate(langs):
        own = rows[rows.lang == lang]
        grams = own[own.bucket >= 0]
        matrix[i, grams.bucket.to_numpy()] += grams.n.to_numpy()
        prior[i] = own.n[own.bucket < 0].sum()
    matrix = np.log(matrix / matrix.sum(1, keepdims=True)) if langs else matrix
    return {"langs": langs, "prior": np.log(prior / prior.sum()) if langs else prior,
            "matrix": matrix.astype(np.float32), "orders": tuple(orders)}


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def score_texts(texts: list[str | None], model: dict) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, its posterior probability, and how well the text fits it.

    The fit is the mean log-probability of the text's n-grams, the end marks included.
    """
    langs, matrix = model["langs"], model["matrix"]
    names, best, fit = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), -np.inf)
    known = [i for i, t in enumerate(texts) if langs and t and has_letter(t)]
    own = [texts[i] for i in known]
    for part in _parts(own):
        grams, starts = gram_buckets(own[part], model["orders"], matrix.shape[1])
        total = np.empty((len(starts), len(langs)))
        for k, row in enumerate(matrix):
            total[:, k] = np.add.reduceat(row[grams].sum(0), starts, dtype=np.float64) + model["prior"][k]
        odds = np.exp(total - total.max(1, keepdims=True))
        sizes = np.diff(np.append(starts, grams.shape[1])) * len(grams)
        means = (total - model["prior"]).max(1) / sizes
        for i, k, p, mean in zip(known[part], total.argmax(1), odds.max(1) / odds.sum(1), means):
            names[i], best[i], fit[i] = langs[k], p, mean
    return names, best, fit


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """`docs` with lang_pred and score added (own columns of these names are replaced).

    A text that is null or has no letter gets `und` and score 0, and so does every text if the
    model knows no language.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, best, _ = score_texts(b.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(names, pa.string()), pa.array(best)],
                                             [*b.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(apply, T.StructType(docs.schema.fields + added))


def fits(docs: DataFrame, model: dict) -> DataFrame:
    """`docs` with _fit added: how well each text fits its likeliest language, with an allowance for short texts.

    The mean over few n-grams strays further, by about 3 / sqrt(characters). Words with a digit
    (numbers, addresses, keys) are in no language and don't count; a text of such words only has 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").to_pylist()
            words = [" ".join(w for w in (t or "").split() if not DIGIT.search(w)) for t in texts]
            fit = score_texts(words, shared.value)[2] + 3 / np.sqrt([max(len(t), 1) for t in words])
            fit[[bool(t) and has_letter(t) and not has_letter(w) for t, w in zip(texts, words)]] = 0
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(fit)], [*b.schema.names, "_fit"])

    return docs.mapInArrow(apply, T.StructType([*docs.schema.fields, T.StructField("_fit", T.DoubleType())]))


def least_fit(labelled: DataFrame, model: dict) -> float:
    """The fit below which a text is in none of the model's languages.

    It lies as far below the worst hundredth of `labelled`, which the model must not have
    learned from, as that lies below the median, and at least 1 below. Without rows all texts fit.
    """
    rows = fits(labelled.select("text", "lang").dropna(), model).filter(F.col("_fit") > -math.inf)
    cuts = rows.agg(F.percentile_approx("_fit", [0.01, 0.5], 10000)).first()[0]
    return cuts[0] - max(cuts[1] - cuts[0], 1.0) if cuts else -math.inf


def held_out(docs: DataFrame) -> DataFrame:
    """`docs` with held_out: true for the third whose crc32 of the id leaves remainder 1."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return docs.withColumn("held_out", F.coalesce(rest == 1, F.lit(False)))


def accuracy(predicted: DataFrame) -> float:
    """Share of held-out rows with a known lang that were predicted right."""
    own = predicted.filter("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    return own.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] or math.nan

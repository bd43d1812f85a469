"""Importance resampling: draw the documents whose features are distributed like those of a target set.

Features are runs of words, counted in hash buckets. A bucket that the target set uses more than
the corpus does adds to the weight of the documents that have it, and documents are drawn by
weight with Gumbel noise, which amounts to sampling by it without replacement.

Words are read by an Aho-Corasick automaton. Its dictionary has the distinct words of the text at
hand, with a delimiter on both sides; each carries its CRC and its length. A scan emits these for
every word, and the CRC of a run of words is composed of those of its neighbours, so no run is
ever built as a string.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.llm.storage import stored
from spoolhouse.llm.texthash import text_batches

BUCKETS, SEED, PIECE = 10_000, "2024", 1 << 22
#: A-Z become a-z, and all ASCII signs but letters and digits a space; bytes beyond ASCII belong to words.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FEATURES = "id long, n_words long, n_features long, buckets binary"


def _power_tables() -> np.ndarray:
    """For each k, what 2**k zero bytes after it make of each byte of a CRC: shape (32, 4, 256)."""
    def after(bits: np.ndarray, columns: np.ndarray) -> np.ndarray:
        out = np.zeros_like(bits)
        for i in range(32):
            out ^= np.where(bits >> np.uint32(i) & np.uint32(1), columns[i], np.uint32(0))
        return out

    one = 1 << np.arange(32, dtype=np.uint32)
    columns = one
    for _ in range(8):  # one zero byte is eight zero bits
        columns = (columns >> np.uint32(1)) ^ np.where(columns & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    tables = []
    for _ in range(32):
        tables.append([after(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), columns) for i in range(4)])
        columns = after(columns, columns)
    return np.array(tables)


_TABLES = _power_tables()


def crc_of_both(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings from those of their parts; `length` is that of the second ones."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        t = _TABLES[k]
        moved = t[0][out & 255] ^ t[1][out >> 8 & 255] ^ t[2][out >> 16 & 255] ^ t[3][out >> 24]
        out = np.where(length >> k & 1, moved, out)
    return out ^ second


def word_payloads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(CRC-32, length, document) of all words of some texts; PIECE bytes at a time have an automaton of their own."""
    text = np.insert(data, offsets[1:-1], 32).tobytes().translate(CLEAN)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    crcs, lengths, docs, at = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        part = text[at:end if end >= 0 else len(text)]
        words = list(set(part.split()))
        if words:
            automaton = ahocorasick.Automaton()
            for i, w in enumerate(words):
                automaton.add_word(f" {w.decode('latin-1')} ", i)
            automaton.make_automaton()
            found = np.fromiter(chain.from_iterable(automaton.iter(f" {part.decode('latin-1')} ")), np.int64).reshape(-1, 2)
            crcs.append(np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[found[:, 1]])
            lengths.append(np.fromiter(map(len, words), np.int64, len(words))[found[:, 1]])
            docs.append(np.searchsorted(starts, at + found[:, 0] - 2, "right") - 1)  # the place of a word's last byte
        at += len(part)
    return np.concatenate(crcs), np.concatenate(lengths), np.concatenate(docs)


def features(texts: DataFrame, words: int, buckets: int) -> DataFrame:
    """id, n_words, n_features and the buckets of the features (32-bit numbers) of each text (id, text)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, data, offsets in text_batches(b.column(1), PIECE):
                crc, length, doc = word_payloads(data, offsets)
                run, found, of = crc, [crc], [doc]
                for n in range(1, words):  # one word more, after a space
                    run = crc_of_both(run[:-1], np.full(max(len(run) - 1, 0), zlib.crc32(b" "), np.uint32), np.ones(max(len(run) - 1, 0), np.int64))
                    run = crc_of_both(run, crc[n:], length[n:])
                    inside = doc[n:] == doc[:len(doc) - n]
                    found.append(run[inside])
                    of.append(doc[n:][inside])
                of = np.concatenate(of)
                order = np.argsort(of, kind="stable")
                bucket = (np.concatenate(found)[order] % np.uint32(buckets)).astype(np.uint32)
                sizes = np.bincount(of, minlength=last - first)
                ends = np.append(0, np.cumsum(sizes)) * 4
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(first, last - first), pa.array(np.bincount(doc, minlength=last - first)), pa.array(sizes),
                     pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(bucket)]).cast(pa.binary())],
                    ["id", "n_words", "n_features", "buckets"])

    return texts.mapInArrow(apply, FEATURES)


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; one number a bucket comes to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for own in b.column(0):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.uint32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target set, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())])


def noise(doc_id: int | None, seed: str = SEED) -> int:
    """Gumbel noise in thousandths, fixed by the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_ranks(docs: DataFrame, target: DataFrame, words: int = 1, buckets: int = BUCKETS, percent: int = 10,
                     least_words: int = 20, seed: str = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document (doc_id, text); `target` has text.

    Features are all runs of 1 to `words` words. Of the documents with `least_words` words or more,
    `percent` in a hundred are drawn: those have a rank, the others null. A null or empty text has
    no features and weight 0. Equal scores are ranked by id, null first; repeated rows have
    ranks of their own.
    """
    found = stored(features(docs.select(F.col("doc_id").cast("long"), "text"), words, buckets), "features")
    wanted = features(target.select(F.lit(0).cast("long"), "text"), words, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = [int(gains[np.frombuffer(x.as_buffer(), np.uint32)].sum()) for x in b.column(3)]
            weight = [x // n if n else 0 for x, n in zip(sums, b.column(2).to_pylist())]
            total = [w + noise(i, seed) for w, i in zip(weight, b.column(0).to_pylist())]
            able = pa.array(b.column(1).to_numpy() >= least_words)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(weight, pa.int64()), pa.array(total, pa.int64()), able],
                                             ["doc_id", "n_features", "weight", "score", "able"])

    scored = stored(found.mapInArrow(score, "doc_id long, n_features long, weight long, score long, able boolean"), "scores")
    # Scores are whole numbers in a range of about 100,000, however many documents there are: their counts fit the driver.
    counts = sorted(((r.score, r["count"]) for r in scored.filter("able").groupBy("score").count().collect()), reverse=True)
    drawn, above, before = sum(n for _, n in counts) * percent // 100, [], 0
    for value, n in counts:
        if before < drawn:
            above.append((value, True, before))
        before += n
    above = F.broadcast(docs.sparkSession.createDataFrame(above, "score long, able boolean, above long"))
    # Noise spreads even equal texts: no score has more than a few in ten thousand documents.
    place = F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    ranked = scored.withColumn("place", place).join(above, ["score", "able"], "left").withColumn("rank", F.col("above") + F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws; rows of one id stay or go together."""
    drawn = importance_ranks(docs, target, **settings).filter("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").cast("long").eqNullSafe(F.col("_drawn")), "left_semi")

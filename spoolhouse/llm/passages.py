"""Repeated word sequences, by seed and extend: the document of least id keeps them, later ones lose them.

A sequence of `width` words is repeated if it also starts in a document with a smaller id.

1. Seed: winnowing picks in each sequence the SEED consecutive words with the least hash. Equal
   sequences pick the same words, so documents that share one meet in a join on this seed.
2. Extend: an occurrence of a seed is extended to both sides as far as the sequences that picked
   it reach. Where all of that is as in an earlier document, all of it is repeated. Of each
   different text around a seed, one occurrence is then compared with the others of that seed,
   for every share of the missing words that lies to the left or to the right.
3. What matches over `width` words or more is joined to maximal repeats.

No pairs of documents are made: at every step an occurrence meets only the least id that has the
same words, and these minima are aggregated before the shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.llm.storage import stored
from spoolhouse.llm.texthash import gram_hashes, prefix_sums, span_hashes, text_batches, word_hashes

SEED, PIECE = 5, 1 << 20
PLACES = "seed long, around long, id long, tag int, start int, n int"
GAP = re.compile(rb"[\x20\x09-\x0D]")
NO_ID = (1 << 63) - 1  # after all others


def seeds(words: np.ndarray, doc: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of sequences that pick one seed: (seed, words around it, first word, sequences).

    `words` are hashes, `doc` tells the document of each; no sequence runs over two documents.
    """
    low, reach = np.uint64(2 * PIECE - 1), width - SEED + 1
    for at in range(0, len(words) - width + 1, PIECE):
        part = words[at:at + PIECE + width - 1]
        grams = gram_hashes(part, SEED)
        # Of equal hashes the first counts; the place in the low bits settles that.
        keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        least = np.lib.stride_tricks.sliding_window_view(keys, reach).min(1)
        place = (least & low).astype(np.int64)
        place[doc[at:at + len(place)] != doc[at + width - 1:at + width - 1 + len(place)]] = -1
        edge = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        stop = np.append(edge[1:], len(place))
        edge, stop = edge[place[edge] >= 0], stop[place[edge] >= 0]
        yield grams[place[edge]], span_hashes(prefix_sums(part), edge, stop + width - 1), edge + at, stop - edge


def repeated_sequences(docs: DataFrame, width: int = 13) -> DataFrame:
    """`_doc` (the row of `docs` as a struct) and `_repeats`: (start, n) of its repeated sequences.

    `start` counts words, `n` says how many sequences in a row start there. A null text has no
    words. A null id comes after all others. Rows with the same id don't repeat each other.
    """
    if width < SEED:
        raise ValueError(f"sequences need {SEED} words at least")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").alias("tag"),
                       F.struct("*").alias("_doc"))
    texts = rows.select("id", "tag", "_doc.text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, tags = b.column(0).to_numpy(), b.column(1).to_numpy()
            for first, last, data, offsets in text_batches(b.column(2)):
                words, doc = word_hashes(data, offsets)
                begin = np.searchsorted(doc, np.arange(last - first))
                for seed, around, start, n in seeds(words, doc, width):
                    own = doc[start]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seed.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[first + own]), pa.array(tags[first + own]),
                         pa.array((start - begin[own]).astype(np.int32)), pa.array(n.astype(np.int32))],
                        ["seed", "around", "id", "tag", "start", "n"])

    found = texts.mapInArrow(describe, PLACES)
    # The shared seeds are stored, so that the join can split the rows of a very common one.
    shared = stored(found.groupBy("seed").agg(F.min("id").alias("a"), F.max("id").alias("z")).filter("a < z").select("seed"), "shared-seeds")
    places = stored(found.join(shared, "seed", "left_semi"), "seed-places")
    around = stored(places.groupBy("seed", "around").agg(F.min("id").alias("first"), F.min(F.struct("id", "tag", "start", "n")).alias("at")), "seed-texts")
    whole = around.select("seed", "around", "first", F.lit(False).alias("own"), F.lit(0).alias("from"), F.col("at.n").alias("n"))

    several = stored(around.groupBy("seed").agg(F.min("first").alias("a"), F.max("first").alias("z")).filter("a < z").select("seed"), "seeds-to-extend")
    # A document's list is as long as its text allows.
    wanted = (around.join(several, "seed", "left_semi").groupBy("at.id", "at.tag")
              .agg(F.collect_list(F.struct("seed", "around", "at.start", "at.n")).alias("wanted")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists, ids = b.column(2), b.column(0).to_numpy()
            for first, last, data, offsets in text_batches(b.column(1)):
                words, doc = word_hashes(data, offsets)
                own = lists.slice(first, last - first)
                flat, of = own.flatten(), np.repeat(np.arange(last - first), own.value_lengths().to_numpy())
                seed, around, start, n = (flat.field(i).to_numpy() for i in range(4))
                which = np.repeat(np.arange(len(n)), n)
                step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                at = (np.searchsorted(doc, of) + start)[which] + step
                sequence = span_hashes(prefix_sums(words), at, at + width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[which]), pa.array(around[which]), pa.array(ids[first + of][which]), pa.array(step.astype(np.int32)),
                     pa.array(sequence.view(np.int64))], ["seed", "around", "id", "from", "sequence"])

    extended = stored(texts.join(wanted, ["id", "tag"]).dropDuplicates(["id", "tag"]).select("id", "text", "wanted")
                      .mapInArrow(extend, "seed long, around long, id long, from int, sequence long"), "extended-seeds")
    least = stored(extended.groupBy("seed", "sequence").agg(F.min("id").alias("a"), F.max("id").alias("z")).filter("a < z").drop("z"), "shared-sequences")
    partly = (extended.join(least, ["seed", "sequence"]).filter("a < id")
              .select("seed", "around", F.col("id").alias("first"), F.lit(True).alias("own"), "from", F.lit(1).alias("n")))

    # All but the first document with the same words around a seed repeat them; the first one repeats what others had before.
    spans = (places.select("seed", "around", "id", "tag", "start").join(stored(whole.union(partly), "repeats"), ["seed", "around"])
             .filter("(own AND id = first) OR (NOT own AND id > first)").select("id", "tag", (F.col("start") + F.col("from")).alias("start"), "n")
             .groupBy("id", "tag").agg(F.collect_set(F.struct("start", "n")).alias("_repeats")))
    return rows.join(spans, ["id", "tag"], "left").select("_doc", "_repeats")


def pieces(data: bytes, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, about `most` bytes at a time."""
    at = 0
    while at < len(data):
        gap = GAP.search(data, at + most)
        end = gap.start() if gap else len(data)
        yield data[at:end].split()
        at = end


def kept_words(text: str | None, repeats: list[dict] | None, width: int) -> tuple[Iterator[bytes], list[int]]:
    """The words outside all repeated sequences, joined by one space, in pieces; and [words, removed words] once they are read."""
    spans, counts = [], [0, 0]
    for start, end in sorted((r["start"], r["start"] + r["n"] + width - 1) for r in repeats or []):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])

    def parts() -> Iterator[bytes]:
        lead, at = b"", 0
        for words in pieces((text or "").encode()):
            first, n = counts[0], len(words)
            counts[0] += n
            kept, done = [], 0
            while at < len(spans) and spans[at][0] < first + n:
                a, z = max(spans[at][0] - first, 0), min(spans[at][1] - first, n)
                kept += words[done:a]
                counts[1] += z - a
                done = z
                if spans[at][1] > first + n:
                    break
                at += 1
            kept += words[done:]
            if kept:
                yield lead + b" ".join(kept)
                lead = b" "

    return parts(), counts


def removal_report(docs: DataFrame, width: int = 13) -> DataFrame:
    """What removing repeated sequences does to each document: doc_id, n_words, n_removed, kept_sha256."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc_id, text = b.column(0).flatten()
            n, removed, digests = [], [], []
            for t, repeats in zip(text, b.column(1)):
                digest = hashlib.sha256()
                parts, counts = kept_words(t.as_py(), repeats.as_py(), width)
                for part in parts:
                    digest.update(part)
                n.append(counts[0])
                removed.append(counts[1])
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return repeated_sequences(docs.select(F.col("doc_id").cast("long"), "text"), width).mapInArrow(
        apply, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def drop_repeated(docs: DataFrame, width: int = 13) -> DataFrame:
    """`docs` with texts of their kept words, joined by one space; null texts and other columns stay."""
    kinds = T.StructType(docs.schema.fields)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = b.column(0).flatten()
            columns[at] = pa.array([b"".join(kept_words(t.as_py(), r.as_py(), width)[0]).decode() if t.is_valid else None
                                    for t, r in zip(columns[at], b.column(1))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, kinds.names)

    return repeated_sequences(docs, width).mapInArrow(apply, kinds)

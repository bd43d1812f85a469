"""Near-duplicate documents: MinHash bands, odd sketches to screen candidates, exact links.

A document is the set of its word shingles. Two documents are linked if the share of shingles
they have in common reaches the threshold; a component is what links connect.

1. Documents with equal sets are one from here on, so exact copies cost nothing.
2. MinHash bands bring sets together that may be similar. Odd sketches (each sample flips one
   bit; the bits in which two sketches differ estimate how many samples do) drop the rest.
3. What remains connected is compared on full sets.

In steps 2 and 3 a group of sets yields the edges of a spanning forest, never its pairs, and a
large group is compared in pieces, two at a time, by separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm.components import components
from spoolhouse.llm.runs import key_runs
from spoolhouse.llm.storage import stored
from spoolhouse.llm.texthash import lower_ascii, mix, text_batches, word_hashes

#: 32 bands of 4 samples miss a pair of similarity 0.8 with a chance of 5e-8.
BANDS, ROWS = 32, 4
SKETCH_BITS = 256
#: Sketches of sets with similarity 0.8 differ in 42 bits on average; more than this is 6 deviations off.
MOST_DIFFERING = 80
PIECE = 2048
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = mix(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64)).astype(np.uint32)[:, None]
SETS = "doc long, n_shingles long, set_id long, bands array<long>, sketch binary"


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text with a word.

    Words are runs of bytes other than white space, A-Z in lower case. A text with fewer than
    `words` words has one shingle, all of it.
    """
    for first, _, data, offsets in text_batches(column):
        hashes, doc = word_hashes(lower_ascii(data), offsets)
        if not len(hashes):
            continue
        grams, factor = np.zeros(len(hashes), np.uint64), np.uint64(0xD6E8FEB86659FD93)
        for i in range(min(words, len(hashes))):
            grams[:len(hashes) - i] = grams[:len(hashes) - i] * factor + hashes[i:]
        grams = mix(grams)
        edges = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        for a, z in zip(edges, np.append(edges[1:], len(doc))):
            if z - a >= words:
                own = np.unique(grams[a:z - words + 1])
            else:
                powers = np.multiply.accumulate(np.full(z - a, factor))
                own = mix((hashes[a:z] * powers).sum(keepdims=True) + np.uint64(z - a))
            yield first + int(doc[a]), own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of BANDS * ROWS hash functions over the set."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        h = (values[None, at:at + 4096] ^ _SHIFTS) * _FACTORS
        least = np.minimum(least, h.min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bit is set if an odd number of samples hash to it."""
    numbered = samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))
    return np.packbits(np.bincount((mix(numbered) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect n items as all links would; `linked(i, others)` says which others i has.

    Each item is compared only with those that no edge has reached yet. All edges of a component
    lead to its first item.
    """
    rest, edges = np.arange(n), []
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        waiting = [first]
        while waiting and len(rest):
            item = waiting.pop()
            hit = linked(item, rest)
            found, rest = rest[hit].tolist(), rest[~hit]
            edges += [(first, other) for other in found]
            waiting += found
    return edges


def sketch_edges(ids: np.ndarray, sketches: list[bytes]) -> list[tuple[int, int]]:
    data = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    near = lambda i, rest: np.bitwise_count(data[rest] ^ data[i]).sum(1) <= MOST_DIFFERING
    return [(ids[a], ids[b]) for a, b in forest(len(ids), near)]


def exact_edges(ids: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    sizes = np.array([len(s) // 8 for s in sets])
    _, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    stops = np.cumsum(sizes)
    starts, mark = stops - sizes, np.zeros(codes.max() + 1, bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        # Only sets of a fitting size can share enough.
        fit = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        own, out = codes[starts[i]:stops[i]], np.zeros(len(rest), bool)
        mark[own] = True
        some = rest[fit]
        if len(some):
            places = np.repeat(starts[some] - np.cumsum(sizes[some]) + sizes[some], sizes[some]) + np.arange(sizes[some].sum())
            both = np.add.reduceat(mark[codes[places]].astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            out[fit] = 100 * both >= percent * (sizes[some] + sizes[i] - both)
        mark[own] = False
        return out

    return [(ids[a], ids[b]) for a, b in forest(len(ids), linked)]


def _edges_within(rows: DataFrame, group: str, data: str, compare: Callable) -> DataFrame:
    """Edges a, b that `compare(ids, data)` finds in the groups of `rows` (group, set_id, data)."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).filter("n > 1").select(group, F.ceil(F.col("n") / PIECE).cast("int").alias("pieces"))
    piece, other = F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    # The sizes are stored, so that the join can split the rows of a very large group.
    rows = (rows.join(stored(sizes, "group-sizes"), group).withColumn("piece", piece).withColumn("other", other)
            .select(group, F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "set_id", data))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches, [group, "x", "y"]):
            ids, found = table["set_id"].to_numpy(), []
            column = table[data].to_pylist()
            for a, z in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if z - a > 1:
                    found += compare(ids[a:z], column[a:z])
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (rows.repartition(group, "x", "y").sortWithinPartitions(group, "x", "y", "set_id")
            .mapInArrow(apply, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with n_shingles, component_id and kept (own columns of these names are replaced).

    Documents whose shingle sets share `percent` of their union or more are linked;
    `component_id` is the least doc_id that links reach. A null text, or one without words, has
    an empty set and no links. A null id is never the least; it is kept only if it is alone.
    Rows with the same id are told apart by their texts.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "doc_id", "text", F.struct("*").alias("_doc"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for row, own in shingle_sets(b.column(1), words):
                samples = signature(own)
                bands = mix(mix(samples[0::ROWS].astype(np.uint64) << np.uint64(32) | samples[1::ROWS])
                            ^ (samples[2::ROWS].astype(np.uint64) << np.uint64(32) | samples[3::ROWS]) + np.arange(BANDS, dtype=np.uint64))
                weights = 2 * np.arange(len(own), dtype=np.uint64) + np.uint64(1)
                whole = mix(np.array([(mix(own) * weights).sum() + np.uint64(len(own))], np.uint64))
                rows.append((row, len(own), whole.view(np.int64)[0], bands.view(np.int64), odd_sketch(samples)))
            if rows:
                at, n, whole, bands, sketches = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at)), pa.array(n, pa.int64()), pa.array(np.array(whole)),
                     pa.ListArray.from_arrays(np.arange(0, BANDS * len(at) + 1, BANDS, dtype=np.int32), np.concatenate(bands)),
                     pa.array(sketches, pa.binary())], ["doc", "n_shingles", "set_id", "bands", "sketch"])

    described = stored(docs.select("_row", "text").mapInArrow(describe, SETS), "shingle-sets")
    sets = described.groupBy("set_id").agg(F.min_by(F.struct("doc", "bands", "sketch"), "doc").alias("s")).select("set_id", "s.*")

    bands = sets.select("set_id", "sketch", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band"), "common-bands")
    bands = stored(bands.join(shared, "band", "left_semi"), "shared-bands")
    clusters = components(_edges_within(bands, "band", "sketch", sketch_edges))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(row, own.tobytes()) for row, own in shingle_sets(b.column("text"), words)]
            at = pa.array([r for r, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("cluster").take(at), b.column("set_id").take(at),
                                              pa.array([s for _, s in rows], pa.binary())], ["cluster", "set_id", "shingles"])

    members = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")).join(sets.select("set_id", "doc"), "set_id")
    full = (docs.select(F.col("_row").alias("doc"), "text").join(members, "doc").select("cluster", "set_id", "text")
            .mapInArrow(full_sets, "cluster long, set_id long, shingles binary").dropDuplicates(["set_id"]))
    full = stored(full, "candidate-sets")
    linked = components(_edges_within(full, "cluster", "shingles", lambda ids, own: exact_edges(ids, own, percent)))

    # Groups of one set still hold its exact copies.
    groups = (described.select("doc", "n_shingles", "set_id").distinct()
              .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("doc", "n_shingles", F.coalesce("component", "set_id").alias("group")))
    rows = stored(docs.select(F.col("_row").alias("doc"), F.col("doc_id").cast("long").alias("id")).join(groups, "doc", "left"), "document-groups")
    least = stored(rows.dropna(subset=["group"]).groupBy("group").agg(F.min("id").alias("component_id"), F.count("*").alias("members")), "least-members")
    result = (rows.join(least, "group", "left")
              .select(F.col("doc").alias("_row"), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                      F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                      F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.coalesce("members", F.lit(1)) == 1).alias("kept"))
              .distinct())
    return docs.select("_row", "_doc").join(result, "_row").select("_doc.*", "n_shingles", "component_id", "kept")

"""SimHash fingerprints of documents, and the fingerprints within a Hamming radius of each.

Each distinct word of a text votes with its hash's bits, weighted by how often it occurs, on
the signed bits of the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm.storage import id_ranges, range_number, stored
from spoolhouse.llm.texthash import lower_ascii, mix, prefix_sums, span_hashes, text_batches, word_spans

BITS = 128
#: About 98% of copies with one word in fifty replaced lie within this many bits, and no two
#: texts that share less than half of their words did among 4,000 documents.
RADIUS = 12
ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text as BITS / 8 bytes; a text without words has zeros."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for first, last, data, offsets in text_batches(pa.array(texts, pa.large_string()), 1 << 18):
        data = lower_ascii(data)
        start, end, doc = word_spans(data, offsets)
        if not len(start):
            continue
        words = span_hashes(prefix_sums(data), start, end)
        order = np.lexsort((words, doc))
        words, doc = words[order], doc[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])))
        words, doc, times = words[new], doc[new], np.diff(np.append(new, len(words)))
        # Damped counts: otherwise the few words that every text has would settle all bits.
        weight = (4 * (1 + np.log2(times))).astype(np.int32)
        halves = np.stack([words, mix(words + np.uint64(0x632BE59BD9B4E019))], 1)
        bits = np.unpackbits(halves.view(np.uint8).reshape(len(words), BITS // 8), axis=1)
        begin = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        for votes_from in range(0, len(begin), 64):
            some = begin[votes_from:votes_from + 64]
            stop = begin[votes_from + 64] if votes_from + 64 < len(begin) else len(words)
            part = slice(some[0], stop)
            votes = np.add.reduceat(bits[part] * weight[part, None], some - some[0], axis=0)
            total = np.add.reduceat(weight[part], some - some[0])
            out[first + doc[some]] = np.packbits(2 * votes > total[:, None], axis=1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits for each pair of rows."""
    return 1 - np.bitwise_count(a ^ b).sum(1) / BITS


def edited(text: str, following: str) -> str:
    """`text` with its last third replaced by as many characters from the start of `following`."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def fingerprint_documents(docs: DataFrame, rows_per_range: int = 8192) -> DataFrame:
    """Fingerprint every whole text and its edited text, and compare it with the next document.

    The next document is the one after it in descending id order; the last one is followed by
    the first. Null ids come last, equal ids are ordered by text, a null text is empty. A
    document without a neighbour is its own next one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = id_ranges(docs.select("doc_id"), "doc_id", rows_per_range)
    docs = docs.withColumn("range", range_number("doc_id", bounds))
    # The first rows of a range also go to the range before it in this order, as followers only.
    tops = {r["range"]: r.top for r in docs.groupBy("range").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    moves = [(r, tops[r], order[i - 1]) for i, r in enumerate(order)]
    guests = F.filter(F.array(*[F.when((F.col("range") == r) & F.col("doc_id").eqNullSafe(F.lit(top).cast("long")), before)
                                for r, top, before in moves]), lambda x: x.isNotNull()) if moves else F.array().cast("array<int>")
    homes = F.concat(F.array(F.struct(F.col("range").alias("to"), F.lit(False).alias("guest"))),
                     F.transform(guests, lambda x: F.struct(x.alias("to"), F.lit(True).alias("guest"))))
    rows = (docs.withColumn("home", F.explode(homes)).select("home.to", "home.guest", "doc_id", "text")
            .repartitionById(len(bounds) + 1, F.col("to"))
            .sortWithinPartitions("to", "guest", F.desc_nulls_last("doc_id"), "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for its follower
        for b in batches:
            for first in range(0, b.num_rows, 256):
                part = b.slice(first, 256).to_pylist()
                pairs = []
                for row in part:
                    if last and last["to"] == row["to"]:
                        pairs.append((last, row["text"]))
                    last = None if row["guest"] else row
                if not pairs:
                    continue
                texts = [x["text"] for x, _ in pairs]
                changed = [edited(t, nxt) for t, (_, nxt) in zip(texts, pairs)]
                own, other, after = fingerprints(texts), fingerprints(changed), fingerprints([pairs[-1][1]])
                after = np.concatenate([own[1:], after])
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["doc_id"] for x, _ in pairs], pa.int64()), pa.array(map(len, texts), pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                    pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in other]),
                    pa.array(likeness(own, other)), pa.array(likeness(own, after))], ROWS_NAMES)

    return rows.mapInArrow(apply, ROWS)


ROWS_NAMES = [c.split()[0] for c in ROWS.split(", ")]


def block_values(prints: np.ndarray, blocks: int) -> np.ndarray:
    """The value of each of `blocks` runs of bits, of as equal width as can be, for each row."""
    cuts = [i * BITS // blocks for i in range(blocks + 1)]
    bits = np.unpackbits(prints, axis=1).astype(np.int64)
    return np.stack([bits[:, a:z] @ (1 << np.arange(z - a)) for a, z in zip(cuts, cuts[1:])], 1)


def _bytes(names: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(names)), np.uint8).reshape(len(names), BITS // 8)


def neighbours(prints: DataFrame, radius: int = RADIUS, most_rows: int = 4096) -> DataFrame:
    """For each distinct fingerprint: how many rows have it, and how many have another within `radius`.

    Within the radius, two fingerprints agree in at least two of radius + 2 blocks of bits. Rows
    meet by the value of one block, and are compared where a later block agrees too; the first
    two blocks in which a pair agrees count it. Large groups are compared in pieces of about
    `most_rows` by `most_rows` rows, each in its own task; pairs are never listed. A null
    fingerprint is left out.
    """
    counted = stored(prints.dropna(subset=["fingerprint"]).groupBy("fingerprint").agg(F.count("*").alias("copies")), "fingerprints")
    blocks = radius + 2

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = block_values(_bytes(b.column(0).to_pylist()), blocks)
            for i in range(blocks - 1):
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.full(len(values), i)), pa.array(values[:, i])],
                                                 ["fingerprint", "copies", "block", "value"])

    rows = counted.select("fingerprint", "copies").mapInArrow(keys, "fingerprint string, copies long, block long, value long")
    groups = (rows.groupBy("block", "value").agg(F.count("*").alias("n")).filter("n > 1")
              .withColumn("pieces", F.ceil(F.col("n") / most_rows).cast("int")))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    rows = (rows.join(groups, ["block", "value"]).withColumn("piece", piece).withColumn("other", other)
            .select("block", "value", F.least("piece", "other").alias("a"), F.greatest("piece", "other").alias("b"),
                    "piece", "fingerprint", "copies"))

    def count(group: pa.Table) -> pa.Table:
        names = group["fingerprint"].to_pylist()
        data = _bytes(names)
        values, words = block_values(data, blocks), data.view(np.uint64)
        copies, piece, block = group["copies"].to_numpy(), group["piece"].to_numpy(), group["block"][0].as_py()
        across = group["a"][0].as_py() != group["b"][0].as_py()
        near = np.zeros(len(names), np.int64)
        for second in range(block + 1, blocks):
            order = np.argsort(values[:, second], kind="stable")
            value = values[order, second]
            for step in range(1, len(names)):
                at = np.flatnonzero(value[step:] == value[:-step])
                if not len(at):
                    break
                x, y = order[at], order[at + step]
                hit = np.bitwise_count(words[x] ^ words[y]).sum(1) <= radius
                if across:
                    hit &= piece[x] != piece[y]
                x, y = x[hit], y[hit]
                first = (values[x, :second] == values[y, :second]).sum(1) == 1
                x, y = x[first], y[first]
                near[x] += copies[y]
                near[y] += copies[x]
        return pa.table({"fingerprint": names, "near": near})

    near = (rows.groupBy("block", "value", "a", "b").applyInArrow(count, "fingerprint string, near long")
            .groupBy("fingerprint").agg(F.sum("near").alias("near")))
    return counted.join(near, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("near", F.lit(0)).alias("near"))


def fingerprints_with_neighbours(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """`fingerprint_documents` with n_near: the other documents whose fingerprint is within `radius`."""
    prints = stored(fingerprint_documents(docs), "document-fingerprints")
    near = neighbours(prints, radius)
    return (prints.join(near, "fingerprint")
            .select(*ROWS_NAMES, (F.col("copies") - 1 + F.col("near")).alias("n_near")))

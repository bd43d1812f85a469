"""Long repeated passages: find every stretch of bytes that also occurs elsewhere in the corpus.

A window of `width` bytes is repeated if the same bytes start anywhere else. Each window is
filed under its anchor, the 64 bytes in it with the least hash, which is the same for equal
windows. Anchors that occur once rule their windows out. The distinct strings around the others
are indexed by a run-compressed Burrows-Wheeler transform: at the start of each run the text
position, its neighbour in suffix order and their common length are sampled. Those samples give
the longest match of every other position, and matches of `width` bytes or more are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.llm.runs import key_runs
from spoolhouse.llm.storage import stored
from spoolhouse.llm.texthash import gram_hashes, prefix_sums, span_hashes, text_batches

ANCHOR, PIECE = 64, 1 << 20
PARTS = "anchor long, string long, first int, at int, size int, part long, body binary"
STRINGS = "anchor long, string long, doc long, start int, windows int"
FOUND = "anchor long, string long, first int, n int"


def anchored_strings(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: (anchor hash, string hash, document, start in it, windows)."""
    low, reach = np.uint64(2 * PIECE - 1), width - ANCHOR + 1
    for at in range(0, len(data) - width + 1, PIECE):
        part = data[at:at + PIECE + width - 1]
        grams = gram_hashes(part, ANCHOR)
        least, size = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * size <= reach:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        n = len(part) - width + 1
        place = (np.minimum(least[:n], least[reach - size:reach - size + n]) & low).astype(np.int64)
        for end in offsets[1:]:  # no window runs over the end of a document
            place[max(0, end - at - width + 1):max(0, end - at)] = -1
        edge = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        stop = np.append(edge[1:], n)
        edge, stop = edge[place[edge] >= 0], stop[place[edge] >= 0]
        doc = np.searchsorted(offsets, edge + at, "right") - 1
        yield (grams[place[edge]], span_hashes(prefix_sums(part), edge, stop + width - 1), doc,
               edge + at - offsets[doc], stop - edge)


def repeated_windows(strings: list[bytes], width: int) -> list[tuple[int, int, int]]:
    """(string, first window, windows) of all windows that start at two places or more."""
    lengths = np.array([len(s) for s in strings])
    ends = np.cumsum(lengths + 1) - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends] = 0
    n = len(text)
    # Suffix order by doubling, from the first seven characters on.
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = key * 257 + np.append(text[i:], np.zeros(i, np.int64))
    size = 7
    while True:
        order = np.argsort(key, kind="stable")
        new = np.append(0, key[order[1:]] != key[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            break
        key = rank * (n + 1) + np.append(rank[size:] + 1, np.zeros(min(size, n), np.int64))[:n]
        size *= 2
    # Runs of the transform; position and neighbour are sampled where one starts.
    before = np.where(order > 0, text[order - 1], -1)
    heads = np.flatnonzero(np.append(False, before[1:] != before[:-1]))
    place, other = order[heads], order[heads - 1]
    common, going = np.zeros(len(place), np.int64), np.arange(len(place))
    padded = np.append(text, -1)
    while len(going):  # at most one of the two reaches the end of the text
        going = going[padded[place[going] + common[going]] == padded[other[going] + common[going]]]
        common[going] += 1
    by_place = np.argsort(place)
    place, other, common = place[by_place], other[by_place], common[by_place]
    # Up to the next sample, a position's match is the sample's, shorter by their distance.
    count = np.minimum(common - width + 1, np.diff(np.append(place, n)))
    long = count > 0
    marks = np.zeros(n + 1, np.int64)
    for start in (place[long], other[long]):
        np.add.at(marks, start, 1)
        np.add.at(marks, start + count[long], -1)
    inside = np.repeat(ends, lengths + 1) - np.arange(n) >= width  # the window ends within its string
    on = (np.cumsum(marks)[:n] > 0) & inside
    edges = np.flatnonzero(np.diff(np.concatenate([[0], on.astype(np.int8), [0]])))
    starts, stops = edges[::2], edges[1::2]
    string = np.searchsorted(ends, starts)
    first = starts - (ends - lengths)[string]
    return list(zip(string.tolist(), first.tolist(), (stops - starts).tolist()))


def halves(body: bytes, at: int, size: int, width: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut a string whose windows all hold its `size` bytes from `at` on into two whose windows share more.

    Of the other bytes of a window either half or more lie before the shared ones, or more than
    half behind them. Yields (first window, `at`, `size`, string) of each part that has windows;
    equal windows fall in parts with equal shared bytes.
    """
    spare, last = width - size, len(body) - width
    before = (spare + 1) // 2
    turn = at - before  # the last window of the first part
    if turn >= 0:
        yield 0, turn, size + before, body[:min(turn, last) + width]
    if turn < last:
        start = max(0, turn + 1)
        yield start, at - start, size + spare - before + 1, body[start:]


def split_common(strings: DataFrame, width: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Parts of the strings around very common anchors, so that no more than `most` share their known bytes.

    Returns the parts to index (anchor, string, first, part, body), and the windows (anchor, string,
    first, n) that are known as repeated because the shared bytes are all of the window. Parts are
    halved until then, which takes as many rounds as `width` has binary digits.
    """
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for anchor, string, body in zip(b.column(0).to_numpy().view(np.uint64), b.column(1).to_pylist(), b.column(2).to_pylist()):
                at = int(np.argmax(gram_hashes(np.frombuffer(body, np.uint8), ANCHOR) == anchor))
                rows.append((int(anchor.view(np.int64)), string, 0, at, ANCHOR, body))
            yield from cut_rows(rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from cut_rows(list(zip(*(c.to_pylist() for c in b.columns))))

    def cut_rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        out = []
        for anchor, string, first, at, size, body in rows:
            for start, place, shared, part in halves(body, at, size, width):
                key = hashlib.blake2b(part[place:place + shared], digest_size=8).digest()
                out.append((anchor, string, first + start, place, shared, int.from_bytes(key, "little", signed=True), part))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["anchor", "string", "first", "at", "size", "part", "body"])

    parts = stored(strings.select("anchor", "string", "body").mapInArrow(begin, PARTS), "string-parts")
    small, known = [], []
    while True:
        sizes = stored(parts.groupBy("part").agg(F.count("*").alias("strings")).filter("strings > 1"), "part-sizes")
        parts = parts.join(sizes, "part")
        small.append(parts.filter(F.col("strings") <= most).select("anchor", "string", "first", "part", "body"))
        large = parts.filter(F.col("strings") > most)
        known.append(large.filter(F.col("size") == width).select("anchor", "string", "first", F.lit(1).alias("n")))
        if sizes.filter(F.col("strings") > most).isEmpty():
            return reduce(DataFrame.union, small), reduce(DataFrame.union, known)
        parts = stored(large.filter(F.col("size") < width).select("anchor", "string", "first", "at", "size", "body").mapInArrow(again, PARTS),
                       "string-parts")


def repeated_spans(docs: DataFrame, width: int = 200, strings_per_group: int = 4096) -> DataFrame:
    """`_doc` (the row of `docs` as a struct) and `_repeats`: (start, windows) of the repeated windows in each text, unordered.

    Offsets count UTF-8 bytes. A null text is empty; null and repeated ids keep their rows, and
    a repeated row is a repeat of its text.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("doc"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_numpy()
            for first, _, data, offsets in text_batches(b.column(1)):
                for anchor, string, doc, start, n in anchored_strings(data, offsets, width):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(string.view(np.int64)), pa.array(ids[first + doc]),
                         pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                        ["anchor", "string", "doc", "start", "windows"])

    found = texts.mapInArrow(anchors, STRINGS)
    # Stored, so that the join can split the rows of a very common anchor.
    again = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "common-anchors")
    places = stored(found.join(again, "anchor", "left_semi"), "repeated-anchors")
    strings = stored(places.groupBy("anchor", "string").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("at")),
                     "anchored-strings")
    whole = strings.filter("copies > 1").select("anchor", "string", F.lit(0).alias("first"), F.col("at.windows").alias("n"))
    several = strings.groupBy("anchor").agg(F.count("*").alias("strings")).filter("strings > 1")
    wanted = (strings.join(several, "anchor").groupBy("at.doc")
              .agg(F.collect_list(F.struct("anchor", "string", "at.start", "at.windows", "strings")).alias("wanted")))
    # One document's strings: as many as its length allows.
    bodies = (texts.join(wanted, "doc").select(F.encode("text", "utf-8").alias("text"), F.explode("wanted").alias("w"))
              .select("w.anchor", "w.string", "w.strings",
                      F.substring("text", F.col("w.start") + 1, F.col("w.windows") + width - 1).alias("body")))
    total, largest = several.agg(F.sum("strings"), F.max("strings")).first()
    bodies, most = stored(bodies, "strings"), 4 * strings_per_group
    parts = bodies.filter(F.col("strings") <= most).select("anchor", "string", F.lit(0).alias("first"), F.col("anchor").alias("part"), "body")
    if (largest or 0) > most:
        more, known = split_common(bodies.filter(F.col("strings") > most).dropDuplicates(["anchor", "string"]), width, most)
        parts, whole = parts.union(more), whole.union(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches, ["group"]):
            for a, z in zip(starts[:-1], starts[1:]):
                own = table.slice(a, z - a)
                anchor, string, first = (own[c].to_numpy() for c in ("anchor", "string", "first"))
                _, once = np.unique(np.stack([anchor, string, first]), axis=1, return_index=True)  # repeated rows come twice
                hits = np.array(repeated_windows(own["body"].take(once).to_pylist(), width), np.int64).reshape(-1, 3)
                at = once[hits[:, 0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[at]), pa.array(string[at]), pa.array((first[at] + hits[:, 1]).astype(np.int32)),
                     pa.array(hits[:, 2].astype(np.int32))], ["anchor", "string", "first", "n"])

    group = F.pmod(F.xxhash64("part"), F.lit((total or 0) // strings_per_group + 1)).alias("group")
    indexed = (parts.select(group, "anchor", "string", "first", "body").repartition("group")
               .sortWithinPartitions("group").mapInArrow(index, FOUND))

    spans = (places.join(whole.union(indexed), ["anchor", "string"])
             .groupBy("doc").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), "n")).alias("_repeats")))
    rows = docs.select(key.alias("doc"), F.struct("*").alias("_doc"))
    return rows.join(spans, "doc", "left").select("_doc", "_repeats")


def cut(text: bytes, repeats: list[dict] | None, width: int) -> tuple[bytes, int]:
    """The bytes outside all repeated windows, and the number of separate stretches removed."""
    kept, at, spans, open_to = [], 0, 0, -1
    for r in sorted(repeats or [], key=lambda r: r["start"]):
        if r["start"] > open_to:
            spans += 1
            kept.append(text[at:r["start"]])
        open_to = max(open_to, r["start"] + r["n"] + width - 1)
        at = open_to
    return b"".join(kept) + text[at:], spans


def removal_report(docs: DataFrame, width: int = 200) -> DataFrame:
    """What removing the repeated passages does: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text, repeats in zip(*b.columns):
                text = (text.as_py() or "").encode()
                kept, spans = cut(text, repeats.as_py(), width)
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_spans(docs.select(F.col("doc_id").cast("long"), "text"), width).select("_doc.doc_id", "_doc.text", "_repeats").mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """`docs` with all repeated passages cut out of the text; other columns stay.

    Characters that are cut in half go too.
    """
    kinds, at = T.StructType(docs.schema.fields), docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = b.column(0).flatten()
            columns[at] = pa.array([t.as_py() if not r.is_valid or not t.is_valid else cut(t.as_py().encode(), r.as_py(), width)[0].decode("utf-8", "ignore")
                                    for t, r in zip(columns[at], b.column(1))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, kinds.names)

    return repeated_spans(docs, width).mapInArrow(apply, kinds)

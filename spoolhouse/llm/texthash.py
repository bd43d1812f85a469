"""64-bit hashes of text spans, computed for many documents at once with numpy.

A text batch is one array of UTF-8 bytes and the offsets at which documents begin. Prefix
sums of `byte * BASE**position` give the hash of any span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        table = _tables[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over all prefixes of the bytes, the empty one first, for `span_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from `start` to `end` for each pair; equal bytes have equal hashes."""
    inverse = _powers(_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each position on; equal bytes have equal hashes."""
    sums = prefix_sums(data)
    return mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, len(sums))[:len(sums) - size] + np.uint64(size))


def text_batches(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about `most_bytes` (a longer text comes alone).

    Yields (first row, row after the last, bytes, offsets of the rows and the end). A null
    text counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, document) of each word: a run of bytes other than space and \\t to \\r."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    start = ~gap[:-1]
    start[1:] &= gap[:-2]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    start[inner] = ~gap[inner]  # a word never runs over from the document before
    ends = ~gap[:-1] & gap[1:]
    ends[inner - 1] = ~gap[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of each word, as `word_spans` cuts them, a piece of the bytes at a time.

    Memory beyond the result depends on `piece` and the longest word, not on the longest text.
    """
    hashes, docs, a = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while a < len(data):
        z = a + piece
        while z < len(data):
            ahead = data[z:z + piece]
            gap = (ahead == 32) | ((ahead >= 9) & (ahead <= 13))
            if gap.any():
                z += int(gap.argmax())
                break
            z += len(ahead)
        part = data[a:z]
        inner = offsets[np.searchsorted(offsets, a, "right"):np.searchsorted(offsets, a + len(part))]
        start, end, _ = word_spans(part, np.concatenate([[0], inner - a, [len(part)]]))
        hashes.append(span_hashes(prefix_sums(part), start, end))
        docs.append(np.searchsorted(offsets, start + a, "right") - 1)
        a = z
    return np.concatenate(hashes), np.concatenate(docs)

"""Token-id files: each document compressed on its own with one shared zstandard dictionary.

A file holds a run of documents in id order:

    magic, SHA-256 of the dictionary, bytes an id takes (2 or 4)
    one zstandard frame per document
    the index: for each document its id, the end of its frame and its number of token ids
    the position of the index and the number of documents

The index gives any document's place, so a short document is read without its neighbours.
Files and dictionary lie in one folder of the shared store.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.llm.encoder import library_memo
from spoolhouse.llm.storage import new_folder, stored

MAGIC = b"TOKENS01"
HEAD, TAIL = "<8s32sB", "<QQ"
INDEX = np.dtype([("doc_id", "<i8"), ("null_id", "?"), ("end", "<u8"), ("n_tokens", "<u8")])
WRITTEN = "range int, path string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, path string, place long, before long, n_tokens long, ids_crc32 long"


def id_type(tokenizer_json: str, end_id: int) -> str:
    """Two bytes an id if the vocabulary allows it, else four."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def with_end(ids: bytes, end_id: int, kind: str) -> bytes:
    return np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(kind).tobytes()


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, sample_rows: int, size: int,
                     piece_bytes: int = 8192) -> bytes:
    """A dictionary trained on the id arrays of about `sample_rows` documents, spread evenly.

    With too few documents to train on, it is plain content: their arrays one after another.
    """
    def piece(ids: bytes) -> bytes:
        start = zlib.crc32(ids) % (max(len(ids) - piece_bytes, 0) + 1)
        return ids[start - start % 4:][:piece_bytes]

    kind, rows = id_type(tokenizer_json, end_id), docs.count()
    every = max(1, rows // sample_rows)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(F.col("text"))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = library_memo(tokenizer_json)
        for b in batches:
            # A long document gives one piece, from anywhere in it: documents count alike, however long.
            ids = [piece(with_end(x, end_id, kind)) for x in map(memo.encode, b.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    found = [bytes(r.ids) for r in sample.mapInArrow(arrays, "ids binary").limit(2 * sample_rows).collect()]
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except zstandard.ZstdError:
        return b"".join(found)[:size]


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, *, rows_per_file: int = 8192,
                 sample_rows: int = 1000, dictionary_bytes: int = 65536, level: int = 3) -> DataFrame:
    """Encode `docs` (doc_id, text), each with `end_id` added, into files in ascending id order.

    A null text is empty; null ids come first; equal ids are ordered by text. Returns one row
    per file: range, path, n_docs, n_tokens. A task that runs again writes new files; only those
    of the attempt that counted are in the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    files = docs.count() // rows_per_file + 1
    dictionary = train_dictionary(docs, tokenizer_json, end_id, sample_rows, dictionary_bytes)
    kind, digest = id_type(tokenizer_json, end_id), hashlib.sha256(dictionary).digest()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = library_memo(tokenizer_json)
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        files, out, at, current, index, done = fs.FileSystem.from_uri(folder)[0], None, 0, None, [], []

        def close() -> None:
            out.write(np.array(index, INDEX).tobytes())
            out.write(struct.pack(TAIL, at, len(index)))
            out.close()
            done.append((current, path, len(index), sum(x[3] for x in index)))

        for b in batches:
            for first in range(0, b.num_rows, 256):
                some = b.slice(first, 256)
                ranges, doc_ids, texts = (c.to_pylist() for c in some.columns)
                for r, doc_id, ids in zip(ranges, doc_ids, map(memo.encode, texts)):
                    if r != current:
                        if out:
                            close()
                        current, index = r, []
                        path = f"{root}/{r:08d}-{uuid.uuid4().hex}.tokens"
                        out = files.open_output_stream(path)
                        out.write(struct.pack(HEAD, MAGIC, digest, int(kind[2])))
                        at = struct.calcsize(HEAD)
                    frame = packer.compress(with_end(ids, end_id, kind))
                    out.write(frame)
                    at += len(frame)
                    index.append((doc_id or 0, doc_id is None, at, len(ids) // 4 + 1))
        if out:
            close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("range", "path", "n_docs", "n_tokens"), x)) for x in done],
            pa.schema([("range", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
               .select(F.spark_partition_id().alias("range"), "doc_id", "text"))
    return stored(ordered.mapInArrow(write, WRITTEN), "token-files")


def frames(content: bytes) -> tuple[str, np.ndarray, np.ndarray]:
    """(numpy type of the ids, starts of the frames, index) of a file's content."""
    magic, _, width = struct.unpack_from(HEAD, content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at, n = struct.unpack_from(TAIL, content, len(content) - struct.calcsize(TAIL))
    index = np.frombuffer(content, INDEX, n, at)
    return f"<u{width}", np.concatenate([[struct.calcsize(HEAD)], index["end"][:-1]]).astype(np.int64)[:n], index


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the written `files`, read back: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is taken over its ids as
    little-endian unsigned 32-bit integers.
    """
    spark = files.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    dictionaries = {}
    for f in store.get_file_info(fs.FileSelector(root)):
        if f.path.endswith(".dictionary"):
            with store.open_input_stream(f.path) as source:
                body = source.read()
            dictionaries[hashlib.sha256(body).digest()] = body

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0).to_pylist(), b.column(1)):
                content = content.as_py()
                kind, starts, index = frames(content)
                body = dictionaries[struct.unpack_from(HEAD, content)[1]]
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body))
                ids = (np.frombuffer(unpacker.decompress(content[a:z]), kind).astype("<u4")
                       for a, z in zip(starts.tolist(), index["end"].tolist()))
                n = index["n_tokens"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index["doc_id"], mask=index["null_id"]), pa.array([name] * len(n), pa.string()),
                     pa.array(np.arange(len(n))), pa.array(np.cumsum(n) - n), pa.array(n),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                    ["doc_id", "path", "place", "before", "n_tokens", "ids_crc32"])

    name = F.element_at(F.split("path", "/"), -1)
    # One row per file, thousands of documents each: small enough for one window.
    first = files.select(name.alias("path"), (F.sum("n_tokens").over(Window.orderBy("range")) - F.col("n_tokens")).alias("base"))
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
             .select(name.alias("path"), "content").join(first.select("path"), "path", "left_semi")
             .mapInArrow(read, DOCUMENTS))
    return (found.join(first, "path")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_folder(docs: DataFrame) -> str:
    return new_folder(docs.sparkSession, "tokens")

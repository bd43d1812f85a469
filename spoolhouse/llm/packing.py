"""Length buckets that waste the least padding, and batches of a fixed token budget in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.llm.encoder import library_memo
from spoolhouse.llm.storage import stored


def best_bounds(lengths: list[int], counts: list[int], n_buckets: int) -> list[int]:
    """Upper bounds of at most `n_buckets` length buckets with the least total padding.

    `lengths` are distinct and ascending, `counts` say how many documents have each. Documents
    are padded to their bucket's bound. Of equal choices, the one with the lowest bounds wins.

    A longer prefix never has its best last cut further left than a shorter one, so each layer
    is solved by halves: the work grows with n log n.
    """
    size, n = np.array(lengths, float), len(lengths)
    docs = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    cost = np.concatenate([[0], np.full(n, np.inf)])  # least padded size of the first i lengths
    cuts = []
    for _ in range(min(n_buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0
        todo = [(1, n, 0, n - 1)]  # prefixes from first to last, whose best cuts lie between low and high
        while todo:
            first, last, low, high = todo.pop()
            i = (first + last) // 2
            end = min(i - 1, high) + 1
            tried = cost[low:end] + size[i - 1] * (docs[i] - docs[low:end])
            cut[i] = low + tried.argmin()
            new[i] = tried[cut[i] - low]
            if first < i:
                todo.append((first, i - 1, low, cut[i]))
            if i < last:
                todo.append((i + 1, last, cut[i], high))
        cost = new
        cuts.append(cut)
    bounds, at = [], n
    for cut in reversed(cuts):
        if at:
            bounds.append(int(lengths[at - 1]))
            at = cut[at]
    return bounds[::-1]


def token_lengths(docs: DataFrame, tokenizer_json: str, with_text: bool = False) -> DataFrame:
    """doc_id and n_tokens of every whole text, and the text if asked for; a null text has none."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = library_memo(tokenizer_json)
        for b in batches:
            n = [len(memo.encode(t.as_py())) // 4 for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), *b.columns[1:1 + with_text]], ["doc_id", "n_tokens", "text"][:2 + with_text])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, n_tokens long" + ", text string" * with_text)


def pack(lengths: DataFrame, n_buckets: int = 16, token_budget: int = 65536, multiple: int = 64,
         rows_per_part: int = 50_000) -> DataFrame:
    """Put every row of `lengths` (doc_id, n_tokens and maybe text) into a bucket and a batch.

    Adds padded_length (the bucket's bound, a multiple of `multiple`) and batch (its number in
    the bucket). A batch holds as many rows as fit into `token_budget` when padded, and at least
    one, so a longer document comes whole and alone. Only a bucket's last batch may be short.
    """
    columns = [c for c in ("doc_id", "text", "n_tokens") if c in lengths.columns]
    lengths = lengths.select(*columns).withColumn(
        "size", F.greatest(F.ceil(F.col("n_tokens") / multiple), F.lit(1)) * multiple)
    # One row per distinct padded length: as many as the longest text has multiples, at most.
    histogram = sorted((r["size"], r["count"]) for r in lengths.groupBy("size").count().collect())
    bounds = best_bounds([s for s, _ in histogram], [c for _, c in histogram], n_buckets) or [multiple]
    parts = sum(c for _, c in histogram) // rows_per_part + 1
    rows = lengths.select(
        *columns, F.array_min(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("size"))).alias("padded_length"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(parts)).alias("part")).withColumn("padded_length", F.col("padded_length").cast("long"))
    # Places in a bucket: counted in each part of it, then shifted by the sizes of the parts before.
    sizes = rows.groupBy("padded_length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("padded_length").orderBy("part")) - F.col("n")
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("n_tokens", "doc_id")))
    room = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return (placed.join(sizes.withColumn("before", before).drop("n"), ["padded_length", "part"])
            .select(*columns, "padded_length",
                    F.floor((F.col("before") + F.col("place") - 1) / room).alias("batch")))


def pack_documents(docs: DataFrame, tokenizer_json: str, with_text: bool = False, **options) -> DataFrame:
    """`pack` for documents, with lengths in tokens. Null texts have length 0 and are packed too."""
    return pack(stored(token_lengths(docs, tokenizer_json, with_text), "token-lengths"), **options)

"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that begin so.
Node ids are hashes of the whole sequence, so every turn finds its node without its neighbours,
and counts of members are plain aggregates.

Sums over subtrees go by bands of a fixed height. Within a band, a node adds its value to each
ancestor in the band. Then the finished totals of a band's roots go to all of the ancestors that
these have in the band above, from the lowest band up. A node is thus copied `height` times at
most, and there are as many rounds as bands.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.llm.storage import stored

NODE = ["a", "b"]
#: Turns, and ids of conversations, that one task sorts together.
TURNS, IDS = 4096, 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), two hashes and the code points of each turn; texts themselves aren't shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.dropna(subset=["conv_id"]).select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.length(text).cast("long").alias("n_chars"), F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-1 << 62)).alias("part"))
    rows = rows.repartition("conv_id", "part")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "x", "y"))
    across = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(across), F.lit(0)))
    return (rows.withColumn("place", place).join(parts, ["conv_id", "part"])
            .select("conv_id", (F.col("before") + F.col("place")).alias("depth"), "x", "y", "n_chars"))


def visited_nodes(turns: DataFrame, members: DataFrame, height: int) -> DataFrame:
    """One row for each conversation and node it passes, the root included, with the node's `path`: its ancestors
    in the band and itself."""
    mixed = lambda c: F.xxhash64("depth", c).alias(c)
    rows = turns.select("conv_id", "depth", mixed("x"), mixed("y"), "n_chars").unionByName(
        members.selectExpr("conv_id", "0L AS depth", "0L AS x", "0L AS y", "0L AS n_chars"))
    rows = rows.withColumn("band", F.floor(F.col("depth") / height)).repartition("conv_id", "band")
    within = Window.partitionBy("conv_id", "band").orderBy("depth")
    across = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"))
    bands = bands.select("conv_id", "band", *[F.coalesce(F.bit_xor(c).over(across), F.lit(0)).alias(c) for c in ("bx", "by")])
    node = lambda c: F.col(f"b{c}").bitwiseXOR(F.bit_xor(c).over(within))
    rows = rows.join(bands, ["conv_id", "band"]).withColumns({"a": node("x"), "b": node("y")})
    return rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"),
                       "n_chars", F.collect_list(F.struct("a", "b")).over(within).alias("path"))


def _sums(rows: DataFrame, values: list[str]) -> DataFrame:
    return rows.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])


def subtree_sums(nodes: DataFrame, values: list[str], height: int, deepest: int) -> DataFrame:
    """a, b and the sums of `values` over each node's subtree, itself included.

    `nodes` has a, b, parent_a, parent_b, depth and path (see `visited_nodes`).
    """
    up = lambda rows: _sums(rows.select(F.explode("path").alias("to"), *values).select("to.a", "to.b", *values), values)
    done = [stored(up(nodes), "band-sums")]
    for band in range(deepest // height, 0, -1):
        roots = nodes.filter(F.col("depth") == band * height).select(*NODE, "parent_a", "parent_b")
        own = done[:1] if len(done) == 1 else [done[0], done[-1]]
        totals = _sums(reduce(DataFrame.unionByName, own).join(roots.select(*NODE), NODE, "left_semi"), values)
        # Brothers are added up first, so a parent of very many is met once.
        below = totals.join(roots, NODE).groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(*[F.sum(v).alias(v) for v in values])
        done.append(stored(up(below.join(nodes.select(*NODE, "path"), NODE)), "band-sums"))
    return _sums(reduce(DataFrame.unionByName, done), values)


def ends_digests(ends: DataFrame) -> DataFrame:
    """a, b and ends_sha256: the digest of the ids of all conversations that end in each node, ascending.

    A digest is worked out in order, so a node's ids pass one task, as strings of up to IDS ids.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for b in batches:
            done = []
            for *node, text in zip(*(b.column(i).to_pylist() for i in (0, 1, 3))):
                if node == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(text.encode())
            yield rows(done)
        yield rows([(*current, state.hexdigest())] if current else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        a, b, digests = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], [*NODE, "ends_sha256"])

    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, height: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first, equal ones by content; null roles and texts are empty.
    Rows without a conv_id are left out. `members` (conv_id) may name conversations without turns:
    they belong to the root. Without any conversation the result is empty. `height` is that of
    a band; by default the square root of the longest conversation.

    conv_id: the least member; depth: its turns; parent_conv_id: the parent's least member; n_convs:
    members; n_children; n_leaves: childless nodes below it or itself; saved_tokens: code points that
    storing each shared turn once saves in its subtree; ends_sha256: digest of the members that end here.
    """
    rows = stored(numbered_turns(turns), "turns")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    height = height or max(2, math.isqrt(deepest) + 1)
    everyone = rows.select("conv_id")
    if members is not None:
        everyone = everyone.union(members.dropna(subset=["conv_id"]).select(F.col("conv_id").cast("long")))
    visited = stored(visited_nodes(rows, everyone.distinct(), height), "visited-nodes")

    nodes = visited.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent_a").alias("parent_a"),
        F.first("parent_b").alias("parent_b"), F.first("n_chars").alias("n_chars"), F.first("path").alias("path"))
    children = visited.filter("depth > 0").select(*NODE, "parent_a", "parent_b").distinct().groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed({"parent_a": "a", "parent_b": "b"})
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_chars")), "trie-nodes")

    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"], height, deepest)
    last = visited.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.a", "last.b")
    parents = nodes.filter("n_children > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return (nodes.drop("n_leaves", "saved_tokens", "path").join(parents, ["parent_a", "parent_b"], "left").join(sums, NODE).join(ends_digests(last), NODE, "left")
            .select("conv_id", "depth", above, "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))

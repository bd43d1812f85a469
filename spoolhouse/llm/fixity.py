"""Fixity audit of web-archive replicas with hash trees over ordered offset ranges.

Records (file, offset, record) are hashed; a node covers a range of offsets of a file and
hashes its children in offset order; the topmost node of a file covers all of it. Replicas
are compared from the top, and only the children of differing nodes are looked at further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm.storage import stored

LEAF_BYTES, FANOUT = 1 << 20, 16


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """A WARC/1.0 resource record as bytes; nulls count as empty."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """file, offset, digest of each record, and the number of the lowest range it begins in.

    A null file or offset counts as "" or -1, a null record as empty. Records at the same place
    are all kept, in the order of their digests.
    """
    return records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest")).withColumn(
        "range", F.floor(F.col("offset") / leaf_bytes))


def _combined(*order: str) -> Column:
    entries = F.array_sort(F.collect_list(F.struct(*order)))
    return F.sha2(F.concat_ws(",", F.transform(entries, lambda e: F.concat_ws(":", *[e[c] for c in order]))), 256)


def hash_tree(hashes: DataFrame, levels: int, fanout: int = FANOUT) -> DataFrame:
    """The nodes of all files' trees: level (0 is the lowest), file, range, digest.

    A node has at most `fanout` children, or the records of one lowest range, so no task
    gathers more than that for a group. Level `levels` has one node for each file.
    """
    level = hashes.groupBy("file", "range").agg(_combined("offset", "digest").alias("digest"))
    tree = level.select(F.lit(0).alias("level"), "file", "range", "digest")
    for i in range(1, levels + 1):
        level = (level.withColumn("child", F.col("range")).withColumn("range", F.floor(F.col("range") / fanout))
                 .groupBy("file", "range").agg(_combined("child", "digest").alias("digest")))
        tree = tree.unionByName(level.select(F.lit(i).alias("level"), "file", "range", "digest"))
    return tree


def audit(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Places where the replica differs: file, offset, status, original_sha256, replica_sha256.

    Status is `corrupt`, `missing` or `extra`. Both sides have the columns of `record_hashes`'s
    input. Equal replicas give no rows.
    """
    hashes = [stored(record_hashes(r, leaf_bytes), "record-hashes") for r in (original, replica)]
    last = max(h.agg(F.max("range")).first()[0] or 0 for h in hashes)
    levels = 1
    while fanout ** levels <= last + 1:
        levels += 1
    trees = [stored(hash_tree(h, levels, fanout), "hash-tree") for h in hashes]

    def differing(level: int, within: DataFrame | None) -> DataFrame:
        sides = []
        for tree, name in zip(trees, ("a", "b")):
            nodes = tree.filter(F.col("level") == level).select("file", "range", F.col("digest").alias(name))
            if within is not None:
                nodes = nodes.withColumn("parent", F.floor(F.col("range") / fanout)).join(
                    within.withColumnRenamed("range", "parent"), ["file", "parent"], "left_semi")
            sides.append(nodes)
        both = sides[0].join(sides[1], ["file", "range"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        return both.select("file", "range")

    found = None
    for level in range(levels, -1, -1):
        found = differing(level, found)
    found = stored(found, "differing-ranges")
    # Equal digests at one place are numbered, so repeated records pair off one by one.
    sides = [h.join(found, ["file", "range"], "left_semi").groupBy("file", "offset", "digest").agg(F.count("*").alias("n")) for h in hashes]
    both = sides[0].withColumnRenamed("n", "a").join(sides[1].withColumnRenamed("n", "b"), ["file", "offset", "digest"], "full")
    odd = both.filter(~F.col("a").eqNullSafe(F.col("b")))
    more = F.coalesce("a", F.lit(0)) > F.coalesce("b", F.lit(0))
    return (odd.groupBy("file", "offset")
            .agg(F.min(F.when(more, F.col("digest"))).alias("original_sha256"), F.min(F.when(~more, F.col("digest"))).alias("replica_sha256"))
            .select("file", "offset", F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("original_sha256").isNull(), "extra")
                    .otherwise("corrupt").alias("status"), "original_sha256", "replica_sha256"))

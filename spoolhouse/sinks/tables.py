"""Catalog-table writes with row counts taken during the write.

Counts come from a DataFrame observation on the written plan, so the source is
read once and the count is exactly what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _observed(df: DataFrame, metrics: list[Column] | None = None) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or [])), obs


def _metrics(obs: Observation) -> dict:
    got = obs.get or {}
    return {k: (int(v) if v is not None else 0) for k, v in got.items()}


def _rows(obs: Observation) -> int:
    return _metrics(obs).get("rows", 0)


def widen_table(spark: SparkSession, name: str, schema: T.StructType,
                stored: T.StructType | None = None) -> list[str]:
    """Add to the stored table every column of `schema` it lacks; returns the added names."""
    stored = stored if stored is not None else spark.table(name).schema
    existing = {f.name.lower() for f in stored.fields}
    added = [f for f in schema.fields if f.name.lower() not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [f.name for f in added]


def append_table(df: DataFrame, name: str, create_when_empty: bool = True,
                 partition_by: list[str] | None = None, probe: bool = True) -> int:
    """Append rows to a catalog table; returns the rows written. See :func:`append_observed`."""
    return append_observed(df, name, create_when_empty, partition_by, probe=probe)["rows"]


def append_observed(df: DataFrame, name: str, create_when_empty: bool = True,
                    partition_by: list[str] | None = None, metrics: list[Column] | None = None,
                    probe: bool = True) -> dict:
    """Append rows to a catalog table; returns 'rows' and any extra `metrics`, observed during the write
    (metrics of a batch that is not written are absent).

    A missing table is created from the batch's schema, even from zero rows when
    `create_when_empty`. An existing table first gains any new columns, and the
    batch is aligned to the stored column order. An empty batch is not written at
    all: a one-row probe runs first (it stops at the first row); callers that know
    the batch has rows pass `probe=False`.
    """
    spark = df.sparkSession
    empty = {"rows": 0}
    if not spark.catalog.tableExists(name):
        if not create_when_empty and df.isEmpty():
            return empty
        data, obs = _observed(df, metrics)
        writer = data.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        return _metrics(obs)
    if probe and df.isEmpty():
        return empty
    stored = spark.table(name).schema
    if widen_table(spark, name, df.schema, stored):
        stored = spark.table(name).schema
    by_lower = {c.lower(): c for c in df.columns}
    aligned = df.select([
        (F.col(f"`{by_lower[f.name.lower()]}`") if f.name.lower() in by_lower
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in stored.fields])
    data, obs = _observed(aligned, metrics)
    data.write.mode("append").format("parquet").insertInto(name)
    return _metrics(obs)


#: Whole-number types by the bits they hold, and the bits that a floating type holds exactly.
_WHOLE = {T.ByteType(): 8, T.ShortType(): 16, T.IntegerType(): 32, T.LongType(): 64}
_FLOATING = {T.FloatType(): 24, T.DoubleType(): 53}


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The narrowest type that holds every value of both exactly; None if there is none."""
    if a == b:
        return a
    bits = [_WHOLE[t] for t in (a, b) if t in _WHOLE]
    if len(bits) == 2:
        return a if _WHOLE[a] > _WHOLE[b] else b
    floats = [t for t in (a, b) if t in _FLOATING]
    if len(bits) + len(floats) < 2:
        return None
    return next((t for t in _FLOATING if all(_FLOATING[t] >= x for x in [*bits, *(_FLOATING[f] for f in floats)])), None)


def retype_table(spark: SparkSession, name: str, types: dict[str, T.DataType]) -> None:
    """Give columns of a stored table wider types. No row is rewritten: Parquet values are widened as they are read.

    The table gets a new entry in the catalog, over the same files. A run that stopped between removing the
    old entry and naming the new one leaves the latter, which the next call puts in place.
    """
    table = name.rpartition(".")
    new = f"{table[0]}{table[1]}`{table[2].strip('`')}__retyped`"
    if not spark.catalog.tableExists(new):
        schema = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in spark.table(name).schema])
        spark.catalog.createTable(new, path=table_location(spark, name), source="parquet", schema=schema)
    if spark.catalog.tableExists(name):
        # Dropping the entry removes its folder: an empty one by then.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{fresh_folder(spark, name)}'")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")


def append_retyped(df: DataFrame, name: str) -> int:
    """Append a batch whose columns may have other types than the table's; returns the rows written.

    Where types differ, the table's column takes the narrowest one that holds all values of both. If there is none, as
    for text and numbers, nothing is written and TypeError is raised.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        new = {f.name.lower(): f.dataType for f in df.schema}
        pairs = {f.name: (f.dataType, new[f.name.lower()]) for f in spark.table(name).schema if f.name.lower() in new}
        common = {c: common_type(*both) for c, both in pairs.items()}
        if clash := [f"{c}: {pairs[c][0].simpleString()} and {pairs[c][1].simpleString()}" for c, t in common.items() if t is None]:
            raise TypeError(f"no type holds all values of {name} and the batch: {', '.join(clash)}")
        if wider := {c: t for c, t in common.items() if t != pairs[c][0]}:
            retype_table(spark, name, wider)
    return append_table(df, name)


def append_path(df: DataFrame, path: str, partition_by: list[str], metrics: list[Column]) -> dict:
    """Append rows to a folder of Parquet files; returns 'rows' and the `metrics`, observed during the write."""
    data, obs = _observed(df, metrics)
    data.write.mode("append").partitionBy(*partition_by).parquet(path)
    return _metrics(obs)


def overwrite_table(df: DataFrame, name: str) -> int:
    """Create or replace a catalog table with `df` (which must not read that table)."""
    data, obs = _observed(df)
    data.write.mode("overwrite").format("parquet").saveAsTable(name)
    return _rows(obs)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a catalog table's rows."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()  # a filter on them would start a job
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


#: Folders that this process wrote for later versions of a table or of a part of it, oldest first.
_written: dict[str, list[str]] = {}
KEPT_VERSIONS = 4


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in a folder."""
    path, files = _file_system(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(path) if f.isDirectory()]


def keep_newest(spark: SparkSession, versions_of: str, folder: str) -> None:
    """Note a folder that this process wrote as the newest version of something; remove versions beyond KEPT_VERSIONS."""
    versions = _written.setdefault(versions_of, [])
    versions.append(folder)
    while len(versions) > KEPT_VERSIONS:
        path, files = _file_system(spark, versions.pop(0))
        files.delete(path, True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder beside a table's, named after the table."""
    beside = table_location(spark, name).rstrip("/").rpartition("/")[0]
    return f"{beside}/{name.rpartition('.')[2].strip('`')}__{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, name: str) -> int:
    """Replace a table's rows with a result that may read the table itself.

    The result is written once, to a fresh folder beside the table's, and only then does the
    table point there: until that switch, and after any failure before it, readers see all old
    rows. One writer per table is assumed. Of the folders that this process wrote for the table,
    the newest KEPT_VERSIONS stay for readers that still use them; older ones are removed.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return overwrite_table(df, name)
    stored = spark.table(name).schema
    by_lower = {c.lower(): c for c in df.columns}
    known = {f.name.lower() for f in stored.fields}
    aligned = df.select(
        *[(F.col(f"`{by_lower[f.name.lower()]}`") if f.name.lower() in by_lower else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in stored.fields],
        *[F.col(f"`{c}`") for c in df.columns if c.lower() not in known])
    folder = fresh_folder(spark, name)
    data, obs = _observed(aligned)
    data.write.parquet(folder)
    widen_table(spark, name, df.schema, stored)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    # Cached file listings of the old rows must not be reused.
    spark.catalog.refreshTable(name)
    keep_newest(spark, folder.rpartition("__")[0], folder)
    return _rows(obs)

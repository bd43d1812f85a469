"""Table reads by folder path or catalog name, and "read if present"."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored at a path; Parquet files of different widths are merged."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def _is_not_found(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = str(err)
    return (cond in {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}
            or "PATH_NOT_FOUND" in text or "TABLE_OR_VIEW_NOT_FOUND" in text)


def read_path_or_none(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The table at `path`, or None when it does not exist. Other errors propagate.

    With a `schema`, only its columns are read, and no file is opened before.
    """
    try:
        return read_path(spark, path, fmt) if schema is None else spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if _is_not_found(err):
            return None
        raise


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog has a table of this name."""
    return spark.catalog.tableExists(name)


def read_catalog_or_none(spark: SparkSession, name: str) -> DataFrame | None:
    """A catalog table, or None when it does not exist (first run)."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def read_catalog_or_empty(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """A catalog table, or a typed empty frame when it does not exist."""
    found = read_catalog_or_none(spark, name)
    return found if found is not None else spark.createDataFrame([], schema)

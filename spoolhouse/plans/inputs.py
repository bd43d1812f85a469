"""Named input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolhouse.sources.tables import read_table


class Tables:
    """Lazy accessors for the operational tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

"""Name clean-up: add a cleaned model-name column to a table and rewrite it in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.text import STOP_WORDS, clean_name
from spoolhouse.sinks.tables import replace_table


def clean_table(spark: SparkSession, table: str, column: str, out_column: str | None = None,
                stop_words: Sequence[str] = STOP_WORDS) -> int:
    """Rewrite `table` with `out_column` = cleaned `column`, keeping every original column.

    The new rows are written to a staging table first, then overwrite the original.
    """
    out_column = out_column or f"{column}_cleaned"
    df = spark.table(table)
    cleaned = df.withColumn(out_column, clean_name(F.col(f"`{column}`"), stop_words))
    return replace_table(cleaned, table)

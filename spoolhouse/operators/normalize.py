"""Curation-time normalisation: trim text, snake_case names, parse *_dt text, stamp ingest time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.functions.names import snake_case_mapping
from spoolhouse.functions.timestamps import parse_utc_timestamp


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) of every top-level string column."""
    return df.select([
        (F.trim(_q(f.name)) if isinstance(f.dataType, T.StringType) else _q(f.name)).alias(f.name)
        for f in df.schema.fields])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; raises when two names collide."""
    mapping = snake_case_mapping(df.columns)
    return df.select([_q(c).alias(mapping[c]) for c in df.columns])


def coerce_timestamps(df: DataFrame, suffix: str = "_dt") -> DataFrame:
    """String columns named *suffix become UTC timestamps (NULL for unreadable text).

    Timestamp columns with the suffix are kept; dates and other types are untouched.
    """
    return df.select([
        (parse_utc_timestamp(_q(f.name)) if f.name.endswith(suffix)
         and isinstance(f.dataType, T.StringType) else _q(f.name)).alias(f.name)
        for f in df.schema.fields])


def normalize(df: DataFrame, suffix: str = "_dt") -> DataFrame:
    """Trim, rename to snake_case and parse *_dt text, in one projection."""
    mapping = snake_case_mapping(df.columns)
    cols = []
    for f in df.schema.fields:
        new = mapping[f.name]
        expr = _q(f.name)
        if isinstance(f.dataType, T.StringType):
            expr = F.trim(expr)
            if new.endswith(suffix):
                expr = parse_utc_timestamp(expr)
        cols.append(expr.alias(new))
    return df.select(cols)


def stamp(df: DataFrame, at: dt.datetime | None = None, column: str = "ingested_at") -> DataFrame:
    """Add the ingest time: a fixed run time when given, else the query's current time."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, value)

"""Reading date-time text as UTC timestamps, never failing on bad text."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date, or date + ' ' or 'T' + HH:mm:ss with an optional fraction, no zone.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text -> timestamp read as UTC; any other text -> NULL.

    The text is given an explicit 'Z' zone before the cast, so the result does not
    depend on the session time zone; impossible dates also give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    full = F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00"))).otherwise(c)
    return F.when(c.rlike(ISO_DATE_TIME),
                  F.concat(full, F.lit("Z")).try_cast("timestamp"))


def utc_text(c: Column | str) -> Column:
    """Timestamp -> 'yyyy-MM-dd HH:mm:ss' in UTC, plus a six-digit fraction when non-zero.

    The instant is shifted so that formatting in the session time zone shows UTC
    wall-clock time, whatever that session zone is.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(c)
    whole = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    frac = F.pmod(micros, F.lit(1_000_000))
    return F.when(c.isNotNull(), F.concat(
        whole, F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))))


def newest_value(df: DataFrame, column: str) -> Any:
    """The greatest value of a column, None without one; a timestamp carries its UTC zone.

    Without a zone it would pass through the local clock, which has one hour twice each autumn.
    """
    c = F.max(F.col(f"`{column}`"))
    if not isinstance(df.schema[column].dataType, T.TimestampType):
        return df.agg(c).first()[0]
    micros = df.agg(F.unix_micros(c)).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def hour_of(c: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour_us) * hour_us)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds as a double, microseconds included."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)

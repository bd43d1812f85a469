"""Nominal pipe size labels such as '2"', ' 10 ' or '1-1/2"'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal syntax: optional sign, digits with optional fraction or a leading
# dot, optional exponent. Fractions ("1-1/2"), unit words, nan and infinity fail.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# An optional whole number and a fraction, in ASCII digits.
FRACTION = r"^(?:([0-9]+)-)?([0-9]+)/([0-9]+)$"


def parse_size(c: Column | str) -> Column:
    """Size label -> 32-bit float: drop every '"', trim white space, read a decimal number."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.regexp_replace(c, '"', ""), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("float"))


def parse_size_or_fraction(c: Column | str) -> Column:
    """As `parse_size`, but fractions such as '3/4' and '1-1/2"' are read too."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.regexp_replace(c, '"', ""), r"^\s+|\s+$", "")
    part = lambda i: F.regexp_extract(text, FRACTION, i).try_cast("double")
    fraction = F.coalesce(part(1), F.lit(0.0)) + part(2) / F.nullif(part(3), F.lit(0.0))
    return F.coalesce(parse_size(c), F.when(text.rlike(FRACTION), fraction.cast("float")))

"""Log sequence numbers (LSNs): 10-byte binary log positions.

Positions compare as unsigned bytes, which is how Spark orders BinaryType, so
binary columns are compared directly. Between runs positions travel as text:
``0x`` followed by 20 lower-case hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LSN_BYTES = 10
LSN_DIGITS = 2 * LSN_BYTES


def lsn_text(c: Column | str) -> Column:
    """Binary position -> '0x' + 20 lower-case hex digits (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("0x"), F.lower(F.lpad(F.hex(c), LSN_DIGITS, "0")))


def normalize_lsn_text(c: Column | str) -> Column:
    """Stored position text -> canonical '0x' + 20 lower-case digits, or NULL.

    One leading '0x'/'0X' is dropped, either letter case is accepted and short
    values are left-padded with zeros. NULL, empty, blank, non-hex text and
    values too long for 10 bytes give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(c, "^0[xX]", "")
    digits = F.regexp_replace(digits, f"^0+(?=[0-9A-Fa-f]{{{LSN_DIGITS}}}$)", "")
    ok = digits.rlike(f"^[0-9A-Fa-f]{{1,{LSN_DIGITS}}}$")
    return F.when(ok, F.concat(F.lit("0x"), F.lower(F.lpad(digits, LSN_DIGITS, "0"))))


def lsn_from_text(c: Column | str) -> Column:
    """Canonical or stored position text -> 10-byte binary (NULL when unreadable)."""
    norm = normalize_lsn_text(c)
    return F.unhex(F.substring(norm, 3, LSN_DIGITS))

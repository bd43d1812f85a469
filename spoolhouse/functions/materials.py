"""Keyword classification of material texts into the material factor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Material rules of the factored-diameter metric, first match wins:
# text containing CARBON STEEL -> 1.0, then STAINLESS STEEL -> 2.0.
MATERIAL_RULES: tuple[tuple[str, float], ...] = (
    ("CARBON STEEL", 1.0),
    ("STAINLESS STEEL", 2.0),
)


def keyword_factor(c: Column | str, rules: Sequence[tuple[str, float]] = MATERIAL_RULES) -> Column:
    """Upper-cased substring match against ordered (keyword, factor) rules; NULL when none matches."""
    c = F.col(c) if isinstance(c, str) else c
    upper = F.upper(c)
    expr = None
    for keyword, factor in rules:
        cond = upper.contains(keyword.upper())
        expr = F.when(cond, F.lit(float(factor))) if expr is None else expr.when(cond, F.lit(float(factor)))
    if expr is None:
        return F.lit(None).cast("double")
    return expr.otherwise(F.lit(None).cast("double"))

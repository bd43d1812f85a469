"""Column-name conventions: CamelCase source names to snake_case curated names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two rewrite rules of the snake_case convention, applied in this order:
# a capital that starts a lower-case run gets '_' before it (after any character),
# then a capital that follows a lower-case letter or digit gets '_' before it.
_WORD_START = re.compile(r"(.)([A-Z][a-z]+)")
_CASE_STEP = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """'OutsideDiameter' -> 'outside_diameter', 'HTTPStatusCode' -> 'http_status_code'."""
    return _CASE_STEP.sub(r"\1_\2", _WORD_START.sub(r"\1_\2", name)).lower()


def snake_case_col(c: Column | str) -> Column:
    """The same rules as :func:`snake_case`, evaluated by Spark over a column of names."""
    c = F.col(c) if isinstance(c, str) else c
    step = F.regexp_replace(c, _WORD_START.pattern, "$1_$2")
    return F.lower(F.regexp_replace(step, _CASE_STEP.pattern, "$1_$2"))


def snake_case_mapping(names: list[str]) -> dict[str, str]:
    """Map names to snake_case, raising when two different names would collide."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for name in names:
        new = snake_case(name)
        if new in seen and seen[new] != name:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both become {new!r}")
        seen[new] = name
        out[name] = new
    return out

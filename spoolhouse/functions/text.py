"""Model-name cleaning: a fixed chain of regular-expression rules.

Words are runs of ASCII letters, digits and underscores, so word boundaries are
written as explicit look-arounds rather than ``\\b`` (which Java widens to
Unicode letters). White space is Java's ``\\s``: space, tab, newline, carriage
return, form feed and vertical tab, but not the no-break space.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from model names (matched literally, whole words, any case).
STOP_WORDS: tuple[str, ...] = ("export", "dhv", "duct", "UT", "PSYCH", "DMP", "DPL", "DWV")

_NOT_WORD_BEFORE = r"(?<![A-Za-z0-9_])"
_NOT_WORD_AFTER = r"(?![A-Za-z0-9_])"


def separators_to_space(c: Column) -> Column:
    """Rule 1: each run of '-' or '_' becomes one space."""
    return F.regexp_replace(c, r"[-_]+", " ")


def stop_word_pattern(words: Sequence[str]) -> str:
    """Case-insensitive alternation of the escaped words between ASCII word boundaries."""
    alternatives = "|".join(re.escape(w) for w in words)
    return f"(?i){_NOT_WORD_BEFORE}(?:{alternatives}){_NOT_WORD_AFTER}"


def remove_stop_words(c: Column, words: Sequence[str] = STOP_WORDS) -> Column:
    """Rule 2: stop words go as whole words in any case; neighbouring spaces stay."""
    if not words:
        return c
    return F.regexp_replace(c, stop_word_pattern(words), "")


def strip_before_first_letter(c: Column) -> Column:
    """Rule 3: everything before the first ASCII letter goes (all of it when there is none)."""
    return F.regexp_replace(c, r"^[^A-Za-z]+", "")


def strip_placeholder_prefix(c: Column) -> Column:
    """Rule 4: a leading run of two or more X/x and the white space after it goes, once."""
    return F.regexp_replace(c, r"^[Xx]{2,}\s*", "")


def collapse_repeated_words(c: Column) -> Column:
    """Rule 5: a word followed by white-space separated repeats of itself (any case) -> first spelling."""
    pattern = f"(?i){_NOT_WORD_BEFORE}([A-Za-z0-9_]+)(?:\\s+\\1)+{_NOT_WORD_AFTER}"
    return F.regexp_replace(c, pattern, "$1")


def squeeze_white_space(c: Column) -> Column:
    """Rule 6: white-space runs become one space; leading and trailing spaces go."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def clean_name_steps(c: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> list[Column]:
    """The name after rules 1, 1-2, ..., 1-6; the last element is the cleaned name."""
    c = F.col(c) if isinstance(c, str) else c
    rules = (
        separators_to_space,
        lambda x: remove_stop_words(x, stop_words),
        strip_before_first_letter,
        strip_placeholder_prefix,
        collapse_repeated_words,
        squeeze_white_space,
    )
    steps = []
    for rule in rules:
        c = rule(c)
        steps.append(c)
    return steps


def clean_name(c: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """The whole cleaning chain as one Column expression; NULL stays NULL."""
    return clean_name_steps(c, stop_words)[-1]

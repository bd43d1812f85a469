"""Texts of a few words, each on its own, pass every shingle size."""

import pyarrow as pa
import pytest

from spoolhouse.llm.neardup import shingle_sets


@pytest.mark.parametrize("n", range(7))
def test_a_short_text_is_one_shingle(n):
    text = " ".join("abcdefg"[:n])
    for words in (1, 2, 5):
        sets = list(shingle_sets(pa.array([text]), words))
        assert [len(own) for _, own in sets] == ([max(n - words + 1, 1)] if n else [])
    alone, = shingle_sets(pa.array([text or "x"]), 5)
    others = dict(shingle_sets(pa.array(["one two three four five six", text or "x"]), 5))
    assert alone[1].tolist() == others[1].tolist()

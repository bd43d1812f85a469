"""Small document tables with odd rows, made for the tests."""

import os
import random

import pytest

from spoolhouse.llm.queries import tokenizer_json

WORDS = "the of and river stone cloud über café niño market signal paper winter garden copper lantern".split()


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text): copies, near copies, shared passages, nulls, empty and long texts, repeated rows."""
    rng = random.Random(7)
    base = [text(rng, rng.randrange(3, 120)) for _ in range(40)]
    out = list(enumerate(base))
    out += [(100 + i, base[i]) for i in range(6)]
    for i in range(12):  # one or two of about a hundred words changed
        words = text(random.Random(i // 6), 100).split(" ")
        words[rng.randrange(100)] = "changed"
        out.append((200 + i, " ".join(words)))
    shared = text(rng, 60)
    out += [(300 + i, text(rng, 20) + "\n" + shared + "\n" + text(rng, 15)) for i in range(4)]
    out += [(400, None), (401, ""), (402, "word"), (403, "Word"), (404, " \t\n"), (405, text(rng, 4000)), (406, "123 !?"),
            (None, base[3]), (None, None), (7, base[7]), (7, base[7]), (407, "aaaa" * 300), (408, "The end <|endoftext|> É.\x1c ok")]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", 1, 2, 3) for i, t in rows],
                                 "doc_id long, text string, lang string, score int, doc int, kept int").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json()

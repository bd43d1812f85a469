"""The prefix trie of conversations against a direct computation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from spoolhouse.llm import prefixes


def expected_nodes(conversations: dict[int, list[tuple]]) -> Counter:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(m) == len(node) + 1 for m in below), len(leaves),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return Counter(out)


def made_up() -> dict[int, list[tuple]]:
    """Made-up turns: many conversations begin alike, some are equal, some have no turn."""
    rng, out = random.Random(11), {}
    for c in range(150):
        begin = out[rng.randrange(c)][:rng.randrange(12)] if c and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "Hi", "é why?", "so"])) for _ in range(rng.randrange(4))]
        out[c] = begin + own
    return out


@pytest.mark.parametrize("height", [None, 2, 5, 50])
def test_trie_matches_direct_computation(spark, monkeypatch, height):
    monkeypatch.setattr(prefixes, "TURNS", 3)
    monkeypatch.setattr(prefixes, "IDS", 7)
    conversations = made_up()
    rows = [(c, (None if i == 0 else i), r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id int, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_trie(turns, ids, height)
    assert Counter(map(tuple, got.collect())) == expected_nodes(conversations)


def test_no_conversations_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(none).count() == 0

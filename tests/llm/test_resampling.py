"""Importance resampling against a direct computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from spoolhouse.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, most):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def expected_ranks(rows, target, most):
    corpus, wanted = Counter(), Counter()
    for _, t in rows:
        corpus.update(grams(t, most)[1])
    for t in target:
        wanted.update(grams(t, most)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    out = []
    for i, text in rows:
        n, own = grams(text, most)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in own]
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = math.floor(sum(gains) / len(own)) if own else 0
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, r in enumerate(able[:10 * len(able) // 100]):
        r[4] = place + 1
    return Counter(tuple(r[:5]) for r in out)


def test_ranks_match_direct_computation(spark, docs, rows, monkeypatch):
    rng = random.Random(2)
    target = [" ".join(rng.choice(rows[:9])[1].split()[:30]) for _ in range(10)] + [None, "", "É Ünder-score_word 12.5"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for words in (1, 3):
        got = resampling.importance_ranks(docs, wanted, words)
        assert Counter(map(tuple, got.collect())) == expected_ranks(rows, target, words)
    out = resampling.resample(docs, wanted, percent=30)
    assert out.schema == docs.schema and 0 < out.count() < len(rows)


def test_joined_checksums():
    rng = random.Random(4)
    parts = [(rng.randbytes(rng.randrange(40)), rng.randbytes(rng.choice([0, 1, 7, 300, 70000]))) for _ in range(60)]
    both = resampling.crc_of_both(*(np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1)), np.array([len(b) for _, b in parts]))
    assert both.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_small_pieces_and_empty_tables(empty, monkeypatch):
    texts = ["One two-three", "", "ÀB c" * 30, "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    whole = resampling.word_payloads(data, offsets)
    monkeypatch.setattr(resampling, "PIECE", 3)
    assert all(np.array_equal(a, b) for a, b in zip(whole, resampling.word_payloads(data, offsets)))
    assert np.bincount(whole[2]).tolist() == [3, 0, 31, 1]
    assert resampling.importance_ranks(empty, empty).count() == 0

"""Repeated word sequences against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np

from spoolhouse.llm import passages
from spoolhouse.llm.texthash import text_batches, word_hashes


def expected_removal(rows, width):
    last = 1 << 70
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in texts:
        for p in range(len(words) - width + 1):
            key = tuple(words[p:p + width])
            first[key] = min(first.get(key, last), last if i is None else i)
    for i, words in texts:
        gone = [False] * len(words)
        for p in range(len(words) - width + 1):
            if first[tuple(words[p:p + width])] < (last if i is None else i):
                gone[p:p + width] = [True] * width
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        yield i, len(words), sum(gone), hashlib.sha256(kept).hexdigest()


def made_up(seed: int) -> list[tuple]:
    """Texts of few different words, so that sequences repeat with many different surroundings."""
    rng = random.Random(seed)
    parts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(5, 30))) for _ in range(6)]
    return [(i, rng.choice([" ", "\n", "  "]).join(rng.choice(parts) + rng.choice(["", " x", " y z"]) for _ in range(rng.randrange(6))))
            for i in rng.sample(range(1000), 60)]


def test_report_matches_brute_force(spark, docs, rows, monkeypatch):
    assert Counter(map(tuple, passages.removal_report(docs).collect())) == Counter(expected_removal(rows, 13))
    for seed in range(3):
        own = made_up(seed)
        got = passages.removal_report(spark.createDataFrame(own, "doc_id long, text string"), 6 + seed)
        assert Counter(map(tuple, got.collect())) == Counter(expected_removal(own, 6 + seed))


def test_pieces_of_a_text_change_nothing(monkeypatch):
    texts = [t for _, t in made_up(5)] + ["word" * 50, "", None, "a"]
    import pyarrow as pa
    (_, _, data, offsets), = text_batches(pa.array(texts))
    whole = word_hashes(data, offsets)
    for piece in (1, 7, 64):
        assert all(np.array_equal(x, y) for x, y in zip(whole, word_hashes(data, offsets, piece)))
    repeats = [{"start": 3, "n": 2}, {"start": 4, "n": 9}, {"start": 40, "n": 1}]
    text = " ".join(map(str, range(60)))
    words = [str(i) for i in range(60) if not (3 <= i < 4 + 9 + 5 or 40 <= i < 46)]
    monkeypatch.setattr(passages.pieces, "__defaults__", (11,))
    parts, counts = passages.kept_words(text, repeats, 6)
    assert b"".join(parts).decode() == " ".join(words) and counts == [60, 60 - len(words)]


def test_texts_keep_their_other_columns(docs, rows, empty):
    out = passages.drop_repeated(docs)
    assert out.schema == docs.schema
    texts = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in out.collect())
    assert texts == Counter((i, digest) for i, _, _, digest in expected_removal(rows, 13))
    assert passages.removal_report(empty).count() == 0

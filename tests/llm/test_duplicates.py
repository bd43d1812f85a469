"""Repeated passages, near duplicates and components against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from spoolhouse.llm import neardup, repeats
from spoolhouse.llm.components import components


def root(parent: dict, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_components_of_chains_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    parent = {x: x for e in edges for x in e}
    for a, b in edges:
        a, b = sorted((root(parent, a), root(parent, b)))
        parent[b] = a
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(parent, x) for a, b in edges if a != b for x in (a, b)}


def test_index_finds_all_repeated_windows():
    rng = random.Random(3)
    for _ in range(150):
        width = rng.choice([3, 8, 20])
        base = [bytes(rng.choice(b"ab\0c") for _ in range(rng.randrange(width, 80))) for _ in range(4)]
        strings = {bytes(b if rng.random() < 0.98 else 100 for b in rng.choice(base))[rng.randrange(3):] for _ in range(9)}
        strings = [s for s in strings if len(s) >= width] or [b"x" * width]
        starts = [(k, i) for k, s in enumerate(strings) for i in range(len(s) - width + 1)]
        times = Counter(strings[k][i:i + width] for k, i in starts)
        got = {(k, first + j) for k, first, n in repeats.repeated_windows(strings, width) for j in range(n)}
        assert got == {(k, i) for k, i in starts if times[strings[k][i:i + width]] > 1}


def expected_removal(rows, width=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[p:p + width] for _, t in texts for p in range(len(t) - width + 1))
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - width + 1):
            if times[t[p:p + width]] > 1:
                gone[p:p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()


def test_removal_report_matches_brute_force(docs, rows):
    got = Counter(map(tuple, repeats.removal_report(docs).collect()))
    assert got == Counter(expected_removal(rows))


def test_very_common_anchors_are_split_and_indexed(spark, docs, rows):
    rng = random.Random(11)
    signs = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, ends = signs(170), [signs(60) for _ in range(4)]
    # One line in changing surroundings, some of which repeat in part.
    common = [(i, signs(rng.randrange(90)) + rng.choice(ends)[rng.randrange(50):] + line + rng.choice(ends)[:rng.randrange(60)] + signs(90))
              for i in range(120)]
    common += [(200 + i, signs(100) + line + ends[0] + signs(100)) for i in range(40)]
    frame = spark.createDataFrame(common, "doc_id long, text string")
    found = repeats.repeated_spans(frame, 200, strings_per_group=2).select("_doc.doc_id", "_doc.text", "_repeats").collect()
    expected = {r[0]: r[1:4] for r in expected_removal(common)}
    for r in found:
        kept, spans = repeats.cut(r.text.encode(), r._repeats, 200)
        assert (len(r.text), len(r.text) - len(kept), spans) == expected[r.doc_id]
    assert sum(n for _, n, _ in expected.values()) > 8000

    got = repeats.repeated_spans(docs, 200, strings_per_group=1).select("_doc.text", "_repeats")
    removed = sum(len((r.text or "").encode()) - len(repeats.cut((r.text or "").encode(), r._repeats, 200)[0]) for r in got.collect())
    assert removed == sum(r[2] for r in expected_removal(rows))


def expected_groups(rows, words, percent):
    sets = []
    for _, t in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    parent = {k: k for k in range(len(rows))}
    for a in parent:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(parent, a)] = root(parent, b)
    members = defaultdict(list)
    for k in parent:
        members[root(parent, k)].append(k)
    for own in members.values():
        ids = [rows[k][0] for k in own if rows[k][0] is not None]
        yield from ((rows[k][0], len(sets[k]), min(ids, default=None)) for k in own)


def test_near_duplicates_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(neardup, "PIECE", 3)  # so that even small groups are compared in pieces
    got = neardup.near_duplicates(docs, words=2)
    assert {"doc", "score"} <= set(got.columns)
    found = got.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(expected_groups(rows, 2, 80))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_empty_tables_give_empty_results(empty):
    assert repeats.removal_report(empty).count() == 0
    assert neardup.near_duplicates(empty).count() == 0

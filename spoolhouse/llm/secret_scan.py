"""Secrets in texts: fixed patterns, and values in credential contexts that are hard to guess.

The second kind is decided by the least number of guesses that finds the value: a dynamic
program cuts it into known words, dates, repeats, keyboard walks and brute-force spans, and
takes the cheapest cut.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.llm.storage import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

#: A value named as a credential in other ways than by ASSIGN: "pwd: ...", "passphrase is ...".
CONTEXT = re.compile(r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|api[ _-]?key)["']?"""
                     r"""(?:\x20{0,3}(?:=>|:=|[:=])|\x20is\x20?:?)\x20{0,3}(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"']+))""", re.I | re.A)
CONTEXT_WORDS = ("pass", "pwd", "credential", "secret", "token", "api")

#: Common parts of passwords and placeholders, the most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "qwerty", "login", "secret", "master", "hello", "user", "test",
    "guest", "root", "pass", "default", "changeme", "example", "dragon", "monkey", "football", "baseball",
    "sunshine", "princess", "shadow", "summer", "winter", "spring", "autumn", "love", "money", "freedom",
    "computer", "internet", "server", "database", "token", "key", "your", "my", "the", "here", "none", "null",
    "true", "false", "required", "invalid", "missing", "value", "string", "placeholder", "redacted", "hidden",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
DATE_BITS, SEGMENT_BITS = math.log2(365 * 100), 2.0
_WALKS = tuple(r for row in KEY_ROWS for r in (row, row[::-1]))
_RANK = {w: math.log2(i + 2) for i, w in enumerate(COMMON_WORDS)}
_LONGEST = 24
WORD = re.compile(rf"\b[^\W\d_]{{3,{_LONGEST}}}\b")
LETTERS = re.compile(r"[^\W\d_]{3,}")
#: Entries that a task gathers before it hands them on.
MOST_HELD = 300_000


#: Alphabets of brute-force spans, with their sizes: a span is priced by the least one that has all its signs.
_LOWER, _UPPER, _DIGITS = map(frozenset, ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
_ASCII = frozenset(map(chr, range(128)))
ALPHABETS = tuple((signs, math.log2(len(signs))) for signs in (
    _DIGITS, _LOWER, _UPPER, _LOWER | _DIGITS, _UPPER | _DIGITS, _LOWER | _UPPER, _LOWER | _UPPER | _DIGITS)) + ((_ASCII, math.log2(95)),)
OTHER_BITS = 10.0
#: Random values of 8 letters and digits take 40 bits or more in 98% of cases; placeholders take less than 39.5.
LEAST_BITS = 39.5


def _char_bits(c: str) -> float:
    return next((bits for signs, bits in ALPHABETS if c in signs), OTHER_BITS)


def word_bits(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """word, bits: every word that `least_docs` documents or more have, priced by its rank.

    Values named as credentials don't count, so a secret that many copies of a text have stays
    unknown. Words in equally many documents have the same price.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for b in batches:
            for t in b.column(0):
                text = (t.as_py() or "").lower()
                if any(w in text for w in CONTEXT_WORDS):
                    text = CONTEXT.sub(" ", ASSIGN.sub(" ", text))
                seen.update(set(WORD.findall(text)))
                if len(seen) > MOST_HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = stored(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                    .filter(F.col("n") >= least_docs), "word-counts")
    # The window runs over distinct counts, which are few however many words there are.
    rows = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", F.sum("words").over(rows).alias("rank"))
    return counts.join(ranks, "n").select("word", F.log2(F.col("rank") + len(COMMON_WORDS) + 1).alias("bits"))


def value_words(text: str | None, least_bits: float) -> Iterator[str]:
    """What may be a word in the values of a text that are hard to guess by COMMON_WORDS alone."""
    for kind, start, end in find_secrets(text, least_bits):
        if kind == "guess":
            for run in LETTERS.findall(text[start:end].lower()):
                yield from (run[i:j] for i in range(len(run)) for j in range(i + 3, min(len(run), i + _LONGEST) + 1))


def with_known_words(docs: DataFrame, least_bits: float) -> DataFrame:
    """`_doc` (the row of `docs` as a struct) and `_words`: (word, bits) of the corpus words in its suspected values.

    Only suspected values are looked up, so the words that a corpus may have aren't limited.
    """
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys, words = zip(*seen) if seen else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.string())], ["_text", "word"])

        seen: set[tuple[int, str]] = set()
        for b in batches:
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                for word in value_words(text.as_py(), least_bits):
                    seen.add((key, word))
                    if len(seen) > MOST_HELD:
                        yield rows()
                        seen.clear()
        yield rows()

    key = F.xxhash64("text").alias("_text")
    asked = docs.select(key, "text").mapInArrow(suspects, "_text long, word string").distinct()
    words = stored(asked.join(word_bits(docs), "word").groupBy("_text").agg(F.collect_list(F.struct("word", "bits")).alias("_words")), "value-words")
    return docs.select(key, F.struct("*").alias("_doc")).join(words, "_text", "left").select("_doc", "_words")


def _prices(known: list[dict] | None) -> dict[str, float]:
    return {w["word"]: w["bits"] for w in known} | _RANK if known else _RANK


def guess_bits(value: str, words: dict[str, float] = _RANK) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of `value` takes.

    `words` has the bits of each known word.
    Time is proportional to the length: words are short, and a repeat or walk is a whole run.
    """
    n, low = len(value), value.lower()
    best = [0.0] + [math.inf] * n
    brute = [math.inf] * (len(ALPHABETS) + 1)  # the same, for cuts that end in a brute-force span of each alphabet
    run_end = walk_end = 0

    def reach(end: int, bits: float) -> None:
        best[end] = min(best[end], bits + SEGMENT_BITS)

    for i in range(n):
        for k, (signs, bits) in enumerate(ALPHABETS):
            brute[k] = min(brute[k], best[i] + SEGMENT_BITS) + bits if value[i] in signs else math.inf
        brute[-1] = min(brute[-1], best[i] + SEGMENT_BITS) + OTHER_BITS
        best[i + 1] = min(best[i + 1], *brute)
        for j in range(i + 2, min(n, i + _LONGEST) + 1):
            if low[i:j] in words:
                reach(j, best[i] + words[low[i:j]] + (low[i:j] != value[i:j]))
        if value[i].isdigit() and (m := DATE.match(value, i)):
            reach(m.end(), best[i] + DATE_BITS)
        if i >= run_end:
            run_end = i + 1
            while run_end < n and value[run_end] == value[i]:
                run_end += 1
            if run_end - i > 2:
                reach(run_end, best[i] + _char_bits(value[i]) + math.log2(run_end - i))
        if i >= walk_end - 1:
            walk_end = i + 1
            for row in _WALKS:
                at, end = row.find(low[i]), i
                while at >= 0 and end < n and at < len(row) and row[at] == low[end]:
                    at, end = at + 1, end + 1
                walk_end = max(walk_end, end)
            if walk_end - i > 2:
                reach(walk_end, best[i] + math.log2(2 * 47) + math.log2(walk_end - i))
    return best[n]


def find_secrets(text: str | None, least_bits: float = LEAST_BITS, words: dict[str, float] = _RANK) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text, by start, then kind; offsets count code points.

    `assign`, `access` and `hex` are the matches of the fixed patterns. `guess` is a value in a
    credential context that takes 2**least_bits guesses or more and that no other span covers.
    """
    if not text:
        return []
    spans, low = [], text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(w in low for w in CONTEXT_WORDS):
        base = list(spans)
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            while end > start and text[end - 1] in ".,;:!?)]}":
                end -= 1
            if (end - start >= 6 and not any(a < end and start < z for _, a, z in base)
                    and guess_bits(text[start:end], words) >= least_bits):
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{z}" for k, a, z in spans)


def scan(docs: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """Per document: doc_id, counts of the fixed kinds, digest of their spans, all spans.

    A null or empty text has no spans. Null and repeated ids keep their rows.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column(0).flatten()
            found = [find_secrets(t.as_py(), least_bits, _prices(known.as_py())) for t, known in zip(texts, b.column(1))]
            base = [[s for s in spans if s[0] != "guess"] for spans in found]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64()) for k in KINDS[:3]]
            digests = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [ids, *counts, pa.array(digests, pa.string()), pa.array(map(_joined, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return with_known_words(docs.select(F.col("doc_id").cast("long"), "text"), least_bits).mapInArrow(
        apply, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None, mark: str = "[removed]", least_bits: float = LEAST_BITS, words: dict[str, float] = _RANK) -> str | None:
    """The text with every secret replaced by `mark`; overlapping spans give one mark."""
    spans = find_secrets(text, least_bits, words)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """`docs` with the secrets in its text column replaced; all other columns stay."""
    kinds, at = T.StructType(docs.schema.fields), docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = b.column(0).flatten()
            columns[at] = pa.array((redact(t.as_py(), least_bits=least_bits, words=_prices(known.as_py()))
                                    for t, known in zip(columns[at], b.column(1))), columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, kinds.names)

    return with_known_words(docs, least_bits).mapInArrow(apply, kinds)

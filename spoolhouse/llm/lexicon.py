"""BPE encoding with a compiled lexicon of frequent words, and decoding.

The corpus's most frequent words and their token ids are compiled into a minimal acyclic
transducer: states with equal continuations are shared, and the counts along a path number
the word, which finds its ids. Tasks memory-map it. Words outside it go through the merges.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import re
import struct
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.llm.encoder import WordMemo, letters_and_sign

LONGEST_WORD = 64
HEAD = struct.Struct("<4I")
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def compile_lexicon(words: dict[str, list[int]]) -> bytes:
    """The transducer of `words` (at most LONGEST_WORD bytes each) and their ids, as one block.

    Layout: head; first arc of each state; target and skipped words of each arc; place of each
    word's ids; the ids; whether each state ends a word; label of each arc.
    """
    entries = sorted((w.encode(), ids) for w, ids in words.items() if w)
    keys = [w for w, _ in entries]
    known: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int, int]]]] = []
    sizes: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        """The state reached by the first `depth` bytes that the keys from low to high share."""
        final = low < high and len(keys[low]) == depth
        arcs, at, total = [], low + final, int(final)
        while at < high:
            label, end = keys[at][depth], at
            while end < high and keys[end][depth] == label:
                end += 1
            target = state(at, end, depth + 1)
            arcs.append((label, target, total))
            total += end - at
            at = end
        key = (final, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append((final, arcs))
            sizes.append(total)
        return known[key]

    root = state(0, len(keys), 0)
    first, targets, skips, labels = array("I", [0]), array("I"), array("I"), bytearray()
    for _, arcs in states:
        for label, target, skip in arcs:
            labels.append(label), targets.append(target), skips.append(skip)
        first.append(len(labels))
    places, ids = array("I", [0]), array("I")
    for _, own in entries:
        ids.extend(own)
        places.append(len(ids))
    return b"".join([HEAD.pack(len(states), len(labels), len(keys), root), first.tobytes(), targets.tobytes(),
                     skips.tobytes(), places.tobytes(), ids.tobytes(), bytes(f for f, _ in states), bytes(labels)])


class Lexicon:
    """A compiled lexicon, memory-mapped from a file without a name that ends with the process."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(block)
            f.flush()
            self.map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        n_states, n_arcs, n_words, self.root = HEAD.unpack_from(self.map)
        view, at = memoryview(self.map), HEAD.size
        parts = []
        for n in (n_states + 1, n_arcs, n_arcs, n_words + 1):
            parts.append(view[at:at + 4 * n].cast("I"))
            at += 4 * n
        self.first, self.target, self.skip, self.place = parts
        self.ids = at
        at += 4 * self.place[n_words]
        self.final, self.labels = at, at + n_states

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian unsigned 32-bit integers; None if it isn't here."""
        state, number, labels = self.root, 0, self.labels
        for i in range(len(word)):
            arc = self.map.find(word[i:i + 1], labels + self.first[state], labels + self.first[state + 1])
            if arc < 0:
                return None
            number += self.skip[arc - labels]
            state = self.target[arc - labels]
        if not self.map[self.final + state]:
            return None
        return self.map[self.ids + 4 * self.place[number]:self.ids + 4 * self.place[number + 1]]


class Merges:
    """The BPE merges of a tokenizer file, applied to single words."""

    ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r\x20a-z0-9]+")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        vocab = self.vocab = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.pairs = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def merge(self, piece: str) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until none is left."""
        ids = [self.vocab[c] for c in piece[:-1]] + [self.vocab[piece[-1] + self.suffix]]
        get, none = self.pairs.get, (len(self.pairs), -1)
        found = [get(p, none) for p in zip(ids, ids[1:])]
        while found and (best := min(found)) is not none:
            k = found.index(best)
            ids[k:k + 2] = [best[1]]
            found[k:k + 1] = []
            if k:
                found[k - 1] = get((ids[k - 1], ids[k]), none)
            if k < len(found):
                found[k] = get((ids[k], ids[k + 1]), none)
        return ids

    def encode(self, word: str) -> list[int]:
        if plain := letters_and_sign(word):
            piece, sign = plain
            return self.merge(piece) + (self.merge(sign) if sign else [])
        if word.isascii() and word.isprintable() and "<|" not in word:
            return [i for piece in self.ASCII_PIECES.findall(word.lower()) for i in self.merge(piece)]
        out = []
        for part in self.cut.split(word) if self.cut else [word]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [i for piece, _ in self.split(self.normalize(part)) for i in self.merge(piece)]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with blanks between them, word-end marks kept."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _merges(tokenizer_json: str) -> Merges:
    return Merges(tokenizer_json)


_memos: dict[str, WordMemo] = {}


def lexicon_memo(tokenizer_json: str, block: bytes, digest: str) -> WordMemo:
    """A memo filled from the lexicon, and from the merges for other words."""
    if digest not in _memos:
        lexicon, merges = Lexicon(block), _merges(tokenizer_json)

        _memos.clear()
        _memos[digest] = WordMemo(lambda word: lexicon.get(word.encode()) or array("I", merges.encode(word)).tobytes())
    return _memos[digest]


def frequent_words(docs: DataFrame, n_words: int) -> list[str]:
    """The `n_words` most frequent words of all documents, ties in code-point order."""
    plain = F.col("text").rlike(r"^\p{ASCII}*$") & ~F.contains("text", F.lit("<|"))
    text = F.translate(F.when(plain, F.lower("text")).otherwise(F.col("text")), "\n", " ")
    words = docs.select(F.explode(F.split(text, " ")).alias("word"))
    words = words.filter((F.col("word") != "") & (F.octet_length("word") <= LONGEST_WORD))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n_words)
    # Gathered in a task: a plain collect would send each partition's own top words to the driver.
    return top.agg(F.collect_list("word")).first()[0]


def encode_documents(docs: DataFrame, tokenizer_json: str, n_words: int = 32768) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8. A null
    text is empty; null and repeated ids keep their rows. `n_words` bounds the lexicon only:
    other words are merged, with the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    merges = _merges(tokenizer_json)
    block = compile_lexicon({w: merges.encode(w) for w in frequent_words(docs, n_words)})
    digest, shared = hashlib.sha256(block).hexdigest(), docs.sparkSession.sparkContext.broadcast(block)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, own = lexicon_memo(tokenizer_json, shared.value, digest), _merges(tokenizer_json)
        for b in batches:
            n, ids_sha, text_sha = [], [], []
            for i in range(b.num_rows):
                ids = memo.encode(b.column(1)[i].as_py())
                n.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(encode, ENCODED)

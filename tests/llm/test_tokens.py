"""Encoders, token files and packing against the tokenizers library and brute force."""

import hashlib
import itertools
import zlib

import numpy as np
from tokenizers import Tokenizer

from spoolhouse.llm import lexicon, packing, tokenstore
from spoolhouse.llm.encoder import library_memo

ODD = ["İstanbul ÅNGSTRÖM, straße.", "<|endoftext|> <|ENDOFTEXT|> x", "It's, don't. it'S 's, '.", "x\x1cy \x85\xa0z　q", "ΣΑΣ. ²½ ª ÿ,",
       "...a., ,., .", "soft\xadhyphen\xad. 12,3.", "\U0001f600 é", None, ""]


def ids_of(tokenizer: str, text) -> list[int]:
    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_memo_equals_the_library(tokenizer, rows):
    memo = library_memo(tokenizer)
    for text in [t for _, t in rows[:20]] + ODD:
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == ids_of(tokenizer, text)


def test_lexicon_keeps_ids_and_shares_endings():
    words = {"walking": [1, 2], "talking": [3], "walk": [4, 5, 6], "talk": [], "é": [7]}
    block = lexicon.compile_lexicon(words)
    found = lexicon.Lexicon(block)
    assert {w: np.frombuffer(found.get(w.encode()), "<u4").tolist() for w in words} == words
    assert found.get(b"wal") is None and found.get(b"walks") is None and found.get(b"") is None
    assert lexicon.HEAD.unpack_from(block)[0] < 14  # a plain tree of these words has 19 states
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).get(b"a") is None


def test_lexicon_encoding_equals_the_library(spark, tokenizer, docs, rows, empty):
    library = Tokenizer.from_str(tokenizer)
    odd = rows + list(enumerate(ODD, 1000))
    got = lexicon.encode_documents(spark.createDataFrame(odd, "doc_id long, text string"), tokenizer, n_words=50).collect()
    expected = []
    for i, text in odd:
        ids = ids_of(tokenizer, text)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert lexicon.encode_documents(empty, tokenizer).count() == 0


def test_token_files_read_back_in_id_order(tokenizer, docs, rows, empty):
    folder = tokenstore.token_folder(docs)
    files = tokenstore.write_tokens(docs, tokenizer, 2, folder, rows_per_file=9)
    got = tokenstore.read_tokens(files, folder).collect()
    at, expected = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = ids_of(tokenizer, text) + [2]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert files.count() > 3
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    folder = tokenstore.token_folder(empty)
    assert tokenstore.write_tokens(empty, tokenizer, 2, folder).count() == 0


def test_bounds_waste_the_least_padding():
    lengths, counts = [1, 2, 5, 6, 9, 14], [5, 1, 3, 8, 2, 1]

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

    for k in range(1, 8):
        best = min(padding((*some, 14)) for r in range(min(k, 6)) for some in itertools.combinations(lengths[:-1], r))
        found = packing.best_bounds(lengths, counts, k)
        assert len(found) <= k and padding(found) == best


def test_batches_hold_every_document_within_the_budget(spark, tokenizer, docs, rows, empty):
    lengths = spark.createDataFrame([(i, i % 37 * 10) for i in range(500)] + [(None, 5), (9, 5000), (9, 5000)], "doc_id long, n_tokens long")
    got = packing.pack(lengths, n_buckets=4, token_budget=1000, multiple=8, rows_per_part=50).toPandas()
    assert len(got) == 503 and got.padded_length.nunique() == 4 and (got.padded_length >= got.n_tokens).all()
    for bound, own in got.groupby("padded_length"):
        sizes = own.groupby("batch").size()
        room = max(1, 1000 // bound)
        assert sizes.index.tolist() == list(range(len(sizes))) and (sizes[:-1] == room).all() and sizes.max() <= room
    assert packing.pack_documents(docs, tokenizer).count() == len(rows)
    assert packing.pack_documents(empty, tokenizer).count() == 0

"""Exact token ids of whole texts, with each distinct word encoded once per task process.

The tokenizer drops white space and never joins text across it, so a text's ids are those of
its blank-separated words in a row. Words are kept in a bounded memo.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

MEMO_WORDS = 600_000
#: How byte-level tokenizers write the bytes that letters up to U+024F consist of.
_BYTE_SIGNS = {b: 162 + b for b in range(127, 161)} | {173: 323}


def words_of(text: str) -> list[str]:
    """The text cut at blanks and line ends; ASCII text in lower case, as the tokenizer has it.

    A text with `<|` keeps its case, since special tokens are matched before lower-casing.
    """
    if text.isascii() and "<|" not in text:
        text = text.lower()
    return text.replace("\n", " ").split(" ")


def letters_and_sign(word: str) -> tuple[str, str] | None:
    """A word of Latin letters as the one piece that tokenizers make of it, and the sign after it, if any.

    None for any other word: only the whole normalizer and splitter can tell its pieces.
    """
    sign = word[-1] if word[-1] in ".," else ""
    letters = (word[:-1] if sign else word).lower()
    if not letters.isalpha() or max(letters) >= "ɐ":
        return None
    return letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_SIGNS), sign


class WordMemo(dict):
    """Ids of words as little-endian unsigned 32-bit integers; `encode_word` gets unseen words."""

    def __init__(self, encode_word: Callable[[str], bytes], most_words: int = MEMO_WORDS):
        super().__init__()
        self.encode_word, self.most_words = encode_word, most_words

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        ids = self[word] = self.encode_word(word) if word else b""
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        return b"".join(map(self.__getitem__, words_of(text))) if text else b""


@lru_cache(maxsize=2)
def library_memo(tokenizer_json: str) -> WordMemo:
    """A memo filled by the tokenizers library; one for each task process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_word(word: str) -> bytes:
        if plain := letters_and_sign(word):  # the model alone takes a third of the time
            piece, sign = plain
            return array("I", [t.id for t in model.tokenize(piece)]).tobytes() + (memo[sign] if sign else b"")
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    memo = WordMemo(encode_word)
    return memo

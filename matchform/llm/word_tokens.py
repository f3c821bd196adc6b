"""Token ids of whole texts, put together from those of their words.

No token of the vocabularies used here crosses from a word into the space
behind it, so a text's ids are those of its words in a row.  Each different
word is encoded once for many texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parts that vocabularies keep apart and that normalisation leaves alone, but for case: letters, marks, a line feed in between.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿœŒ", r"!-&(-/:;=-@\[-`{-~"
parts = re.compile(rf"[{LETTERS}]+|[{MARKS}]+|\n").findall
is_plain = re.compile(rf"[{LETTERS}](?:[{LETTERS}{MARKS}]|\n(?=[{LETTERS}{MARKS}]))*").fullmatch


class WordMemo:
    """Ids of words, packed as little-endian unsigned 32-bit integers; starts afresh when full."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], held: int = 450_000):
        self.encode, self.held, self.memo = encode, held, {}

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self.memo) > self.held:
            self.memo.clear()
        new = [w for w in words if w not in self.memo]
        self.memo.update(zip(new, [array("I", ids).tobytes() for ids in self.encode(new)]))
        return [self.memo[w] for w in words]


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def word_encoder(tokenizer, lead: str = "", lower: bool = False) -> Callable[[list[str]], Iterable[list[int]]]:
    """Encodes words with a byte-level vocabulary of the ``tokenizers`` library.

    ``lead`` comes before every word; ``lower`` says that the vocabulary ignores case.
    """
    tokenize, letter = tokenizer.model.tokenize, byte_letters()

    @lru_cache(100_000)
    def part_ids(part: str) -> list[int]:
        return [t.id for t in tokenize(part.encode().decode("latin-1").translate(letter))]

    def encode(word: str) -> list[int]:
        if not is_plain(word):
            return tokenizer.encode(lead + word, add_special_tokens=False).ids
        first, *others = parts(word.lower() if lower else word)
        ids = part_ids(lead + first)
        for part in others:
            ids = ids + part_ids(part)
        return ids

    return lambda words: map(encode, words)


def in_a_row(values: pa.Array, codes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """For each text the values of its codes joined, where ``ends`` counts the codes up to the end of each text."""
    taken = values.take(pa.array(codes))
    starts = np.frombuffer(taken.buffers()[1], np.int32)[np.concatenate(([0], ends))]
    return pa.Array.from_buffers(values.type, len(ends), [None, pa.py_buffer(starts), taken.buffers()[2]])


def text_ids(texts: pa.Array, word_ids: WordMemo, end: bytes = b"") -> pa.Array:
    """Packed ids of each text, followed by ``end``; words are what white space separates."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    last = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    values = pa.array([*word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), end], pa.binary())
    codes = np.insert(words.indices.to_numpy(), last, len(values) - 1)
    return in_a_row(values, codes, last + np.arange(1, len(last) + 1))

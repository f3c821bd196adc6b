"""Byte-level BPE encoding and decoding of text columns.

Encoding is a monoid: a piece of text is cut in halves, each half is
encoded, and two neighbours are joined by encoding a window around their
border again.  The window grows until the tokens at its edges are stable.
That can be proven locally: a token sequence is the encoding of its bytes
exactly if every two neighbouring tokens are the encoding of theirs, since
the first merge across a border would also happen within the pair.
Decoding joins the tokens' bytes.

Token ids are stored as little-endian unsigned 32-bit integers in a binary
column, the layout training loaders map into memory.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matchform.llm.common import text_or_empty

# How text is cut before encoding; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank per line.

    Without a path, the file comes from the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Bounded(dict):
    """A memo that computes missing values and starts afresh when full."""

    def __init__(self, compute, limit: int):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Encodes single pieces (matches of the split pattern)."""

    def __init__(self, ranks: dict[bytes, int], memo: int = 100_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.short = Bounded(self.merge, memo)
        self.halves = Bounded(self.encode_tree, memo)
        self.stable = Bounded(lambda pair: self.short[self.tokens[pair[0]] + self.tokens[pair[1]]] == pair, memo)
        self.packed = Bounded(self.pack, memo)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the lowest-ranked neighbours, leftmost first, until none is a token."""
        parts, ranks = [data[i:i + 1] for i in range(len(data))], self.ranks
        pairs = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < 1 << 40:
            at = pairs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], 1 << 40)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], 1 << 40)
        return tuple([ranks[p] for p in parts])

    def merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same for a long window, with the neighbours in a heap: time grows little faster than length."""
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        heap = [(rank, at) for at in range(len(data) - 1) if (rank := self.ranks.get(data[at:at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            follower = after[at]
            if parts[at] is None or follower == len(data) or self.ranks.get(parts[at] + parts[follower]) != rank:
                continue  # one of the two has been merged meanwhile
            parts[at], parts[follower], after[at] = parts[at] + parts[follower], None, after[follower]
            if after[at] < len(data):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(data) and (new := self.ranks.get(parts[left] + parts[after[left]])) is not None:
                    heapq.heappush(heap, (new, left))
        return tuple([self.ranks[p] for p in parts if p is not None])

    def encode_tree(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= 4:
            return self.short[data]
        middle = len(data) // 2
        if len(data) <= 64:
            return self.join(self.halves[data[:middle]], self.halves[data[middle:]])
        return self.join(self.encode_tree(data[:middle]), self.encode_tree(data[middle:]))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of two neighbours from theirs, by a growing window around the border."""
        if self.stable[left[-1], right[0]]:
            return left + right
        before, after = 1, 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            data = b"".join([self.tokens[t] for t in left[len(left) - before:] + right[:after]])
            window = self.short[data] if len(data) <= 64 else self.merge_long(data)
            fits_left = before == len(left) or self.stable[left[-before - 1], window[0]]
            fits_right = after == len(right) or self.stable[window[-1], right[after]]
            if fits_left and fits_right:
                return left[:len(left) - before] + window + right[after:]
            before, after = before * (1 if fits_left else 2), after * (1 if fits_right else 2)

    def pack(self, piece: str) -> bytes:
        """Ids of one piece; a piece that is itself a token stays whole."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return np.array(self.encode_tree(data) if whole is None else [whole], "<u4").tobytes()


def encode_texts(texts: list[str | None], encoder: PieceEncoder, split) -> list[bytes]:
    packed = encoder.packed.__getitem__
    return [b"".join(map(packed, split(text))) if text else b"" for text in texts]


def token_ids(spark: SparkSession, text: str | Column, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column; a missing or empty text has none.

    The vocabulary is a fixed file of some tens of thousands of tokens and
    reaches the executors as a broadcast.
    """
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        encoder, split = PieceEncoder(shared.value), regex.compile(pattern).findall
        for column in columns:
            # In parts, so that only some of a batch's texts are held as Python objects at a time.
            yield pa.concat_arrays([pa.array(encode_texts(column.slice(at, 500).to_pylist(), encoder, split), pa.binary())
                                    for at in range(0, max(len(column), 1), 500)])

    # Marked so that Spark runs it once when several results are derived from the ids.
    return encode.asNondeterministic()(text_or_empty(text))


def token_bytes(spark: SparkSession, ids: str | Column, ranks_path: str | None = None) -> Column:
    """The bytes that token ids stand for; missing ids give none."""
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        for column in columns:
            yield pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in column.to_pylist()], pa.binary())

    return decode(ids)

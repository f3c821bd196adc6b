"""Alignment of two tokenizers over the same text, by byte ranges.

Both sides cover a text's bytes without gaps.  Each token's start finds the
other side's token that covers it, and both directions together give every
pair that shares bytes.  Where two tokens end at the same byte, the text is
cut into groups that hold the same bytes on both sides, and the two are
linked.

Of two linked tokens one ends with the bytes of the other.  So how many
different links there can be depends on the two vocabularies alone, and
their counts over a corpus of any size fit in a broadcast.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import small_batches
from matchform.llm.word_tokens import byte_letters, in_a_row, word_encoder

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = 512 << 10
WORDS_HELD = 100_000  # of late, and as many from before
LINK_BYTES = 8  # the ids of both sides, each as a big-endian 32-bit integer
# No token of either side reaches over a single space between two words, so texts are encoded in parts cut there.
cut_words = re.compile(r"(?<=\S) (?=\S)").split


class Side:
    """One tokenizer: the ids of a word with the space before it, and every id's bytes."""

    def __init__(self, word_ids: Callable[[list[str]], Iterable[list[int]]], tokens: list[bytes]):
        self.word_ids, self.tokens = word_ids, pa.array(tokens, pa.binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    @classmethod
    def of_bytes(cls, definition: str) -> Side:
        from tokenizers import Tokenizer

        tokenizer, letters = Tokenizer.from_str(definition), {letter: byte for byte, letter in byte_letters().items()}
        tokenizer.encode_special_tokens = True
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        return cls(word_encoder(tokenizer, " "), [bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names])

    @classmethod
    def of_pieces(cls, model: bytes) -> Side:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        names = [(pieces.id_to_piece(i), pieces.is_byte(i)) for i in range(len(pieces))]
        return cls(lambda words: pieces.encode(words, num_threads=1),
                   [bytes([int(n[3:5], 16)]) if raw else n.replace("▁", " ").encode() for n, raw in names])


def covering(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, as their numbers in ``a`` and ``b``.

    ``start`` is the key of document and byte in one: it runs on over all
    texts, each of which takes up the same range on both sides.
    """
    from_a = pd.merge_asof(a, b, on="start", suffixes=("_a", "_b"))
    from_b = pd.merge_asof(b, a, on="start", suffixes=("_b", "_a"))
    # Two tokens that start together find each other in both directions.
    new = from_b["start"].to_numpy() != a["start"].to_numpy()[from_b["token_a"].to_numpy()]
    return (np.concatenate((from_a["token_a"], from_b["token_a"][new])), np.concatenate((from_a["token_b"], from_b["token_b"][new])))


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.memo, self.older = {}, {}
        # Ids as text with what follows them: another token, the other side or the next group, nothing.
        a_names = [f"{i}{after}" for i in range(len(a.sizes)) for after in ",|"]
        self.names = pa.array(a_names + [f"{i}{after}" for i in range(len(b.sizes)) for after in (",", ";", "")], pa.binary())
        self.b_names = len(a_names)

    def word_ids(self, words: list[str]) -> list[pa.Array]:
        """For each side the packed ids of different words; those met of late aren't encoded again."""
        if len(self.memo) > WORDS_HELD:
            self.memo, self.older = {}, self.memo
        memo, older = self.memo, self.older
        missing = [w for w in words if w not in memo]
        memo.update([(w, older[w]) for w in missing if w in older])
        new = [w for w in missing if w not in older]
        memo.update(zip(new, zip(*[[array("I", ids).tobytes() for ids in side.word_ids(new)] for side in (self.a, self.b)])))
        found = [memo[w] for w in words]
        return [pa.array([ids[side] for ids in found], pa.binary()) for side in (0, 1)]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Per text: tokens of each side, pairs that share bytes, links and groups; nothing where a side can't give the text back."""
        parts = [cut_words(t) if t else [] for t in texts]
        last = np.cumsum([len(p) for p in parts], dtype=np.int64)
        coded = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = [in_a_row(ids, coded.indices.to_numpy(), last) for ids in self.word_ids(words)]
        sides = [(side, np.frombuffer(ids.buffers()[2] or b"", "<u4").astype(np.int64), np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64) // 4)
                 for side, ids in zip((self.a, self.b), packed)]
        spaced = pa.array([b" " + t.encode() if t else b"" for t in texts], pa.binary())
        same = np.logical_and(*[pc.equal(in_a_row(s.tokens, ids, ends), spaced).to_numpy(zero_copy_only=False) for s, ids, ends in sides])
        frames, counts = [], []
        for side, ids, ends in sides:
            count = np.diff(ends, prepend=0)
            text = np.repeat(np.arange(len(texts)), count)
            ids, text = ids[same[text]], text[same[text]]
            size = side.sizes[ids]
            end = np.cumsum(size)
            frames.append((pd.DataFrame({"start": end - size, "token": np.arange(len(ids))}), text, ids, end))
            counts.append(np.where(same, count, 0))
        (a, a_text, a_ids, a_end), (b, _, b_ids, b_end) = frames
        of_a, of_b = covering(a, b)
        shared = np.bincount(a_text[of_a], minlength=len(texts))
        together = a_end[of_a] == b_end[of_b]
        partner = np.full(len(a_ids), -1)
        partner[of_a[together]] = of_b[together]
        closes_a = partner >= 0
        partner = partner[closes_a]
        links = np.bincount(a_text[closes_a], minlength=len(texts))
        return [*[pa.array(c) for c in counts], pa.array(shared), self.packed((a_ids[closes_a] << 32) + b_ids[partner], links),
                self.groups(a_ids, b_ids, closes_a, partner, counts)]

    @staticmethod
    def packed(keys: np.ndarray, links: np.ndarray) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(links))) * LINK_BYTES
        return pa.Array.from_buffers(pa.binary(), len(links), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(keys.astype(">i8"))])

    def groups(self, a_ids: np.ndarray, b_ids: np.ndarray, closes_a: np.ndarray, closing_b: np.ndarray, counts: list[np.ndarray]) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        closes_b = np.zeros(len(b_ids), np.int64)
        closes_b[closing_b] = 1
        closes_b[np.cumsum(counts[1])[counts[1] > 0] - 1] = 2
        # A token comes after those of its own side before it and the other side's earlier groups (for b: its own group as well).
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b > 0) - (closes_b > 0)
        upto_a, upto_b = np.concatenate((np.flatnonzero(closes_a), [0])) + 1, np.concatenate(([0], closing_b + 1))
        names = np.empty(len(a_ids) + len(b_ids), np.int64)
        names[np.arange(len(a_ids)) + upto_b[group_a]] = 2 * a_ids + closes_a
        names[np.arange(len(b_ids)) + upto_a[group_b]] = self.b_names + 3 * b_ids + closes_b
        return in_a_row(self.names, names, np.cumsum(counts[0] + counts[1])).cast(pa.string())


def read_file(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokenizers(docs: DataFrame, keep: list[str], text_col: str = "text", byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Align a byte-level vocabulary (side a) with one of pieces (side b) over every whole text.

    Both encode the text with a space before it and take names of special
    tokens for plain text.  The files, of the ``tokenizers`` and the
    ``sentencepiece`` library, come by default from the folder in
    ``TOKENIZER_DIR``; their contents reach the executors as a broadcast.

    Returns the columns ``keep`` as a struct ``kept``, the number of tokens
    ``n_a`` and ``n_b``, ``n_shared`` pairs with bytes in common, the ids of
    tokens that end together, in order, packed as ``links`` and as the lists
    ``link_a`` and ``link_b``, and the ``groups`` as text.  The lists are made
    only where they are used; stored texts need far less memory without them.
    A missing or empty text, or one that either side can't give back byte
    for byte, has no tokens, links or groups.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_file(byte_path, BYTE_VOCABULARY).decode(), read_file(piece_path, PIECE_VOCABULARY)))
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Side.of_bytes(shared.value[0]), Side.of_pieces(shared.value[1]))
        for batch in batches:
            for part in small_batches([batch], "text", BATCH_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("kept"), *aligner.align(part.column("text").to_pylist())],
                                                 names=["kept", "n_a", "n_b", "n_shared", "links", "groups"])

    kind = rows.schema["kept"].dataType.simpleString()
    aligned = rows.mapInArrow(align, f"kept {kind}, n_a long, n_b long, n_shared long, links binary, groups string")
    return aligned.withColumns({f"link_{side}": linked_ids(at)("links") for at, side in enumerate("ab")})


def linked_ids(side: int) -> Callable[..., Column]:
    """Function that lists the ids of one side (0 or 1) in packed links."""
    return F.udf(lambda links: np.frombuffer(links, ">i4")[side::2].tolist(), "array<int>", useArrow=False)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked over all texts: ``a``, ``b`` and ``n``."""
    size = F.octet_length("links")
    starts = F.when(size > 0, F.sequence(F.lit(1), size, F.lit(LINK_BYTES)))
    links = aligned.select("links", F.explode(starts).alias("start")).groupBy(F.substring("links", F.col("start"), F.lit(LINK_BYTES)).alias("link"))
    a, b = (F.conv(F.hex(F.substring("link", at, 4)), 16, 10).cast("int") for at in (1, 5))
    return links.agg(F.count(F.lit(1)).alias("n")).select(a.alias("a"), b.alias("b"), "n")


def link_support(aligned: DataFrame) -> Column:
    """Column with each text's ``n_best`` links that are their b id's most frequent (ties included), and the ``count_sum`` over its links."""
    counts = link_counts(aligned).toArrow().to_pandas()  # bounded by the vocabularies, see above
    keys = (counts["a"].to_numpy(np.int64) << 32) + counts["b"].to_numpy(np.int64)
    order = np.argsort(keys)
    n = counts["n"].to_numpy(np.int64)
    best = n == counts.groupby("b")["n"].transform("max").to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast((keys[order], n[order], best[order]))

    def support(links: bytes | None) -> tuple[int, int]:
        keys, n, best = shared.value
        at = np.searchsorted(keys, np.frombuffer(links or b"", ">i8").astype(np.int64))
        return int(best[at].sum()), int(n[at].sum())

    # Without Arrow, whose batches would hold the links of up to 10,000 texts, several times over and outside the heap.
    return F.udf(support, "struct<n_best:long,count_sum:long>", useArrow=False)("links")

"""Packing token sequences of many lengths into as few fixed-length ones as possible.

Best fit works on how many pieces have each length, not on the pieces: a
run of equal sequences takes as many pieces of one length as fit, and the
plan has a size that depends on the capacity alone.  Pieces then take the
planned places by their rank among those of their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.common import staged, text_or_empty
from matchform.llm.word_tokens import WordMemo, text_ids, word_encoder

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096


def document_ids(spark: SparkSession, text: str | Column, end_id: int = 1, path: str | None = None) -> Column:
    """Token ids of a text column and ``end_id`` after them, as little-endian unsigned 32-bit integers.

    A missing text counts as empty.  ``path`` names a file of the
    ``tokenizers`` library whose vocabulary ignores case and white space; by
    default it comes from the folder in ``TOKENIZER_DIR``.  Its content, of
    fixed size, reaches the executors as a broadcast.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        words = WordMemo(word_encoder(Tokenizer.from_str(shared.value), lower=True))
        for column in columns:
            yield pa.concat_arrays([text_ids(column.slice(at, 2000), words, end) for at in range(0, max(len(column), 1), 2000)])

    return encode.asNondeterministic()(text_or_empty(text))


def cut_pieces(ids: str | Column, capacity: int = CAPACITY) -> Column:
    """Packed ids as an array of pieces of at most ``capacity`` tokens: ``piece`` (from 0), ``start`` and ``ids``.

    Only longer documents are cut.  One without tokens has no piece.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    pieces = F.ceil(F.octet_length(ids) / F.lit(4 * capacity)).cast("int")
    return F.when(pieces > 0, F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.struct(
        i.alias("piece"), (i.cast("long") * capacity).alias("start"),
        F.substring(ids, i * F.lit(4 * capacity) + 1, F.lit(4 * capacity)).alias("ids"))))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Best fit, longest pieces first, for ``counts`` pieces of each length.

    Each row places pieces of one ``length``, ranked from ``first`` on over
    all lengths: ``each`` of them in every sequence from ``sequence`` on,
    from the offset ``at``.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # by room left: runs of sequences, as first and number
    rooms: list[int] = []
    opened, first, plan = 0, 0, []

    def leave(room: int, sequence: int, number: int) -> None:
        if room and number:
            if not runs.setdefault(room, []):
                insort(rooms, room)
            runs[room].append((sequence, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, number = runs[room].pop()
                if not runs[room]:
                    del rooms[at]
            else:
                room, sequence = capacity, opened
                number = max(left // (capacity // length), 1)
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            plan.append((first, length, each, sequence, capacity - room))
            leave(room - each * length, sequence, used)
            leave(room, sequence + used, number - used)
            first, left = first + each * used, left - each * used
    return pd.DataFrame(plan, columns=["first", "length", "each", "sequence", "at"], dtype="int64")


def pack_pieces(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``place``, the ``sequence_id`` and ``offset`` of every piece.

    Args:
        keys: columns that tell pieces apart; they deal the ranks, so reruns agree.
        length: column with the number of tokens.

    Offsets of a sequence have no gaps.  Pieces without a length between 1
    and ``capacity`` have no place.  Repeated rows get a place each.
    """
    spark = pieces.sparkSession
    # A length that many pieces share is ranked in parts; the parts' sizes then give where each starts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.coalesce(F.col(length).cast("long"), F.lit(0))
    rows = pieces.select(F.struct("*").alias("row"), F.when(size.between(1, capacity), size).otherwise(0).alias("size"),
                         F.pmod(F.xxhash64(*keys), F.lit(parts)).alias("part"))
    sizes = staged(rows.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r["size"]: r["n"] for r in sizes.where("size > 0").groupBy("size").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    plan = plan_sequences(counts, capacity)
    before = {size: first for first, size in zip(plan["first"][::-1], plan["length"][::-1])}
    shared = spark.sparkContext.broadcast((plan, np.array([before.get(size, 0) for size in range(capacity + 1)])))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        plan, before = shared.value
        rank = before[sizes] + ranks
        at = np.searchsorted(plan["first"], rank, side="right") - 1
        first, length, each, sequence, offset = plan.to_numpy()[at].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("size", "part").orderBy(*[F.col("row")[k] for k in keys])
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(starts.hint("merge"), ["size", "part"])
    placed = ranked.where("size > 0").select("row.*", place("size", F.col("start") + F.col("rank")).alias("place"))
    return placed.unionByName(rows.where("size = 0").select("row.*"), allowMissingColumns=True)


def joined_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The token ids of each sequence, its pieces in a row; no sequence exceeds the capacity."""
    parts = F.array_sort(F.collect_list(F.struct(F.col("place.offset").alias("offset"), F.col(ids).alias("ids"))))
    return packed.where("place is not null").groupBy("place.sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))

"""Exact de-duplication of texts by Grace hashing.

Texts are compared by their complete content in an open-addressing table of
bounded size.  Texts that find no room go to spill files by further bits of
their hash, and each file is treated in the same way.  Every input task
first merges its own copies, so a text that fills a third of the table
reaches the shuffle once per task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from matchform.llm.common import small_batches, text_or_empty

TABLE_BYTES = 48 << 20
FAN_OUT = 16


def single_spaced(text: str | Column) -> Column:
    """The text with every run of white space as one space; a missing text is empty."""
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class OpenTable:
    """Open addressing with linear probing over complete contents, in bounded memory."""

    def __init__(self, limit: int):
        self.limit, self.used, self.slots, self.entries = limit, 0, [None] * 1024, []

    def slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) is not None and not (entry[0] == digest and entry[1] == content):
            at = (at + 1) & mask
        return at

    def add(self, digest: bytes, content: bytes, first, copies: int) -> bool:
        """Merge a text into its entry or make one; False if a new entry has no room."""
        at = self.slot(digest, content)
        entry = self.slots[at]
        if entry is not None:
            entry[2] = least(entry[2], first)
            entry[3] += copies
            return True
        if self.entries and self.used + len(content) > self.limit:
            return False
        self.slots[at] = entry = [digest, content, first, copies]
        self.entries.append(entry)
        self.used += len(content) + 300
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for old in self.entries:
                self.slots[self.slot(old[0], old[1])] = old
        return True


def least(a, b):
    """The smaller id; a missing one counts as largest."""
    return a if b is None or a is not None and a <= b else b


def grace_groups(rows: Iterable[tuple], limit: int = TABLE_BYTES, depth: int = 0) -> Iterator[list]:
    """Merge ``(digest, content, first, copies)`` rows of equal content, spilling what has no room."""
    table, files = OpenTable(limit), {}
    for row in rows:
        if not table.add(*row):
            part = (row[0][depth // 2] >> 4 * (depth % 2)) % FAN_OUT
            if part not in files:
                files[part] = tempfile.TemporaryFile()
            pickle.dump(row, files[part], pickle.HIGHEST_PROTOCOL)
    yield from table.entries
    del table
    for part in sorted(files):
        with files.pop(part) as spilled:
            spilled.seek(0)
            yield from grace_groups(unpickled(spilled), limit, min(depth + 1, 63))


def unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (the smallest id) and ``group_size``."""
    content = single_spaced("text") if text is None else text
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.cast("binary").alias("content"),
                       F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    schema = StructType([StructField("digest", BinaryType()), StructField("content", BinaryType()),
                         StructField("keep_id", id_type), StructField("group_size", LongType())])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = None
        rows, size = [], 0

        def read() -> Iterator[tuple]:
            nonlocal arrow
            for batch in small_batches(batches, "content"):
                arrow = batch.schema
                yield from zip(*[c.to_pylist() for c in batch.columns])

        for entry in grace_groups(read(), table_bytes):
            rows.append(entry)
            size += len(entry[1])
            if size > 4 << 20 or len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def without_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            yield batch.select(["digest", "keep_id", "group_size"])

    local = rows.mapInArrow(merged, schema)
    groups = local.repartition("digest").mapInArrow(without_content, StructType([schema[0], schema[2], schema[3]]))
    return groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                    table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Mark which documents stay when equal texts are kept once.

    Texts are equal when they agree after each run of white space became
    one space; a missing text is empty.  Of equal texts the row with the
    smallest id stays.  Repeated rows with one id are one document and stay
    or go together; a missing id stays only if its text has no other.

    Returns the ``keep`` columns (all by default) and a struct
    ``duplicate`` with ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  An empty table gives an empty result.
    """
    names = docs.columns if keep is None else keep
    content = single_spaced(text_col)
    groups = duplicate_groups(docs, id_col, content, table_bytes).where("group_size > 1")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept"), F.col(id_col).alias("own_id"),
                       F.sha2(content, 256).alias("text_sha256"))
    # Only texts that occur more than once are joined; an own row for the others isn't needed.
    joined = rows.join(groups, "text_sha256", "left")
    in_group = F.col("group_size").isNotNull()
    return joined.select(
        *[F.col("kept").getField(c).alias(c) for c in names],
        F.struct(F.when(in_group, F.col("keep_id")).otherwise(F.col("own_id")).alias("keep_id"),
                 F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                 (~in_group | F.col("own_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256").alias("duplicate"))

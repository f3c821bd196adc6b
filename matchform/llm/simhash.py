"""Near-duplicates by SimHash fingerprints and deletion-variant signatures.

Two fingerprints that differ in few bits agree closely in one of their
segments: with segments for every two bits of the distance, one of them
differs in a single bit at most.  Each segment is therefore indexed once
as it is and once for every bit left out, so that an equality join finds
all candidates, which are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import staged, text_or_empty
from matchform.llm.components import connected_components

BITS = 64
BLOCK = 2048


def fingerprint(data: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42) as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    # bytes.lower and bytes.split know ASCII letters and white space only, as intended.
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - shingle + 1].tolist()
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    ones = np.zeros(BITS, np.int64)
    values = np.array(hashes, "<u8")
    for at in range(0, len(values), 4096):
        ones += np.unpackbits(values[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values), bitorder="little").tobytes(), "little", signed=True)


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column as a long; texts without words give 0."""

    @F.arrow_udf("long")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(text.as_py().encode(), shingle) for text in column], pa.int64())

    return compute(text_or_empty(text))


def signatures(value: Column, distance: int) -> Column:
    """Index entries of a fingerprint: ``key`` and the left-out ``bit`` (null where none is)."""
    segments = distance // 2 + 1
    entries = []
    for s in range(segments):
        low, high = BITS * s // segments, BITS * (s + 1) // segments
        part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 64 else -1))
        name = F.lit(s * (BITS + 1))
        entries.append(F.array(F.struct(name.alias("slot"), part.alias("rest"), F.lit(None).cast("int").alias("bit"))))
        entries.append(F.array(*[F.struct((name + i + 1).alias("slot"), part.bitwiseAND(F.lit(~(1 << i))).alias("rest"),
                                          F.shiftright(part, i).bitwiseAND(F.lit(1)).cast("int").alias("bit")) for i in range(high - low)]))
    return F.concat(*entries)


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``distance`` bits of each other, fewer than there are values."""
    rest, ends, starts = values, [], []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            value = frontier.pop()
            # Counted unsigned: for signed integers numpy counts the bits of the absolute value.
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= distance
            if near.any():
                found = rest[near]
                starts.append(np.full(len(found), value))
                ends.append(found)
                frontier.extend(found)
                rest = rest[~near]
    empty = np.empty(0, values.dtype)
    return (np.concatenate(starts), np.concatenate(ends)) if ends else (empty, empty)


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links between different fingerprints at most ``distance`` bits apart, enough to connect all such pairs.

    ``values`` has one row per different ``fingerprint``.  An index entry
    shared by many is dealt out in pairs of blocks, so that no task holds
    more than two blocks of it, and returns fewer links than it has members.
    """
    # Fingerprints fill few files, but each becomes dozens of entries: deal them to as many tasks as a shuffle has.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt_values = values.select("fingerprint").repartition(tasks, "fingerprint")
    # Counting and joining read the same shuffled entries, for which both must use the same columns.
    entries = dealt_values.select("fingerprint", F.inline(signatures(F.col("fingerprint"), distance))).repartition("slot", "rest")
    shared = (entries.groupBy("slot", "rest").agg(F.count(F.lit(1)).alias("n"), F.min("bit").alias("low"), F.max("bit").alias("high"),
                                                  F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
              .where("first < last").select("slot", "rest", "low", "high", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # With a bit left out, only entries seen with both of its values can add a pair.
    dealt = (entries.join(shared.hint("shuffle_hash"), ["slot", "rest"]).where("bit is null or low < high").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("slot", "rest", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            task, value = (np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns))
            cuts = np.flatnonzero(np.diff(task)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield links(np.split(value[:last], cuts[:-1]) if last else [])
            held = task[last:], value[last:]
        yield links([held[1]])

    def links(groups: list[np.ndarray]) -> pa.RecordBatch:
        found = [spanning_links(np.unique(g), distance) for g in groups if len(g) > 1]
        a, b = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3,
                    keep: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns the ``keep`` columns (all by default) and a struct ``near``
    with ``fingerprint`` (long) and ``component_id``, the smallest id in the
    group.  Texts without words, missing ones included, have fingerprint 0
    and are linked like any other.  Missing ids are left out when the
    smallest is taken; repeated rows share their group.  An empty table
    gives an empty result.
    """
    names = docs.columns if keep is None else keep
    marks = staged(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle).alias("fingerprint")), "fingerprints")
    values = staged(marks.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-values")
    # These tables grow with the documents, so none is broadcast.
    parts = connected_components(near_links(values, distance)).withColumnRenamed("node", "fingerprint")
    grouped = values.join(parts.hint("merge"), "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = grouped.join(first.hint("merge"), "component").select("fingerprint", "component_id").hint("merge")
    if set(names) == {id_col}:
        return marks.join(groups, "fingerprint").select(F.col("id").alias(id_col), F.struct("fingerprint", "component_id").alias("near"))
    found = marks.join(groups, "fingerprint").select(F.col("id").alias("__id"), F.struct("fingerprint", "component_id").alias("near")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("__row"), F.col(id_col).alias("__own"))
    return (rows.join(found.hint("merge"), F.col("__own").eqNullSafe(F.col("__id")))
            .select(*[F.col("__row").getField(c).alias(c) for c in names], "near"))

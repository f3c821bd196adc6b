"""Removing long repeated passages with a sparse suffix array.

A passage of 200 bytes that starts in two places contains the same anchor
in both: the 32 bytes with the smallest hash.  Only anchors are indexed,
about one in 85 positions, and only those found more than once are looked
at further.  For these, the text after the anchor and the reversed text
before it are sorted like suffixes: multikey quicksort down to a shallow
depth, then blind tries for groups that still agree.  Common prefix lengths
of sorted neighbours then tell exactly which 200-byte strings around an
anchor occur again.

Some anchors are too frequent for one task to sort what surrounds them,
such as those of a line that most texts have.  Their places are decided by
counting instead: first everything a 200-byte string could cover around
the anchor, then the two halves of which every such string holds one
whole, and only where a half occurs again, the strings themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import small_batches, staged, text_or_empty

LENGTH = 200
ANCHOR = 32
BEFORE = LENGTH - ANCHOR
HALF = BEFORE // 2
SHALLOW_WORDS = 8  # the first four hold the anchor
BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 20_000
MOST_PLACES = 100_000  # of one anchor in one task: about 100 MB of text around them
FREQUENT_KEYS = 1000


class Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
            for table in (self.up, self.down):
                table[0] = 1
                np.cumprod(table, out=table)
        return self.up[:n], self.down[:n]


def sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum (or maximum) of every ``width`` neighbours, by doubling."""
    pick, reach = np.minimum if least else np.maximum, 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and position of the anchors of all 200-byte strings in the texts."""
    width = LENGTH - ANCHOR + 1
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    up, down = powers.upto(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * up, dtype=np.uint64)))
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    ends = np.cumsum([len(t) for t in texts])
    least = sliding(hashes, width, True)
    # Strings that would run over the end of their text don't count.
    for end in ends[:-1]:
        least[max(0, end - LENGTH + 1):end] = 0
    padding = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate((padding, least, padding)), width, False) == hashes)
    chosen = chosen[hashes[chosen] != 0]
    text = np.searchsorted(ends, chosen, side="right")
    return hashes[chosen].view(np.int64), text, chosen - (ends - [len(t) for t in texts])[text]


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in small_batches(batches, "text", 256 << 10):
        found, text, at = anchors(batch.column("text").to_pylist(), powers)
        yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("row").take(pa.array(text)), pa.array(at.astype(np.int32))],
                                         names=["anchor", "row", "at"])


def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts around repeated anchors; equal surroundings in a batch become one row with all their places."""
    for batch in small_batches(batches, "text", 2 << 20):
        places: dict[tuple[bytes, bytes], tuple[list, list]] = {}
        for text, row, positions in zip(*(batch.column(c).to_pylist() for c in ("text", "row", "positions"))):
            for at in positions or ():
                rows, ats = places.setdefault((text[max(0, at - BEFORE):at], text[at:at + LENGTH]), ([], []))
                rows.append(row)
                ats.append(at)
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in places], pa.binary()), pa.array([k[1] for k in places], pa.binary()),
            pa.array([v[0] for v in places.values()], pa.list_(pa.int64())),
            pa.array([v[1] for v in places.values()], pa.list_(pa.int32()))], names=["before", "after", "rows", "ats"])


class BlindTrie:
    """Sorts strings that share a long prefix, looking only at the bytes where they branch.

    A string goes down the trie blindly to some leaf; one comparison with
    that leaf gives the depth at which it really branches off.
    """

    def __init__(self, first: int, text: bytes):
        self.texts = {first: text}
        self.root: list = [None, [first]]  # a leaf: no depth, rows; an inner node: depth, children by byte

    def add(self, row: int, text: bytes) -> None:
        node = self.root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = self.texts[node[1][0]]
        if other == text:
            node[1].append(row)
            return
        differ = int.from_bytes(text, "big") ^ int.from_bytes(other, "big")
        depth = len(text) - (differ.bit_length() + 7) // 8
        node = self.root
        while node[0] is not None and node[0] < depth:
            node = node[1][text[node[0]]]
        self.texts[row] = text
        if node[0] == depth:
            node[1][text[depth]] = [None, [row]]
        else:
            node[:] = [depth, {other[depth]: node[:], text[depth]: [None, [row]]}]

    def rows(self) -> Iterator[int]:
        waiting = [self.root]
        while waiting:
            depth, content = waiting.pop()
            if depth is None:
                yield from content
            else:
                waiting.extend(content[b] for b in sorted(content, reverse=True))


def sorted_suffixes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and the prefix each shares with the one before.

    Deep-shallow sorting: multikey quicksort with eight-byte keys, each
    level within the groups left equal by the last, then blind tries.
    """
    rows, width = table.shape
    words = np.ascontiguousarray(table[:, :8 * SHALLOW_WORDS]).view(">u8").astype(np.uint64)
    order, group = np.arange(rows), np.zeros(rows, np.int64)
    for level in range(words.shape[1]):
        key = words[order, level]
        step = np.lexsort((key, group))
        order, group, key = order[step], group[step], key[step]
        group = np.concatenate(([0], np.cumsum((np.diff(group) != 0) | (key[1:] != key[:-1]))))
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [rows]))):
        if end - start > 1:
            members = order[start:end].tolist()
            trie = BlindTrie(members[0], table[members[0]].tobytes())
            for row in members[1:]:
                trie.add(row, table[row].tobytes())
            order[start:end] = list(trie.rows())
    ranked = table[order]
    differs = ranked[1:] != ranked[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, np.concatenate(([0], shared))


def repeated_range(before: list[bytes], after: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far before it repeated strings start at most and at least; -1 where there are none.

    The byte FF, which UTF-8 text never has, fills what lies beyond a text.
    """
    left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    tables = (np.frombuffer(b"".join([a.ljust(LENGTH, b"\xff") for a in after]), np.uint8).reshape(-1, LENGTH),
              np.frombuffer(b"".join([b[::-1].ljust(BEFORE, b"\xff") for b in before]), np.uint8).reshape(-1, BEFORE))
    (order_after, shared_after), (order_before, shared_before) = map(sorted_suffixes, tables)
    count = len(before)
    most, fewest = np.full(count, -1), np.full(count, -1)
    class_after, class_before = np.empty(count, np.int64), np.empty(count, np.int64)
    for back in range(BEFORE + 1):
        class_after[order_after] = np.cumsum(shared_after < LENGTH - back)
        class_before[order_before] = np.cumsum(shared_before < back) if back else 0
        both = class_before * (count + 1) + class_after
        sorted_ = np.sort(both)
        twice = sorted_[1:][sorted_[1:] == sorted_[:-1]]
        again = copies > 1
        if len(twice):
            again = again | (twice[np.minimum(np.searchsorted(twice, both), len(twice) - 1)] == both)
        again &= (left >= back) & (right >= LENGTH - back)
        most[again] = back
        fewest[again & (fewest < 0)] = back
    return most, fewest


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from surroundings sorted by anchor."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        places: dict[tuple[bytes, bytes], list] = {}
        for _, before, after, ids, ats in rows:
            places.setdefault((before, after), []).append((ids, ats))
        copies = np.array([sum(len(ids) for ids, _ in v) for v in places.values()])
        out: tuple[list, list, list] = [], [], []
        if rows:
            most, fewest = repeated_range([k[0] for k in places], [k[1] for k in places], copies)
            for far, near, found in zip(most.tolist(), fewest.tolist(), places.values()):
                for ids, ats in found if far >= 0 else ():
                    out[0].extend(ids)
                    out[1].extend([at - far for at in ats])
                    out[2].extend([at - near + LENGTH for at in ats])
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32())],
                                          names=["row", "start", "end"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if len(held) >= CHUNK and row[0] != held[-1][0]:
                yield solve(held)
                held = []
            held.append(row)
    yield solve(held)


def keyed_stretches(batches: Iterator[pa.RecordBatch], stretches: Callable[[int, int, int], Iterable[tuple]]) -> Iterator[pa.RecordBatch]:
    """One row with a 128-bit key for each stretch of text that ``stretches`` names at the places of a batch.

    The key also covers where the anchor lies in it: one stretch around two
    anchors is no repetition.
    """
    schema = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("whole", pa.bool_()), ("key", pa.binary())])
    for batch in small_batches(batches, "text", 1 << 20):
        out: list[list] = [[] for _ in schema]
        for text, row, places in zip(*(batch.column(c).to_pylist() for c in ("text", "row", "places"))):
            for place in places:
                for start, end, whole in stretches(place, len(text)):
                    key = xxhash.xxh3_128_digest(text[start:end], seed=place["at"] - start)
                    for column, value in zip(out, (row, place["at"], start, end, whole, key)):
                        column.append(value)
            if len(out[0]) > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)
                out = [[] for _ in schema]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)


def surroundings(place: dict, length: int) -> Iterator[tuple[int, int, bool]]:
    """All that 200-byte strings around an anchor can cover, and its halves: from 84 bytes before, and to 85 behind."""
    at = place["at"]
    yield max(0, at - BEFORE), min(length, at + LENGTH), True
    if at >= HALF:
        yield at - HALF, at + ANCHOR, False
    if length - at > LENGTH - HALF:
        yield at, at + LENGTH - HALF + 1, False


def strings_around(place: dict, length: int) -> Iterator[tuple[int, int, bool]]:
    """The 200-byte strings that hold a repeated half (from ``start`` to ``end``) of an anchor's surroundings."""
    for start in range(max(0, place["end"] - LENGTH), min(place["start"], length - LENGTH) + 1):
        yield start, start + LENGTH, False


def found_again(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with its count ``n``.

    Keys that hold over a thousandth of the rows, at most a thousand of
    them, are broadcast, so that no task gets all rows of one.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    limit = rows.count() // FREQUENT_KEYS
    frequent = F.broadcast(counts.where(F.col("n") > limit))
    rest = rows.join(frequent, key, "left_anti").join(counts.where(F.col("n") <= limit), key)
    return rows.join(frequent, key).unionByName(rest)


def counted_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Spans to remove around frequent anchors, without bringing their places together."""
    schema = "row long, at int, start int, end int, whole boolean, key binary"

    def repeats(places: DataFrame, stretches: Callable) -> DataFrame:
        keyed = texts.join(places, "row").select("text", "row", "places").mapInArrow(lambda b: keyed_stretches(b, stretches), schema)
        return found_again(staged(keyed, "stretches"), "key")

    # Both halves hold the anchor; equal surroundings at the edge of a text may be as short as one string.
    around = staged(repeats(places, surroundings).groupBy("row", "at").agg(
        F.max(F.when(F.col("whole"), F.struct("n", "key"))).alias("whole"), F.min("start").alias("first"), F.max("end").alias("last"),
        F.collect_list(F.struct("n", "at", "start", "end")).alias("halves")), "surroundings")
    # Where all surroundings occur again, other places may still share a part of them: those with a half that occurs more often.
    # One of the equal places then stands for all.
    shared = F.filter("halves", lambda half: half["n"] > F.coalesce("whole.n", F.lit(0)))
    partly = around.select("row", "at", "whole.key", shared.alias("halves")).where(F.size("halves") > 0)
    one = partly.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("row", "at", "halves")).alias("one")).select("one.row", "one.halves")
    halves = partly.where("key IS NULL").select("row", "halves").unionByName(one)
    halves = staged(halves.groupBy("row").agg(F.flatten(F.collect_list("halves")).alias("places")), "halves")
    strings = repeats(halves, strings_around).groupBy("row", "at").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return around.where("whole IS NOT NULL").select("row", F.col("first").alias("start"), F.col("last").alias("end")).unionByName(strings.drop("at"))


def without_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the union of the spans, and that union as maximal runs."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    edges = [0, *[x for run in runs for x in run], len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]), runs


def cut_out(text: str, spans: str) -> Column:
    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done = [without_spans(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
        removed = [[{"start": a, "end": b} for a, b in runs] for _, runs in done]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array(removed, pa.list_(span))],
                                          names=["kept", "removed"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str | Column = "text", most_places: int = MOST_PLACES) -> DataFrame:
    """Remove every byte covered by a 200-byte string that starts more than once in the table.

    Returns the id, ``n_bytes``, ``kept`` (the remaining bytes, which may
    end inside a character) and ``removed`` (maximal runs as byte
    positions, end exclusive).  All copies are removed, none is spared.
    Strings never reach across texts.  A missing text is empty; texts under
    200 bytes stay.  Ids must be whole numbers and different, since they say
    where a passage lies.  An empty table gives an empty result.  Anchors
    with more than ``most_places`` places are decided by counting, with the
    same result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row"), text_or_empty(text).cast("binary").alias("text"))
    found = staged(texts.mapInArrow(anchor_rows, "anchor long, row long, at int"), "anchors")
    frequent = F.col("n") > most_places
    places = found_again(found, "anchor").groupBy("row").agg(
        F.collect_list(F.when(~frequent, F.col("at"))).alias("positions"), F.collect_list(F.when(frequent, F.struct("at"))).alias("places"))
    places = staged(places, "anchor-places")
    # All uses of the texts need them dealt by id in the same way, so that they are shuffled once.
    around = texts.join(places.select("row", "positions"), "row", "left").select("text", "row", "positions").mapInArrow(
        context_rows, "before binary, after binary, rows array<long>, ats array<int>")
    around = around.select(F.xxhash64(F.substring("after", 1, ANCHOR)).alias("anchor"), "*")
    spans = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated_spans, "row long, start int, end int")
    # Stored by itself, so that Spark knows its size and can spare the texts another shuffle where it is small.
    counted = staged(places.where(F.size("places") > 0).select("row", "places"), "frequent-places")
    spans = spans.unionByName(counted_spans(texts, counted))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, "row", "left").select("row", F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "spans").alias("cut"))
    return cut.select(F.col("row").alias(id_col), "n_bytes", "cut.kept", "cut.removed")

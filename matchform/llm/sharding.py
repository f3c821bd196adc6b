"""Sharding by balanced label propagation.

Documents start spread evenly over the shards.  In each round a document
with linked documents elsewhere asks to move to the shard that holds most
of them, and moves only by changing places with a document there: first
with unlinked ones, then with linked ones that want to go the other way.
Every exchange keeps the number of rows in each shard, so the quotas hold
at any time while fewer and fewer links are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.common import staged, text_or_empty

BUCKETS = 1024


def numbered(df: DataFrame, groups: list[str], key: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no task more than a bucket of a group.

    Rows are dealt to hash buckets of ``key``; the rows before a bucket
    come from the counts of at most ``BUCKETS`` buckets per group.
    """
    spread = df.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
    by = [*groups, "__bucket"]
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy(*by).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = offsets.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows")
    within = F.row_number().over(Window.partitionBy(*by).orderBy(key)) - 1
    return (spread.withColumn("__within", within).join(offsets, by)
            .withColumn(name, (F.col("__before") + F.col("__within")).cast("long")).drop("__bucket", "__within", "__before"))


def wanted_moves(rows: DataFrame) -> DataFrame:
    """Where linked documents want to go: ``link``, ``shard`` and ``target``, only where they differ.

    A shard without unlinked documents has no room and draws nobody.  Its
    own documents gather in a shard with room, unless they are too many for
    it, so a group larger than a shard fills one after the other.
    """
    held = rows.where("linked").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    room = rows.where(~F.col("linked")).groupBy("shard").agg(F.count(F.lit(1)).alias("room"))
    held = held.join(room, "shard", "left")
    # Equal counts are ordered by a hash, so that a group agrees on one shard but groups differ.
    shard = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard", "room")
    best = held.groupBy("link").agg(F.sort_array(F.collect_list(shard), asc=False).alias("shards"))
    own = held.join(best, "link")
    own = own.withColumn("best", F.get(F.filter("shards", lambda s: s["room"].isNotNull()), F.lit(0)))
    stays = F.col("room").isNull() & (F.col("n") > F.col("best.room"))
    return own.where(~stays).select("link", "shard", F.col("best.shard").alias("target")).where("target != shard")


def exchanges(rows: DataFrame) -> DataFrame:
    """New shards of the rows that change places in one round, as ``row`` and ``moved_to``."""
    movers = rows.where("linked").join(wanted_moves(rows), ["link", "shard"])
    movers = numbered(movers.select("row", F.col("shard").alias("origin"), F.col("target").alias("shard")), ["shard"], "row", "turn")
    free = numbered(rows.where(~F.col("linked")).select(F.col("row").alias("free_row"), "shard"), ["shard"], "free_row", "turn")
    pairs = movers.join(free, ["shard", "turn"])
    return pairs.select(F.explode(F.array(F.struct(F.col("row"), F.col("shard").alias("moved_to")),
                                          F.struct(F.col("free_row").alias("row"), F.col("origin").alias("moved_to")))).alias("m")).select("m.*")


def swaps(rows: DataFrame, turn: int) -> DataFrame:
    """New shards of linked documents that change places with each other, as ``row`` and ``moved_to``.

    Each group gathers in the shard that holds most of it; ``turn`` decides
    anew between equal ones, so that groups split alike choose different
    sides and can help each other.  Both groups of an exchange gain.
    """
    held = rows.where("linked").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    target = F.max_by("shard", F.struct("n", F.xxhash64("link", "shard", F.lit(turn)))).alias("target")
    movers = rows.where("linked").join(held.groupBy("link").agg(target, F.count(F.lit(1)).alias("parts")).where("parts > 1"), "link")
    movers = numbered(movers.where("shard != target").select("row", "shard", "target"), ["shard", "target"], "row", "turn")
    partners = movers.select(F.col("shard").alias("target"), F.col("target").alias("shard"), "turn")
    return movers.join(partners, ["shard", "target", "turn"]).select("row", F.col("target").alias("moved_to"))


def moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    return rows.join(moves, "row", "left").withColumn("shard", F.coalesce("moved_to", "shard")).drop("moved_to")


def balanced_shards(docs: DataFrame, link: Column, shards: int = 8, rounds: int = 8, keep: list[str] | None = None) -> DataFrame:
    """Put documents into shards whose row counts differ by one at most, linked ones together where they fit.

    Args:
        link: documents with equal values are linked; a missing value links to nothing.
        rounds: at most so many rounds of exchanges with unlinked documents.
            Exchanges between linked ones go on until none is left that helps both.
        keep: columns to return (all by default).

    Returns the kept columns and a struct ``place`` with ``shard`` (from 0)
    and ``slot`` (from 0 in each shard, without gaps).  Repeated rows are
    placed one by one.  An empty table gives an empty result.
    """
    names = docs.columns if keep is None else keep
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept"), link.alias("link"),
                              F.monotonically_increasing_id().alias("row")), "shard-rows")
    groups = rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = numbered(rows.select("row", "link"), [], "row", "at")
    placed = (placed.join(groups, "link", "left")
              .select("row", "link", F.col("n").isNotNull().alias("linked"), (F.col("at") % shards).cast("int").alias("shard")))
    placed = staged(placed, "shard-start")
    for _ in range(rounds):
        moves = staged(exchanges(placed), "shard-moves")
        if moves.isEmpty():
            break
        placed = staged(moved(placed, moves), "shard-round")
    # Every exchange brings two groups closer together, so this ends.
    turn = 0
    while not (moves := staged(swaps(placed, turn), "shard-moves")).isEmpty():
        placed = staged(moved(placed, moves), "shard-round")
        turn += 1
    slots = numbered(placed.select("row", "shard"), ["shard"], "row", "slot")
    return (rows.join(slots, "row")
            .select(*[F.col("kept").getField(c).alias(c) for c in names], F.struct("shard", "slot").alias("place")))


def text_link(text: str | Column) -> Column:
    """Links equal texts; a missing text equals an empty one."""
    return F.unhex(F.md5(text_or_empty(text)))

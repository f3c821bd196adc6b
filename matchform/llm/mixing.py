"""Mixing sources to target weights by hash thresholds.

Every row has a fixed pseudo-random position given by a hash of its key.
For each source, sizes are summed in hash buckets, the bucket in which the
source's budget runs out is found from the running sum, and only that
bucket is divided further.  What remains is one threshold per source, so
choosing the rows is a filter: nothing is sorted and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.common import staged

LEVEL_BITS = 12
LEVELS = 4
HASH_BITS = LEVEL_BITS * LEVELS


def hash_position(*keys: str | Column) -> Column:
    """Position of a row in [0, 2^48), fixed by its key columns."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` in turn."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (turn + 1).cast("int")))


def capped_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share the summed sizes of all sources by weight, none above ``max_repeats`` times its size.

    ``sources`` has ``source_size`` and ``weight`` per source.  What a
    capped source cannot take is shared again by weight among the others,
    which ends at ``min(cap, level * weight)`` for one common level.  With
    sources ordered by cap per weight, the level is the first at which the
    next source stays below its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy(F.lit(1))
    by_ratio = everything.orderBy("ratio", F.col("cap"), F.col("weight"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    return (sources.withColumn("cap", cap)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
            .withColumn("target", F.least(F.col("cap"), F.col("level") * F.col("weight")))
            .drop("cap", "ratio", "level"))


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the hash position below which sizes add up to its budget.

    ``rows`` has ``source``, ``size`` and ``position``; ``budgets`` has
    ``source`` and ``budget``.  Each level sums sizes in 4,096 buckets of
    the range still open, so a source holding most rows costs each task
    one partial sum per bucket.  At the last level the boundary bucket is
    taken or left, whichever ends nearer the budget.
    """
    open_range = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        shift = HASH_BITS - LEVEL_BITS * (level + 1)
        part = rows.select("source", "size", F.shiftright("position", shift).alias("bucket"))
        if level:
            edge = open_range.select(F.col("source").alias("s"), F.col("prefix").alias("p"))
            part = part.join(edge, F.col("source").eqNullSafe(F.col("s"))
                             & (F.shiftright("bucket", LEVEL_BITS) == F.col("p"))).drop("s", "p")
        sums = part.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("size").over(upto)).withColumnRenamed("source", "s")
        # The boundary is the first bucket whose running sum passes what is left of the budget.
        passed = F.when(F.col("upto") > F.col("left"), F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"), "size"))
        found = (open_range.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
                 .groupBy("source", "left", "prefix").agg(F.min(passed).alias("edge")))
        after = F.shiftleft(F.col("prefix") + 1, LEVEL_BITS)  # no bucket passes: all of the range is taken
        open_range = found.select("source", (F.col("left") - F.coalesce(F.col("edge.before"), F.lit(0))).alias("left"),
                                  F.coalesce(F.col("edge.bucket"), after).alias("prefix"),
                                  F.col("edge.size").alias("edge_size"))
        if level < LEVELS - 1:
            open_range = open_range.drop("edge_size")
    take_edge = F.coalesce(F.col("left") * 2 >= F.col("edge_size"), F.lit(False)).cast("long")
    return open_range.select("source", (F.col("prefix") + take_edge).alias("threshold"))


def source_plan(rows: DataFrame, weights: tuple[float, ...], max_repeats: int = 3) -> DataFrame:
    """Per source: its size, its target, how often each row is taken, and the threshold of one more.

    ``rows`` has ``source``, ``size`` and ``position`` and is read several
    times, so it should be a stored table.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = capped_targets(cyclic_weights(totals, weights), max_repeats)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats)))
    plan = staged(plan.withColumn("repeats", F.coalesce(whole, F.lit(0)).cast("int")), "mix-targets")
    budgets = plan.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    cuts = budget_thresholds(rows, budgets).withColumnRenamed("source", "s")
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def mix_documents(docs: DataFrame, size: Column, weights: tuple[float, ...], max_repeats: int = 3,
                  id_col: str = "doc_id", source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Say how often each document enters a mix whose sources follow target weights.

    Args:
        docs: documents with an id and a source; other columns may have any name.
        size: what is mixed, for example the word count.
        weights: given in turn to the sources in code point order, a missing source last.
        max_repeats: no document is taken more often, and no source exceeds so many times its size.
        keep: columns to return (all by default).

    Returns the kept columns and one struct ``mix`` with ``size``,
    ``source_size``, ``target``, ``copies`` (0: left out) and ``taken``
    (size times copies).  Missing sources form one source.  Rows with equal
    ids are taken or left together; empty documents are harmless.  An empty
    table gives an empty result.
    """
    sized = staged(docs.select(F.col(source_col).cast("string").alias("source"), size.cast("long").alias("size"),
                               hash_position(id_col).alias("position")), "mix-sizes")
    plan = staged(source_plan(sized, weights, max_repeats), "mix-plan")
    names = keep if keep is not None else docs.columns
    facts = plan.select(F.struct("source", "source_size", "target", "repeats", "threshold").alias("__plan"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("__row"), F.col(source_col).cast("string").alias("__source"),
                       size.cast("long").alias("__size"), hash_position(id_col).alias("__position"))
    joined = rows.join(facts, F.col("__source").eqNullSafe(F.col("__plan.source")))
    copies = F.col("__plan.repeats") + (F.col("__position") < F.col("__plan.threshold")).cast("int")
    copies = F.least(copies, F.lit(max_repeats))
    mix = F.struct(F.col("__size").alias("size"), F.col("__plan.source_size").alias("source_size"),
                   F.col("__plan.target").alias("target"), copies.alias("copies"),
                   (F.col("__size") * copies).alias("taken"))
    return joined.select(*[F.col("__row").getField(c).alias(c) for c in names], mix.alias("mix"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    taken = mixed.where(F.col("mix.copies") > 0)
    return (taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix"))

"""Exact search for the highest inner products by pivot elimination.

Distances of every vector to a set of pivots are computed once.  By the
triangle inequality, two vectors are at least as far apart as their
distances to any pivot differ, which bounds their inner product from
above.  Candidates are scored in the order of that bound, and a query
stops where no later candidate can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.common import staged

PIVOTS = 32
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096


def scaled(vector: str, scale: float) -> Column:
    """Components as floor(scale * x); null for a vector that is missing or holds a missing or non-finite component."""
    whole = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(whole, lambda x: F.floor(x * scale).cast("double")))


def pivot_table(vectors: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """Add each vector's distances to the pivots of its dimension.

    The pivots are the vectors whose ids have the smallest hashes: a number
    fixed by the parameter, whatever the size of the table.
    """
    order = Window.partitionBy("dims").orderBy(F.xxhash64("id"), "id")
    chosen = vectors.select("id", "vector", F.size("vector").alias("dims")).withColumn("at", F.row_number().over(order)).where(F.col("at") <= pivots)
    chosen = {dims: np.array(list(rows["vector"])) for dims, rows in chosen.toPandas().groupby("dims")}

    @F.pandas_udf("array<double>")
    def distances(column: pd.Series) -> pd.Series:
        return pd.Series([np.sqrt(((chosen[len(v)] - v) ** 2).sum(axis=1)) if len(v) else np.zeros(1) for v in column])

    return vectors.withColumn("distances", distances("vector"))


def best_in_block(query: tuple, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, table: np.ndarray, k: int, room: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of one query in a block, ties to smaller ids.

    ``table`` holds one row of distances for each pivot.  ``room`` is more
    than the bounds can lose to rounding, so that every possible tie is kept.
    """
    own, vector, distances = query
    gap, apart = np.zeros_like(norms), np.empty_like(norms)
    for pivot, distance in zip(table, distances):  # row by row, to stay in the processor's cache
        np.abs(np.subtract(pivot, distance, out=apart), out=apart)
        np.maximum(gap, apart, out=gap)
    bound = (vector @ vector + norms - gap * gap) / 2
    order = np.argsort(-bound)
    chosen, scores, at, step = np.empty(0, np.int64), np.empty(0, norms.dtype), 0, max(4 * k, 128)
    while at < len(order):
        least = scores[-1] if len(scores) == k else -np.inf
        if bound[order[at]] + room < least:
            break
        part = order[at:at + step]
        new = vectors.take(part, axis=0) @ vector
        better = (new >= least) & (ids[part] != own)
        chosen, scores = np.concatenate((chosen, part[better])), np.concatenate((scores, new[better]))
        best = np.lexsort((ids[chosen], -scores))[:k]
        chosen, scores, at, step = chosen[best], scores[best], at + step, 2 * step
    return ids[chosen], scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: Column | None = None,
                       pivots: int = PIVOTS) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product.

    Args:
        is_query: which rows are queries; every row is a candidate.
        vector: whole-numbered components as an array of doubles, so that scores are exact.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    to the smaller id.  Rows with a missing id or vector take no part, a
    query is not its own result, and vectors of different lengths are never
    compared.  Repeated ids are separate candidates.  An empty table gives
    an empty result.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), (F.col("vector") if vector is None else vector).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null and vector is not null")
    table = staged(pivot_table(staged(usable, "vectors"), pivots), "pivot-distances")
    count = table.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    across, down = -(-count["n"] // CANDIDATE_BLOCK) or 1, -(-count["q"] // QUERY_BLOCK) or 1
    # Every query block meets every candidate block once; rows are dealt to blocks evenly by hash.
    dims, spread = F.size("vector").alias("dims"), F.xxhash64("id")
    candidates = table.select("id", "vector", "distances", dims, F.pmod(spread, F.lit(across)).alias("c"),
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))).alias("q"))
    queries = table.where("asks").select("id", "vector", "distances", dims, F.pmod(spread, F.lit(down)).alias("q"),
                                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))).alias("c"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> Iterator[pd.DataFrame]:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        ids, block, asking = held["id"].to_numpy(), np.array(list(held["vector"])), np.array(list(asked["vector"]))
        table, asking_table = np.array(list(held["distances"])).T, np.array(list(asked["distances"]))
        norms = (block ** 2).sum(axis=1)
        reach = max(norms.max(), (asking ** 2).sum(axis=1).max(), table.max() ** 2, asking_table.max() ** 2)
        # Whole numbers below 2^24 are exact in single precision, and no partial sum of a score exceeds the largest norm.
        number = np.float32 if reach < 2 ** 24 else np.float64
        room = 0.5 + 8 * float(np.finfo(number).eps) * reach
        block, asking, norms, asking_table = (x.astype(number) for x in (block, asking, norms, asking_table))
        table = np.ascontiguousarray(table, dtype=number)
        found = []
        for own, vector, own_distances in zip(asked["id"], asking, asking_table):
            best, scores = best_in_block((own, vector, own_distances), ids, block, norms, table, k, room)
            found.append(np.column_stack((np.full(len(best), own), best, scores.astype(np.int64))))
        return pd.DataFrame(np.concatenate(found), columns=names)

    by = ["dims", "q", "c"]
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

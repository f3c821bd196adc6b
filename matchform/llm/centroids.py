"""Clusters of whole-numbered vectors around centroids, assigned by Orchard's search.

Every centroid has a list of the others, nearest first.  A vector goes
through the list of the best centroid it knows.  Where it finds a closer
one it goes on in that one's list, and it stops at the first entry more
than twice as far away as its centroid: by the triangle inequality nothing
behind can be closer.  Each task sums the vectors of its clusters, so what
is shuffled depends on the number of centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import staged

BLOCK = 8192
# Squared distances of up to 1,024 such components fit in 64 bits.
LARGEST = 1 << 25


def whole_components(vector: str, scale: float, dims: int) -> Column:
    """Components as floor(scale * x); null unless there are ``dims`` of them, none missing or non-finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) == dims) & finite, F.transform(x, lambda v: F.floor(v * scale)))


class OrchardSearch:
    """Nearest centroids of many vectors at once, ties to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = self.squared(centroids[:, None], centroids[None])
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    @staticmethod
    def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        gap = a - b
        return np.einsum("...i,...i->...", gap, gap)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's centroid."""
        n = len(vectors)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = self.squared(vectors, self.centroids[0])
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[:, 0] = True
        open_ = np.arange(n)
        while len(open_):
            # The next entry in the list of each vector's present centroid.
            other = self.lists[best[open_], place[open_]]
            place[open_] += 1
            near = self.apart[best[open_], other] <= 4 * distance[open_]
            open_, other = open_[near], other[near]
            new = ~seen[open_, other]
            row, other = open_[new], other[new]
            seen[row, other] = True
            found = self.squared(vectors[row], self.centroids[other])
            closer = (found < distance[row]) | (found == distance[row]) & (other < best[row])
            row, other = row[closer], other[closer]
            best[row], distance[row], place[row] = other, found[closer], 0
            open_ = open_[place[open_] < len(self.centroids)]
        return best, distance


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by floor(sum / count) of its vectors; one without vectors stays."""
    search = OrchardSearch(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block in blocks(batches):
            cluster, _ = search.nearest(block)
            for k in np.unique(cluster):
                total[k] += block[cluster == k].sum(axis=0)
            count += np.bincount(cluster, minlength=len(count))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(count)), "n": count, "total": list(total)})

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
    exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(20,0)")) for i in range(centroids.shape[1])]
    result = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).where("n > 0").collect():
        result[row["cluster"]] = [int(x) // row["n"] for x in row["total"]]
    return result


def cluster_vectors(vectors: DataFrame, vector: Column, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    id_col: str = "vec_id") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``clusters`` centroids.

    Args:
        vector: whole-numbered components of one length, null for rows that take no part (see ``whole_components``).
        seed: the first centroids are the vectors whose ids, written after
            the seed and a colon, have the smallest SHA-256 digests.

    Returns two tables: each vector's id with its ``cluster`` and squared
    ``distance``, and each centroid's ``cluster``, ``centroid``, ``size`` and
    ``inertia`` (the sum of its vectors' distances).  Everything is exact.
    Fewer vectors than ``clusters`` give fewer centroids, an empty table
    none.  Repeated rows count one by one; a row without an id is assigned
    but never a first centroid.  Components of ``LARGEST`` or more in size
    raise an error, since distances would no longer fit in 64 bits.
    """
    spark = vectors.sparkSession
    held = staged(vectors.select(F.col(id_col).alias("id"), vector.cast("array<long>").alias("vector")).where("vector is not null"), "vectors")
    most = held.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    if most >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST}, found {most}")
    first = (held.where("id is not null").withColumn("digest", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
             .orderBy("digest", "vector").limit(clusters).collect())
    results = "cluster int, distance long"
    if not first:
        return (held.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0),
                spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = moved(held, centroids)
    search = OrchardSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches):
            cluster, distance = search.nearest(block)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_col, "cluster", "distance"])

    assigned = staged(held.mapInArrow(assign, f"`{id_col}` {held.schema['id'].dataType.simpleString()}, {results}"), "vector-clusters")
    summed = {r["cluster"]: (r["size"], int(r["inertia"])) for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    rows = [(k, c.tolist(), *summed.get(k, (0, 0))) for k, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(rows, "cluster int, centroid array<long>, size long, inertia long")

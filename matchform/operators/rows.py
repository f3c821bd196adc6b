"""Row selection: latest row per key, copies, per-group limits and ranks.

Per-group limits are written as ``row_number``/``dense_rank`` filters, which
Spark plans as ``WindowGroupLimit`` on both sides of the shuffle: each map
task keeps at most ``n`` rows per key before anything is exchanged, so a
key holding a large share of the rows is cut down before it reaches a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Rows that tie on ``keys`` and ``order_col`` are required to be copies,
    so which one survives does not change the result.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows equal in ``keys``, which are known to be copies."""
    return df.dropDuplicates(list(keys))


def first_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
            position: str | None = None) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order``.

    With ``position`` set, the 0-based position within the group is kept
    under that name.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) <= n)
    if position:
        return out.withColumn(position, (F.col(_RN) - 1).cast("int")).drop(_RN)
    return out.drop(_RN)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position within each ``keys`` group; ties are broken by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(name) <= k)


def null_order(c: Column, descending: bool, nulls: str) -> Column:
    """Sort key with explicit null placement (``"first"`` or ``"last"``)."""
    if nulls not in ("first", "last"):
        raise ValueError(f"nulls must be 'first' or 'last', not {nulls!r}")
    if descending:
        return c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls == "first" else c.asc_nulls_last()



def explode_array(df: DataFrame, keep: Sequence[str], array: Column | str, name: str = "_e",
                  position: str | None = None) -> DataFrame:
    """One row per element of ``array`` (none for a null or empty array), keeping ``keep``.

    Written with ``posexplode_outer`` and a filter on the generated position:
    for a plain ``explode`` Spark infers a ``size(array) > 0`` filter and
    pushes it below the projections that compute the array, copying a costly
    computation (page parsing) into the predicate.
    """
    arr = F.col(array) if isinstance(array, str) else array
    out = df.select(*keep, F.posexplode_outer(arr).alias("_pos", name)).where(F.col("_pos").isNotNull())
    if position:
        return out.select(*keep, F.col("_pos").cast("int").alias(position), name)
    return out.select(*keep, name)


def rows_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, selected through a generator.

    A plain filter on a column computed by costly expressions (page
    parsing) is pushed below the projections with the expressions copied
    into the predicate, so they run again.  Selecting through a generator
    keeps the predicate above the computed columns.
    """
    packed = F.struct(*columns)
    kept = F.when(condition, F.array(packed))
    out = explode_array(df, [], kept, name="_row")
    return out.select("_row.*")

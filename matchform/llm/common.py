"""Helpers shared by the text operators: text expressions and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.sources.sinks import delete_at_exit, shared_dir

# Words end at the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for a missing one."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later uses read the stored rows instead of computing them again, also
    after an executor is lost.  The folder is new for each call and goes
    when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each (one row at least)."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, int(rows * limit / max(batch.column(column).nbytes, 1)))
        for at in range(0, rows, step):
            yield batch.slice(at, step)

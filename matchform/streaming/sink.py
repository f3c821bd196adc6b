"""Upserted Parquet tables fed by Structured Streaming micro-batches.

A stream job reads a raw table as a file stream and hands each
micro-batch to ``foreachBatch``.  The batch is merged into a Parquet table
partitioned by a few columns: only the partitions the batch touches are
read, merged with the batch by a rule that is idempotent and independent
of arrival order (greatest version wins, copies collapse), stored
beside the table and written back with a dynamic partition overwrite,
which the next run finishes if this one stops halfway.

Replaying a micro-batch after a failure therefore gives the same table,
and the stream's checkpoint (offsets of the files already read) makes a
restart resume exactly where the last committed batch ended.  The cost
of a batch grows with the partitions it touches, not with the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from matchform.sources.tables import table_path

BatchFn = Callable[[DataFrame, int], None]
PENDING = "-pending"  # beside a table: merged partitions on their way into it


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder or file this process created itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``<root>/<name>.parquet`` as a file stream with the table's schema.

    A table stored as one file is streamed from its folder with a file name
    filter (a file stream needs a folder); a table stored as a folder is
    streamed whole, picking up new part files as they land.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    # By default, files much older than the newest are ignored; a late file must count whatever its date.
    reader = spark.readStream.schema(schema).option("maxFileAge", "1000000d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


class UpsertTable:
    """A Parquet table replaced partition by partition.

    ``schema`` lists every stored column, the partition columns included.
    """

    def __init__(self, path: str, schema: StructType, partition_cols: list[str]):
        self.path = path
        self.schema = schema
        self.partition_cols = partition_cols

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows (empty before the first batch), columns in schema order."""
        try:
            stored = spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        return stored.select(*self.schema.fieldNames())

    def touched(self, spark: SparkSession, partitions: DataFrame) -> DataFrame:
        """Stored rows of the given partitions only.

        The semi-join on partition columns lets dynamic partition pruning
        skip the folders of every other partition.
        """
        return self.read(spark).join(partitions.distinct(), self.partition_cols, "left_semi")

    def replace(self, merged: DataFrame) -> None:
        """Write ``merged`` over the partitions it holds rows for.

        ``merged`` was computed from the stored table, so it is first
        written whole to a folder beside it and copied from there.  That
        folder goes only after the copy: should the job stop while
        partitions are being replaced, :meth:`recover` copies them again.
        """
        spark = merged.sparkSession
        pending = f"{self.path}{PENDING}/{uuid.uuid4().hex}"
        merged.select(*self.schema.fieldNames()).write.parquet(pending)
        self._copy(spark, pending)
        # Without its success file a folder is never copied again, even if it is removed only in part.
        remove_own_folder(spark, f"{pending}/_SUCCESS")
        remove_own_folder(spark, pending)

    def _copy(self, spark: SparkSession, pending: str) -> None:
        (spark.read.schema(self.schema).parquet(pending).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_cols)
         .parquet(self.path))

    def recover(self, spark: SparkSession) -> None:
        """Finish a replacement that an earlier run wrote whole but may not have copied whole.

        Call it before a stream starts.  The earlier run's folder is marked
        as copied and left in place.
        """
        root, fs = _hadoop_path(spark, f"{self.path}{PENDING}")
        for status in fs.listStatus(root) if fs.exists(root) else []:
            folder = status.getPath().toString()
            done, _ = _hadoop_path(spark, f"{folder}/_COPIED")
            if fs.exists(_hadoop_path(spark, f"{folder}/_SUCCESS")[0]) and not fs.exists(done):
                self._copy(spark, folder)
                fs.create(done).close()


def run_stream(source: DataFrame, apply_batch: BatchFn, checkpoint: str, processing_time: str | None = None):
    """Feed ``source`` to ``apply_batch`` with a checkpoint at ``checkpoint``.

    Without ``processing_time`` the stream processes everything available
    and stops (a catch-up run that can be scheduled); with it the stream
    keeps running and the query handle is returned.
    """
    writer = source.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()

"""Writing result tables.

Tables live under a warehouse folder, one Parquet table per name.  Whole
tables are replaced by a Spark overwrite, which removes the old files
first, so a job stopped in between has to run again; slice writes use dynamic
partition overwrite, so a rerun (or a rerun after a failed job) replaces
exactly the partitions it produces and leaves every other slice alone.

The warehouse defaults to a folder under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

WAREHOUSE_SUBDIR = "matchform-warehouse"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none (a local session, as in tests), the SQL
    warehouse folder is used instead and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{base}/matchform-checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def default_warehouse(spark: SparkSession, data_dir: str | None = None) -> str:
    """Warehouse folder for jobs reading ``data_dir``, under the shared dir.

    Different inputs get different warehouses so their tables never mix.
    """
    root = f"{shared_dir(spark)}/{WAREHOUSE_SUBDIR}"
    if data_dir is None:
        return root
    place = data_dir if ":/" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{root}/{os.path.basename(data_dir.rstrip('/')) or 'data'}-{tag}"


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def overwrite_table(df: DataFrame, warehouse: str, name: str, slice_cols: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` whole and return it read back from storage.

    ``slice_cols`` stores it in the layout of :func:`overwrite_slices`, for a
    table that is also written slice by slice.

    Reading back cuts the lineage: later steps see the stored table, not a
    recomputation of the plan.
    """
    path = table_location(warehouse, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if slice_cols:
        writer.partitionBy(*slice_cols).parquet(path)
        return read_slices(df.sparkSession, warehouse, name, df.schema)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_slices(df: DataFrame, warehouse: str, name: str, slice_cols: list[str]) -> DataFrame:
    """Replace only the ``slice_cols`` partitions that ``df`` holds rows for.

    Other partitions of the table stay as they are.  The stored table keeps
    the column order of ``df`` when read back.
    """
    path = table_location(warehouse, name)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*slice_cols).parquet(path))
    return read_slices(df.sparkSession, warehouse, name, df.schema)


def replace_slices(df: DataFrame, covered: DataFrame, warehouse: str, name: str, slice_cols: list[str]) -> DataFrame:
    """Replace every slice in ``covered``, also those that ``df`` has no rows for.

    A dynamic overwrite leaves slices without new rows as they are.  Where
    there are such, the table is written whole, from the rows of all other
    slices and the new ones.
    """
    stored = overwrite_slices(df, warehouse, name, slice_cols)
    emptied = covered.select(*slice_cols).distinct().join(df.select(*slice_cols).distinct(), slice_cols, "left_anti")
    left = stored.join(emptied, slice_cols, "left_semi")
    if left.isEmpty():
        return stored
    return overwrite_table(stage_table(stored.join(emptied, slice_cols, "left_anti"), name), warehouse, name, slice_cols)


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(warehouse, name))


def read_slices(spark: SparkSession, warehouse: str, name: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with the types and column order of ``schema``.

    Giving the schema keeps partition values typed as written (a league code
    made of digits stays text) instead of inferred from folder names.
    """
    stored = spark.read.schema(schema).parquet(table_location(warehouse, name))
    return stored.select(*[F.col(c) for c in schema.fieldNames()])


def slice_counts(df: DataFrame, table_name: str, slice_cols: list[str]) -> DataFrame:
    """One row per slice of a stored table: its name, slice keys and row count."""
    return (df.groupBy(*slice_cols).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(table_name).alias("table_name"), *slice_cols, "rows"))


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage after costly work (page parsing) so that every later
    use reads the stored rows instead of recomputing them, and a lost
    executor re-reads files instead of re-parsing.  Each call writes a new
    folder under ``<shared dir>/matchform-stage``, which goes when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/matchform-stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop remove a folder that this application wrote when the application ends."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(location)


def jdbc_ready(df: DataFrame) -> DataFrame:
    """List and struct columns as compact JSON text, for databases without array types.

    Order and non-ASCII text are kept; other columns (dates included) are
    unchanged.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Replace each named table in a SQL database through Spark's JDBC writer.

    Writes no index column; list columns go as JSON text.
    """
    for name, df in tables.items():
        jdbc_ready(df).write.mode("overwrite").jdbc(url, name, properties=properties or {})

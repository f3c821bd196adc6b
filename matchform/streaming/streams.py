"""Streaming upserts: raw rows applied to their tables as they arrive.

Four streams, each a file stream of a raw table whose micro-batches are
merged into an :class:`~matchform.streaming.sink.UpsertTable`:

* appearances: one current row per (player_id, match_id), greatest
  ``loaded_at`` winning, late corrections included;
* player season lines from league pages and fixture lists from team
  pages: per URL only its newest good fetch (by ``fetched_at``, not by
  arrival) decides; an invalid newest fetch removes the URL's rows and is
  kept as its quarantine entry;
* team form: each team's last ``last_n`` distinct matches are kept, and
  the form of every team a batch touches is recomputed from them.

Every merge rule is idempotent and independent of arrival order, so the
table after all rows have arrived equals the batch job over the whole
input, however the rows were split into micro-batches, and replaying a
batch after a failure changes nothing.

Page tables store one *head row* per URL (``_head`` true) beside its data
rows: the fetch time of the fetch in use and, for an invalid one, the
reason.  Heads let a later batch tell a newer fetch from an older one
arriving late, even for a page that yields no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from matchform.functions.pages import LEAGUE_PLAYERS_SCRIPT, TEAM_FIXTURES_SCRIPT
from matchform.operators.rows import latest_per_key
from matchform.plans import team_form as tf
from matchform.plans.ingest import (
    FIXTURE_FIELDS, PLAYER_LINE_FIELDS, PLAYER_TABLE_COLUMNS, exploded, page_payload, stage_records,
)
from matchform.plans.players import APPEARANCE_COLUMNS
from matchform.sources.archive import latest_pages
from matchform.streaming.sink import UpsertTable, run_stream, stream_table

# Buckets (by key hash) inside each season partition: a batch rewrites only
# the buckets it touches, and a league or team with many rows is spread
# over several partitions instead of one.
DEFAULT_BUCKETS = 32
BUCKET = "_bucket"

PAGE_META = [
    StructField("_url", StringType()), StructField("_head", BooleanType()),
    StructField("_reason", StringType()), StructField("_fetched_at", TimestampNTZType()),
]

STREAM_FIXTURE_COLUMNS = (["season", "team", "match_seq"] + [f.name for f in FIXTURE_FIELDS] + ["updated_at"])


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


# --- appearances --------------------------------------------------------------

def _int() -> IntegerType:
    return IntegerType()


def apply_appearances(table: UpsertTable, buckets: int) -> Callable[[DataFrame, int], None]:
    """Merge a batch of appearance rows: the greatest ``loaded_at`` per (player_id, match_id)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*APPEARANCE_COLUMNS, bucket_of("player_id", "match_id", buckets=buckets).alias(BUCKET))
        rows = latest_per_key(rows, ["player_id", "match_id"], "loaded_at")
        current = table.touched(spark, rows.select(BUCKET))
        merged = latest_per_key(current.unionByName(rows), ["player_id", "match_id"], "loaded_at")
        table.replace(merged)

    return apply


def appearances_view(table: UpsertTable, spark: SparkSession) -> DataFrame:
    return table.read(spark).select(*APPEARANCE_COLUMNS)


# --- page tables ----------------------------------------------------------------

class PageStream(NamedTuple):
    """How one kind of page becomes rows of an upserted table."""

    kind: str
    columns: list[str]
    partition_cols: list[str]
    keys: Callable[[DataFrame], list[Column]]         # key and partition columns from the URL keys
    stage: Callable[[DataFrame, list[str]], DataFrame]  # pages -> per-page error and records
    rows: Callable[[DataFrame], DataFrame]              # staged pages -> data rows (``columns``)


def _league_stage(pages: DataFrame, keep: list[str]) -> DataFrame:
    return stage_records(page_payload(pages, LEAGUE_PLAYERS_SCRIPT, keep), PLAYER_LINE_FIELDS, keep)


def _league_rows(staged: DataFrame) -> DataFrame:
    rows = exploded(staged, ["url", "fetched_at", "league", "season"])
    return rows.withColumn("updated_at", F.col("fetched_at"))


def _team_stage(pages: DataFrame, keep: list[str]) -> DataFrame:
    return stage_records(page_payload(pages, TEAM_FIXTURES_SCRIPT, keep), FIXTURE_FIELDS, keep)


def _team_rows(staged: DataFrame) -> DataFrame:
    rows = exploded(staged, ["url", "fetched_at", "season", "team", BUCKET], position="match_seq")
    return rows.withColumn("updated_at", F.col("fetched_at"))


def player_season_pages() -> PageStream:
    return PageStream("league", PLAYER_TABLE_COLUMNS, ["season", "league"],
                      lambda p: [F.col("league"), F.col("season")], _league_stage, _league_rows)


def fixture_pages(buckets: int = DEFAULT_BUCKETS) -> PageStream:
    return PageStream("team", STREAM_FIXTURE_COLUMNS, ["season", BUCKET],
                      lambda p: [F.col("season"), F.col("team"), bucket_of("team", buckets=buckets).alias(BUCKET)],
                      _team_stage, _team_rows)


def page_table_schema(spark: SparkSession, spec: PageStream, sample_rows: DataFrame) -> StructType:
    fields = {f.name: f for f in sample_rows.schema.fields}
    data = [fields[c] for c in spec.columns]
    extra = [StructField(BUCKET, _int())] if BUCKET in spec.partition_cols else []
    return StructType(data + extra + PAGE_META)


def _page_rows_schema(spark: SparkSession, spec: PageStream, archive_schema: StructType) -> DataFrame:
    """An empty DataFrame with the data row columns and types of ``spec``."""
    empty = spark.createDataFrame([], archive_schema)
    pages = _keyed(latest_pages(empty, spec.kind), spec)
    return spec.rows(spec.stage(pages, _keep(spec)))


def _keyed(pages: DataFrame, spec: PageStream) -> DataFrame:
    pages = pages.withColumnRenamed("key", "team") if spec.kind == "team" else pages
    return pages.select("url", "fetched_at", "html", "kind", *spec.keys(pages))


def _keep(spec: PageStream) -> list[str]:
    keys = ["league", "season"] if spec.kind == "league" else ["season", "team", BUCKET]
    return ["url", "fetched_at", "kind"] + keys


def apply_pages(table: UpsertTable, spec: PageStream) -> Callable[[DataFrame, int], None]:
    """Merge a batch of page fetches: per URL the newest good fetch wins."""
    names = table.schema.fieldNames()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fetched = _keyed(latest_pages(batch, spec.kind), spec)
        current = table.touched(spark, fetched.select(*spec.partition_cols))
        heads = current.where(F.col("_head")).select(F.col("_url").alias("url"), F.col("_fetched_at").alias("_seen"))
        # Only fetches newer than the one in use are parsed; a repeat or an
        # older fetch arriving late changes nothing.
        newer = (fetched.join(heads, "url", "left")
                 .where(F.col("_seen").isNull() | (F.col("fetched_at") > F.col("_seen"))).drop("_seen"))
        staged = spec.stage(newer, _keep(spec)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            data = spec.rows(staged).select(
                *[F.col(c) for c in names if not c.startswith("_") or c == BUCKET],
                F.col("url").alias("_url"), F.lit(False).alias("_head"),
                F.lit(None).cast("string").alias("_reason"), F.col("fetched_at").alias("_fetched_at"))
            head_cols = set(spec.partition_cols) | {"season", "team", "league"}
            head = staged.select(
                *[(F.col(c) if c in head_cols and c in staged.columns else F.lit(None)).cast(
                    table.schema[c].dataType).alias(c) for c in names if not c.startswith("_") or c == BUCKET],
                F.col("url").alias("_url"), F.lit(True).alias("_head"),
                F.col("error").alias("_reason"), F.col("fetched_at").alias("_fetched_at"))
            replaced = staged.select(F.col("url").alias("_url"))
            kept = current.join(replaced, "_url", "left_anti")
            merged = kept.unionByName(data.select(*names)).unionByName(head.select(*names))
            table.replace(merged)
        finally:
            staged.unpersist()

    return apply


def page_rows_view(table: UpsertTable, spec: PageStream, spark: SparkSession) -> DataFrame:
    return table.read(spark).where(~F.col("_head")).select(*spec.columns)


def page_quarantine_view(table: UpsertTable, spark: SparkSession) -> DataFrame:
    """URLs whose newest good fetch is invalid, with the reason."""
    rows = table.read(spark).where(F.col("_head") & F.col("_reason").isNotNull())
    return rows.select(F.col("_url").alias("url"), F.col("_reason").alias("reason"),
                       F.col("_fetched_at").alias("fetched_at"))


# --- team form ------------------------------------------------------------------

RECENT_MATCH_COLUMNS = tf.MATCH_KEYS + ["h_a", "xG", "xGA", "xpts"]


def apply_team_form(recent: UpsertTable, form: UpsertTable, last_n: int, venue_weight: float,
                    buckets: int) -> Callable[[DataFrame, int], None]:
    """Keep each team's last ``last_n`` distinct matches and rebuild the form of the teams touched.

    The last ``last_n`` matches of (kept matches + new rows) are the last
    ``last_n`` of every row seen, so the kept rows are all the state a team
    needs, and a late row with a lower ``match_seq`` never displaces them.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RECENT_MATCH_COLUMNS, bucket_of("league", "team", buckets=buckets).alias(BUCKET))
        touched = rows.select("season", BUCKET)
        current = recent.touched(spark, touched)
        both = current.unionByName(rows)
        kept = (tf.keep_last_matches(both.drop(BUCKET), last_n)
                .withColumn(BUCKET, bucket_of("league", "team", buckets=buckets)))
        recent.replace(kept)
        stored = recent.touched(spark, touched)
        rebuilt = tf.team_form(stored.drop(BUCKET), last_n, venue_weight)
        form.replace(rebuilt.withColumn(BUCKET, bucket_of("league", "team", buckets=buckets)))

    return apply


# --- runs -------------------------------------------------------------------------

class StreamRun(NamedTuple):
    """Where a stream keeps its table and its checkpoint."""

    table_dir: str
    checkpoint: str


def stream_layout(warehouse: str, name: str) -> StreamRun:
    base = f"{warehouse.rstrip('/')}/streams/{name}"
    return StreamRun(f"{base}/table", f"{base}/checkpoint")


def run_appearances(spark: SparkSession, data_dir: str, run: StreamRun, files_per_trigger: int | None = None,
                    buckets: int = DEFAULT_BUCKETS, processing_time: str | None = None) -> UpsertTable:
    source = stream_table(spark, data_dir, "appearances", files_per_trigger)
    schema = StructType([source.schema[c] for c in APPEARANCE_COLUMNS] + [StructField(BUCKET, _int())])
    # Only by a hash of the key: a correction may move a match to another season.
    table = UpsertTable(f"{run.table_dir}/appearances", schema, [BUCKET])
    table.recover(spark)
    run_stream(source, apply_appearances(table, buckets), run.checkpoint, processing_time)
    return table


def run_pages(spark: SparkSession, data_dir: str, run: StreamRun, spec: PageStream,
              files_per_trigger: int | None = None, processing_time: str | None = None) -> UpsertTable:
    source = stream_table(spark, data_dir, "page_archive", files_per_trigger)
    sample = _page_rows_schema(spark, spec, source.schema)
    table = UpsertTable(f"{run.table_dir}/{spec.kind}", page_table_schema(spark, spec, sample),
                        spec.partition_cols)
    table.recover(spark)
    run_stream(source, apply_pages(table, spec), run.checkpoint, processing_time)
    return table


def run_team_form(spark: SparkSession, data_dir: str, run: StreamRun, last_n: int = 6, venue_weight: float = 1.0,
                  files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS,
                  processing_time: str | None = None) -> UpsertTable:
    source = stream_table(spark, data_dir, "team_matches", files_per_trigger)
    bucket = [StructField(BUCKET, _int())]
    recent = UpsertTable(f"{run.table_dir}/recent_matches",
                         StructType([source.schema[c] for c in RECENT_MATCH_COLUMNS] + bucket), ["season", BUCKET])
    empty = spark.createDataFrame([], StructType([source.schema[c] for c in RECENT_MATCH_COLUMNS]))
    form_schema = StructType(list(tf.team_form(empty, last_n, venue_weight).schema.fields) + bucket)
    form = UpsertTable(f"{run.table_dir}/team_form", form_schema, ["season", BUCKET])
    recent.recover(spark)
    form.recover(spark)
    run_stream(source, apply_team_form(recent, form, last_n, venue_weight, buckets), run.checkpoint,
               processing_time)
    return form

"""Streaming upserts: rows split over several files, newest first, with repeats and a restart.

Each stream, once every file has arrived, must equal the batch job over
the union of the files.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform import jobs
from matchform.plans import ingest as ig
from matchform.plans import players as pl
from matchform.plans import team_form as tf
from tests.conftest import data_dir
from tests.compare import assert_same_rows

AS_OF = "2025-01-24 12:00:00"


def write_parts(spark: SparkSession, df: DataFrame, root: str, name: str, order_col: str, parts: int = 3) -> list:
    """Write ``df`` as ``parts`` files under ``<root>/<name>.parquet/``, the newest rows first.

    Every other row is also repeated in a later file.  Returns the part
    folders in arrival order, for tests that add them one at a time.
    """
    order = Window.orderBy(F.col(order_col).desc_nulls_last(), *[F.col(c) for c in df.columns[:2]])
    ranked = df.withColumn("_p", F.ntile(parts).over(order))
    folders = []
    for p in range(1, parts + 1):
        part = ranked.where(F.col("_p") == p).drop("_p")
        if p > 1:
            # Repeats of rows that already arrived in the first file.
            first = ranked.where(F.col("_p") == 1).drop("_p")
            part = part.unionByName(first.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == p % 2))
        folders.append(write_one_file(part, os.path.join(root, f"{name}.parquet"), f"part{p}.parquet", p))
    return folders


def write_one_file(df: DataFrame, folder: str, file_name: str, arrival: int) -> str:
    """Write ``df`` as the single file ``folder/file_name``, stamped to arrive ``arrival``-th."""
    tmp = tempfile.mkdtemp(prefix="matchform-stream-part-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    [written] = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, file_name)
    os.replace(os.path.join(tmp, written), target)
    os.utime(target, (1_700_000_000 + arrival, 1_700_000_000 + arrival))
    return target


def staged_input(spark: SparkSession, name: str, folder: str, order_col: str) -> tuple[str, DataFrame]:
    root = tempfile.mkdtemp(prefix="matchform-stream-in-")
    src = spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))
    write_parts(spark, src, root, name, order_col)
    return root, src


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_appearances_stream_equals_latest(spark, folder):
    root, src = staged_input(spark, "appearances", folder, "loaded_at")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    got = jobs.stream_appearances_latest(spark, root, wh, files_per_trigger=1)
    assert_same_rows(got.collect(), pl.appearances_latest(src).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_team_form_stream_equals_batch(spark, folder):
    root, src = staged_input(spark, "team_matches", folder, "match_seq")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    got = jobs.stream_team_form(spark, root, wh, files_per_trigger=1)
    assert_same_rows(got.collect(), tf.team_form(src).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_player_season_stream_equals_ingest(spark, folder):
    root, src = staged_input(spark, "page_archive", folder, "fetched_at")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    got = jobs.stream_player_seasons(spark, root, wh, files_per_trigger=1)
    want = ig.ingest_player_seasons(src, AS_OF).rows
    # The stream stamps rows with the fetch time of the page used.
    assert_same_rows(got.drop("updated_at").collect(), want.drop("updated_at").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fixture_stream_equals_crawl(spark, folder):
    root, src = staged_input(spark, "page_archive", folder, "fetched_at")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    got = jobs.stream_fixture_updates(spark, root, wh, files_per_trigger=1)
    want = ig.crawl_fixtures(src).rows
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_restart_resumes_without_loss_or_doubling(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "appearances.parquet"))
    staging = tempfile.mkdtemp(prefix="matchform-stream-parts-")
    folders = write_parts(spark, src, staging, "appearances", "loaded_at")
    root = tempfile.mkdtemp(prefix="matchform-stream-in-")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    table_dir = os.path.join(root, "appearances.parquet")
    os.makedirs(table_dir)
    for path in folders:
        # A new file lands, then the stream is started again from its checkpoint.
        os.replace(path, os.path.join(table_dir, os.path.basename(path)))
        got = jobs.stream_appearances_latest(spark, root, wh, files_per_trigger=1)
    want = pl.appearances_latest(src)
    assert_same_rows(got.collect(), want.collect())
    # A run with nothing new leaves the table as it is.
    again = jobs.stream_appearances_latest(spark, root, wh)
    assert again.count() == want.count()


def test_late_older_fetch_and_invalid_newest_fetch(spark):
    import datetime as dt
    from tests.test_pages import ARCHIVE_SCHEMA, page, payload_script

    url = "https://xg.example.net/league/AA/2024"
    lines = [{"id": "7", "player_name": "A", "games": 1, "time": 90, "goals": 0, "xG": 0.5, "assists": 0,
              "xA": 0.1, "shots": 2, "key_passes": 1, "yellow_cards": 0, "red_cards": 0, "position": "F",
              "team_title": "Ash", "xGChain": 0.2, "xGBuildup": 0.1}]
    good = page([payload_script([]), payload_script({}), payload_script(lines)])
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    root = tempfile.mkdtemp(prefix="matchform-stream-in-")
    wh = tempfile.mkdtemp(prefix="matchform-stream-wh-")
    # Made-up fetches: the newest (day 3) is valid, day 2 is a broken page,
    # and the oldest (day 1) arrives last.
    arrivals = [[(url, t[2], 200, good)], [(url, t[1], 200, "<html>broken</html>")],
                [(url, t[0], 200, good.replace("\\x22A\\x22", "\\x22B\\x22"))], [(url, t[2], 200, good)]]
    for i, rows in enumerate(arrivals):
        write_one_file(spark.createDataFrame(rows, ARCHIVE_SCHEMA), os.path.join(root, "page_archive.parquet"),
                       f"part{i}.parquet", i)
    got = jobs.stream_player_seasons(spark, root, wh, files_per_trigger=1).collect()
    assert [(r.league, r.id, r.player_name, r.updated_at) for r in got] == [("AA", "7", "A", t[2])]

"""Merged and replaced tables hold exactly the rows they should, also after a stop halfway."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchform import jobs
from matchform.plans import crawl as cr
from matchform.plans import ingest as ig
from matchform.plans import model as mo
from matchform.sources.sinks import overwrite_slices, overwrite_table
from matchform.streaming.sink import PENDING, UpsertTable
from tests.conftest import data_dir
from tests.test_pages import ARCHIVE_SCHEMA, T0, page, payload_script


def test_a_valid_page_without_fixtures_clears_its_team(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/fixtures.parquet")
    team, season = stored.select("team", "season").orderBy("team", "season").first()
    url = f"https://xg.example.net/team/{team.replace(' ', '%20')}/{season}"
    # Made-up page: an empty fixture list.
    archive = spark.createDataFrame([(url, T0, 200, page([payload_script([]), "b", payload_script([])]))], ARCHIVE_SCHEMA)
    merged = cr.merge_crawl_fixtures(stored, archive, "2025-01-24 12:00:00").rows
    cleared = (F.col("team") == team) & (F.col("season") == season)
    assert merged.where(cleared).count() == 0
    assert merged.count() == stored.where(~cleared).select("team", "match_id").distinct().count() > 0


def test_rosters_that_lack_a_field_are_not_quarantined(spark):
    # Made-up rosters: one without most fields, one that is no list of records.
    short = page(["a", "b", payload_script([{"id": "7", "player_name": "Zoë", "xG": 3, "xA": 2}])])
    rows = [("https://xg.example.net/team/Ash/2024", T0, 200, short),
            ("https://xg.example.net/team/Birch/2024", T0, 200, page(["a", "b", payload_script(5)]))]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    assert [r.url.split("/")[-2] for r in ig.roster_quarantine(archive).collect()] == ["Birch"]
    assert [r.team for r in ig.roster_shortlist(archive, 2024).collect()] == ["Ash"]


def test_whole_and_slice_writes_share_a_layout(spark, tmp_path):
    keys, place = ["league", "season"], str(tmp_path)
    rows = lambda *r: spark.createDataFrame(r, "league string, season int, n int")
    overwrite_slices(rows(("A", 2023, 1), ("B", 2024, 2)), place, "t", keys)
    assert overwrite_table(rows(("A", 2024, 3), ("07", 2024, 4)), place, "t", keys).count() == 2
    both = overwrite_slices(rows(("A", 2024, 5)), place, "t", keys)
    assert {tuple(r) for r in both.collect()} == {("A", 2024, 5), ("07", 2024, 4)}


def test_an_interrupted_replacement_is_finished(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "k int, part int").schema
    table = UpsertTable(str(tmp_path / "t"), schema, ["part"])
    rows = lambda *r: spark.createDataFrame(r, schema)
    table.replace(rows((1, 0), (2, 1)))

    def stop(self, spark, pending):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "_copy", stop)
        try:
            table.replace(rows((1, 0), (3, 0)))
        except RuntimeError:
            pass
    assert table.read(spark).count() == 2
    table.recover(spark)
    assert {r.k for r in table.read(spark).collect()} == {1, 2, 3}
    table.replace(rows((4, 0)))
    table.recover(spark)  # what was copied once is not copied over newer rows
    assert {r.k for r in table.read(spark).collect()} == {2, 4}
    assert len(list((tmp_path / f"t{PENDING}").iterdir())) == 1


def test_only_players_of_the_season_are_scored(spark):
    # Made-up appearances: two players with eight matches each, one of them long gone.
    rows = [(p, m + 100 * p, year, dt.date(year, 9, m + 1), 0.1 * m, 0.1) for p, year in ((1, 2022), (2, 2024)) for m in range(8)]
    played = spark.createDataFrame(rows, "player_id long, match_id long, season int, date date, xG double, xA double")
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/appearances.parquet").limit(0)
    types = {f.name: f.dataType for f in empty.schema}
    played = empty.unionByName(played.select(*[F.col(c).cast(types[c]) for c in played.columns]), allowMissingColumns=True)
    unfitted = mo.XTotalModel(None, None, None, 0, None)
    assert mo.score_players(played, unfitted).count() == 2
    assert [int(r.player_id) for r in mo.score_players(played, unfitted, 2024).collect()] == [2]


def test_jobs_take_a_season_and_read_merged_tables(spark, tmp_path):
    folder, place = data_dir("sf0.001"), str(tmp_path)
    merged = jobs.merge_crawl_team_history(spark, folder, place)
    form = jobs.team_form(spark, place, place)
    assert form.count() == merged.select("league", "season", "team").distinct().count() > 0
    earlier = jobs.player_recent_matches(spark, folder, place, season=2023)
    wanted = spark.read.parquet(f"{folder}/player_seasons.parquet").where("season = 2023")
    assert "season" not in earlier.columns
    assert earlier.join(wanted, earlier.player_id == wanted.id, "left_anti").count() == 0

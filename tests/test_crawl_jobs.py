"""Crawl, audit and forecast jobs on small made-up tables with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchform import jobs
from matchform.functions.pages import is_json
from matchform.functions.records import parse_records
from matchform.plans import audit, crawl, forecast, ratings
from matchform.plans import fixtures as fx
from matchform.plans import ingest as ig
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_pages import ARCHIVE_SCHEMA, LINES, T0, league_page, page, payload_script

AS_OF = "2025-01-24 12:00:00"
SITE = "https://xg.example.net"
MATCH = "league string, season int, team string, match_seq int, h_a string, xG double, xGA double, xpts double, result string"
FIXTURE = ("league string, season int, team string, match_id long, datetime timestamp_ntz, is_result boolean, side string, home_team string, "
           "away_team string, goals_home long, goals_away long, xgoals_home double, xgoals_away double, updated_at timestamp_ntz, match_seq int")


def fixture(match_id: int, home: str, away: str, day: int, played: bool) -> list[tuple]:
    """Both sides' rows of one match."""
    when = dt.datetime(2024, 9, 1) + dt.timedelta(days=day)
    return [("AA", 2024, team, match_id, when, played, side, home, away, None, None, None, None, T0, day) for team, side in ((home, "h"), (away, "a"))]


def test_a_value_of_25_million_characters_is_read(spark):
    long = F.concat(F.lit('[{"id":"'), F.repeat(F.lit("x"), 25_000_000), F.lit('"}]'))
    text = spark.range(1).select(F.when(F.col("id") >= 0, long).alias("t"))
    assert text.select(is_json("t")).first()[0]
    assert text.select(F.length(parse_records(F.col("t"))[0]["id"])).first()[0] == 25_000_000


# Made-up log of one player, who appears once.
LOG = [{"id": "100", "date": "2024-09-01", "h_team": "Ash", "a_team": "Birch", "time": "90", "xG": "0.5", "xA": "0.1", "goals": "1", "assists": "0",
        "key_passes": "2", "shots": "3"}]


def crawl_of(player_page: tuple, lines=LINES[:1]) -> list[tuple]:
    history = [{"h_a": "h", "xG": 1.0, "xGA": 0.5, "npxG": 1.0, "npxGA": 0.5, "scored": 2, "missed": 0, "xpts": 2.5, "result": "w"}]
    league = page(["a", payload_script({"1": {"id": "1", "title": "Ash", "history": history}}), payload_script(lines)])
    return [(f"{SITE}/league/AA/2024", T0, 200, league), (f"{SITE}/team/Ash/2024", T0, 200, page([payload_script([]), "b", payload_script([])])),
            (f"{SITE}/player/7", T0, *player_page)]


def test_a_crawl_without_player_pages_leaves_no_old_recent_matches(spark, tmp_path):
    good = (200, page(["a", "b", "c", payload_script(LOG)]))
    for name, player in (("first", good), ("second", (503, "<html>busy</html>"))):
        spark.createDataFrame(crawl_of(player), ARCHIVE_SCHEMA).write.parquet(str(tmp_path / name / "page_archive.parquet"))
    counts = []
    for name in ("first", "second", "first"):
        rows = jobs.ingest_crawl(spark, str(tmp_path / name), str(tmp_path / "warehouse")).collect()
        counts.append({r.table_name: r.rows for r in rows})
    assert counts[0] == counts[2] == {"player": 1, "player_recent_matches": 1, "team_past_matches": 1}
    assert counts[1] == {"player": 1, "team_past_matches": 1}


def test_missing_pages_are_found_without_the_html(spark):
    archive = spark.createDataFrame(crawl_of((503, "busy")), ARCHIVE_SCHEMA)
    keys = spark.createDataFrame([(f"{SITE}/player/{i}",) for i in (7, 8)], "url string")
    staged = ig._pages_for(keys, archive, "player").select("url")
    missing = ig._keys_without_page(keys, spark.createDataFrame(staged.collect(), "url string"), archive, "player")
    assert {(r.url[-1], r.reason, r.fetched_at) for r in missing.collect()} == {("7", "fetch_failed", T0), ("8", "missing_page", None)}
    archive.write.mode("overwrite").parquet(path := f"{spark.conf.get('spark.sql.warehouse.dir')}/narrow-archive")
    plan = ig._keys_without_page(keys, keys, spark.read.parquet(path), "player")._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan


def test_refreshed_tables_give_the_report_and_stay_the_same(spark, tmp_path):
    wh = str(tmp_path)
    first = jobs.refresh_warehouse(spark, data_dir("sf0.001"), wh).collect()
    tables = {n: spark.read.parquet(f"{wh}/{n}.parquet").count() for n in ("team_matches", "fixtures", "player_seasons", "appearances")}
    assert first and all(tables.values())
    assert_same_rows(first, jobs.fixture_picks(spark, wh).collect())
    # The merged tables and the same crawl again, in place.
    spark.read.parquet(f"{data_dir('sf0.001')}/page_archive.parquet").write.parquet(f"{wh}/page_archive.parquet")
    assert_same_rows(jobs.refresh_warehouse(spark, wh, wh).collect(), first)
    assert tables == {n: spark.read.parquet(f"{wh}/{n}.parquet").count() for n in tables}


def test_only_revised_values_of_common_matches_move_the_form(spark):
    crawled = crawl_of((503, None))
    archive = spark.createDataFrame(crawled, ARCHIVE_SCHEMA)
    same = ("AA", 2024, "Ash", 0, "h", 1.0, 0.5, 2.5, "w")
    other = [("AA", 2024, "Ash", 1, "a", 9.0, 9.0, 1.0, "d"), ("AA", 2024, "Birch", 0, "a", 1.0, 1.0, 1.0, "d")]
    impact = lambda rows: audit.xg_revision_impact(spark.createDataFrame(rows, MATCH), archive, AS_OF).collect()
    assert [(r.team, r.matches, r.revised, r.defending_change) for r in impact([same, same, *other])] == [("Ash", 1, 0, None)]  # no match away
    assert [(r.matches, r.revised) for r in impact([same[:5] + (1.2,) + same[6:]])] == [(1, 1)]


def test_forecast_agrees_with_every_possible_season_end(spark):
    history = spark.createDataFrame([("AA", 2024, "Ash", 0, "h", 2.0, 0.5, 2.0, "w"), ("AA", 2024, "Birch", 0, "a", 0.5, 2.0, 0.4, "l"),
                                     ("AA", 2024, "Birch", 1, "h", 1.1, 1.0, 1.4, "d"), ("AA", 2024, "Cedar", 0, "a", 1.0, 1.1, 1.3, "d"),
                                     ("AA", 2024, "Cedar", 0, "a", 1.0, 1.1, 1.3, "d")], MATCH)
    rows = fixture(1, "Ash", "Birch", 0, True) + fixture(2, "Birch", "Cedar", 1, True)
    rows += fixture(3, "Cedar", "Ash", 2, False) + fixture(4, "Ash", "Birch", 3, False) + fixture(5, "Birch", "Cedar", 4, False)
    fixtures = spark.createDataFrame(rows, FIXTURE)
    chances = forecast.match_chances(forecast.open_matches(fixtures), history).collect()
    titles, expected = dict.fromkeys(("Ash", "Birch", "Cedar"), 0.0), dict.fromkeys(("Ash", "Birch", "Cedar"), 0.0)
    for ends in product("hda", repeat=len(chances)):
        points, p = {"Ash": 3, "Birch": 1, "Cedar": 1}, 1.0
        for end, m in zip(ends, chances):
            p *= {"h": m.home, "d": m.draw, "a": 1 - m.home - m.draw}[end]
            points[m.home_team] += {"h": 3, "d": 1, "a": 0}[end]
            points[m.away_team] += {"h": 0, "d": 1, "a": 3}[end]
        first = [t for t, n in points.items() if n == max(points.values())]
        for team, n in points.items():
            expected[team] += p * n
            titles[team] += p * (team in first) / len(first)
    found = {r.team: r for r in forecast.season_forecast(fixtures, history).collect()}
    assert {t: (r.points, r.matches_left) for t, r in found.items()} == {"Ash": (3, 2), "Birch": (1, 2), "Cedar": (1, 2)}
    assert sum(r.title_probability for r in found.values()) == pytest.approx(1, abs=1e-9)
    for team, r in found.items():
        assert r.expected_points == pytest.approx(expected[team], abs=1e-9)
        assert r.title_probability == pytest.approx(titles[team], abs=0.01)
    assert forecast.season_forecast(fixtures.where("is_result"), history).count() == 0


def test_chances_follow_poisson_goals():
    found = forecast.outcome_chances(pd.Series([0.0, 1.0]), pd.Series([0.0, 0.0]))
    assert np.allclose(found, [[0, 1], [1 - np.exp(-1), np.exp(-1)]])


def test_thousands_of_teams_in_many_groups_are_rated(spark):
    pick = np.random.default_rng(1)
    rows = [("CPD", 2024, f"{g}-{i}", f"{g}-{j}", 2, float(pick.normal())) for g in range(600) for i in range(10) for j in range(i)]
    pairs = pd.DataFrame(rows, columns=["league", "season", "home_team", "away_team", "n", "margin_sum"])
    rated = ratings.solve_season(pairs)
    rating = rated.set_index("team")["rating"]
    assert len(rated) == 6000 and (rated["matches"] == 18).all()
    assert rating.groupby(rating.index.str.split("-").str[0]).sum().abs().max() < 1e-9
    own = pd.concat([pairs.assign(team=pairs.home_team, other=pairs.away_team, m=pairs.margin_sum),
                     pairs.assign(team=pairs.away_team, other=pairs.home_team, m=-pairs.margin_sum)])
    mean = (own["m"] + own["n"] * own["other"].map(rating)).groupby(own["team"]).sum() / 18
    assert (mean - rating).abs().max() < 1e-9


SHORT = "player_id string, player_name string, team string, xTotal double, days_since_last_match long"


def test_squad_picks_take_the_lowest_or_highest_active_players(spark):
    rows = [(str(i), f"p{i}", "Ash", float(i), 3) for i in range(5)] + [("9", "idle", "Ash", 0.0, 15), ("6", "none", "Ash", None, 3), ("7", "x", "Oak", 1.0, 1)]
    short = spark.createDataFrame(rows, SHORT)
    for c in ("xG", "xA", "goals", "assists", "avg_minutes_played"):
        short = short.withColumn(c, F.lit(1.0))
    short = short.withColumn("oldest_match", F.current_date()).withColumn("latest_match", F.current_date())
    outlook = spark.createDataFrame([(2024, "Ash", 1, 3.5, 2.5), (2024, "Oak", 21, 1.0, 1.0), (2023, "Oak", 1, 1.0, 1.0)],
                                    "season int, team string, rank int, sum_of_defence_against double, attacking_rating double")
    picks = lambda which: {r.player_id: (r.sum_of_defence_against, r.attacking_rating) for r in crawl.squad_picks(short, outlook, 2024, pick=which).collect()}
    assert picks("lowest") == dict.fromkeys(["0", "1", "6"], (3.5, 2.5))
    assert picks("highest") == dict.fromkeys(["4", "3", "2"], (3.5, 2.5))


def test_missing_totals_rank_first_or_last(spark):
    outlook = spark.createDataFrame([("AA", 2024, "Ash", 1.0), ("AA", 2024, "Oak", None), ("AA", 2024, "Elm", 2.0)],
                                    "league string, season int, team string, overall_opponent_defending_rating double")
    order = lambda nulls: [r.team for r in fx.easiest_fixtures(outlook, nulls).orderBy("rank").collect()]
    assert order("first") == ["Oak", "Elm", "Ash"] and order("last") == ["Elm", "Ash", "Oak"]


def test_shortlist_changes_compare_crawled_leagues_only(spark):
    lines = [LINES[0], dict(LINES[0], id="11", player_name="Stays"), dict(LINES[0], id="12", player_name="Few games", games="3")]
    archive = spark.createDataFrame(crawl_of((200, page([])), lines), ARCHIVE_SCHEMA)
    stored = [("9", "Leaves", 9, "AA", 2024), ("11", "Stays", 5, "AA", 2024), ("12", "Few games", 4, "AA", 2024),
              ("10", "Other league", 9, "BB", 2024), ("13", "Other season", 9, "AA", 2023), ("14", "Never listed", 2, "AA", 2024)]
    seasons = spark.createDataFrame([(*r, 3.0, 1.0, "Ash") for r in stored],
                                    "id string, player_name string, games long, league string, season int, xG double, xA double, team_title string")
    changes = {tuple(r) for r in crawl.shortlist_changes(seasons, archive, 2024).collect()}
    assert changes == {("AA", "7", LINES[0]["player_name"], "added"), ("AA", "9", "Leaves", "dropped"), ("AA", "12", "Few games", "dropped")}

"""Schedule-adjusted ratings against an independent constrained least-squares solve."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.plans import ratings as ra
from tests.conftest import data_dir

FIXTURE_SCHEMA = ("league string, season int, team string, match_id bigint, datetime timestamp_ntz, "
                  "is_result boolean, side string, home_team string, away_team string, goals_home bigint, "
                  "goals_away bigint, xgoals_home double, xgoals_away double, updated_at timestamp_ntz, "
                  "match_seq int")
T = dt.datetime(2024, 9, 1)


def both_sides(league, match_id, home, away, xh, xa, played=True, loaded=T):
    common = dict(league=league, season=2024, match_id=match_id, datetime=T, is_result=played, home_team=home,
                  away_team=away, goals_home=None, goals_away=None, xgoals_home=xh, xgoals_away=xa,
                  updated_at=loaded, match_seq=0)
    return [dict(common, team=home, side="h"), dict(common, team=away, side="a")]


def constrained_solve(matches, teams, groups):
    """KKT system: least squares with one zero-sum constraint per group."""
    idx = {t: i for i, t in enumerate(teams)}
    rows, rhs = [], []
    for home, away, margin in matches:
        r = np.zeros(len(teams))
        r[idx[home]], r[idx[away]] = 1.0, -1.0
        rows.append(r)
        rhs.append(margin)
    a, b = np.array(rows), np.array(rhs)
    c = np.array([[1.0 if t in g else 0.0 for t in teams] for g in groups])
    k = len(groups)
    kkt = np.block([[2 * a.T @ a, c.T], [c, np.zeros((k, k))]])
    sol = np.linalg.solve(kkt, np.concatenate([2 * a.T @ b, np.zeros(k)]))
    return dict(zip(teams, sol[:len(teams)]))


def test_ratings_match_constrained_solve(spark):
    rows = []
    group_a = [("A", "B", 1.5, 0.5), ("B", "C", 0.75, 1.0), ("C", "A", 0.25, 2.0), ("A", "C", 1.0, 1.0)]
    group_b = [("D", "E", 2.0, 0.25), ("E", "D", 1.0, 1.5)]
    for i, (h, a, xh, xa) in enumerate(group_a + group_b):
        rows += both_sides("L1", 100 + i, h, a, xh, xa)
    # A repeated load of one match, a correction loaded later, an unplayed
    # match and one without expected goals: none of them adds a match.
    rows += both_sides("L1", 100, "A", "B", 1.5, 0.5)
    rows += both_sides("L1", 101, "B", "C", 9.0, 9.0, loaded=T - dt.timedelta(days=1))
    rows += both_sides("L1", 200, "A", "E", None, None, played=False)
    rows += both_sides("L1", 201, "B", "D", None, 1.0)
    got = {r.team: r for r in ra.schedule_adjusted_ratings(spark.createDataFrame(rows, FIXTURE_SCHEMA)).collect()}
    matches = [(h, a, xh - xa) for h, a, xh, xa in group_a + group_b]
    want = constrained_solve(matches, ["A", "B", "C", "D", "E"], [{"A", "B", "C"}, {"D", "E"}])
    assert set(got) == set(want)
    for team, rating in want.items():
        assert got[team].rating == pytest.approx(rating, rel=1e-6, abs=1e-6)
    assert {t: r.matches for t, r in got.items()} == {"A": 3, "B": 2, "C": 3, "D": 2, "E": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_are_mean_margin_plus_opponent(spark, folder):
    fixtures = spark.read.parquet(os.path.join(data_dir(folder), "fixtures.parquet"))
    ratings = ra.schedule_adjusted_ratings(fixtures)
    m = ra.played_matches(fixtures)
    sides = m.select("league", "season", F.col("home_team").alias("team"), F.col("away_team").alias("opp"),
                     F.col("margin")).unionByName(
        m.select("league", "season", F.col("away_team").alias("team"), F.col("home_team").alias("opp"),
                 (-F.col("margin")).alias("margin")))
    opp = ratings.select("league", "season", F.col("team").alias("opp"), F.col("rating").alias("opp_rating"))
    means = (sides.join(opp, ["league", "season", "opp"]).groupBy("league", "season", "team")
             .agg(F.avg(F.col("margin") + F.col("opp_rating")).alias("mean"), F.count(F.lit(1)).alias("n")))
    rows = means.join(ratings, ["league", "season", "team"]).collect()
    assert len(rows) == ratings.count() > 0
    for r in rows:
        assert r.rating == pytest.approx(r.mean, abs=1e-6) and r.matches == r.n

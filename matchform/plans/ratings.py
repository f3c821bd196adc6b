"""Schedule-adjusted team ratings from expected-goal margins.

Within each league-season, every played match says "home xG minus away
xG".  A team's rating ``r`` is chosen so that ``r_home - r_away`` explains
the margins in the least-squares sense:

    minimise  sum over matches of (xg_home - xg_away - r_home + r_away)^2

with the ratings of each connected group of teams summing to zero (only
differences within a group are determined by the matches).  At the
optimum each rating is the mean, over the team's matches, of its own
margin plus the opponent's rating: a margin earned against strong sides
counts for more.  A higher rating is a stronger team.

The matches are reduced in Spark to one row per (league, season, home,
away) pair with the match count and margin sum, so the data a
league-season hands to its solve is bounded by the number of team pairs,
not by the number of rows loaded.  Each league-season is then solved
exactly in one Arrow-batched pandas task, connected group by connected
group: the normal equations form the graph Laplacian ``L r = b`` of the schedule, and the minimum-norm
solution of this consistent singular system is the one whose ratings sum
to zero on every connected group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.plans.fixtures import fixtures_latest

RATING_COLUMNS = ["league", "season", "team", "rating", "matches"]
RATING_SCHEMA = "league string, season int, team string, rating double, matches bigint"


def played_matches(fixtures: DataFrame) -> DataFrame:
    """One row per played match with both expected-goal values: league, season, match_id, teams, margin.

    The fixture list holds a row per side; both sides carry the same match,
    so one row per match id is kept.
    """
    played = fixtures_latest(fixtures).where(
        F.col("is_result") & F.col("xgoals_home").isNotNull() & F.col("xgoals_away").isNotNull())
    return played.groupBy("league", "season", "match_id").agg(
        F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team"),
        F.min(F.col("xgoals_home") - F.col("xgoals_away")).alias("margin"))


def pair_totals(matches: DataFrame) -> DataFrame:
    """Per (league, season, home, away): match count and summed margin (pre-aggregated before the solve)."""
    return matches.groupBy("league", "season", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin_sum"))


def connected_groups(home: np.ndarray, away: np.ndarray, size: int) -> np.ndarray:
    """For each team the smallest team number it is connected to by matches."""
    group = np.arange(size)
    while True:
        least = np.minimum(group[home], group[away])
        lower = group.copy()
        np.minimum.at(lower, home, least)
        np.minimum.at(lower, away, least)
        lower = lower[lower]  # jump to what the present representative has found
        if (lower == group).all():
            return group
        group = lower


def solve_connected(home: np.ndarray, away: np.ndarray, n: np.ndarray, margin: np.ndarray, size: int) -> np.ndarray:
    """Least-squares ratings, summing to zero, of ``size`` teams that are all connected."""
    laplacian, b = np.zeros((size, size)), np.zeros(size)
    for i, j in ((home, away), (away, home)):
        np.add.at(laplacian, (i, i), n)
        np.add.at(laplacian, (i, j), -n)
    np.add.at(b, home, margin)
    np.add.at(b, away, -margin)
    return np.linalg.lstsq(laplacian, b, rcond=None)[0]


def solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one league-season from its pair totals.

    Each connected group of teams is solved by itself, so memory grows with
    the square of the largest group, not of the league.
    """
    numbers, teams = pd.factorize(pd.concat([pairs["home_team"], pairs["away_team"]]), sort=True)
    home, away = numbers[:len(pairs)], numbers[len(pairs):]
    n, margin = pairs["n"].to_numpy(float), pairs["margin_sum"].to_numpy(float)
    group = connected_groups(home, away, len(teams))
    rating = np.zeros(len(teams))
    by_group = np.argsort(group[home], kind="stable")
    members = np.argsort(group, kind="stable")
    starts = np.unique(group)
    for of_pairs, own in zip(np.split(by_group, np.searchsorted(group[home][by_group], starts[1:])),
                             np.split(members, np.searchsorted(group[members], starts[1:]))):
        place = {team: i for i, team in enumerate(own)}
        h, a = (np.array([place[t] for t in side[of_pairs]]) for side in (home, away))
        rating[own] = solve_connected(h, a, n[of_pairs], margin[of_pairs], len(own))
    matches = np.bincount(home, n, len(teams)) + np.bincount(away, n, len(teams))
    first = pairs.iloc[0]
    return pd.DataFrame({"league": first["league"], "season": first["season"], "team": teams,
                         "rating": rating, "matches": matches.round().astype("int64")})


def schedule_adjusted_ratings(fixtures: DataFrame) -> DataFrame:
    """One row per team that played: league, season, team, rating, matches."""
    pairs = pair_totals(played_matches(fixtures))
    return pairs.groupBy("league", "season").applyInPandas(solve_season, RATING_SCHEMA).select(*RATING_COLUMNS)

"""Final points and title chances of unfinished league-seasons.

The goals of a match still to play are two independent Poisson counts whose
means come from the teams' venue averages.  Expected points are exact.  The
chance of finishing first depends on all matches at once, so seasons are
played out many times, in blocks that Spark deals to its tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.plans.fixtures import fixtures_latest
from matchform.plans.team_form import MATCH_KEYS, TEAM_KEYS, season_venue_form

GOALS = 60  # more goals of one side than any mean makes likely
BLOCKS, SEASONS = 16, 2_500
VENUE_MEANS = ["avg_home_att", "avg_home_def", "avg_away_att", "avg_away_def"]


def outcome_chances(home: pd.Series, away: pd.Series) -> pd.DataFrame:
    """Chances of a home win and a draw for given mean goals."""
    k = np.arange(GOALS)
    factorial = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, GOALS)))))
    chance = lambda mean: np.exp(k * np.log(np.maximum(mean.to_numpy(float), 1e-300))[:, None] - mean.to_numpy(float)[:, None] - factorial)
    h, a = chance(home), chance(away)
    return pd.DataFrame({"home": (h[:, 1:] * np.cumsum(a, axis=1)[:, :-1]).sum(axis=1), "draw": (h * a).sum(axis=1)})


def open_matches(fixtures: DataFrame) -> DataFrame:
    """Matches of which no side has a result yet."""
    return fixtures_latest(fixtures).groupBy("league", "season", "match_id").agg(
        F.min("home_team").alias("home_team"), F.min("away_team").alias("away_team"), F.max("is_result").alias("played")).where("not played").drop("played")


def match_chances(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``home`` and ``draw``, the chances of a home win and a draw.

    An average that a team lacks is that of its league-season, or 0 where
    nobody has one.
    """
    form = season_venue_form(history).select(*TEAM_KEYS, *VENUE_MEANS)
    usual = form.groupBy("league", "season").agg(*[F.avg(c).alias(f"usual_{c}") for c in VENUE_MEANS])
    sides = matches.join(usual, ["league", "season"], "left")
    for side in ("home", "away"):
        own = form.select("league", "season", F.col("team").alias(f"{side}_team"), F.col(f"avg_{side}_att").alias(f"{side}_att"), F.col(f"avg_{side}_def").alias(f"{side}_def"))
        sides = sides.join(own, ["league", "season", f"{side}_team"], "left")
    value = {f"{side}_{kind}": F.coalesce(f"{side}_{kind}", f"usual_avg_{side}_{kind}", F.lit(0.0)) for side in ("home", "away") for kind in ("att", "def")}
    chances = F.pandas_udf(outcome_chances, "struct<home:double,draw:double>")((value["home_att"] + value["away_def"]) / 2, (value["away_att"] + value["home_def"]) / 2)
    return sides.select("league", "season", "match_id", "home_team", "away_team", chances.alias("chance")).select(
        "league", "season", "match_id", "home_team", "away_team", "chance.*")


def play_out(teams: pd.DataFrame, matches: pd.DataFrame, seasons: int = SEASONS) -> pd.DataFrame:
    """Share of ``seasons`` random season ends that each team tops, level teams sharing; reruns agree."""
    if teams.empty:
        return pd.DataFrame({"league": [], "season": [], "team": [], "title": []})
    teams, matches = teams.sort_values("team"), matches.sort_values("match_id")
    first = teams.iloc[0]
    seed = hashlib.sha256(f"{first['league']}:{first['season']}:{first['block']}".encode()).digest()
    luck = np.random.default_rng(list(seed))
    number = {team: i for i, team in enumerate(teams["team"])}
    points = np.tile(teams["points"].to_numpy(), (seasons, 1))
    for home, away, win, draw in zip(matches["home_team"], matches["away_team"], matches["home"], matches["draw"]):
        drawn = luck.random(seasons)
        points[:, number[home]] += np.where(drawn < win, 3, np.where(drawn < win + draw, 1, 0))
        points[:, number[away]] += np.where(drawn < win, 0, np.where(drawn < win + draw, 1, 3))
    top = points == points.max(axis=1, keepdims=True)
    return pd.DataFrame({"league": first["league"], "season": first["season"], "team": teams["team"],
                         "title": (top / top.sum(axis=1, keepdims=True)).mean(axis=0)})


def season_forecast(fixtures: DataFrame, history: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Points so far, matches left, expected final points and title chance of each team.

    Covers league-seasons with a match to play.  Title chances come from
    ``blocks`` times 2,500 random season ends: with 16 blocks their standard
    error is at most 0.0025.  They sum to 1 in every league-season.
    """
    season = ["league", "season"]
    chances = match_chances(open_matches(fixtures), history)
    side = lambda team, win: chances.select("league", "season", F.col(team).alias("team"), (3 * win + F.col("draw")).alias("more"))
    left = side("home_team", F.col("home")).unionByName(side("away_team", 1 - F.col("home") - F.col("draw"))).groupBy(*TEAM_KEYS).agg(
        F.count(F.lit(1)).alias("matches_left"), F.sum("more").alias("more"))
    points = history.select(*MATCH_KEYS, "result").dropDuplicates(MATCH_KEYS).groupBy(*TEAM_KEYS).agg(
        F.sum(F.when(F.col("result") == "w", 3).when(F.col("result") == "d", 1).otherwise(0)).cast("bigint").alias("points"))
    # Teams of both sides, in case a match has a row for one side only.
    listed = fixtures.select(*TEAM_KEYS).unionByName(chances.select(*season, F.col("away_team").alias("team"))).unionByName(
        chances.select(*season, F.col("home_team").alias("team"))).distinct()
    teams = (listed.join(chances.select(*season).distinct(), season, "left_semi").join(points, TEAM_KEYS, "left").join(left, TEAM_KEYS, "left")
             .select(*TEAM_KEYS, F.coalesce("points", F.lit(0)).alias("points"), F.coalesce("matches_left", F.lit(0)).alias("matches_left"),
                     F.coalesce("more", F.lit(0.0)).alias("more")))
    block = F.explode(F.sequence(F.lit(1), F.lit(blocks))).alias("block")
    to_play = chances.select(*[F.col(c).alias(c) for c in chances.columns], block)  # columns of their own, since teams derive from them too
    ends = teams.select(*TEAM_KEYS, "points", block).groupBy(*season, "block").cogroup(to_play.groupBy(*season, "block")).applyInPandas(
        lambda own, matches: play_out(own, matches), "league string, season int, team string, title double")
    titles = ends.groupBy(*TEAM_KEYS).agg(F.avg("title").alias("title_probability"))
    return teams.join(titles, TEAM_KEYS).select(*TEAM_KEYS, "points", "matches_left", (F.col("points") + F.col("more")).alias("expected_points"), "title_probability")

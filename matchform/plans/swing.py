"""How each team's fixture difficulty changes from matchday to matchday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import opponent_by_side, sorted_values, strict_sum
from matchform.plans.fixtures import fixtures_latest
from matchform.plans.team_form import TEAM_FORM_BY_MATCHDAY_SQL, team_form_by_matchday

TEAM_KEYS = ["league", "season", "team"]
SWING_COLUMNS = TEAM_KEYS + [
    "matchday", "datetime", "opponents", "overall_opponent_defending_rating", "overall_opponent_attacking_rating",
    "defending_swing", "attacking_swing",
]


def numbered_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures with the team's ``matchday`` (from 0, by kick-off, then match id); null while unplayed."""
    order = Window.partitionBy(*TEAM_KEYS, "is_result").orderBy("datetime", "match_id")
    return fixtures_latest(fixtures).select(
        *TEAM_KEYS, "match_id", "datetime", opponent_by_side("side", "home_team", "away_team").alias("opponent"),
        F.when(F.col("is_result"), F.row_number().over(order) - 1).alias("matchday"))


def fixture_swing(fixtures: DataFrame, matches: DataFrame, next_n: int = 6) -> DataFrame:
    """Difficulty of the ``next_n`` fixtures ahead after every matchday, and its change since the one before.

    Each opponent counts with its form after its own latest matchday up to
    that kick-off, so later matches never change a row.  Unplayed fixtures
    with a past kick-off are still ahead.  A sum is null when an opponent
    has no form yet or a null rating.  Matchdays with nothing left to play
    give no row.  A positive ``defending_swing`` means easier fixtures.
    """
    listed = numbered_fixtures(fixtures)
    days = listed.where("matchday is not null")
    form = team_form_by_matchday(matches).select(*TEAM_KEYS, F.col("match_seq").alias("matchday"), "defending_rating", "attacking_rating")
    # One row per team-season, with its rating after each matchday in order: as short as its fixture list.
    history = days.join(form, [*TEAM_KEYS, "matchday"], "left").groupBy("league", "season", F.col("team").alias("opponent")).agg(
        F.array_sort(F.collect_list(F.struct("matchday", "datetime", "defending_rating", "attacking_rating"))).alias("history"))
    fixtures_of = listed.groupBy(*TEAM_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("datetime", "match_id", "opponent", "matchday"))).alias("listed"))
    ahead = F.filter("listed", lambda f: f["matchday"].isNull() | (f["matchday"] > F.col("matchday")))
    picked = days.select(*TEAM_KEYS, "matchday", "datetime").join(fixtures_of, TEAM_KEYS).select(
        *TEAM_KEYS, "matchday", "datetime", F.posexplode(F.slice(ahead, 1, next_n)).alias("place", "next"))
    rated = picked.withColumn("opponent", F.col("next.opponent")).join(history, ["league", "season", "opponent"], "left")
    latest = F.element_at(F.filter("history", lambda h: h["datetime"] <= F.col("datetime")), -1)
    rated = rated.withColumn("latest", F.when(F.exists("history", lambda h: h["datetime"] <= F.col("datetime")), latest))
    sums = rated.groupBy(*TEAM_KEYS, "matchday", "datetime").agg(
        sorted_values(F.collect_list(F.struct("place", F.col("opponent").alias("value")))).alias("opponents"),
        strict_sum("latest.defending_rating").alias("overall_opponent_defending_rating"),
        strict_sum("latest.attacking_rating").alias("overall_opponent_attacking_rating"))
    before = Window.partitionBy(*TEAM_KEYS).orderBy("matchday")
    return sums.select(
        "*", *[(F.col(f"overall_opponent_{kind}_rating") - F.lag(f"overall_opponent_{kind}_rating").over(before)).alias(f"{kind}_swing")
               for kind in ("defending", "attacking")]).select(*SWING_COLUMNS)


# Reference statement (DuckDB dialect), used by the test-suite as an independent check.
FIXTURE_SWING_SQL = f"""
WITH form AS ({TEAM_FORM_BY_MATCHDAY_SQL}), fl AS (
  SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY team, match_id ORDER BY updated_at DESC) = 1),
f AS (
  SELECT league, season, team, match_id, datetime, CASE WHEN side = 'a' THEN home_team ELSE away_team END AS opponent,
         CASE WHEN is_result THEN row_number() OVER (PARTITION BY league, season, team, is_result ORDER BY datetime, match_id) - 1 END AS matchday
  FROM fl),
d AS (
  SELECT f.league, f.season, f.team, f.matchday, f.datetime, t.defending_rating AS def, t.attacking_rating AS att
  FROM f LEFT JOIN form t ON t.league = f.league AND t.season = f.season AND t.team = f.team AND t.match_seq = f.matchday
  WHERE f.matchday IS NOT NULL),
a AS (
  SELECT d.league, d.season, d.team, d.matchday, d.datetime, f.datetime AS kickoff, f.match_id, f.opponent
  FROM d JOIN f ON f.league = d.league AND f.season = d.season AND f.team = d.team AND (f.matchday IS NULL OR f.matchday > d.matchday)
  QUALIFY row_number() OVER (PARTITION BY d.league, d.season, d.team, d.matchday ORDER BY f.datetime, f.match_id) <= 6),
r AS (
  SELECT a.*, o.def, o.att FROM a LEFT JOIN d o
    ON o.league = a.league AND o.season = a.season AND o.team = a.opponent AND o.datetime <= a.datetime
  QUALIFY row_number() OVER (PARTITION BY a.league, a.season, a.team, a.matchday, a.match_id ORDER BY o.matchday DESC NULLS LAST) = 1),
s AS (
  SELECT league, season, team, CAST(matchday AS INTEGER) AS matchday, datetime, list(opponent ORDER BY kickoff, match_id) AS opponents,
         CASE WHEN count(def) = count(*) THEN sum(def) END AS def, CASE WHEN count(att) = count(*) THEN sum(att) END AS att
  FROM r GROUP BY ALL)
SELECT league, season, team, matchday, datetime, opponents, def AS overall_opponent_defending_rating,
       att AS overall_opponent_attacking_rating, def - lag(def) OVER w AS defending_swing, att - lag(att) OVER w AS attacking_swing
FROM s WINDOW w AS (PARTITION BY league, season, team ORDER BY matchday)"""

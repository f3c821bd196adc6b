"""Season-line reports: per-game rates, attacking ratings, transfers, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import ratio, x_total
from matchform.operators.rows import top_k
from matchform.plans.players import season_lines
from matchform.plans.reference_sql import SEASON_LINES_CTE

SEASON_KEYS = ["league", "season"]


def season_rates(player_seasons: DataFrame, games_above: int = 3, k: int = 30) -> DataFrame:
    """The ``k`` lines per league-season with the highest xG + xA per game.

    Only lines with more than ``games_above`` games compete.
    """
    lines = season_lines(player_seasons).where(F.col("games") > games_above)
    rated = lines.select(
        "league", "season", "id", "player_name", "games", "time", "goals", "assists", "xG", "xA",
        x_total().alias("xTotal"),
        ratio(x_total(), "games").alias("xTotal_per_game"),
        ratio("xGChain", "games").alias("xGChain_per_game"),
    )
    order = [F.col("xTotal_per_game").desc_nulls_last(), F.col("id").asc()]
    return top_k(rated, SEASON_KEYS, order, k)


def top_attackers(player_seasons: DataFrame, xg_weight: float = 1.2, k: int = 25) -> DataFrame:
    """The ``k`` lines per league-season with the highest ``xg_weight * xG + xA``.

    No games filter: squad players with 0 games compete too.
    """
    lines = season_lines(player_seasons)
    rated = lines.select(
        "league", "season", "id", "player_name", "position", "team_title", "games", "time",
        (F.lit(float(xg_weight)) * F.col("xG") + F.col("xA")).alias("attacking_rating"),
        "xG", "xA", "goals", "assists",
    )
    order = [F.col("attacking_rating").desc_nulls_last(), F.col("id").asc()]
    return top_k(rated, SEASON_KEYS, order, k)


def player_transfers(player_seasons: DataFrame) -> DataFrame:
    """Club changes within a league: mid-season (two clubs on one line) and summer moves.

    A summer move is a line whose first club differs from the last club of
    the same player and league in the season before.
    """
    lines = season_lines(player_seasons).select(
        "id", "league", "season", "player_name", F.split("team_title", ",").alias("clubs"))
    mid = (lines.where(F.size("clubs") >= 2)
           .select("id", "league", "season", "player_name", F.explode(
               F.zip_with(F.slice("clubs", 1, F.size("clubs") - 1),
                          F.slice("clubs", 2, F.size("clubs") - 1),
                          lambda a, b: F.struct(a.alias("from_team"), b.alias("to_team")))).alias("p"))
           .select("id", "league", "season", "player_name", "p.from_team", "p.to_team",
                   F.lit("mid_season").alias("kind")))
    before = lines.select(
        "id", "league", (F.col("season") + 1).alias("season"),
        F.element_at("clubs", -1).alias("from_team"))
    summer = (lines.select("id", "league", "season", "player_name", F.element_at("clubs", 1).alias("to_team"))
              .join(before, ["id", "league", "season"], "inner")
              .where(F.col("from_team") != F.col("to_team"))
              .select("id", "league", "season", "player_name", "from_team", "to_team",
                      F.lit("summer").alias("kind")))
    return mid.unionByName(summer)


def player_season_trend(player_seasons: DataFrame) -> DataFrame:
    """Season-by-season xTotal per game with the change from the previous kept season."""
    lines = season_lines(player_seasons).where(F.col("games") > 0)
    rated = lines.select("id", "league", "season", "player_name", "games",
                         ratio(x_total(), "games").alias("rate"))
    w = Window.partitionBy("id", "league").orderBy("season")
    prev = F.lag("rate").over(w)
    return rated.select(*rated.columns, prev.alias("prev_rate")).withColumn(
        "change", F.col("rate") - F.col("prev_rate"))


PERCENTILES = (0.5, 0.9, 0.99)


def xtotal_percentiles(player_seasons: DataFrame, games_above: int = 3, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of xG + xA per game per season and position group.

    ``percentile_approx`` keeps a bounded sketch per group and merges them
    map-side, so no group is ever collected whole; with the default
    accuracy the reported value's rank is within 1/accuracy of the target.
    """
    lines = season_lines(player_seasons).where(F.col("games") > games_above)
    rated = lines.select("season", F.substring("position", 1, 1).alias("pos_group"),
                         ratio(x_total(), "games").alias("value"))
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    grouped = rated.groupBy("season", "pos_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", qs, accuracy).alias("values"),
    )
    exploded = grouped.select("season", "pos_group", "n",
                              F.posexplode("values").alias("i", "value"))
    return exploded.select("season", "pos_group", qs[F.col("i")].alias("q"), "n", "value")


# Reference statements (DuckDB dialect) of what the jobs above return over
# the raw tables, used by the test-suite as an independent check.
SEASON_RATES_SQL = f"""WITH {SEASON_LINES_CTE}
SELECT * FROM (
  SELECT league, season, id, player_name, games, time, goals, assists, xG, xA, xG + xA AS xTotal,
         (xG + xA) / games AS xTotal_per_game, xGChain / games AS xGChain_per_game,
         CAST(row_number() OVER (PARTITION BY league, season
              ORDER BY (xG + xA) / games DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM lines WHERE games > 3) WHERE rank <= 30"""

TOP_ATTACKERS_SQL = f"""WITH {SEASON_LINES_CTE}
SELECT * FROM (
  SELECT league, season, id, player_name, position, team_title, games, time,
         CAST(1.2 AS DOUBLE) * xG + xA AS attacking_rating, xG, xA, goals, assists,
         CAST(row_number() OVER (PARTITION BY league, season
              ORDER BY CAST(1.2 AS DOUBLE) * xG + xA DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM lines) WHERE rank <= 25"""

PLAYER_TRANSFERS_SQL = f"""WITH {SEASON_LINES_CTE},
c AS (SELECT id, league, season, player_name, string_split(team_title, ',') AS clubs FROM lines),
mid AS (
  SELECT id, league, season, player_name, clubs[i] AS from_team, clubs[i + 1] AS to_team,
         'mid_season' AS kind
  FROM c, range(1, CAST(len(clubs) AS BIGINT)) AS r(i)),
summer AS (
  SELECT cur.id, cur.league, cur.season, cur.player_name, prev.clubs[len(prev.clubs)] AS from_team,
         cur.clubs[1] AS to_team, 'summer' AS kind
  FROM c cur JOIN c prev ON prev.id = cur.id AND prev.league = cur.league AND prev.season = cur.season - 1
  WHERE prev.clubs[len(prev.clubs)] <> cur.clubs[1])
SELECT * FROM mid UNION ALL SELECT * FROM summer"""

PLAYER_SEASON_TREND_SQL = f"""WITH {SEASON_LINES_CTE},
r AS (SELECT id, league, season, player_name, games, (xG + xA) / games AS rate FROM lines WHERE games > 0)
SELECT *, rate - prev_rate AS change FROM (
  SELECT *, lag(rate) OVER (PARTITION BY id, league ORDER BY season) AS prev_rate FROM r)"""

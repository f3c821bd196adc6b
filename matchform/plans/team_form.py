"""Team form: recent attack and defence by venue, from team match history.

``team_matches`` holds one row per team and played match with a
``match_seq`` counting the team's matches of a league-season from 0
(oldest).  Rows equal in (league, season, team, match_seq) are copies.

A higher ``defending_rating`` means a worse defence: it is built from
expected goals against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import ratio, rounded, strict_sum
from matchform.operators.rows import rank_within
from matchform.plans.reference_sql import team_form_cte as _tf_cte

TEAM_KEYS = ["league", "season", "team"]
MATCH_KEYS = TEAM_KEYS + ["match_seq"]

FORM_VALUES = [
    "xG", "xGA", "xpts", "attack_home", "attack_away", "defence_home", "defence_away",
    "matches_home", "matches_away", "avg_home_att", "avg_away_att", "avg_home_def",
    "avg_away_def", "defending_rating", "attacking_rating",
]
FORM_COLUMNS = TEAM_KEYS + FORM_VALUES


def _venue_parts(xg: Column, xga: Column, h_a: Column) -> dict[str, Column]:
    """Per-row venue split: the xG and xGA of home rows and of away rows, else 0."""
    home, away = h_a == "h", h_a == "a"
    return {
        "_att_h": F.when(home, xg).otherwise(F.lit(0.0)),
        "_att_a": F.when(away, xg).otherwise(F.lit(0.0)),
        "_def_h": F.when(home, xga).otherwise(F.lit(0.0)),
        "_def_a": F.when(away, xga).otherwise(F.lit(0.0)),
        "_is_h": F.when(home, F.lit(1)),
        "_is_a": F.when(away, F.lit(1)),
    }


def _form_totals() -> list[Column]:
    """Aggregates of one team's window of matches."""
    return [
        strict_sum("xG").alias("xG"),
        strict_sum("xGA").alias("xGA"),
        strict_sum("xpts").alias("xpts"),
        strict_sum("_att_h").alias("attack_home"),
        strict_sum("_att_a").alias("attack_away"),
        strict_sum("_def_h").alias("defence_home"),
        strict_sum("_def_a").alias("defence_away"),
        F.count("_is_h").alias("matches_home"),
        F.count("_is_a").alias("matches_away"),
    ]


def _with_ratings(totals: DataFrame, venue_weight: float) -> DataFrame:
    """Venue averages (null without matches at that venue) and the two ratings."""
    w = F.lit(float(venue_weight))
    out = totals.select(
        *totals.columns,
        ratio("attack_home", "matches_home").alias("avg_home_att"),
        ratio("attack_away", "matches_away").alias("avg_away_att"),
        ratio("defence_home", "matches_home").alias("avg_home_def"),
        ratio("defence_away", "matches_away").alias("avg_away_def"),
    )
    return out.select(
        *out.columns,
        (w * F.col("avg_home_def") + F.col("avg_away_def")).alias("defending_rating"),
        (w * F.col("avg_away_att") + F.col("avg_home_att")).alias("attacking_rating"),
    )


def _one_per_match(df: DataFrame) -> DataFrame:
    """Collapse copies of a (league, season, team, match_seq) row.

    Written as an aggregate keyed on the match so that, after a window that
    already partitions by team, it needs no further exchange.
    """
    return df.groupBy(*MATCH_KEYS).agg(
        F.any_value("h_a").alias("h_a"), F.any_value("xG").alias("xG"),
        F.any_value("xGA").alias("xGA"), F.any_value("xpts").alias("xpts"),
    )


def keep_last_matches(rows: DataFrame, last_n: int | None) -> DataFrame:
    """One row per match among each team's last ``last_n`` distinct matches (all with ``None``)."""
    if last_n is None:
        # Copies collapse in a first aggregate keyed by match, so a team with
        # very many rows is pre-aggregated before the per-team exchange.
        return _one_per_match(rows)
    # dense_rank keeps every copy of the last ``last_n`` distinct matches;
    # the limit runs map-side before the per-team exchange.
    w = Window.partitionBy(*TEAM_KEYS).orderBy(F.col("match_seq").desc())
    rows = rows.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= last_n).drop("_r")
    return _one_per_match(rows)


def team_form(matches: DataFrame, last_n: int | None = 6, venue_weight: float = 1.0) -> DataFrame:
    """Form over each team's last ``last_n`` matches of a league-season.

    ``last_n=None`` uses every match.  Totals and venue averages are over
    the last matches overall, not the last ones at each venue.
    """
    rows = keep_last_matches(matches.select(*MATCH_KEYS, "h_a", "xG", "xGA", "xpts"), last_n)
    parts = _venue_parts(F.col("xG"), F.col("xGA"), F.col("h_a"))
    totals = rows.select(*TEAM_KEYS, "xG", "xGA", "xpts", *[c.alias(n) for n, c in parts.items()])
    totals = totals.groupBy(*TEAM_KEYS).agg(*_form_totals())
    return _with_ratings(totals, venue_weight).select(*FORM_COLUMNS)


def season_venue_form(matches: DataFrame, venue_weight: float = 1.0) -> DataFrame:
    """Team form over every played match of each league-season."""
    return team_form(matches, last_n=None, venue_weight=venue_weight)


def team_form_by_matchday(matches: DataFrame, last_n: int = 6, venue_weight: float = 1.0) -> DataFrame:
    """Form as it stood after each played match: a sliding window of ``last_n``.

    The row for a team's latest match equals :func:`team_form`.  The frame
    is bounded by the number of matches one team plays in a season.
    """
    rows = _one_per_match(matches.select(*MATCH_KEYS, "h_a", "xG", "xGA", "xpts"))
    parts = _venue_parts(F.col("xG"), F.col("xGA"), F.col("h_a"))
    rows = rows.select(*MATCH_KEYS, "xG", "xGA", "xpts", *[c.alias(n) for n, c in parts.items()])
    w = (Window.partitionBy(*TEAM_KEYS).orderBy("match_seq")
         .rowsBetween(-(last_n - 1), Window.currentRow))

    def strict(c: str) -> Column:
        return F.when(F.count(c).over(w) == F.count(F.lit(1)).over(w), F.sum(c).over(w))

    totals = rows.select(
        *MATCH_KEYS,
        strict("xG").alias("xG"), strict("xGA").alias("xGA"), strict("xpts").alias("xpts"),
        strict("_att_h").alias("attack_home"), strict("_att_a").alias("attack_away"),
        strict("_def_h").alias("defence_home"), strict("_def_a").alias("defence_away"),
        F.count("_is_h").over(w).alias("matches_home"), F.count("_is_a").over(w).alias("matches_away"),
    )
    return _with_ratings(totals, venue_weight).select(*MATCH_KEYS, *FORM_VALUES)


def relative_team_form(form: DataFrame) -> DataFrame:
    """Team form with the mean ratings of its league-season, and each rating less that mean."""
    kinds = ("defending", "attacking")
    means = form.groupBy("league", "season").agg(*[F.avg(f"{kind}_rating").alias(f"league_{kind}_mean") for kind in kinds])
    return form.join(means, ["league", "season"]).select(
        *FORM_COLUMNS, *[f"league_{kind}_mean" for kind in kinds],
        *[(F.col(f"{kind}_rating") - F.col(f"league_{kind}_mean")).alias(f"relative_{kind}_rating") for kind in kinds])


def weighted_team_form(matches: DataFrame, last_n: int = 8, venue_weight: float = 1.3) -> DataFrame:
    """Form over the last eight matches with home weight 1.3, worst defence first."""
    form = team_form(matches, last_n=last_n, venue_weight=venue_weight)
    order = [rounded("defending_rating").desc_nulls_last(), F.col("team").asc()]
    return rank_within(form, ["league", "season"], order)


BEST_DEFENCE_COLUMNS = [
    "league", "season", "team", "defending_rating", "attacking_rating", "avg_home_def",
    "avg_away_def", "avg_home_att", "avg_away_att", "xG", "xGA", "xpts",
]


def best_defences(form: DataFrame) -> DataFrame:
    """Teams of each league-season from best to worst recent defence."""
    order = [rounded("defending_rating").asc_nulls_last(), F.col("team").asc()]
    return rank_within(form.select(*BEST_DEFENCE_COLUMNS), ["league", "season"], order)


def expected_points_table(matches: DataFrame) -> DataFrame:
    """Season totals of expected points, xG and xGA per team, ranked by xpts."""
    rows = matches.groupBy(*MATCH_KEYS).agg(
        F.any_value("xpts").alias("xpts"), F.any_value("xG").alias("xG"),
        F.any_value("xGA").alias("xGA"), F.any_value("result").alias("result"))
    table = rows.groupBy(*TEAM_KEYS).agg(
        F.count(F.lit(1)).alias("played"),
        strict_sum("xpts").alias("xpts"),
        F.sum("xG").alias("xG"),
        F.sum("xGA").alias("xGA"),
        F.sum(F.when(F.col("result") == "w", 3).when(F.col("result") == "d", 1).otherwise(0))
         .cast("bigint").alias("points"),
    )
    order = [rounded("xpts").desc_nulls_last(), F.col("team").asc()]
    return rank_within(table, ["league", "season"], order)


# Reference statements (DuckDB dialect) of what the jobs above return over
# the raw tables, used by the test-suite as an independent check.

_FORM_SELECT = ", ".join(FORM_COLUMNS)

TEAM_FORM_SQL = f"WITH {_tf_cte('tf', 6, 1.0)} SELECT {_FORM_SELECT} FROM tf"

RELATIVE_TEAM_FORM_SQL = f"""WITH {_tf_cte('tf', 6, 1.0)}
SELECT {_FORM_SELECT}, avg(defending_rating) OVER w AS league_defending_mean, avg(attacking_rating) OVER w AS league_attacking_mean,
       defending_rating - avg(defending_rating) OVER w AS relative_defending_rating,
       attacking_rating - avg(attacking_rating) OVER w AS relative_attacking_rating
FROM tf WINDOW w AS (PARTITION BY league, season)"""
SEASON_VENUE_FORM_SQL = f"WITH {_tf_cte('tf', None, 1.0)} SELECT {_FORM_SELECT} FROM tf"

WEIGHTED_TEAM_FORM_SQL = f"""WITH {_tf_cte('tf', 8, 1.3)}
SELECT {_FORM_SELECT}, CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY round(defending_rating, 6) DESC NULLS LAST, team) AS INTEGER) AS rank
FROM tf"""

BEST_DEFENCES_SQL = f"""WITH {_tf_cte('tf', 6, 1.0)}
SELECT {", ".join(BEST_DEFENCE_COLUMNS)}, CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY round(defending_rating, 6) ASC NULLS LAST, team) AS INTEGER) AS rank
FROM tf"""

TEAM_FORM_BY_MATCHDAY_SQL = """
WITH m AS (
  SELECT league, season, team, match_seq, any_value(h_a) AS h_a, any_value(xG) AS xG,
         any_value(xGA) AS xGA, any_value(xpts) AS xpts
  FROM team_matches GROUP BY league, season, team, match_seq),
w AS (
  SELECT a.league, a.season, a.team, a.match_seq, b.h_a, b.xG, b.xGA, b.xpts
  FROM m a JOIN m b ON a.league = b.league AND a.season = b.season AND a.team = b.team
   AND b.match_seq <= a.match_seq
  QUALIFY row_number() OVER (PARTITION BY a.league, a.season, a.team, a.match_seq
                             ORDER BY b.match_seq DESC) <= 6),
t AS (
  SELECT league, season, team, match_seq,
    CASE WHEN count(xG) = count(*) THEN sum(xG) END AS xG,
    CASE WHEN count(xGA) = count(*) THEN sum(xGA) END AS xGA,
    CASE WHEN count(xpts) = count(*) THEN sum(xpts) END AS xpts,
    sum(CASE WHEN h_a = 'h' THEN xG ELSE 0 END) AS attack_home,
    sum(CASE WHEN h_a = 'a' THEN xG ELSE 0 END) AS attack_away,
    sum(CASE WHEN h_a = 'h' THEN xGA ELSE 0 END) AS defence_home,
    sum(CASE WHEN h_a = 'a' THEN xGA ELSE 0 END) AS defence_away,
    count(*) FILTER (WHERE h_a = 'h') AS matches_home,
    count(*) FILTER (WHERE h_a = 'a') AS matches_away
  FROM w GROUP BY league, season, team, match_seq),
a AS (
  SELECT *, attack_home / nullif(matches_home, 0) AS avg_home_att,
         attack_away / nullif(matches_away, 0) AS avg_away_att,
         defence_home / nullif(matches_home, 0) AS avg_home_def,
         defence_away / nullif(matches_away, 0) AS avg_away_def FROM t)
SELECT league, season, team, match_seq, xG, xGA, xpts, attack_home, attack_away, defence_home,
       defence_away, matches_home, matches_away, avg_home_att, avg_away_att, avg_home_def, avg_away_def,
       avg_home_def + avg_away_def AS defending_rating, avg_away_att + avg_home_att AS attacking_rating
FROM a"""

EXPECTED_POINTS_TABLE_SQL = """
WITH m AS (
  SELECT league, season, team, match_seq, any_value(xpts) AS xpts, any_value(xG) AS xG,
         any_value(xGA) AS xGA, any_value(result) AS result
  FROM team_matches GROUP BY league, season, team, match_seq),
t AS (
  SELECT league, season, team, count(*) AS played,
         CASE WHEN count(xpts) = count(*) THEN sum(xpts) END AS xpts, sum(xG) AS xG, sum(xGA) AS xGA,
         CAST(sum(CASE result WHEN 'w' THEN 3 WHEN 'd' THEN 1 ELSE 0 END) AS BIGINT) AS points
  FROM m GROUP BY league, season, team)
SELECT *, CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY round(xpts, 6) DESC NULLS LAST, team) AS INTEGER) AS rank
FROM t"""

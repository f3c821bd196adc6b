"""Fixture difficulty: upcoming opponents and the sums of their form.

``fixtures`` holds one row per team and fixture (so each match twice) and
may hold an older, not yet played load beside the newer row of the same
match; :func:`fixtures_latest` keeps the newest load per team and match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import (
    as_of_timestamp, opponent_by_side, rounded, sorted_values, strict_sum,
)
from matchform.operators.rows import first_n, latest_per_key, null_order, rank_within
from matchform.plans.reference_sql import (
    AS_OF, FIXTURES_LATEST_CTE, easiest_cte, next_unplayed_cte, outlook_cte, strict, team_form_cte,
)

TEAM_KEYS = ["league", "season", "team"]
FIXTURE_COLUMNS = [
    "league", "season", "team", "match_id", "datetime", "is_result", "side", "home_team",
    "away_team", "goals_home", "goals_away", "xgoals_home", "xgoals_away", "updated_at", "match_seq",
]
OUTLOOK_COLUMNS = TEAM_KEYS + [
    "opponents", "overall_opponent_defending_rating", "overall_opponent_attacking_rating",
]


def fixtures_latest(fixtures: DataFrame) -> DataFrame:
    """One row per (team, match_id): the latest load wins, repeats vanish."""
    return latest_per_key(fixtures, ["team", "match_id"], "updated_at").select(*FIXTURE_COLUMNS)


def next_unplayed(fixtures: DataFrame, next_n: int = 6) -> DataFrame:
    """Each team's first ``next_n`` unplayed fixtures by kick-off, then match id.

    Postponed matches with a kick-off in the past still count: they are
    not played yet.
    """
    unplayed = fixtures_latest(fixtures).where(~F.col("is_result"))
    order = [F.col("datetime").asc(), F.col("match_id").asc()]
    picked = first_n(unplayed, TEAM_KEYS, order, next_n)
    return picked.withColumn("opponent", opponent_by_side("side", "home_team", "away_team"))


def _form_lookup(form: DataFrame, prefix: str, cols: list[str], key: str) -> DataFrame:
    """Form columns keyed by (league, season, ``key``) under ``prefix`` names, with a found marker."""
    return form.select(
        "league", "season", F.col("team").alias(key),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
        F.lit(True).alias(f"{prefix}found"),
    )


def _require(found: Column, value: Column, message: Column) -> Column:
    """``value``, or a job failure with ``message`` when the lookup found nothing."""
    return F.when(found.isNull(), F.raise_error(message)).otherwise(value)


def fixture_outlook(fixtures: DataFrame, form: DataFrame, next_n: int = 6,
                    on_missing: str = "error") -> DataFrame:
    """Sum the ratings of each team's next ``next_n`` unplayed opponents.

    Sums are null when any opponent's rating is null; a repeated opponent
    counts twice.  An opponent with no form row fails the job (naming it)
    unless ``on_missing="null"``, in which case its ratings count as null.
    """
    picked = next_unplayed(fixtures, next_n)
    ratings = _form_lookup(form, "o_", ["defending_rating", "attacking_rating"], "opponent")
    joined = picked.join(ratings, ["league", "season", "opponent"], "left")
    opponent = F.col("opponent")
    if on_missing == "error":
        message = F.concat(
            F.lit("no team form for opponent "), F.coalesce(opponent, F.lit("<null>")),
            F.lit(" of "), F.coalesce(F.col("team"), F.lit("<null>")),
            F.lit(" in "), F.coalesce(F.col("league"), F.lit("<null>")), F.lit(" "),
            F.coalesce(F.col("season").cast("string"), F.lit("<null>")))
        opponent = _require(F.col("o_found"), opponent, message)
    elif on_missing != "null":
        raise ValueError(f"on_missing must be 'error' or 'null', not {on_missing!r}")
    return joined.groupBy(*TEAM_KEYS).agg(
        sorted_values(F.collect_list(F.struct("datetime", "match_id", opponent.alias("value"))))
         .alias("opponents"),
        strict_sum("o_defending_rating").alias("overall_opponent_defending_rating"),
        strict_sum("o_attacking_rating").alias("overall_opponent_attacking_rating"),
    ).select(*OUTLOOK_COLUMNS)


def opponents_without_form(fixtures: DataFrame, form: DataFrame, next_n: int = 6) -> DataFrame:
    """Upcoming opponents with no form row: the cases that fail the outlook."""
    picked = next_unplayed(fixtures, next_n).select(*TEAM_KEYS, "match_id", "opponent")
    known = form.select("league", "season", F.col("team").alias("opponent"))
    return picked.join(known, ["league", "season", "opponent"], "left_anti").select(
        *TEAM_KEYS, "match_id", "opponent")


def easiest_fixtures(outlook: DataFrame, nulls: str = "first", within: tuple[str, ...] = ("league", "season")) -> DataFrame:
    """Rank teams of each league-season (or each group of ``within``) by the weakness of the defences they face.

    A higher opponents' defending total means weaker defences ahead.  The
    report puts missing totals first by default, as a descending SQL sort
    does; ``nulls="last"`` puts them last.
    """
    order = [null_order(rounded("overall_opponent_defending_rating"), True, nulls), F.col("team").asc()]
    return rank_within(outlook, within, order)


def postponed_fixtures(fixtures: DataFrame, as_of: str) -> DataFrame:
    """Unplayed fixtures whose kick-off has passed, with whole days overdue."""
    now = as_of_timestamp(as_of)
    rows = fixtures_latest(fixtures).where(~F.col("is_result") & (F.col("datetime") < now))
    overdue = F.timestamp_diff("DAY", F.col("datetime"), now).cast("bigint")
    return rows.select(*TEAM_KEYS, "match_id", "datetime", "side", "home_team", "away_team",
                       overdue.alias("days_overdue"))


MATCHUP_COLUMNS = TEAM_KEYS + [
    "match_id", "opponent", "home_or_away", "when", "defence_of_team_against",
    "attack_of_team_against", "defending_rating", "attacking_rating",
]


def upcoming_matchups(fixtures: DataFrame, form: DataFrame, as_of: str, next_n: int = 6) -> DataFrame:
    """Each team's next ``next_n`` future fixtures with venue-specific form of both sides.

    At home the team's home averages meet the opponent's away averages,
    and the reverse away from home.  A team or opponent without form
    fails the job.
    """
    now = as_of_timestamp(as_of)
    future = fixtures_latest(fixtures).where(~F.col("is_result") & (F.col("datetime") > now))
    order = [F.col("datetime").asc(), F.col("match_id").asc()]
    picked = first_n(future, TEAM_KEYS, order, next_n)
    at_home = F.coalesce(F.col("home_team") == F.col("team"), F.lit(False))
    picked = picked.select(
        *TEAM_KEYS, "match_id", "datetime",
        F.when(at_home, F.col("away_team")).otherwise(F.col("home_team")).alias("opponent"),
        F.when(at_home, F.lit("Home")).otherwise(F.lit("Away")).alias("home_or_away"),
    )
    venue_cols = ["avg_home_def", "avg_home_att", "avg_away_def", "avg_away_att"]
    own = _form_lookup(form, "t_", venue_cols, "team")
    opp = _form_lookup(form, "o_", venue_cols, "opponent")
    joined = (picked.join(own, ["league", "season", "team"], "left")
              .join(opp, ["league", "season", "opponent"], "left"))
    home = F.col("home_or_away") == "Home"

    def pick(home_col: str, away_col: str) -> Column:
        return F.when(home, F.col(home_col)).otherwise(F.col(away_col))

    where = F.concat(F.lit(" in "), F.coalesce(F.col("league"), F.lit("<null>")), F.lit(" "),
                     F.coalesce(F.col("season").cast("string"), F.lit("<null>")))
    # Every value taken from a form row carries the check, so it holds whichever columns are read.
    def of_team(value: Column) -> Column:
        return _require(F.col("t_found"), value, F.concat(F.lit("no team form for team "), F.col("team"), where))

    def of_opponent(value: Column) -> Column:
        return _require(F.col("o_found"), value, F.concat(F.lit("no team form for opponent "), F.col("opponent"), where))

    return joined.select(
        "league", "season", of_team(F.col("team")).alias("team"), "match_id", of_opponent(F.col("opponent")).alias("opponent"),
        "home_or_away", F.col("datetime").alias("when"),
        of_opponent(pick("o_avg_away_def", "o_avg_home_def")).alias("defence_of_team_against"),
        of_opponent(pick("o_avg_away_att", "o_avg_home_att")).alias("attack_of_team_against"),
        of_team(pick("t_avg_home_def", "t_avg_away_def")).alias("defending_rating"),
        of_team(pick("t_avg_home_att", "t_avg_away_att")).alias("attacking_rating"),
    )


VENUE_OUTLOOK_COLUMNS = TEAM_KEYS + [
    "teams_against", "home_or_away", "when", "sum_of_defence_against", "sum_of_attack_against",
    "defending_rating", "attacking_rating",
]


def venue_outlook(matchups: DataFrame) -> DataFrame:
    """Per team: aligned opponent, venue and time lists and strict sums, ranked.

    Ranked within each league-season by the opponents' summed defence,
    descending (weakest defences ahead first), nulls last.
    """
    entry = F.struct("when", "match_id", "opponent", "home_or_away")
    grouped = matchups.groupBy(*TEAM_KEYS).agg(
        F.array_sort(F.collect_list(entry)).alias("_entries"),
        strict_sum("defence_of_team_against").alias("sum_of_defence_against"),
        strict_sum("attack_of_team_against").alias("sum_of_attack_against"),
        strict_sum("defending_rating").alias("defending_rating"),
        strict_sum("attacking_rating").alias("attacking_rating"),
    )
    out = grouped.select(
        *TEAM_KEYS,
        F.transform("_entries", lambda e: e["opponent"]).alias("teams_against"),
        F.transform("_entries", lambda e: e["home_or_away"]).alias("home_or_away"),
        F.transform("_entries", lambda e: e["when"]).alias("when"),
        "sum_of_defence_against", "sum_of_attack_against", "defending_rating", "attacking_rating",
    )
    order = [rounded("sum_of_defence_against").desc_nulls_last(), F.col("team").asc()]
    return rank_within(out, ["league", "season"], order)


def weakest_attacks_ahead(outlook: DataFrame) -> DataFrame:
    """The venue outlook re-ranked by the opponents' summed attack, weakest first."""
    order = [rounded("sum_of_attack_against").asc_nulls_last(), F.col("team").asc()]
    return rank_within(outlook.drop("rank"), ["league", "season"], order)


# Reference statements (DuckDB dialect) of what the jobs above return over
# the raw tables, used by the test-suite as an independent check.
_FIXTURE_SELECT = ", ".join(FIXTURE_COLUMNS)

FIXTURES_LATEST_SQL = f"WITH {FIXTURES_LATEST_CTE} SELECT {_FIXTURE_SELECT} FROM fl"

FIXTURE_OUTLOOK_SQL = f"WITH {outlook_cte()} SELECT * FROM outlook"

EASIEST_FIXTURES_SQL = f"WITH {easiest_cte('first')} SELECT * FROM easiest"

OPPONENTS_WITHOUT_FORM_SQL = f"""WITH {team_form_cte('tf')}, {FIXTURES_LATEST_CTE}, {next_unplayed_cte()}
SELECT nu.league, nu.season, nu.team, nu.match_id, nu.opponent FROM nu
WHERE NOT EXISTS (SELECT 1 FROM tf WHERE tf.league = nu.league AND tf.season = nu.season
                  AND tf.team = nu.opponent)"""

POSTPONED_FIXTURES_SQL = f"""WITH {FIXTURES_LATEST_CTE}
SELECT league, season, team, match_id, datetime, side, home_team, away_team,
       CAST(floor(epoch(TIMESTAMP '{AS_OF}' - datetime) / 86400) AS BIGINT) AS days_overdue
FROM fl WHERE NOT is_result AND datetime < TIMESTAMP '{AS_OF}'"""

_MATCHUPS_CTE = f"""{team_form_cte('tf8', 8, 1.0)}, {FIXTURES_LATEST_CTE},
fut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY datetime, match_id) AS rn_f
    FROM fl WHERE NOT is_result AND datetime > TIMESTAMP '{AS_OF}') WHERE rn_f <= 6),
mu AS (
  SELECT f.league, f.season, f.team, f.match_id,
         CASE WHEN f.home_team = f.team THEN f.away_team ELSE f.home_team END AS opponent,
         CASE WHEN f.home_team = f.team THEN 'Home' ELSE 'Away' END AS home_or_away,
         f.datetime AS "when",
         CASE WHEN f.home_team = f.team THEN o.avg_away_def ELSE o.avg_home_def END AS defence_of_team_against,
         CASE WHEN f.home_team = f.team THEN o.avg_away_att ELSE o.avg_home_att END AS attack_of_team_against,
         CASE WHEN f.home_team = f.team THEN t.avg_home_def ELSE t.avg_away_def END AS defending_rating,
         CASE WHEN f.home_team = f.team THEN t.avg_home_att ELSE t.avg_away_att END AS attacking_rating
  FROM fut f
  LEFT JOIN tf8 t ON t.league = f.league AND t.season = f.season AND t.team = f.team
  LEFT JOIN tf8 o ON o.league = f.league AND o.season = f.season
   AND o.team = CASE WHEN f.home_team = f.team THEN f.away_team ELSE f.home_team END),
vo AS (
  SELECT league, season, team,
         list(opponent ORDER BY "when", match_id) AS teams_against,
         list(home_or_away ORDER BY "when", match_id) AS home_or_away,
         list("when" ORDER BY "when", match_id) AS "when",
         {strict('defence_of_team_against')} AS sum_of_defence_against,
         {strict('attack_of_team_against')} AS sum_of_attack_against,
         {strict('defending_rating')} AS defending_rating,
         {strict('attacking_rating')} AS attacking_rating
  FROM mu GROUP BY league, season, team)"""

UPCOMING_MATCHUPS_SQL = f"WITH {_MATCHUPS_CTE} SELECT * FROM mu"

VENUE_OUTLOOK_SQL = f"""WITH {_MATCHUPS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY round(sum_of_defence_against, 6) DESC NULLS LAST, team) AS INTEGER) AS rank
FROM vo"""

WEAKEST_ATTACKS_AHEAD_SQL = f"""WITH {_MATCHUPS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY league, season
       ORDER BY round(sum_of_attack_against, 6) ASC NULLS LAST, team) AS INTEGER) AS rank
FROM vo"""

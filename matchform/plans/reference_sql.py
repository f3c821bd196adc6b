"""Shared SQL fragments for the reference statements of the jobs.

Each job module states, beside its code, a plain SQL statement (DuckDB
dialect) of what it returns over the raw tables, registered as views
under their table names.  The statements are the independent
specification the test-suite compares the Spark jobs with; they are not
used by the jobs.  This module holds the common table expressions they
share, as functions of the job parameters.
"""

from __future__ import annotations

AS_OF = "2025-01-24 12:00:00"
SEASON = 2024


def strict(expr: str) -> str:
    """Sum that is null when any summed value is null."""
    return f"CASE WHEN count({expr}) = count(*) THEN sum({expr}) END"


def team_form_cte(name: str = "tf", last_n: int | None = 6, weight: float = 1.0) -> str:
    window = "" if last_n is None else f"WHERE rn <= {int(last_n)}"
    h, a = "h_a = 'h'", "h_a = 'a'"
    return f"""
{name}_m AS (
  SELECT league, season, team, match_seq, any_value(h_a) AS h_a, any_value(xG) AS xG,
         any_value(xGA) AS xGA, any_value(xpts) AS xpts
  FROM team_matches GROUP BY league, season, team, match_seq),
{name}_w AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY match_seq DESC) AS rn
  FROM {name}_m),
{name}_t AS (
  SELECT league, season, team,
    {strict('xG')} AS xG, {strict('xGA')} AS xGA, {strict('xpts')} AS xpts,
    {strict(f'CASE WHEN {h} THEN xG ELSE 0 END')} AS attack_home,
    {strict(f'CASE WHEN {a} THEN xG ELSE 0 END')} AS attack_away,
    {strict(f'CASE WHEN {h} THEN xGA ELSE 0 END')} AS defence_home,
    {strict(f'CASE WHEN {a} THEN xGA ELSE 0 END')} AS defence_away,
    count(*) FILTER (WHERE {h}) AS matches_home,
    count(*) FILTER (WHERE {a}) AS matches_away
  FROM {name}_w {window} GROUP BY league, season, team),
{name}_a AS (
  SELECT *, attack_home / nullif(matches_home, 0) AS avg_home_att,
         attack_away / nullif(matches_away, 0) AS avg_away_att,
         defence_home / nullif(matches_home, 0) AS avg_home_def,
         defence_away / nullif(matches_away, 0) AS avg_away_def
  FROM {name}_t),
{name} AS (
  SELECT league, season, team, xG, xGA, xpts, attack_home, attack_away, defence_home, defence_away,
         matches_home, matches_away, avg_home_att, avg_away_att, avg_home_def, avg_away_def,
         CAST({float(weight)!r} AS DOUBLE) * avg_home_def + avg_away_def AS defending_rating,
         CAST({float(weight)!r} AS DOUBLE) * avg_away_att + avg_home_att AS attacking_rating
  FROM {name}_a)"""


FIXTURES_LATEST_CTE = """
fl AS (
  SELECT * EXCLUDE (rn_fl) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, match_id ORDER BY updated_at DESC) AS rn_fl
    FROM fixtures) WHERE rn_fl = 1)"""


def next_unplayed_cte(next_n: int = 6) -> str:
    return f"""
nu AS (
  SELECT *, CASE WHEN side = 'a' THEN home_team ELSE away_team END AS opponent FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY datetime, match_id) AS rn_nu
    FROM fl WHERE NOT is_result) WHERE rn_nu <= {int(next_n)})"""


def outlook_cte(next_n: int = 6) -> str:
    return team_form_cte("tf") + "," + FIXTURES_LATEST_CTE + "," + next_unplayed_cte(next_n) + f""",
outlook AS (
  SELECT nu.league, nu.season, nu.team,
         list(nu.opponent ORDER BY nu.datetime, nu.match_id) AS opponents,
         {strict('tf.defending_rating')} AS overall_opponent_defending_rating,
         {strict('tf.attacking_rating')} AS overall_opponent_attacking_rating
  FROM nu LEFT JOIN tf ON tf.league = nu.league AND tf.season = nu.season AND tf.team = nu.opponent
  GROUP BY nu.league, nu.season, nu.team)"""


def easiest_cte(nulls: str = "first") -> str:
    return outlook_cte() + f""",
easiest AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, season
         ORDER BY round(overall_opponent_defending_rating, 6) DESC NULLS {nulls.upper()}, team) AS INTEGER) AS rank
  FROM outlook)"""


SEASON_LINES_CTE = """
lines AS (
  SELECT * EXCLUDE (rn_l) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, league, season ORDER BY updated_at) AS rn_l
    FROM player_seasons) WHERE rn_l = 1)"""

APPEARANCES_LATEST_CTE = """
al AS (
  SELECT * EXCLUDE (rn_a) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, match_id ORDER BY loaded_at DESC) AS rn_a
    FROM appearances) WHERE rn_a = 1)"""


def newest_entries_cte(last_n: int = 6) -> str:
    return APPEARANCES_LATEST_CTE + f""",
ne AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY player_id
           ORDER BY log_pos, date DESC, match_id DESC) - 1 AS INTEGER) AS match_seq
    FROM al) WHERE match_seq < {int(last_n)})"""


def recent_cte(season: int = SEASON, last_n: int = 6) -> str:
    return SEASON_LINES_CTE + "," + newest_entries_cte(last_n) + f""",
sl AS (
  SELECT league, id AS player_id, player_name, team_title AS team FROM lines
  WHERE season = {int(season)} AND games > 3 AND (xG + xA) / games > 0.2),
prm AS (
  SELECT sl.league, sl.player_id, sl.player_name, sl.team, ne.match_seq, ne.match_id, ne.date,
         ne.h_team, ne.a_team, CAST(ne.time AS DOUBLE) AS time, CAST(ne.xG AS DOUBLE) AS xG,
         CAST(ne.xA AS DOUBLE) AS xA, CAST(ne.goals AS DOUBLE) AS goals,
         CAST(ne.assists AS DOUBLE) AS assists, CAST(ne.key_passes AS DOUBLE) AS key_passes,
         CAST(ne.shots AS DOUBLE) AS shots, CAST({int(last_n)} AS BIGINT) AS NUMBER_OF_MATCHES,
         CASE WHEN ne.h_team = sl.team THEN ne.a_team ELSE ne.h_team END AS team_played_against
  FROM sl JOIN ne ON ne.player_id = sl.player_id)"""


def player_form_cte(season: int = SEASON, as_of: str = AS_OF) -> str:
    sums = ", ".join(f"{strict(c)} AS {c}" for c in ["xG", "xA", "key_passes", "shots", "goals", "assists"])
    return recent_cte(season) + f""",
pf0 AS (
  SELECT league, player_id, player_name, team, NUMBER_OF_MATCHES,
         sum(time) AS total_minutes_played, avg(time) AS avg_minutes_played, {sums},
         list(team_played_against ORDER BY match_seq) AS team_played_against,
         list(date ORDER BY date DESC) AS date_played,
         min(date) AS oldest_match, max(date) AS latest_match
  FROM prm
  WHERE league IS NOT NULL AND player_id IS NOT NULL AND player_name IS NOT NULL AND team IS NOT NULL
  GROUP BY league, player_id, player_name, team, NUMBER_OF_MATCHES),
pf AS (
  SELECT *, date_diff('day', latest_match, CAST(TIMESTAMP '{as_of}' AS DATE)) AS days_since_last_match,
         xG + xA AS xTotal
  FROM pf0)"""

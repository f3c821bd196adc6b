"""Player form: recent matches of shortlisted players and their totals.

``player_seasons`` holds season lines (one per player, league and season;
equal keys are copies).  ``appearances`` is the match log: a player's
entries numbered by ``log_pos`` (0 = newest at load time), with late rows
and correction rows whose later ``loaded_at`` makes them the valid one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import (
    as_of_timestamp, days_between, opponent_by_name, ratio, sorted_values, strict_sum, x_total,
)
from matchform.operators.rows import drop_copies, first_n, latest_per_key, rank_within, top_k
from matchform.plans.reference_sql import (
    APPEARANCES_LATEST_CTE, AS_OF, FIXTURES_LATEST_CTE, SEASON, SEASON_LINES_CTE, easiest_cte,
    newest_entries_cte, player_form_cte, recent_cte, strict,
)

LINE_KEYS = ["id", "league", "season"]
APPEARANCE_COLUMNS = [
    "player_id", "log_pos", "match_id", "league", "season", "date", "h_team", "a_team", "h_goals",
    "a_goals", "position", "time", "goals", "shots", "xG", "xA", "assists", "key_passes", "npg",
    "npxG", "xGChain", "xGBuildup", "loaded_at",
]
RECENT_STATS = ["time", "xG", "xA", "goals", "assists", "key_passes", "shots"]
RECENT_COLUMNS = [
    "league", "player_id", "player_name", "team", "match_seq", "match_id", "date", "h_team",
    "a_team", *RECENT_STATS, "NUMBER_OF_MATCHES", "team_played_against",
]
FORM_GROUP = ["league", "player_id", "player_name", "team", "NUMBER_OF_MATCHES"]
PLAYER_FORM_COLUMNS = FORM_GROUP + [
    "total_minutes_played", "avg_minutes_played", "xG", "xA", "key_passes", "shots", "goals",
    "assists", "team_played_against", "date_played", "oldest_match", "latest_match",
    "days_since_last_match", "xTotal",
]


def season_lines(player_seasons: DataFrame) -> DataFrame:
    """One line per (id, league, season); exact repeats collapse."""
    return drop_copies(player_seasons, LINE_KEYS)


def shortlist_rule(games_above: int = 3, rate_above: float = 0.2) -> Column:
    """Players worth a detail fetch: more than 3 games and (xG + xA) / games above 0.2.

    Both comparisons are strict; the division cannot fail on 0 games.
    """
    rate = ratio(x_total(), F.col("games"))
    return (F.col("games") > games_above) & F.coalesce(rate > rate_above, F.lit(False))


def shortlist(player_seasons: DataFrame, season: int, games_above: int = 3,
              rate_above: float = 0.2) -> DataFrame:
    """Shortlisted season lines: league, player_id, player_name, team."""
    lines = season_lines(player_seasons.where(F.col("season") == season))
    return lines.where(shortlist_rule(games_above, rate_above)).select(
        "league", F.col("id").alias("player_id"), "player_name", F.col("team_title").alias("team"))


def appearances_latest(appearances: DataFrame) -> DataFrame:
    """One row per (player_id, match_id), the greatest ``loaded_at`` winning.

    Corrections and late rows apply by load time alone; exact repeats vanish.
    """
    return latest_per_key(appearances, ["player_id", "match_id"], "loaded_at").select(*APPEARANCE_COLUMNS)


def appearance_opponents(appearances: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Side, club and opponent of every appearance, by the player's clubs in that league and season.

    Both are null where the season line names neither side, or both sides (a
    player who changed clubs meets the other one), or is missing.
    """
    clubs = season_lines(player_seasons).select(F.col("id").alias("player_id"), "league", "season", F.split("team_title", ",").alias("clubs"))
    rows = appearances_latest(appearances).join(clubs, ["player_id", "league", "season"], "left")
    at_home, away = (F.coalesce(F.array_contains("clubs", F.col(team)), F.lit(False)) for team in ("h_team", "a_team"))
    side = F.when(at_home & ~away, "h").when(away & ~at_home, "a")
    return rows.withColumn("side", side).select(
        "player_id", "match_id", "league", "season", "date", "h_team", "a_team", "side",
        F.when(F.col("side") == "h", F.col("h_team")).when(F.col("side") == "a", F.col("a_team")).alias("club"),
        F.when(F.col("side") == "h", F.col("a_team")).when(F.col("side") == "a", F.col("h_team")).alias("opponent"))


def newest_entries(log: DataFrame, last_n: int) -> DataFrame:
    """Each player's ``last_n`` entries with the lowest ``log_pos`` as ``match_seq`` 0..n-1."""
    order = [F.col("log_pos").asc(), F.col("date").desc(), F.col("match_id").desc()]
    return first_n(log, ["player_id"], order, last_n, position="match_seq")


def tag_recent(rows: DataFrame, last_n: int) -> DataFrame:
    """Typed recent-match columns: stats as doubles, the cap and the opponent."""
    return rows.select(
        "league", "player_id", "player_name", "team", "match_seq", "match_id", "date", "h_team", "a_team",
        *[F.col(c).cast("double").alias(c) for c in RECENT_STATS],
        F.lit(last_n).cast("bigint").alias("NUMBER_OF_MATCHES"),
        opponent_by_name("team", "h_team", "a_team").alias("team_played_against"),
    )


def player_recent_matches(player_seasons: DataFrame, appearances: DataFrame, season: int,
                          last_n: int = 6) -> DataFrame:
    """Each shortlisted line's ``last_n`` newest log entries with the derived opponent.

    Only appearances of shortlisted players are cleaned, and their log is cut
    to ``last_n`` per player before it is joined to the lines.
    """
    players = shortlist(player_seasons, season)
    wanted = appearances.join(players.select("player_id"), "player_id", "left_semi")
    log = newest_entries(appearances_latest(wanted), last_n).drop("league")
    rows = players.join(log, "player_id", "inner")
    return tag_recent(rows, last_n).select(*RECENT_COLUMNS)


def player_form(recent: DataFrame, as_of: str, group: list[str] | None = None) -> DataFrame:
    """Totals over each player's recent matches.

    ``NUMBER_OF_MATCHES`` is the cap carried from the recent matches, not a
    count.  Opponents stay in match order; dates are listed newest first.
    Groups with a null key are dropped.
    """
    group = group or FORM_GROUP
    rows = recent.where(~reduce(lambda a, b: a | b, [F.col(k).isNull() for k in group]))
    out = rows.groupBy(*group).agg(
        F.sum("time").alias("total_minutes_played"),
        F.avg("time").alias("avg_minutes_played"),
        *[strict_sum(c).alias(c) for c in ["xG", "xA", "key_passes", "shots", "goals", "assists"]],
        sorted_values(F.collect_list(F.struct("match_seq", F.col("team_played_against").alias("value"))))
         .alias("team_played_against"),
        F.sort_array(F.collect_list("date"), asc=False).alias("date_played"),
        F.min("date").alias("oldest_match"),
        F.max("date").alias("latest_match"),
    )
    values = PLAYER_FORM_COLUMNS[len(FORM_GROUP):]
    return out.select(
        *out.columns,
        days_between(as_of_timestamp(as_of), "latest_match").alias("days_since_last_match"),
        x_total().alias("xTotal"),
    ).select(*group, *values)


PICK_COLUMNS = [
    "league", "player_id", "player_name", "team", "total_minutes_played", "xTotal", "xG", "xA",
    "key_passes", "shots", "goals", "assists", "latest_match",
]


def _by_xtotal() -> list[Column]:
    return [F.col("xTotal").desc_nulls_last(), F.col("player_id").asc()]


def fixture_picks(ranked_outlook: DataFrame, form: DataFrame, season: int, teams: int = 6) -> DataFrame:
    """Every player of each league's ``teams`` best-placed teams, by xTotal.

    ``ranked_outlook`` is the ranked fixture outlook; a team qualifies by
    its rank within its league for ``season``.  A player's team must equal
    the team title exactly, so a two-club line matches no team.
    """
    selected = (ranked_outlook.where((F.col("season") == season) & (F.col("rank") <= teams))
                .select("league", "team", F.col("opponents").alias("playing_against")))
    picks = form.join(selected, ["league", "team"], "inner")
    ranked = rank_within(picks.select(*PICK_COLUMNS, "playing_against"), ["league"], _by_xtotal())
    return ranked.select(*PICK_COLUMNS, "playing_against", "rank")


def players_in_form(form: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the highest recent xTotal in each league."""
    cols = PICK_COLUMNS + ["team_played_against"]
    return top_k(form.select(*cols), ["league"], _by_xtotal(), k).select(*cols, "rank")


def player_rank_within_team(form: DataFrame) -> DataFrame:
    """Number players within their league and exact team title by xTotal."""
    ranked = rank_within(form, ["league", "team"], _by_xtotal(), name="row_num")
    return ranked.select("league", "team", "player_id", "player_name", "xTotal", "row_num")


def idle_players(form: DataFrame, idle_days: int = 15) -> DataFrame:
    """Shortlisted players whose latest match is at least ``idle_days`` old."""
    return form.where(F.col("days_since_last_match") >= idle_days).select(
        "league", "player_id", "player_name", "team", "latest_match", "days_since_last_match", "xTotal")


def former_club_appearances(recent: DataFrame) -> DataFrame:
    """Recent-match rows where the player's team played neither side."""
    neither = ~F.coalesce((F.col("team") == F.col("h_team")) | (F.col("team") == F.col("a_team")), F.lit(False))
    return recent.where(neither).select(
        "league", "player_id", "player_name", "team", "match_seq", "date", "h_team", "a_team",
        "team_played_against")


def player_recent_form_all(appearances: DataFrame, as_of: str, last_n: int = 6) -> DataFrame:
    """Recent form of every player with a match log: the newest ``last_n`` entries summed."""
    rows = newest_entries(appearances_latest(appearances), last_n)
    out = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        *[strict_sum(c).alias(n) for c, n in [
            ("time", "total_minutes_played"), ("xG", "xG"), ("xA", "xA"), ("goals", "goals"),
            ("assists", "assists"), ("key_passes", "key_passes"), ("shots", "shots")]],
        F.max("date").alias("latest_match"),
    )
    return out.select(
        "player_id", "matches", "total_minutes_played", "xG", "xA", "goals", "assists", "key_passes",
        "shots", x_total().alias("xTotal"), "latest_match",
        days_between(as_of_timestamp(as_of), "latest_match").alias("days_since_last_match"),
    )


def league_season_summary(fixtures: DataFrame, player_seasons: DataFrame, appearances: DataFrame) -> DataFrame:
    """Counts per league and season to check a load at a glance."""
    from matchform.plans.fixtures import fixtures_latest

    keys = ["league", "season"]
    fx = fixtures_latest(fixtures).groupBy(*keys).agg(
        F.count_distinct("team").alias("teams"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("is_result"), F.col("match_id"))).alias("played"),
    )
    players = season_lines(player_seasons).groupBy(*keys).agg(F.count_distinct("id").alias("players"))
    apps = appearances_latest(appearances).groupBy(*keys).agg(F.count(F.lit(1)).alias("appearance_rows"))
    out = fx.join(players, keys, "full_outer").join(apps, keys, "full_outer")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *keys,
        F.coalesce("teams", zero).alias("teams"),
        F.coalesce("matches", zero).alias("matches"),
        F.coalesce("played", zero).alias("played"),
        (F.coalesce("matches", zero) - F.coalesce("played", zero)).alias("unplayed"),
        F.coalesce("players", zero).alias("players"),
        F.coalesce("appearance_rows", zero).alias("appearance_rows"),
    )


# Reference statements (DuckDB dialect) of what the jobs above return over
# the raw tables, used by the test-suite as an independent check.
_PF_SELECT = ", ".join(PLAYER_FORM_COLUMNS)
_PICK_SELECT = ", ".join(PICK_COLUMNS)

APPEARANCES_LATEST_SQL = f"WITH {APPEARANCES_LATEST_CTE} SELECT {', '.join(APPEARANCE_COLUMNS)} FROM al"

PLAYER_RECENT_MATCHES_SQL = f"WITH {recent_cte()} SELECT {', '.join(RECENT_COLUMNS)} FROM prm"

PLAYER_FORM_SQL = f"WITH {player_form_cte()} SELECT {_PF_SELECT} FROM pf"

FIXTURE_PICKS_SQL = f"""WITH {easiest_cte('first')}, {player_form_cte()}
SELECT {_PICK_SELECT}, playing_against,
       CAST(row_number() OVER (PARTITION BY league ORDER BY xTotal DESC NULLS LAST, player_id) AS INTEGER) AS rank
FROM (SELECT pf.*, e.opponents AS playing_against FROM pf
      JOIN easiest e ON e.league = pf.league AND e.team = pf.team
      WHERE e.season = {SEASON} AND e.rank <= 6)"""

PLAYERS_IN_FORM_SQL = f"""WITH {player_form_cte()}
SELECT * FROM (
  SELECT {_PICK_SELECT}, team_played_against,
         CAST(row_number() OVER (PARTITION BY league ORDER BY xTotal DESC NULLS LAST, player_id) AS INTEGER) AS rank
  FROM pf) WHERE rank <= 20"""

PLAYER_RANK_WITHIN_TEAM_SQL = f"""WITH {player_form_cte()}
SELECT league, team, player_id, player_name, xTotal,
       CAST(row_number() OVER (PARTITION BY league, team ORDER BY xTotal DESC NULLS LAST, player_id) AS INTEGER)
       AS row_num
FROM pf"""

IDLE_PLAYERS_SQL = f"""WITH {player_form_cte()}
SELECT league, player_id, player_name, team, latest_match, days_since_last_match, xTotal
FROM pf WHERE days_since_last_match >= 15"""

FORMER_CLUB_APPEARANCES_SQL = f"""WITH {recent_cte()}
SELECT league, player_id, player_name, team, match_seq, date, h_team, a_team, team_played_against
FROM prm WHERE NOT coalesce(team = h_team OR team = a_team, false)"""

PLAYER_RECENT_FORM_ALL_SQL = f"""WITH {newest_entries_cte(6)}
SELECT player_id, count(*) AS matches, {strict('time')} AS total_minutes_played,
       {strict('xG')} AS xG, {strict('xA')} AS xA, {strict('goals')} AS goals,
       {strict('assists')} AS assists, {strict('key_passes')} AS key_passes, {strict('shots')} AS shots,
       {strict('xG')} + {strict('xA')} AS xTotal, max(date) AS latest_match,
       date_diff('day', max(date), CAST(TIMESTAMP '{AS_OF}' AS DATE)) AS days_since_last_match
FROM ne GROUP BY player_id"""

LEAGUE_SEASON_SUMMARY_SQL = f"""WITH {FIXTURES_LATEST_CTE}, {SEASON_LINES_CTE}, {APPEARANCES_LATEST_CTE},
f AS (SELECT league, season, count(DISTINCT team) AS teams, count(DISTINCT match_id) AS matches,
             count(DISTINCT CASE WHEN is_result THEN match_id END) AS played
      FROM fl GROUP BY league, season),
p AS (SELECT league, season, count(DISTINCT id) AS players FROM lines GROUP BY league, season),
a AS (SELECT league, season, count(*) AS appearance_rows FROM al GROUP BY league, season),
k AS (SELECT league, season FROM f UNION SELECT league, season FROM p UNION SELECT league, season FROM a)
SELECT k.league, k.season, coalesce(f.teams, 0) AS teams, coalesce(f.matches, 0) AS matches,
       coalesce(f.played, 0) AS played, coalesce(f.matches, 0) - coalesce(f.played, 0) AS unplayed,
       coalesce(p.players, 0) AS players, coalesce(a.appearance_rows, 0) AS appearance_rows
FROM k
LEFT JOIN f ON f.league IS NOT DISTINCT FROM k.league AND f.season IS NOT DISTINCT FROM k.season
LEFT JOIN p ON p.league IS NOT DISTINCT FROM k.league AND p.season IS NOT DISTINCT FROM k.season
LEFT JOIN a ON a.league IS NOT DISTINCT FROM k.league AND a.season IS NOT DISTINCT FROM k.season"""

APPEARANCE_OPPONENTS_SQL = """
WITH al AS (SELECT * FROM appearances QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY loaded_at DESC) = 1),
c AS (SELECT DISTINCT id, league, season, string_split(team_title, ',') AS clubs FROM player_seasons),
s AS (SELECT al.*, CASE WHEN list_contains(clubs, h_team) AND NOT list_contains(clubs, a_team) THEN 'h'
                        WHEN list_contains(clubs, a_team) AND NOT list_contains(clubs, h_team) THEN 'a' END AS s
      FROM al LEFT JOIN c ON c.id = al.player_id AND c.league = al.league AND c.season = al.season)
SELECT player_id, match_id, league, season, date, h_team, a_team, s AS side,
       CASE s WHEN 'h' THEN h_team WHEN 'a' THEN a_team END AS club, CASE s WHEN 'h' THEN a_team WHEN 'a' THEN h_team END AS opponent
FROM s"""

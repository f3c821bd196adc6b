"""Jobs that combine a crawl of stored pages with the warehouse tables.

Merges replace whole entities (a team's league-season history, a
team-season's fixture list, a player's match log) with what the crawl's
valid pages say, and keep everything the crawl did not cover.  Each is a
keyed anti-join plus a union, so applying the same crawl twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import as_of_timestamp
from matchform.plans.fixtures import FIXTURE_COLUMNS, fixtures_latest
from matchform.plans.ingest import (
    PageTable, Stage, _identity, crawl_fixtures, exploded, failed_fetches, ingest_player_seasons,
    ingest_team_history, match_log_rows, page_quarantine_rows, recent_from_pages, roster_shortlist,
    stage_crawl_fixtures, stage_match_logs, stage_player_lines,
)
from matchform.plans.players import (
    APPEARANCE_COLUMNS, appearances_latest, player_form, season_lines, shortlist_rule,
)
from matchform.sources.archive import DEFAULT_BASE_URL

TEAM_MATCH_COLUMNS = [
    "league", "season", "team", "h_a", "xG", "xGA", "npxG", "npxGA", "scored", "missed", "xpts", "result",
    "updated_at", "match_seq",
]
PLAYER_SEASON_COLUMNS = [
    "id", "player_name", "games", "time", "goals", "xG", "assists", "xA", "shots", "key_passes",
    "yellow_cards", "red_cards", "position", "team_title", "xGChain", "xGBuildup", "updated_at", "league",
    "season",
]


def _replace_entities(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str],
                      covered: DataFrame | None = None) -> DataFrame:
    """``new`` rows for every covered entity (by default those it holds); ``old`` rows for every other."""
    covered = new.select(*keys).distinct() if covered is None else covered
    kept = old.join(covered, keys, "left_anti")
    return kept.select(*columns).unionByName(new.select(*columns))


def merge_crawl_team_history(team_matches: DataFrame, archive: DataFrame, as_of: str,
                             stage: Stage = _identity) -> PageTable:
    """Each team on a valid league page gets its crawled history; other teams keep theirs."""
    crawl = ingest_team_history(archive, as_of, stage)
    old = team_matches.dropDuplicates(["league", "season", "team", "match_seq"])
    merged = _replace_entities(old, crawl.rows, ["league", "season", "team"], TEAM_MATCH_COLUMNS)
    return PageTable(merged, crawl.quarantine)


def _team_leagues(fixtures: DataFrame) -> DataFrame:
    """The league of each (season, team) in the fixture table."""
    return fixtures.groupBy("season", "team").agg(F.min("league").alias("league"))


def merge_crawl_fixtures(fixtures: DataFrame, archive: DataFrame, as_of: str,
                         stage: Stage = _identity) -> PageTable:
    """Each team-season with a valid team page gets the page's fixtures; others keep the latest rows.

    A valid page with an empty list leaves its team-season without fixtures.
    """
    staged = stage(stage_crawl_fixtures(archive))
    crawl = crawl_fixtures(archive, staged=staged)
    covered = (staged.groupBy("season", "team").agg(F.max(F.col("error").isNull()).alias("_ok"))
               .where(F.col("_ok")).select("season", "team"))
    new = (crawl.rows.join(_team_leagues(fixtures), ["season", "team"], "left")
           .withColumn("updated_at", as_of_timestamp(as_of)))
    merged = _replace_entities(fixtures_latest(fixtures), new, ["season", "team"], FIXTURE_COLUMNS, covered)
    return PageTable(merged, crawl.quarantine)


def with_team_leagues(fixtures: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Fixtures without a league take that of the team's match history in their season, if it has one."""
    leagues = _team_leagues(team_matches).withColumnRenamed("league", "_league")
    return fixtures.join(leagues, ["season", "team"], "left").withColumn("league", F.coalesce("league", "_league")).select(*FIXTURE_COLUMNS)


def merge_crawl_player_seasons(player_seasons: DataFrame, archive: DataFrame, as_of: str,
                               stage: Stage = _identity) -> PageTable:
    """Upsert crawled player lines by (id, league, season); lines the crawl lacks stay."""
    crawl = ingest_player_seasons(archive, as_of, stage)
    merged = _replace_entities(season_lines(player_seasons), crawl.rows, ["id", "league", "season"],
                               PLAYER_SEASON_COLUMNS)
    return PageTable(merged, crawl.quarantine)


def _match_leagues(fixtures: DataFrame) -> DataFrame:
    return fixtures.groupBy("match_id").agg(F.min("league").alias("league"))


def merge_crawl_appearances(appearances: DataFrame, fixtures: DataFrame, archive: DataFrame,
                            stage: Stage = _identity) -> PageTable:
    """Each player with a valid page gets the page's whole log; other players keep theirs.

    A valid page with an empty log still replaces the player's rows (with
    none).  ``loaded_at`` is the page's fetch time; the league is that of
    the match in the fixture table.
    """
    staged = stage(stage_match_logs(archive))
    new = (match_log_rows(staged).join(_match_leagues(fixtures), "match_id", "left")
           .withColumnRenamed("fetched_at", "loaded_at"))
    valid_players = (staged.groupBy("player_id").agg(F.max(F.col("error").isNull()).alias("_ok"))
                     .where(F.col("_ok")).select("player_id"))
    kept = appearances_latest(appearances).join(valid_players, "player_id", "left_anti")
    merged = kept.select(*APPEARANCE_COLUMNS).unionByName(new.select(*APPEARANCE_COLUMNS))
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "player"))
    return PageTable(merged, quarantine)


NEWLY_PLAYED_COLUMNS = [
    "league", "season", "team", "match_id", "datetime", "goals_home", "goals_away", "xgoals_home", "xgoals_away",
]


def newly_played_fixtures(fixtures: DataFrame, archive: DataFrame, stage: Stage = _identity) -> DataFrame:
    """Matches the crawl shows as played while the warehouse still holds them unplayed."""
    warehouse = fixtures_latest(fixtures).where(~F.col("is_result")).select("league", "season", "team", "match_id")
    crawl = crawl_fixtures(archive, stage).rows.where(F.col("is_result")).select(
        "team", "match_id", "datetime", "goals_home", "goals_away", "xgoals_home", "xgoals_away")
    return warehouse.join(crawl, ["team", "match_id"], "inner").select(*NEWLY_PLAYED_COLUMNS)


def shortlist_changes(player_seasons: DataFrame, archive: DataFrame, season: int,
                      stage: Stage = _identity) -> DataFrame:
    """Players entering or leaving the detail-fetch shortlist between the warehouse and the crawl.

    Only league-seasons with at least one valid crawled league page are compared.
    """
    staged = stage(stage_player_lines(archive))
    valid_leagues = (staged.where(F.col("season") == season).groupBy("league")
                     .agg(F.max(F.col("error").isNull()).alias("_ok")).where(F.col("_ok")).select("league"))
    crawl_rows = exploded(staged, ["league", "season"])
    old = (season_lines(player_seasons.where(F.col("season") == season)).where(shortlist_rule())
           .select("league", "id", F.col("player_name").alias("old_name"))
           .join(valid_leagues, "league", "left_semi"))
    new = (crawl_rows.where((F.col("season") == season) & shortlist_rule())
           .select("league", "id", F.col("player_name").alias("new_name")))
    both = old.join(new, ["league", "id"], "full_outer")
    change = (F.when(F.col("old_name").isNull() & F.col("new_name").isNotNull(), F.lit("added"))
               .when(F.col("new_name").isNull() & F.col("old_name").isNotNull(), F.lit("dropped")))
    return both.select("league", "id", F.coalesce("new_name", "old_name").alias("player_name"),
                       change.alias("change")).where(F.col("change").isNotNull())


SHORT_FORM_GROUP = ["player_id", "player_name", "team", "NUMBER_OF_MATCHES"]


def short_player_form(archive: DataFrame, season: int, as_of: str, total_above: float = 4, last_n: int = 5,
                      base_url: str = DEFAULT_BASE_URL, stage: Stage = _identity) -> PageTable:
    """Recent form over ``last_n`` matches from player pages, for the roster shortlist."""
    players = roster_shortlist(archive, season, total_above).select(
        F.col("id").alias("player_id"), "player_name", "team")
    recent = recent_from_pages(players, archive, last_n, ["player_id", "player_name", "team"], base_url, stage)
    return PageTable(player_form(recent.rows, as_of, group=SHORT_FORM_GROUP), recent.quarantine)


SQUAD_PICK_COLUMNS = [
    "player_id", "player_name", "team", "xTotal", "xG", "xA", "goals", "assists", "sum_of_defence_against",
    "attacking_rating", "oldest_match", "latest_match", "avg_minutes_played",
]


def squad_picks(short_form: DataFrame, venue_outlook: DataFrame, season: int, teams: int = 20,
                per_team: int = 3, idle_below: int = 15, pick: str = "lowest") -> DataFrame:
    """Three active players per team among the teams with the weakest defences ahead.

    Players are ordered by xTotal descending within their team; ``pick``
    "lowest" keeps the last ``per_team`` of that order (what the older
    analysis does), "highest" the first ``per_team``.
    """
    if pick not in ("lowest", "highest"):
        raise ValueError(f"pick must be 'lowest' or 'highest', not {pick!r}")
    selected = (venue_outlook.where((F.col("season") == season) & (F.col("rank") <= teams))
                .select("team", "sum_of_defence_against", F.col("attacking_rating").alias("_team_attacking")))
    active = short_form.where(F.col("days_since_last_match") < idle_below)
    joined = active.join(selected, "team", "inner")
    w = Window.partitionBy("team").orderBy(F.col("xTotal").desc_nulls_last(), F.col("player_id").asc())
    ranked = joined.withColumn("_pos", F.row_number().over(w))
    if pick == "highest":
        kept = ranked.where(F.col("_pos") <= per_team)
    else:
        size = F.count(F.lit(1)).over(Window.partitionBy("team"))
        kept = ranked.withColumn("_n", size).where(F.col("_pos") > F.col("_n") - per_team)
    return kept.select(
        "player_id", "player_name", "team", "xTotal", "xG", "xA", "goals", "assists", "sum_of_defence_against",
        F.col("_team_attacking").alias("attacking_rating"), "oldest_match", "latest_match", "avg_minutes_played")

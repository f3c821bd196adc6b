"""Ingestion: stored stat-site pages into the raw tables.

Each job parses the latest successful fetch of each page it needs and
returns a :class:`PageTable`: the typed rows of every valid page and a
quarantine of the pages it had to skip (URL, reason, script position).
A page is valid when its payload decodes, has the expected shape, holds
every listed field and every typed value converts; an invalid page gives
no rows at all.

Pages are joined to the keys that need them *before* parsing, so only the
pages a job uses are ever parsed.  The parsed, page-level result is the
natural place to cut lineage (``stage``): both the rows and the
quarantine are derived from it without parsing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import as_of_timestamp, opponent_by_name
from matchform.functions.pages import (
    ANY_LENGTH, FETCH_FAILED, LEAGUE_PLAYERS_SCRIPT, LEAGUE_TEAMS_SCRIPT, MISSING_FIELD, BAD_SHAPE, BAD_VALUE,
    PLAYER_MATCHES_SCRIPT, TEAM_FIXTURES_SCRIPT, TEAM_ROSTER_SCRIPT, decode_bodies, quote_numbers, script_bodies,
)
from matchform.functions.records import (
    Field, fields_present, parse_records, records_error, typed_records, values_typed,
)
from matchform.operators.rows import explode_array, rows_where
from matchform.plans.pages import player_page_url, team_page_url
from matchform.plans.players import shortlist_rule
from matchform.sources.archive import DEFAULT_BASE_URL, fetch_summary, latest_pages, of_kind

Stage = Callable[[DataFrame], DataFrame]
MISSING_PAGE = "missing_page"

QUARANTINE_COLUMNS = ["url", "kind", "reason", "script_index", "fetched_at"]
PAGE_COLUMNS = ["url", "fetched_at", "kind", "league", "season", "grp", "key"]


class PageTable(NamedTuple):
    """Rows from the valid pages, and the pages skipped with their reasons."""

    rows: DataFrame
    quarantine: DataFrame


def _identity(df: DataFrame) -> DataFrame:
    return df


# --- payload fields ---------------------------------------------------------

PLAYER_LINE_FIELDS = [
    Field("id", "id"), Field("player_name", "player_name"), Field("games", "games", "bigint"),
    Field("time", "time", "bigint"), Field("goals", "goals", "bigint"), Field("xG", "xG", "double"),
    Field("assists", "assists", "bigint"), Field("xA", "xA", "double"), Field("shots", "shots", "bigint"),
    Field("key_passes", "key_passes", "bigint"), Field("yellow_cards", "yellow_cards", "bigint"),
    Field("red_cards", "red_cards", "bigint"), Field("position", "position"),
    Field("team_title", "team_title"), Field("xGChain", "xGChain", "double"),
    Field("xGBuildup", "xGBuildup", "double"),
]
HISTORY_FIELDS = [
    Field("h_a", "h_a"), Field("xG", "xG", "double"), Field("xGA", "xGA", "double"),
    Field("npxG", "npxG", "double"), Field("npxGA", "npxGA", "double"), Field("scored", "scored", "bigint"),
    Field("missed", "missed", "bigint"), Field("xpts", "xpts", "double"), Field("result", "result"),
]
FIXTURE_FIELDS = [
    Field("id", "match_id", "bigint"), Field("datetime", "datetime", "timestamp_ntz"),
    Field("isResult", "is_result", "boolean"), Field("side", "side"),
    Field("h", "home_team", path="$.title"), Field("a", "away_team", path="$.title"),
    Field("goals", "goals_home", "bigint", "$.h"), Field("goals", "goals_away", "bigint", "$.a"),
    Field("xG", "xgoals_home", "double", "$.h"), Field("xG", "xgoals_away", "double", "$.a"),
]
ROSTER_FIELDS = [
    Field("id", "id"), Field("player_name", "player_name"), Field("games", "games", "bigint"),
    Field("time", "time", "bigint"), Field("goals", "goals", "bigint"), Field("xG", "xG", "double"),
    Field("assists", "assists", "bigint"), Field("xA", "xA", "double"), Field("shots", "shots", "bigint"),
    Field("key_passes", "key_passes", "bigint"), Field("position", "position"),
    Field("xGChain", "xGChain", "double"), Field("xGBuildup", "xGBuildup", "double"),
]
MATCH_LOG_FIELDS = [
    Field("id", "match_id", "bigint"), Field("season", "season", "int"), Field("date", "date", "date"),
    Field("h_team", "h_team"), Field("a_team", "a_team"), Field("h_goals", "h_goals", "bigint"),
    Field("a_goals", "a_goals", "bigint"), Field("position", "position"), Field("time", "time", "bigint"),
    Field("goals", "goals", "bigint"), Field("shots", "shots", "bigint"), Field("xG", "xG", "double"),
    Field("xA", "xA", "double"), Field("assists", "assists", "bigint"),
    Field("key_passes", "key_passes", "bigint"), Field("npg", "npg", "bigint"),
    Field("npxG", "npxG", "double"), Field("xGChain", "xGChain", "double"),
    Field("xGBuildup", "xGBuildup", "double"),
]
RECENT_FIELDS = [
    Field("date", "date", "date"), Field("h_team", "h_team"), Field("a_team", "a_team"),
    *[Field(k, k, "double") for k in ("time", "xG", "xA", "goals", "assists", "key_passes", "shots")],
]

# --- staging ----------------------------------------------------------------


def page_payload(pages: DataFrame, index: int, keep: list[str]) -> DataFrame:
    """``keep`` columns of each page with the decoded payload of one script."""
    bodies = pages.select(*keep, F.lit(index).alias("script_index"),
                          F.get(script_bodies("html"), F.lit(index)).alias("_body"))
    return decode_bodies(bodies)


def stage_records(payloads: DataFrame, fields: list[Field], keep: list[str], slice_n: int | None = None) -> DataFrame:
    """Page-level records: ``keep``, script_index, error and the typed record array.

    With ``slice_n`` only the first ``slice_n`` records are typed and kept
    (the whole array is still checked).
    """
    parsed = payloads.select(*keep, "script_index", "error", parse_records(F.col("payload")).alias("_recs"))
    recs = F.col("_recs")
    checked = parsed.select(*keep, "script_index", "_recs",
                            F.coalesce(F.col("error"), records_error(recs, fields)).alias("error"))
    kept = F.slice(recs, 1, slice_n) if slice_n else recs
    return checked.select(*keep, "script_index", "error",
                          F.when(F.col("error").isNull(), typed_records(kept, fields)).alias("records"))


def page_quarantine_rows(staged: DataFrame) -> DataFrame:
    """Quarantine rows of staged pages that failed."""
    return rows_where(staged, F.col("error").isNotNull(), [
        F.col("url"), F.col("kind"), F.col("error").alias("reason"), F.col("script_index"), F.col("fetched_at")])


def failed_fetches(archive: DataFrame, kind: str) -> DataFrame:
    """Archived URLs of a kind with no successful fetch, as quarantine rows."""
    return fetch_summary(archive, kind).where(F.col("ok_fetches") == 0).select(
        "url", F.lit(kind).alias("kind"), F.lit(FETCH_FAILED).alias("reason"),
        F.lit(None).cast("int").alias("script_index"), F.col("latest_fetched_at").alias("fetched_at"))


def exploded(staged: DataFrame, keep: list[str], position: str | None = None) -> DataFrame:
    """One row per typed record of each valid staged page (invalid pages hold no records)."""
    out = explode_array(staged, keep, "records", name="_r", position=position)
    return out.select(*keep, *([position] if position else []), "_r.*")


# --- league pages -------------------------------------------------------------

PLAYER_TABLE_COLUMNS = ["league", "season"] + [f.name for f in PLAYER_LINE_FIELDS] + ["updated_at"]


def stage_player_lines(archive: DataFrame) -> DataFrame:
    """Player season lines of every latest league page, staged per page."""
    pages = latest_pages(archive, "league")
    payloads = page_payload(pages, LEAGUE_PLAYERS_SCRIPT, PAGE_COLUMNS)
    return stage_records(payloads, PLAYER_LINE_FIELDS, PAGE_COLUMNS)


def ingest_player_seasons(archive: DataFrame, as_of: str, stage: Stage = _identity) -> PageTable:
    """League pages' player lines as the typed ``player`` table, one slice per league-season."""
    staged = stage(stage_player_lines(archive))
    rows = exploded(staged, ["league", "season"]).withColumn("updated_at", as_of_timestamp(as_of))
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "league"))
    return PageTable(rows.select(*PLAYER_TABLE_COLUMNS), quarantine)


TEAMS_SCHEMA = "map<string,struct<id:string,title:string,history:array<map<string,string>>>>"
TEAM_HISTORY_COLUMNS = ["league", "season", "team", "match_seq"] + [f.name for f in HISTORY_FIELDS] + ["updated_at"]


def stage_team_histories(archive: DataFrame) -> DataFrame:
    """Team histories of every latest league page, staged per page.

    ``records`` is an array of ``struct(team, history)``, one per team of
    the page, each history typed and in payload order (oldest first).
    """
    pages = latest_pages(archive, "league")
    payloads = page_payload(pages, LEAGUE_TEAMS_SCRIPT, PAGE_COLUMNS)
    parsed = payloads.select(*PAGE_COLUMNS, "script_index", "error",
                             F.map_values(F.from_json(F.col("payload"), TEAMS_SCHEMA, ANY_LENGTH)).alias("_teams"))
    teams = F.col("_teams")
    shape = (F.when(teams.isNull(), F.lit(BAD_SHAPE))
              .when(~F.forall(teams, lambda t: t["title"].isNotNull() & t["history"].isNotNull()),
                    F.lit(MISSING_FIELD))
              .when(~F.forall(teams, lambda t: fields_present(t["history"], HISTORY_FIELDS)), F.lit(MISSING_FIELD))
              .when(~F.forall(teams, lambda t: values_typed(t["history"], HISTORY_FIELDS)), F.lit(BAD_VALUE)))
    checked = parsed.select(*PAGE_COLUMNS, "script_index", "_teams",
                            F.coalesce(F.col("error"), shape).alias("error"))
    typed = F.transform(teams, lambda t: F.struct(t["title"].alias("team"),
                                                  typed_records(t["history"], HISTORY_FIELDS).alias("history")))
    return checked.select(*PAGE_COLUMNS, "script_index", "error",
                          F.when(F.col("error").isNull(), typed).alias("records"))


def ingest_team_history(archive: DataFrame, as_of: str, stage: Stage = _identity,
                        staged: DataFrame | None = None) -> PageTable:
    """League pages' team histories as ``team_past_matches``: one row per team and match.

    ``staged`` passes histories already staged by :func:`stage_team_histories`.
    """
    if staged is None:
        staged = stage(stage_team_histories(archive))
    teams = explode_array(staged, ["league", "season"], "records", name="_t")
    teams = teams.select("league", "season", F.col("_t.team").alias("team"), F.col("_t.history").alias("_hist"))
    rows = explode_array(teams, ["league", "season", "team"], "_hist", name="_h", position="match_seq")
    rows = rows.select("league", "season", "team", "match_seq", "_h.*", as_of_timestamp(as_of).alias("updated_at"))
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "league"))
    return PageTable(rows.select(*TEAM_HISTORY_COLUMNS), quarantine)


def league_teams(staged_histories: DataFrame, season: int | None = None) -> DataFrame:
    """Distinct (league, season, team) of valid league pages, empty histories included."""
    valid = staged_histories
    if season is not None:
        valid = valid.where(F.col("season") == season)
    return (explode_array(valid, ["league", "season"], "records", name="_t")
            .select("league", "season", F.col("_t.team").alias("team")).distinct())


# --- team pages -------------------------------------------------------------

FIXTURE_TABLE_COLUMNS = (["league", "season", "team", "match_seq"] + [f.name for f in FIXTURE_FIELDS]
                         + ["updated_at"])


def stage_team_fixtures(team_pages: DataFrame, keep: list[str]) -> DataFrame:
    payloads = page_payload(team_pages, TEAM_FIXTURES_SCRIPT, keep)
    return stage_records(payloads, FIXTURE_FIELDS, keep)


def _pages_for(keys: DataFrame, archive: DataFrame, kind: str) -> DataFrame:
    """Key rows (holding ``url``) with their latest page; those without a page are left out."""
    pages = latest_pages(archive, kind).select("url", "fetched_at", "html", "kind")
    return keys.join(pages, "url", "inner")


def _keys_without_page(keys: DataFrame, staged: DataFrame, archive: DataFrame, kind: str) -> DataFrame:
    """Quarantine rows of keys that no staged page answers, told apart by whether their URL was ever fetched.

    Only the staged URLs and two narrow columns of the archive are read,
    never the HTML.
    """
    missing = keys.select("url").join(staged.select("url"), "url", "left_anti")
    fetched = of_kind(archive, kind).groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return missing.join(fetched, "url", "left").select(
        "url", F.lit(kind).alias("kind"),
        F.when(F.col("fetched_at").isNull(), F.lit(MISSING_PAGE)).otherwise(F.lit(FETCH_FAILED)).alias("reason"),
        F.lit(None).cast("int").alias("script_index"), "fetched_at")


def ingest_team_fixtures(archive: DataFrame, season: int | None, as_of: str, base_url: str = DEFAULT_BASE_URL,
                         stage: Stage = _identity, teams: DataFrame | None = None) -> PageTable:
    """Fixture lists of every team on the season's valid league pages (``team_match_data``).

    ``season=None`` covers every season.  ``teams`` (league, season, team)
    replaces the team list read from the league pages.
    """
    if teams is None:
        teams = league_teams(stage(stage_team_histories(archive)), season)
    elif season is not None:
        teams = teams.where(F.col("season") == season)
    keys = teams.withColumn("url", team_page_url(F.col("team"), F.col("season"), base_url))
    staged = stage(stage_team_fixtures(_pages_for(keys, archive, "team"), ["url", "fetched_at", "kind", "league", "season", "team"]))
    rows = exploded(staged, ["league", "season", "team"], position="match_seq")
    rows = rows.withColumn("updated_at", as_of_timestamp(as_of)).select(*FIXTURE_TABLE_COLUMNS)
    quarantine = page_quarantine_rows(staged).unionByName(_keys_without_page(keys, staged, archive, "team"))
    return PageTable(rows, quarantine)


def stage_crawl_fixtures(archive: DataFrame) -> DataFrame:
    """Fixture lists of every latest team page, staged per page."""
    pages = latest_pages(archive, "team").withColumnRenamed("key", "team")
    return stage_team_fixtures(pages, ["url", "fetched_at", "kind", "season", "team"])


def crawl_fixtures(archive: DataFrame, stage: Stage = _identity, staged: DataFrame | None = None) -> PageTable:
    """Fixture rows of every valid team page, keyed by season and team from its URL.

    ``updated_at`` is the fetch time of the page used.  ``staged`` gives
    pages that are parsed already.
    """
    staged = stage(stage_crawl_fixtures(archive)) if staged is None else staged
    rows = exploded(staged, ["season", "team", "fetched_at"], position="match_seq")
    rows = rows.select("season", "team", "match_seq", *[f.name for f in FIXTURE_FIELDS],
                       F.col("fetched_at").alias("updated_at"))
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "team"))
    return PageTable(rows, quarantine)


ROSTER_TABLE_COLUMNS = ["season", "team"] + [f.name for f in ROSTER_FIELDS]


def ingest_team_rosters(archive: DataFrame, stage: Stage = _identity) -> PageTable:
    """Team pages' rosters as typed player lines per team and season."""
    pages = latest_pages(archive, "team").withColumnRenamed("key", "team")
    keep = ["url", "fetched_at", "kind", "season", "team"]
    staged = stage(stage_records(page_payload(pages, TEAM_ROSTER_SCRIPT, keep), ROSTER_FIELDS, keep))
    rows = exploded(staged, ["season", "team"]).select(*ROSTER_TABLE_COLUMNS)
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "team"))
    return PageTable(rows, quarantine)


# --- player pages -------------------------------------------------------------

MATCH_LOG_COLUMNS = (["player_id", "log_pos"] + [f.name for f in MATCH_LOG_FIELDS] + ["fetched_at"])


def stage_match_logs(archive: DataFrame) -> DataFrame:
    """Full match logs of every latest player page, staged per page."""
    pages = latest_pages(archive, "player").withColumnRenamed("key", "player_id")
    keep = ["url", "fetched_at", "kind", "player_id"]
    return stage_records(page_payload(pages, PLAYER_MATCHES_SCRIPT, keep), MATCH_LOG_FIELDS, keep)


def match_log_rows(staged: DataFrame) -> DataFrame:
    return exploded(staged, ["player_id", "fetched_at"], position="log_pos").select(*MATCH_LOG_COLUMNS)


def ingest_player_match_logs(archive: DataFrame, stage: Stage = _identity) -> PageTable:
    """Every player page's full match log as typed rows with their log position."""
    staged = stage(stage_match_logs(archive))
    rows = match_log_rows(staged)
    quarantine = page_quarantine_rows(staged).unionByName(failed_fetches(archive, "player"))
    return PageTable(rows, quarantine)


RECENT_COLUMNS = [
    "league", "player_id", "player_name", "team", "match_seq", "date", "h_team", "a_team", "time", "xG", "xA",
    "goals", "assists", "key_passes", "shots", "NUMBER_OF_MATCHES", "team_played_against",
]


def recent_from_pages(players: DataFrame, archive: DataFrame, last_n: int, keep: list[str],
                      base_url: str = DEFAULT_BASE_URL, stage: Stage = _identity) -> PageTable:
    """First ``last_n`` log entries from the player page of each ``players`` row.

    ``players`` holds ``player_id``, ``team`` and the ``keep`` columns.  Rows
    get ``match_seq`` (array position), the cap and the derived opponent.
    """
    keys = players.withColumn("url", player_page_url(F.col("player_id"), base_url))
    cols = ["url", "fetched_at", "kind", *keep]
    staged = stage(stage_records(page_payload(_pages_for(keys, archive, "player"), PLAYER_MATCHES_SCRIPT, cols), RECENT_FIELDS, cols,
                                 slice_n=last_n))
    rows = exploded(staged, keep, position="match_seq")
    rows = rows.select(*rows.columns, F.lit(last_n).cast("bigint").alias("NUMBER_OF_MATCHES"),
                       opponent_by_name("team", "h_team", "a_team").alias("team_played_against"))
    quarantine = page_quarantine_rows(staged).unionByName(_keys_without_page(keys, staged, archive, "player"))
    return PageTable(rows, quarantine)


def crawl_shortlist(player_lines: DataFrame, season: int | None) -> DataFrame:
    """Shortlisted lines: league, season, player_id, player_name, team (one season, or all with None)."""
    lines = player_lines if season is None else player_lines.where(F.col("season") == season)
    return lines.where(shortlist_rule()).select(
        "league", "season", F.col("id").alias("player_id"), "player_name", F.col("team_title").alias("team"))


def ingest_player_recent_matches(archive: DataFrame, season: int | None, last_n: int = 6,
                                 base_url: str = DEFAULT_BASE_URL, stage: Stage = _identity,
                                 player_lines: DataFrame | None = None) -> PageTable:
    """Shortlisted players' first ``last_n`` log entries from their pages (``player_recent_matches``).

    The shortlist comes from the season's valid league pages unless
    ``player_lines`` (an already ingested player table) is given.  With
    ``season=None`` every season's shortlist is used and rows keep a
    ``season`` column after the listed ones.
    """
    if player_lines is None:
        player_lines = exploded(stage(stage_player_lines(archive)), ["league", "season"])
    players = crawl_shortlist(player_lines, season)
    keep = ["league", "season", "player_id", "player_name", "team"]
    recent = recent_from_pages(players, archive, last_n, keep, base_url, stage)
    columns = RECENT_COLUMNS if season is not None else RECENT_COLUMNS + ["season"]
    return PageTable(recent.rows.select(*columns), recent.quarantine)


def _first(values: Column) -> Column:
    return F.get(values, 0)


def stage_rosters_dynamic(archive: DataFrame, season: int | None = None) -> DataFrame:
    """Team-page rosters as record maps, valid pages only, with the first record's keys.

    The field list of a page is the keys of its first record, in order;
    values keep numbers as written and JSON null as null.
    """
    pages = latest_pages(archive, "team").withColumnRenamed("key", "team")
    if season is not None:
        pages = pages.where(F.col("season") == season)
    keep = ["url", "fetched_at", "kind", "season", "team"]
    payloads = page_payload(pages, TEAM_ROSTER_SCRIPT, keep)
    recs = payloads.select(*keep, F.from_json(quote_numbers("payload"), "array<map<string,variant>>").alias("_recs"))
    texts = F.transform("_recs", lambda r: F.transform_values(r, lambda k, v: v.cast("string")))
    return recs.select(*keep, texts.alias("records")).select(
        *keep, "records", F.coalesce(F.map_keys(_first(F.col("records"))), F.array().cast("array<string>"))
        .alias("fields"))


def roster_records(archive: DataFrame) -> DataFrame:
    """Rosters flattened to (record, field, value) rows, fields from each page's first record."""
    staged = stage_rosters_dynamic(archive)
    per_record = explode_array(staged, ["season", "team", "fields"], "records", name="_r", position="record_pos")
    per_field = explode_array(per_record, ["season", "team", "record_pos", "_r"], "fields", name="field")
    return per_field.select("season", "team", "record_pos", "field", F.col("_r")[F.col("field")].alias("value"))


def roster_quarantine(archive: DataFrame) -> DataFrame:
    """Team pages whose roster can't be read as records, which the dynamic reading skips too.

    A record may lack any field: only the keys of a page's first record count.
    """
    pages = latest_pages(archive, "team")
    payloads = page_payload(pages, TEAM_ROSTER_SCRIPT, ["url", "fetched_at", "kind"])
    checked = payloads.withColumn("error", F.coalesce("error", records_error(parse_records(F.col("payload")), [])))
    return page_quarantine_rows(checked).unionByName(failed_fetches(archive, "team"))


def roster_shortlist(archive: DataFrame, season: int, total_above: float = 4) -> DataFrame:
    """Roster players whose season xG + xA exceeds ``total_above`` (strict)."""
    staged = stage_rosters_dynamic(archive, season)
    per_record = explode_array(staged, ["season", "team", "fields"], "records", name="_r")

    def field(name: str) -> Column:
        return F.when(F.array_contains("fields", name), F.col("_r")[name])

    xg, xa = field("xG").try_cast("double"), field("xA").try_cast("double")
    rows = per_record.select(
        "season", "team", field("id").alias("id"), field("player_name").alias("player_name"),
        xg.alias("xG"), xa.alias("xA"), (xg + xa).alias("xTotal"),
        field("goals").try_cast("bigint").alias("goals"), field("assists").try_cast("bigint").alias("assists"))
    return rows.where(F.col("xTotal") > total_above)

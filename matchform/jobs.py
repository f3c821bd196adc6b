"""Entry points: one function per job, taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that
maintain a table write it to the warehouse (by default a folder under the
cluster's shared checkpoint directory) and return it read back, so the
returned DataFrame is exactly what was stored.  Reports return their rows
without writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform import DEFAULT_AS_OF, DEFAULT_SEASON
from matchform.plans import audit as au
from matchform.plans import backtest as bt
from matchform.plans import crawl as cr
from matchform.plans import fixtures as fx
from matchform.plans import forecast as fc
from matchform.plans import ingest as ig
from matchform.plans import pages as pg
from matchform.plans import players as pl
from matchform.plans import model as mo
from matchform.plans import ratings as ra
from matchform.plans import seasons as se
from matchform.plans import swing as sw
from matchform.plans import team_form as tf
from matchform.sources.sinks import (
    default_warehouse, overwrite_slices, overwrite_table, replace_slices, shared_dir, slice_counts, stage_table,
)
from matchform.sources.tables import Tables
from matchform.streaming import streams as st

AS_OF = DEFAULT_AS_OF
SEASON = DEFAULT_SEASON
SLICE = ["league", "season"]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _warehouse(spark: SparkSession, data_dir: str, warehouse: str | None) -> str:
    return warehouse or default_warehouse(spark, data_dir)


# --- team form -----------------------------------------------------------

def team_form(spark: SparkSession, data_dir: str, warehouse: str | None = None, last_n: int | None = 6,
              venue_weight: float = 1.0) -> DataFrame:
    """Rebuild ``team_form`` from each team's ``last_n`` matches and return it."""
    form = tf.team_form(_tables(spark, data_dir).team_matches(), last_n, venue_weight)
    return overwrite_table(form, _warehouse(spark, data_dir, warehouse), "team_form")


def season_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.season_venue_form(_tables(spark, data_dir).team_matches())


def team_form_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.team_form_by_matchday(_tables(spark, data_dir).team_matches())


def team_form_by_league_table(spark: SparkSession, data_dir: str, last_n: int = 6, venue_weight: float = 1.0) -> DataFrame:
    """Team form with ratings relative to the league-season, to compare teams of different leagues."""
    return tf.relative_team_form(tf.team_form(_tables(spark, data_dir).team_matches(), last_n, venue_weight))


def weighted_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.weighted_team_form(_tables(spark, data_dir).team_matches())


def best_defences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.best_defences(tf.team_form(_tables(spark, data_dir).team_matches()))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.expected_points_table(_tables(spark, data_dir).team_matches())


# --- fixtures ------------------------------------------------------------

def fixtures_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the cleaned fixture table (latest load per team and match)."""
    latest = fx.fixtures_latest(_tables(spark, data_dir).fixtures())
    return overwrite_table(latest, _warehouse(spark, data_dir, warehouse), "fixtures_latest")


def _outlook(t: Tables, next_n: int = 6) -> DataFrame:
    return fx.fixture_outlook(t.fixtures(), tf.team_form(t.team_matches()), next_n)


def fixture_outlook(spark: SparkSession, data_dir: str, warehouse: str | None = None, next_n: int = 6) -> DataFrame:
    """Rebuild ``team_form`` and then ``team_future_opponents_ratings`` from it."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, warehouse)
    form = overwrite_table(tf.team_form(t.team_matches()), wh, "team_form")
    outlook = fx.fixture_outlook(t.fixtures(), form, next_n)
    return overwrite_table(outlook, wh, "team_future_opponents_ratings")


def easiest_fixtures(spark: SparkSession, data_dir: str, nulls: str = "first") -> DataFrame:
    return fx.easiest_fixtures(_outlook(_tables(spark, data_dir)), nulls)


def opponents_without_form(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return fx.opponents_without_form(t.fixtures(), tf.team_form(t.team_matches()))


def postponed_fixtures(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return fx.postponed_fixtures(_tables(spark, data_dir).fixtures(), as_of)


def upcoming_matchups(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    return fx.upcoming_matchups(t.fixtures(), tf.team_form(t.team_matches(), last_n=8), as_of)


def venue_outlook(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return fx.venue_outlook(upcoming_matchups(spark, data_dir, as_of))


def weakest_attacks_ahead(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return fx.weakest_attacks_ahead(venue_outlook(spark, data_dir, as_of))


def fixture_swing(spark: SparkSession, data_dir: str, next_n: int = 6) -> DataFrame:
    """How each team's fixture difficulty changes from one matchday to the next."""
    t = _tables(spark, data_dir)
    return sw.fixture_swing(t.fixtures(), t.team_matches(), next_n)


def season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and title chances of every unfinished league-season."""
    t = _tables(spark, data_dir)
    return fc.season_forecast(t.fixtures(), t.team_matches())


# --- players -------------------------------------------------------------

def appearances_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the cleaned appearance table (latest load per player and match)."""
    latest = pl.appearances_latest(_tables(spark, data_dir).appearances())
    return overwrite_table(latest, _warehouse(spark, data_dir, warehouse), "appearances_latest")


def _recent(t: Tables, season: int = SEASON, last_n: int = 6) -> DataFrame:
    return pl.player_recent_matches(t.player_seasons(), t.appearances(), season, last_n)


def _form(t: Tables, season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    return pl.player_form(_recent(t, season), as_of)


def _replace_recent(rows: DataFrame, warehouse: str, season: int) -> DataFrame:
    """Replace ``player_recent_matches`` whole, in the league and season slices that a crawl writes."""
    return overwrite_table(rows.withColumn("season", F.lit(season)), warehouse, "player_recent_matches", SLICE).drop("season")


def player_recent_matches(spark: SparkSession, data_dir: str, warehouse: str | None = None, season: int = SEASON,
                          last_n: int = 6) -> DataFrame:
    """Rebuild ``player_recent_matches`` for a season and return it."""
    recent = _recent(_tables(spark, data_dir), season, last_n)
    return _replace_recent(recent, _warehouse(spark, data_dir, warehouse), season)


def player_form(spark: SparkSession, data_dir: str, warehouse: str | None = None, season: int = SEASON,
                as_of: str = AS_OF) -> DataFrame:
    """Rebuild ``player_form`` from a season's recent matches and return it."""
    form = _form(_tables(spark, data_dir), season, as_of)
    return overwrite_table(form, _warehouse(spark, data_dir, warehouse), "player_form")


def fixture_picks(spark: SparkSession, data_dir: str, teams: int = 6, nulls: str = "first",
                  season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    """Flagship report: in-form players of the teams facing the weakest defences next."""
    t = _tables(spark, data_dir)
    ranked = fx.easiest_fixtures(_outlook(t), nulls)
    return pl.fixture_picks(ranked, _form(t, season, as_of), season, teams)


def fixture_picks_backtest(spark: SparkSession, data_dir: str, teams: int = 6, nulls: str = "first") -> DataFrame:
    """What the picks of every past month went on to deliver, against the other shortlisted players."""
    t = _tables(spark, data_dir)
    return bt.fixture_picks_backtest(t.fixtures(), t.team_matches(), t.player_seasons(), t.appearances(), teams, nulls)


def players_in_form(spark: SparkSession, data_dir: str, season: int = SEASON, as_of: str = AS_OF, k: int = 20) -> DataFrame:
    return pl.players_in_form(_form(_tables(spark, data_dir), season, as_of), k)


def player_rank_within_team(spark: SparkSession, data_dir: str, season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    return pl.player_rank_within_team(_form(_tables(spark, data_dir), season, as_of))


def idle_players(spark: SparkSession, data_dir: str, season: int = SEASON, as_of: str = AS_OF, idle_days: int = 15) -> DataFrame:
    return pl.idle_players(_form(_tables(spark, data_dir), season, as_of), idle_days)


def former_club_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.former_club_appearances(_recent(_tables(spark, data_dir)))


def appearance_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club, side and true opponent of every appearance, former clubs included."""
    t = _tables(spark, data_dir)
    return pl.appearance_opponents(t.appearances(), t.player_seasons())


def player_recent_form_all(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return pl.player_recent_form_all(_tables(spark, data_dir).appearances(), as_of)


# --- season lines --------------------------------------------------------

def season_rates(spark: SparkSession, data_dir: str, games_above: int = 3, k: int = 30) -> DataFrame:
    return se.season_rates(_tables(spark, data_dir).player_seasons(), games_above, k)


def top_attackers(spark: SparkSession, data_dir: str, xg_weight: float = 1.2, k: int = 25) -> DataFrame:
    return se.top_attackers(_tables(spark, data_dir).player_seasons(), xg_weight, k)


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.player_transfers(_tables(spark, data_dir).player_seasons())


def player_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.player_season_trend(_tables(spark, data_dir).player_seasons())


def xtotal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.xtotal_percentiles(_tables(spark, data_dir).player_seasons())


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pl.league_season_summary(t.fixtures(), t.player_seasons(), t.appearances())


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team, match and player on which the four record tables disagree."""
    t = _tables(spark, data_dir)
    return au.warehouse_audit(t.team_matches(), t.fixtures(), t.player_seasons(), t.appearances())


def xg_revision_impact(spark: SparkSession, data_dir: str, as_of: str = AS_OF, last_n: int = 6, venue_weight: float = 1.0) -> DataFrame:
    """How far the crawled xG values shift each team's stored form."""
    t = _tables(spark, data_dir)
    return au.xg_revision_impact(t.team_matches(), t.page_archive(), as_of, last_n, venue_weight, _stage(spark))


# --- whole rebuild -------------------------------------------------------

def transform_raw_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the three derived tables, form before outlook, each replaced whole.

    The outlook reads the ``team_form`` this run has just stored, so it can
    never see a missing or stale one.  A rerun after a stop replaces all
    three again.
    """
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, warehouse)
    form = overwrite_table(tf.team_form(t.team_matches()), wh, "team_form")
    outlook = overwrite_table(fx.fixture_outlook(t.fixtures(), form), wh, "team_future_opponents_ratings")
    players = overwrite_table(_form(t, season, as_of), wh, "player_form")
    counts = [("team_form", form.count()), ("team_future_opponents_ratings", outlook.count()),
              ("player_form", players.count())]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- page archive -----------------------------------------------------------

def _stage(spark: SparkSession):
    """Cut lineage after parsing: the parsed pages become a table in the shared folder."""
    shared_dir(spark)
    return stage_table


def _quarantine(spark: SparkSession, data_dir: str, warehouse: str | None, name: str, rows: DataFrame) -> None:
    overwrite_table(rows, _warehouse(spark, data_dir, warehouse), f"quarantine/{name}")


def page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_index(_tables(spark, data_dir).page_archive())


def extract_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.extract_scripts(_tables(spark, data_dir).page_archive())


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.decode_payloads(_tables(spark, data_dir).page_archive())


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_quarantine(_tables(spark, data_dir).page_archive())


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.crawl_coverage(_tables(spark, data_dir).page_archive())


def page_frontier(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    t = _tables(spark, data_dir)
    return pg.page_frontier(t.team_matches(), t.player_seasons(), t.page_archive(), season)


def ingest_player_seasons(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          as_of: str = AS_OF) -> DataFrame:
    """Write the league-season slices of the ``player`` table found in the archive."""
    out = ig.ingest_player_seasons(_tables(spark, data_dir).page_archive(), as_of, _stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_player_seasons", out.quarantine)
    return overwrite_slices(out.rows, _warehouse(spark, data_dir, warehouse), "player", ["league", "season"])


def ingest_team_history(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        as_of: str = AS_OF) -> DataFrame:
    """Write the league-season slices of ``team_past_matches`` found in the archive."""
    out = ig.ingest_team_history(_tables(spark, data_dir).page_archive(), as_of, _stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_team_history", out.quarantine)
    return overwrite_slices(out.rows, _warehouse(spark, data_dir, warehouse), "team_past_matches",
                            ["league", "season"])


def ingest_team_fixtures(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    """Write the season's ``team_match_data`` slices from the team pages."""
    out = ig.ingest_team_fixtures(_tables(spark, data_dir).page_archive(), season, as_of, stage=_stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_team_fixtures", out.quarantine)
    return overwrite_slices(out.rows, _warehouse(spark, data_dir, warehouse), "team_match_data",
                            ["league", "season"])


def ingest_team_rosters(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    out = ig.ingest_team_rosters(_tables(spark, data_dir).page_archive(), _stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_team_rosters", out.quarantine)
    return out.rows


def ingest_player_match_logs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    out = ig.ingest_player_match_logs(_tables(spark, data_dir).page_archive(), _stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_player_match_logs", out.quarantine)
    return out.rows


def ingest_player_recent_matches(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                                 season: int = SEASON, last_n: int = 6) -> DataFrame:
    """Replace ``player_recent_matches`` with the shortlist's newest entries from the player pages."""
    out = ig.ingest_player_recent_matches(_tables(spark, data_dir).page_archive(), season, last_n,
                                          stage=_stage(spark))
    _quarantine(spark, data_dir, warehouse, "ingest_player_recent_matches", out.quarantine)
    return _replace_recent(out.rows, _warehouse(spark, data_dir, warehouse), season)


def roster_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.roster_records(_tables(spark, data_dir).page_archive())


def roster_shortlist(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     season: int = SEASON, total_above: float = 4) -> DataFrame:
    archive = _tables(spark, data_dir).page_archive()
    _quarantine(spark, data_dir, warehouse, "roster_shortlist", ig.roster_quarantine(archive))
    return ig.roster_shortlist(archive, season, total_above)


def short_player_form(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    out = cr.short_player_form(_tables(spark, data_dir).page_archive(), season, as_of, stage=_stage(spark))
    _quarantine(spark, data_dir, warehouse, "short_player_form", out.quarantine)
    return out.rows


def squad_picks(spark: SparkSession, data_dir: str, season: int = SEASON, as_of: str = AS_OF,
                pick: str = "lowest") -> DataFrame:
    """Three active players per team among the 20 teams with the weakest defences ahead."""
    short = cr.short_player_form(_tables(spark, data_dir).page_archive(), season, as_of).rows
    return cr.squad_picks(short, venue_outlook(spark, data_dir, as_of), season, pick=pick)


def _store_raw(rows: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace a merged raw table under the name that jobs read, so the warehouse can be their ``data_dir``."""
    return overwrite_table(rows, warehouse, f"{name}.parquet")


def merge_crawl_team_history(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    out = cr.merge_crawl_team_history(t.team_matches(), t.page_archive(), as_of, _stage(spark))
    _quarantine(spark, data_dir, warehouse, "merge_crawl_team_history", out.quarantine)
    return _store_raw(out.rows, _warehouse(spark, data_dir, warehouse), "team_matches")


def merge_crawl_fixtures(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    out = cr.merge_crawl_fixtures(t.fixtures(), t.page_archive(), as_of, _stage(spark))
    _quarantine(spark, data_dir, warehouse, "merge_crawl_fixtures", out.quarantine)
    return _store_raw(out.rows, _warehouse(spark, data_dir, warehouse), "fixtures")


def merge_crawl_player_seasons(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                               as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    out = cr.merge_crawl_player_seasons(t.player_seasons(), t.page_archive(), as_of, _stage(spark))
    _quarantine(spark, data_dir, warehouse, "merge_crawl_player_seasons", out.quarantine)
    return _store_raw(out.rows, _warehouse(spark, data_dir, warehouse), "player_seasons")


def merge_crawl_appearances(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    out = cr.merge_crawl_appearances(t.appearances(), t.fixtures(), t.page_archive(), _stage(spark))
    _quarantine(spark, data_dir, warehouse, "merge_crawl_appearances", out.quarantine)
    return _store_raw(out.rows, _warehouse(spark, data_dir, warehouse), "appearances")


def newly_played_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cr.newly_played_fixtures(t.fixtures(), t.page_archive())


def shortlist_changes(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    t = _tables(spark, data_dir)
    return cr.shortlist_changes(t.player_seasons(), t.page_archive(), season)


# --- whole crawl ------------------------------------------------------------

def _produced(df: DataFrame, slices: DataFrame) -> DataFrame:
    return df.join(slices, SLICE, "left_semi")


def _ingest_crawl_tables(spark: SparkSession, data_dir: str, warehouse: str | None, as_of: str):
    """Ingest a crawl into the four raw tables; returns them (produced slices only) and the slice list."""
    archive = _tables(spark, data_dir).page_archive()
    wh = _warehouse(spark, data_dir, warehouse)
    stage = _stage(spark)

    def write(rows: DataFrame, name: str) -> DataFrame:
        # Slices produced are read from the staged rows, which are already stored.
        produced = rows.select(*SLICE).distinct()
        return _produced(overwrite_slices(rows, wh, name, SLICE), produced)

    players = ig.ingest_player_seasons(archive, as_of, stage)
    player = write(players.rows, "player")
    # The shortlist is read from the player table this run has just written.
    recent = ig.ingest_player_recent_matches(archive, None, 6, stage=stage, player_lines=player)
    # A slice whose shortlisted players have no usable page keeps no old rows.
    listed = stage(ig.crawl_shortlist(player, None).select(*SLICE).distinct())
    recent_rows = _produced(replace_slices(recent.rows, listed, wh, "player_recent_matches", SLICE), listed)

    staged_histories = stage(ig.stage_team_histories(archive))
    history = ig.ingest_team_history(archive, as_of, staged=staged_histories)
    past = write(history.rows, "team_past_matches")
    # The team list (every team on a valid league page) is stored beside the
    # history and read back, so fixtures are fetched for exactly those teams.
    teams = write(ig.league_teams(staged_histories), "league_teams")
    fixtures = ig.ingest_team_fixtures(archive, None, as_of, stage=stage, teams=teams)
    match_data = write(fixtures.rows, "team_match_data")

    quarantine = (players.quarantine.unionByName(recent.quarantine).unionByName(history.quarantine)
                  .unionByName(fixtures.quarantine).dropDuplicates(["url", "reason", "script_index"]))
    _quarantine(spark, data_dir, warehouse, "ingest_crawl", quarantine)
    return {"player": player, "player_recent_matches": recent_rows, "team_past_matches": past,
            "team_match_data": match_data}


def ingest_crawl(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                 as_of: str = AS_OF) -> DataFrame:
    """Ingest the whole archive into the four raw tables, replacing only the slices it covers.

    Order: player lines, then the recent matches of the shortlist read
    from the written player table; team histories, then the fixtures of
    the stored team list.  Every write is a dynamic partition overwrite of
    (league, season) slices, so a rerun, or a rerun after a stop at any
    point, leaves the same tables.  Returns the row count of every slice
    written.
    """
    tables = _ingest_crawl_tables(spark, data_dir, warehouse, as_of)
    counts = [slice_counts(df, name, SLICE) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def crawl_to_fixture_picks(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           teams: int = 6, nulls: str = "first", season: int = SEASON,
                           as_of: str = AS_OF) -> DataFrame:
    """From stored pages alone: ingest, rebuild form and outlook, and report the fixture picks."""
    wh = _warehouse(spark, data_dir, warehouse)
    raw = _ingest_crawl_tables(spark, data_dir, warehouse, as_of)
    form = overwrite_table(tf.team_form(raw["team_past_matches"]), wh, "team_form")
    season_fixtures = raw["team_match_data"].where(F.col("season") == season)
    outlook = overwrite_table(fx.fixture_outlook(season_fixtures, form), wh,
                              "team_future_opponents_ratings")
    recent = raw["player_recent_matches"].where(F.col("season") == season)
    players = overwrite_table(pl.player_form(recent, as_of), wh, "player_form")
    return pl.fixture_picks(fx.easiest_fixtures(outlook, nulls), players, season, teams)


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None, teams: int = 6, nulls: str = "first",
                      season: int = SEASON, as_of: str = AS_OF) -> DataFrame:
    """Apply a crawl to the four record tables, rebuild the form tables from them and report the fixture picks.

    Each merged table is staged before it replaces the stored one, so the
    warehouse itself can hold the old tables, and running again gives the
    same tables and rows.  Teams and players without a valid page keep
    their rows.  An opponent without form fails the run, by name.
    """
    t, wh, stage = _tables(spark, data_dir), _warehouse(spark, data_dir, warehouse), _stage(spark)
    archive = t.page_archive()
    merged = {
        "team_matches": cr.merge_crawl_team_history(t.team_matches(), archive, as_of, stage),
        "fixtures": cr.merge_crawl_fixtures(t.fixtures(), archive, as_of, stage),
        "player_seasons": cr.merge_crawl_player_seasons(t.player_seasons(), archive, as_of, stage),
        "appearances": cr.merge_crawl_appearances(t.appearances(), t.fixtures(), archive, stage),
    }
    rows = {name: stage(out.rows) for name, out in merged.items()}
    rows["fixtures"] = cr.with_team_leagues(rows["fixtures"], rows["team_matches"])
    quarantine = reduce(DataFrame.unionByName, [out.quarantine for out in merged.values()])
    _quarantine(spark, data_dir, warehouse, "refresh_warehouse", stage(quarantine.dropDuplicates(["url", "reason", "script_index"])))
    for name, table in rows.items():
        rows[name] = _store_raw(table, wh, name)
    form = overwrite_table(tf.team_form(rows["team_matches"]), wh, "team_form")
    outlook = overwrite_table(fx.fixture_outlook(rows["fixtures"].where("league is not null"), form), wh, "team_future_opponents_ratings")
    recent = pl.player_recent_matches(rows["player_seasons"], rows["appearances"], season)
    players = overwrite_table(pl.player_form(recent, as_of), wh, "player_form")
    return pl.fixture_picks(fx.easiest_fixtures(outlook, nulls), players, season, teams)


# --- streams ----------------------------------------------------------------

def _stream_run(spark: SparkSession, data_dir: str, warehouse: str | None, name: str) -> st.StreamRun:
    return st.stream_layout(_warehouse(spark, data_dir, warehouse), name)


def stream_appearances_latest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Upsert appearance loads as they arrive; returns the cleaned table once caught up.

    Rerunning with the same warehouse resumes from the stream's checkpoint.
    """
    table = st.run_appearances(spark, data_dir, _stream_run(spark, data_dir, warehouse, "appearances_latest"),
                               files_per_trigger)
    return st.appearances_view(table, spark)


def stream_player_seasons(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep the player season table current from league page fetches; returns it once caught up."""
    spec = st.player_season_pages()
    run = _stream_run(spark, data_dir, warehouse, "player_seasons")
    table = st.run_pages(spark, data_dir, run, spec, files_per_trigger)
    return st.page_rows_view(table, spec, spark)


def stream_fixture_updates(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Keep each team's fixture list current from team page fetches; returns it once caught up."""
    spec = st.fixture_pages()
    run = _stream_run(spark, data_dir, warehouse, "fixture_updates")
    table = st.run_pages(spark, data_dir, run, spec, files_per_trigger)
    return st.page_rows_view(table, spec, spark)


def stream_team_form(spark: SparkSession, data_dir: str, warehouse: str | None = None, last_n: int = 6,
                     venue_weight: float = 1.0, files_per_trigger: int | None = None) -> DataFrame:
    """Keep team form current as match rows arrive; returns it once caught up."""
    run = _stream_run(spark, data_dir, warehouse, f"team_form_{last_n}_{venue_weight:g}")
    table = st.run_team_form(spark, data_dir, run, last_n, venue_weight, files_per_trigger)
    return table.read(spark).select(*tf.FORM_COLUMNS)


# --- ratings and model --------------------------------------------------------

def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team strength per league-season from xG margins, adjusted for the opponents faced."""
    return ra.schedule_adjusted_ratings(_tables(spark, data_dir).fixtures())


def next_match_xtotal_model(spark: SparkSession, data_dir: str, holdout: float = 0.2, season: int = SEASON) -> DataFrame:
    """Fit the next-match xG + xA model on earlier matches and score the players active since ``season``."""
    return mo.next_match_xtotal_model(_tables(spark, data_dir).appearances(), holdout, season, _stage(spark))

"""Each job against its reference SQL statement, on the shipped tables."""

from __future__ import annotations

import pytest

from matchform import jobs
from matchform.plans import audit as au
from matchform.plans import fixtures as fx
from matchform.plans import players as pl
from matchform.plans import seasons as se
from matchform.plans import swing as sw
from matchform.plans import team_form as tf
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

CASES = {
    "team_form": (jobs.team_form, tf.TEAM_FORM_SQL),
    "season_venue_form": (jobs.season_venue_form, tf.SEASON_VENUE_FORM_SQL),
    "weighted_team_form": (jobs.weighted_team_form, tf.WEIGHTED_TEAM_FORM_SQL),
    "best_defences": (jobs.best_defences, tf.BEST_DEFENCES_SQL),
    "team_form_by_matchday": (jobs.team_form_by_matchday, tf.TEAM_FORM_BY_MATCHDAY_SQL),
    "expected_points_table": (jobs.expected_points_table, tf.EXPECTED_POINTS_TABLE_SQL),
    "team_form_by_league_table": (jobs.team_form_by_league_table, tf.RELATIVE_TEAM_FORM_SQL),
    "fixture_swing": (jobs.fixture_swing, sw.FIXTURE_SWING_SQL),
    "warehouse_audit": (jobs.warehouse_audit, au.WAREHOUSE_AUDIT_SQL),
    "appearance_opponents": (jobs.appearance_opponents, pl.APPEARANCE_OPPONENTS_SQL),
    "fixtures_latest": (jobs.fixtures_latest, fx.FIXTURES_LATEST_SQL),
    "fixture_outlook": (jobs.fixture_outlook, fx.FIXTURE_OUTLOOK_SQL),
    "easiest_fixtures": (jobs.easiest_fixtures, fx.EASIEST_FIXTURES_SQL),
    "opponents_without_form": (jobs.opponents_without_form, fx.OPPONENTS_WITHOUT_FORM_SQL),
    "postponed_fixtures": (jobs.postponed_fixtures, fx.POSTPONED_FIXTURES_SQL),
    "upcoming_matchups": (jobs.upcoming_matchups, fx.UPCOMING_MATCHUPS_SQL),
    "venue_outlook": (jobs.venue_outlook, fx.VENUE_OUTLOOK_SQL),
    "weakest_attacks_ahead": (jobs.weakest_attacks_ahead, fx.WEAKEST_ATTACKS_AHEAD_SQL),
    "appearances_latest": (jobs.appearances_latest, pl.APPEARANCES_LATEST_SQL),
    "player_recent_matches": (jobs.player_recent_matches, pl.PLAYER_RECENT_MATCHES_SQL),
    "player_form": (jobs.player_form, pl.PLAYER_FORM_SQL),
    "fixture_picks": (jobs.fixture_picks, pl.FIXTURE_PICKS_SQL),
    "players_in_form": (jobs.players_in_form, pl.PLAYERS_IN_FORM_SQL),
    "player_rank_within_team": (jobs.player_rank_within_team, pl.PLAYER_RANK_WITHIN_TEAM_SQL),
    "idle_players": (jobs.idle_players, pl.IDLE_PLAYERS_SQL),
    "former_club_appearances": (jobs.former_club_appearances, pl.FORMER_CLUB_APPEARANCES_SQL),
    "player_recent_form_all": (jobs.player_recent_form_all, pl.PLAYER_RECENT_FORM_ALL_SQL),
    "league_season_summary": (jobs.league_season_summary, pl.LEAGUE_SEASON_SUMMARY_SQL),
    "season_rates": (jobs.season_rates, se.SEASON_RATES_SQL),
    "top_attackers": (jobs.top_attackers, se.TOP_ATTACKERS_SQL),
    "player_transfers": (jobs.player_transfers, se.PLAYER_TRANSFERS_SQL),
    "player_season_trend": (jobs.player_season_trend, se.PLAYER_SEASON_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    result = job(spark, path)
    cols, expected = duckdb_rows(sql, path)
    assert result.columns == cols
    assert_same_rows(result.collect(), expected)

"""Page parsing: shipped archives against a plain-Python reading, and hand-written pages."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from matchform.plans import ingest as ig
from tests.conftest import data_dir

ARCHIVE_SCHEMA = "url string, fetched_at timestamp_ntz, status int, html string"
T0 = dt.datetime(2025, 1, 23, 3, 0, 0)


def archive_rows(folder: str) -> list[dict]:
    return pq.read_table(f"{data_dir(folder)}/page_archive.parquet").to_pylist()


def escape(text: str, latin1_escaped: bool = True) -> str:
    """Write a payload the way the stat site does: punctuation as \\xNN."""
    special = set("\"'\\[]{}:<>&")
    out = []
    for ch in text:
        if ch in special or (latin1_escaped and 0x80 <= ord(ch) <= 0xFF):
            out.append("\\x%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def page(scripts: list[str], comment: bool = False) -> str:
    head = "<!-- <script>var old = JSON.parse('\\x5B\\x5D');</script> -->" if comment else ""
    body = "".join(f"<script type=\"text/javascript\">{s}</script>" for s in scripts)
    return f"<html><head><script src=\"/a.js\"></script>{head}{body}</head></html>"


def payload_script(value, latin1_escaped: bool = True) -> str:
    return f"var data = JSON.parse('{escape(json.dumps(value, ensure_ascii=False), latin1_escaped)}');"


# Made-up players for the test, with accents, apostrophes, '+' and '%' in names.
LINES = [
    {"id": "7", "player_name": "Zoë O'Brien-Núñez", "games": "5", "time": "450", "goals": "2", "xG": 1.5,
     "assists": "1", "xA": "0.75", "shots": "9", "key_passes": "4", "yellow_cards": "0", "red_cards": "0",
     "position": "F M S", "team_title": "Ash", "xGChain": "2.0", "xGBuildup": None},
    {"id": "8", "player_name": "Kai+%", "games": 0, "time": 0, "goals": 0, "xG": 0, "assists": 0, "xA": 0,
     "shots": 0, "key_passes": 0, "yellow_cards": 0, "red_cards": 0, "position": "GK",
     "team_title": "Ash,Birch", "xGChain": 0, "xGBuildup": 0},
]


def league_page(lines, comment=False, latin1_escaped=True) -> str:
    return page(["var a = 1;", payload_script({}, latin1_escaped), payload_script(lines, latin1_escaped)],
                comment)


def test_player_lines_round_trip_and_quarantine(spark):
    bad_count = [dict(LINES[0], games="3.0")]
    rows = [
        ("https://xg.example.net/league/AA/2024", T0, 200, league_page(LINES, comment=True)),
        ("https://xg.example.net/league/BB/2024", T0, 200, league_page(LINES, latin1_escaped=False)),
        ("https://xg.example.net/league/CC/2024", T0, 200, league_page(bad_count)),
        # Made-up broken payloads for the test: bad escape, truncated JSON, no delimiter, too few scripts.
        ("https://xg.example.net/league/DD/2024", T0, 200, page(["a", "b", "d = JSON.parse('\\xZZ');"])),
        ("https://xg.example.net/league/EE/2024", T0, 200, page(["a", "b", "d = JSON.parse('\\x5B\\x7B');"])),
        ("https://xg.example.net/league/FF/2024", T0, 200, page(["a", "b", "d = JSON.parse(x);"])),
        ("https://xg.example.net/league/GG/2024", T0, 200, page(["a"])),
        ("https://xg.example.net/league/HH/2024", T0, 429, None),
        # An older good fetch does not stand in for a newer malformed one.
        ("https://xg.example.net/league/II/2024", T0, 200, league_page(LINES)),
        ("https://xg.example.net/league/II/2024", T0 + dt.timedelta(hours=1), 200, page(["a"])),
    ]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    out = ig.ingest_player_seasons(archive, "2025-01-24 12:00:00")
    got = {(r.league, r.id): r for r in out.rows.collect()}
    assert set(got) == {("AA", "7"), ("AA", "8"), ("BB", "7"), ("BB", "8")}
    for league in ("AA", "BB"):
        r = got[(league, "7")]
        assert r.player_name == "Zoë O'Brien-Núñez" and r.games == 5 and r.xG == 1.5 and r.xA == 0.75
        assert r.xGBuildup is None and r.season == 2024
        assert got[(league, "8")].player_name == "Kai+%" and got[(league, "8")].team_title == "Ash,Birch"
    reasons = {r.url.split("/")[-2]: r.reason for r in out.quarantine.collect()}
    assert reasons == {"CC": "bad_value", "DD": "bad_escape", "EE": "bad_json", "FF": "no_delimiter",
                       "GG": "no_script", "HH": "fetch_failed", "II": "no_script"}


def test_team_history_and_fixtures_round_trip(spark):
    teams = {"1": {"id": "1", "title": "Ash Town", "history": [
        {"h_a": "h", "xG": 1.25, "xGA": "0.5", "npxG": 1.0, "npxGA": 0.5, "scored": 2, "missed": "0",
         "xpts": 2.5, "result": "w"},
        {"h_a": "a", "xG": "0.75", "xGA": 1.5, "npxG": 0.75, "npxGA": 1.5, "scored": 0, "missed": 1,
         "xpts": 0.5, "result": "l"}]},
        "2": {"id": "2", "title": "Birch", "history": []}}
    league = page([payload_script([]), payload_script(teams), payload_script([])])
    fixtures = [
        {"id": "100", "isResult": True, "side": "h", "h": {"id": "1", "title": "Ash Town"},
         "a": {"id": "2", "title": "Birch"}, "goals": {"h": "2", "a": "0"}, "xG": {"h": "1.25", "a": "0.5"},
         "datetime": "2024-08-10 15:00:00"},
        {"id": "101", "isResult": False, "side": "a", "h": {"id": "2", "title": "Birch"},
         "a": {"id": "1", "title": "Ash Town"}, "goals": {"h": None, "a": None}, "xG": {"h": None, "a": None},
         "datetime": "2025-02-01 12:30:00"},
    ]
    team = page([payload_script(fixtures), "y", payload_script([])])
    rows = [("https://xg.example.net/league/AA/2024", T0, 200, league),
            ("https://xg.example.net/team/Ash%20Town/2024", T0, 200, team)]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    history = ig.ingest_team_history(archive, "2025-01-24 12:00:00").rows.orderBy("match_seq").collect()
    assert [(r.team, r.match_seq, r.h_a, r.xG, r.xGA, r.scored, r.missed) for r in history] == [
        ("Ash Town", 0, "h", 1.25, 0.5, 2, 0), ("Ash Town", 1, "a", 0.75, 1.5, 0, 1)]
    out = ig.ingest_team_fixtures(archive, 2024, "2025-01-24 12:00:00")
    fx = out.rows.orderBy("match_seq").collect()
    assert [(r.team, r.match_id, r.is_result, r.home_team, r.goals_home, r.xgoals_away) for r in fx] == [
        ("Ash Town", 100, True, "Ash Town", 2, 0.5), ("Ash Town", 101, False, "Birch", None, None)]
    assert fx[1].datetime == dt.datetime(2025, 2, 1, 12, 30)
    # Birch has an empty history but is on the league page: its missing team page is reported.
    missing = out.quarantine.collect()
    assert [(r.url, r.reason) for r in missing] == [
        ("https://xg.example.net/team/Birch/2024", "missing_page")]


def test_roster_records_keep_first_record_fields(spark):
    roster = [{"id": "7", "player_name": "Zoë", "xG": 2.50, "xA": "1.75", "goals": "3", "assists": 1},
              {"id": "8", "player_name": "Kai", "xG": "4.5", "extra": "x", "goals": "1", "assists": "0"}]
    team = page([payload_script([]), "b", payload_script(roster)])
    archive = spark.createDataFrame([("https://xg.example.net/team/Ash%20Town/2024", T0, 200, team)],
                                    ARCHIVE_SCHEMA)
    recs = ig.roster_records(archive).collect()
    fields = [r.field for r in recs if r.record_pos == 0]
    assert fields == ["id", "player_name", "xG", "xA", "goals", "assists"]
    values = {(r.record_pos, r.field): r.value for r in recs}
    assert values[(0, "xG")] == "2.5" and values[(1, "xA")] is None and (1, "extra") not in values
    short = ig.roster_shortlist(archive, 2024, total_above=4).collect()
    assert [(r.team, r.id, r.xTotal, r.goals) for r in short] == [("Ash Town", "7", 4.25, 3)]

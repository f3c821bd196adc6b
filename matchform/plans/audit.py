"""Checks of stored tables against each other and against a new crawl."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.plans.fixtures import fixtures_latest
from matchform.plans.ingest import ingest_team_history
from matchform.plans.players import appearances_latest, season_lines
from matchform.plans.team_form import MATCH_KEYS, TEAM_KEYS, team_form

# For each kind of subject its counts, and the check that compares each.
PLAYER_CHECKS = ["player_games", "player_minutes", "player_goals", "player_xG"]
TOLERANCE = 0.001


def _counted(rows: DataFrame, kind: str, subject: str, side: str, *values) -> DataFrame:
    """Rows as contributions to one side (``expected`` or ``found``) of a subject's checks."""
    values = [F.lit(1), *values][-len(PLAYER_CHECKS):]  # without a value of its own, a row counts as one
    numbers = F.array(*[F.coalesce(v.cast("double"), F.lit(0.0)) for v in values], *[F.lit(0.0)] * (len(PLAYER_CHECKS) - len(values)))
    none = F.array(*[F.lit(0.0)] * len(PLAYER_CHECKS))
    return rows.select(F.lit(kind).alias("kind"), "league", "season", F.col(subject).cast("string").alias("subject"),
                       (numbers if side == "expected" else none).alias("expected"), (numbers if side == "found" else none).alias("found"))


def warehouse_audit(matches: DataFrame, fixtures: DataFrame, player_seasons: DataFrame, appearances: DataFrame) -> DataFrame:
    """Every team, match and player on which the four record tables disagree.

    All tables are counted by subject in one aggregation: results per team
    against its match rows, two fixture rows per match, matches of
    appearances that no fixture knows, and each season line against the sums
    of the player's appearances.  A subject missing from one table counts as
    0 there.  Repeated rows and superseded loads never break a check.
    """
    listed, played = fixtures_latest(fixtures), appearances_latest(appearances)
    sums = [F.col(c) for c in ("time", "goals", "xG")]
    parts = [
        _counted(listed.where("is_result"), "team", "team", "expected"),
        _counted(matches.select(*MATCH_KEYS).distinct(), "team", "team", "found"),
        _counted(listed, "match", "match_id", "expected"),
        _counted(played, "match", "match_id", "found"),
        _counted(season_lines(player_seasons), "player", "id", "expected", F.col("games"), *sums),
        _counted(played, "player", "player_id", "found", *sums),
    ]
    keys = ["kind", "league", "season", "subject"]
    totals = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(
        *[F.array(*[F.sum(F.col(side)[i]) for i in range(len(PLAYER_CHECKS))]).alias(side) for side in ("expected", "found")])
    expected, found = F.col("expected"), F.col("found")

    def check(name: str, want, got):
        return F.struct(F.lit(name).alias("check_name"), want.alias("expected"), got.alias("found"))

    checks = (F.when(F.col("kind") == "team", F.array(check("team_results", expected[0], found[0])))
              # A match is known if it has fixture rows, of which there must be two.
              .when((F.col("kind") == "match") & (expected[0] > 0), F.array(check("match_sides", F.lit(2.0), expected[0])))
              .when(F.col("kind") == "match", F.array(check("match_known", F.lit(0.0), found[0])))
              .otherwise(F.array(*[check(name, expected[i], found[i]) for i, name in enumerate(PLAYER_CHECKS)])))
    rows = totals.select("league", "season", "subject", F.explode(checks).alias("check"))
    return rows.where(F.abs(F.col("check.expected") - F.col("check.found")) > TOLERANCE).select(
        "check.check_name", "league", "season", "subject", "check.expected", "check.found")


WAREHOUSE_AUDIT_SQL = """
WITH fl AS (SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY team, match_id ORDER BY updated_at DESC) = 1),
al AS (SELECT * FROM appearances QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY loaded_at DESC) = 1),
tm AS (SELECT DISTINCT league, season, team, match_seq FROM team_matches),
ps AS (SELECT * FROM player_seasons QUALIFY row_number() OVER (PARTITION BY id, league, season) = 1),
t AS (SELECT league, season, team AS subject, sum(e) AS expected, sum(f) AS found FROM (
        SELECT league, season, team, 1 AS e, 0 AS f FROM fl WHERE is_result UNION ALL SELECT league, season, team, 0, 1 FROM tm)
      GROUP BY ALL),
p AS (SELECT coalesce(s.league, a.league) AS league, coalesce(s.season, a.season) AS season, coalesce(s.id, a.player_id) AS subject,
             s.games, s.time, s.goals, s.xG, a.n, a.t, a.g, a.x
      FROM ps s FULL JOIN (SELECT league, season, player_id, count(*) AS n, sum(time) AS t, sum(goals) AS g, sum(xG) AS x FROM al GROUP BY ALL) a
        ON a.league = s.league AND a.season = s.season AND a.player_id = s.id),
c AS (
  SELECT 'team_results' AS check_name, * FROM t
  UNION ALL SELECT 'match_sides', league, season, CAST(match_id AS VARCHAR), 2, count(*) FROM fl GROUP BY ALL
  UNION ALL SELECT 'match_known', league, season, CAST(match_id AS VARCHAR), 0, count(*) FROM al
    WHERE NOT EXISTS (SELECT 1 FROM fl WHERE fl.league = al.league AND fl.season = al.season AND fl.match_id = al.match_id) GROUP BY ALL
  UNION ALL SELECT 'player_games', league, season, subject, coalesce(games, 0), coalesce(n, 0) FROM p
  UNION ALL SELECT 'player_minutes', league, season, subject, coalesce(time, 0), coalesce(t, 0) FROM p
  UNION ALL SELECT 'player_goals', league, season, subject, coalesce(goals, 0), coalesce(g, 0) FROM p
  UNION ALL SELECT 'player_xG', league, season, subject, coalesce(xG, 0), coalesce(x, 0) FROM p)
SELECT check_name, league, season, subject, CAST(expected AS DOUBLE) AS expected, CAST(found AS DOUBLE) AS found
FROM c WHERE abs(expected - found) > 0.001"""


REVISION_COLUMNS = TEAM_KEYS + [
    "matches", "revised", "stored_defending_rating", "stored_attacking_rating", "site_defending_rating", "site_attacking_rating",
    "defending_change", "attacking_change",
]


def xg_revision_impact(matches: DataFrame, archive: DataFrame, as_of: str, last_n: int = 6, venue_weight: float = 1.0,
                       stage: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """How far crawled xG values shift each team's stored form.

    Only matches found both in the table and on the site count, on either
    side, so newly played matches have no effect.  A match is revised when
    its xG or xGA differs by more than 1e-6.
    """
    values = ["h_a", "xG", "xGA", "xpts"]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.dropDuplicates(MATCH_KEYS).select(*MATCH_KEYS, F.struct(*values).alias(name))

    site = ingest_team_history(archive, as_of, stage).rows
    both = stage(packed(matches, "stored").join(packed(site, "site"), MATCH_KEYS))

    def rated(side: str) -> DataFrame:
        form = team_form(both.select(*MATCH_KEYS, f"{side}.*"), last_n, venue_weight)
        return form.select(*TEAM_KEYS, *[F.col(f"{kind}_rating").alias(f"{side}_{kind}_rating") for kind in ("defending", "attacking")])

    moved = reduce(lambda a, b: a | b, [F.abs(F.col(f"stored.{c}") - F.col(f"site.{c}")) > 1e-6 for c in ("xG", "xGA")])
    counts = both.groupBy(*TEAM_KEYS).agg(F.count(F.lit(1)).alias("matches"), F.count_if(moved).alias("revised"))
    joined = counts.join(rated("stored"), TEAM_KEYS).join(rated("site"), TEAM_KEYS)
    return joined.select("*", *[(F.col(f"site_{kind}_rating") - F.col(f"stored_{kind}_rating")).alias(f"{kind}_change")
                                for kind in ("defending", "attacking")]).select(*REVISION_COLUMNS)

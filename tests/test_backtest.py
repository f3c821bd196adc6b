"""The backtest of the picks report against the report itself, run on tables cut by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchform import jobs
from matchform.plans import fixtures as fx
from matchform.plans import players as pl
from matchform.plans import team_form as tf
from matchform.sources.tables import Tables
from tests.conftest import data_dir


def picks_on(spark, tables: Tables, league: str, season: int, as_of) -> tuple:
    """Run the report on what was known at ``as_of``; later appearances of the month give the rates."""
    now, here = F.lit(as_of), (F.col("league") == league) & (F.col("season") == season)
    fixtures = fx.fixtures_latest(tables.fixtures()).where(here)
    fixtures = fixtures.withColumn("is_result", F.col("is_result") & (F.col("datetime") < now)).withColumn("updated_at", now)
    played = fixtures.where("is_result").groupBy("team").count()
    matches = tables.team_matches().where(here).join(played, "team").where("match_seq < count").drop("count")
    log = pl.appearances_latest(tables.appearances())
    known = log.where(F.col("date") < now.cast("date"))
    counted = known.where(here).groupBy(F.col("player_id").alias("id")).agg(
        F.count("*").alias("games"), F.coalesce(F.sum("xG"), F.lit(0.0)).alias("xG"), F.coalesce(F.sum("xA"), F.lit(0.0)).alias("xA"))
    lines = tables.player_seasons().where(here).drop("games", "xG", "xA").join(counted, "id")
    form = pl.player_form(pl.player_recent_matches(lines, known, season), str(as_of))
    ranked = fx.easiest_fixtures(fx.fixture_outlook(fixtures, tf.team_form(matches), on_missing="null"))
    picks = {r.player_id for r in pl.fixture_picks(ranked, form, season).collect()}
    others = {r.player_id for r in form.collect()} - picks
    month = log.where(here & (F.trunc("date", "month") == now.cast("date"))).collect()

    def rate(group: set) -> float | None:
        values = [(r.xG or 0) + (r.xA or 0) for r in month if r.player_id in group]
        return sum(values) / len(values) if values else None

    return len(picks), len(others), rate(picks), rate(others)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_the_report_on_tables_cut_by_hand(spark, folder):
    path = data_dir(folder)
    rows = sorted(jobs.fixture_picks_backtest(spark, path).collect())
    assert len({(r.league, r.season, r.as_of) for r in rows}) == len(rows) > 3
    assert all(r.as_of.day == 1 for r in rows) and any(r.picks for r in rows)
    tables = Tables(spark, path)
    for r in [rows[0], rows[len(rows) // 2], max(rows, key=lambda r: r.picks), rows[-1]]:
        expected = picks_on(spark, tables, r.league, r.season, r.as_of)
        assert (r.picks, r.others) == expected[:2]
        assert (r.picks_rate, r.others_rate) == tuple(v if v is None else pytest.approx(v) for v in expected[2:])

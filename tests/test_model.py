"""Next-match xTotal model: features on built rows, the fit against plain least squares, held-out error."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from matchform.plans import model as mo
from tests.conftest import data_dir

APPEARANCE_SCHEMA = (
    "player_id string, log_pos int, match_id bigint, league string, season int, date date, h_team string, "
    "a_team string, h_goals bigint, a_goals bigint, position string, time bigint, goals bigint, shots bigint, "
    "xG double, xA double, assists bigint, key_passes bigint, npg bigint, npxG double, xGChain double, "
    "xGBuildup double, loaded_at timestamp_ntz")
T = dt.datetime(2025, 1, 20)


def appearance(pid, match_id, day, xg, xa, loaded=T):
    return (pid, 0, match_id, "L1", 2024, dt.date(2024, 8, 1) + dt.timedelta(days=day), "A", "B", 1, 0, "F",
            90, 0, 1, xg, xa, 0, 0, 0, xg, 0.0, 0.0, loaded)


def test_features_are_the_six_previous_xtotals(spark):
    rows = [appearance("p", 10 + i, i, float(i), 0.5) for i in range(8)]
    # A stale load of match 10 (superseded), and a match without xA (no xTotal).
    rows += [appearance("p", 10, 0, 99.0, 99.0, loaded=T - dt.timedelta(days=3)),
             appearance("p", 30, 3, 1.0, None)]
    hist = mo.xtotal_history(spark.createDataFrame(rows, APPEARANCE_SCHEMA))
    train = mo.training_rows(hist).orderBy("pos").collect()
    assert [r.label for r in train] == [6.5, 7.5]
    assert [train[0][f"lag_{i}"] for i in range(1, 7)] == [5.5, 4.5, 3.5, 2.5, 1.5, 0.5]
    latest = mo.latest_features(hist).collect()
    assert [latest[0][f"lag_{i}"] for i in range(1, 7)] == [7.5, 6.5, 5.5, 4.5, 3.5, 2.5]


def test_fit_equals_least_squares_and_is_checked_on_later_matches(spark):
    appearances = spark.read.parquet(os.path.join(data_dir("sf0.01"), "appearances.parquet"))
    fitted = mo.fit_xtotal_model(appearances, holdout=0.2)
    rows = mo.training_rows(mo.xtotal_history(appearances)).collect()
    train = [r for r in rows if r.date < fitted.cutoff]
    test = [r for r in rows if r.date >= fitted.cutoff]
    x = np.array([[1.0] + [r[f] for f in mo.FEATURES] for r in train])
    y = np.array([r.label for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert fitted.model.intercept == pytest.approx(beta[0], abs=1e-6)
    assert list(fitted.model.coefficients) == pytest.approx(list(beta[1:]), abs=1e-6)
    xt = np.array([[1.0] + [r[f] for f in mo.FEATURES] for r in test])
    yt = np.array([r.label for r in test])
    assert fitted.holdout_rows == len(test) > 0
    assert fitted.holdout_rmse == pytest.approx(float(np.sqrt(np.mean((xt @ beta - yt) ** 2))), rel=1e-6)
    # On held-out later matches the model is no worse than the plain mean of the six.
    assert fitted.holdout_rmse <= fitted.baseline_rmse


def test_scores_every_player_with_six_matches(spark):
    appearances = spark.read.parquet(os.path.join(data_dir("odd"), "appearances.parquet"))
    out = mo.next_match_xtotal_model(appearances)
    players = mo.latest_features(mo.xtotal_history(appearances)).count()
    got = out.collect()
    assert len(got) == players and len({r.player_id for r in got}) == players
    preds = [r.predicted_xtotal for r in got]
    assert preds == sorted(preds, reverse=True)

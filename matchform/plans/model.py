"""Next-match xTotal model: predict a player's next xG + xA from the six matches before it.

Training rows come from the cleaned appearances (latest load per player
and match).  For every appearance with six earlier appearances of the
same player, the features are the six earlier xTotals (``lag_1`` the most
recent) and the label is the appearance's own xTotal.  An appearance
missing xG or xA has no xTotal: it is neither a label nor a feature, and
windows run over the appearances that have one.

Rows are split by match date: the latest ``holdout`` share of dates is
held out, so the model is judged on matches after those it learned from.
The fit is Spark ML's linear regression with the normal-equation solver,
whose sufficient statistics are aggregated across executors, so training
grows with the number of appearances without collecting them.

Scoring uses each player's latest six xTotals as ``lag_1..lag_6`` and
predicts the next one; players are listed by prediction, best first, for selection.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.plans.players import appearances_latest

LAGS = 6
FEATURES = [f"lag_{i}" for i in range(1, LAGS + 1)]
SCORE_COLUMNS = ["player_id", "league", "season", "last_date", "matches_used", "recent_mean",
                 "predicted_xtotal", "holdout_rmse", "baseline_rmse", "holdout_rows"]


class XTotalModel(NamedTuple):
    model: LinearRegressionModel | None  # None when no appearance has six earlier ones
    holdout_rmse: float | None     # model error on held-out matches
    baseline_rmse: float | None    # error of the plain mean of the six on the same matches
    holdout_rows: int
    cutoff: object                 # first held-out date


def xtotal_history(appearances: DataFrame) -> DataFrame:
    """Cleaned appearances with an xTotal, and a per-player position (0 = oldest)."""
    rows = appearances_latest(appearances).where(F.col("xG").isNotNull() & F.col("xA").isNotNull())
    rows = rows.select("player_id", "league", "season", "date", "match_id",
                       (F.col("xG") + F.col("xA")).alias("xtotal"))
    w = Window.partitionBy("player_id").orderBy(F.col("date").asc_nulls_first(), F.col("match_id").asc())
    return rows.withColumn("pos", F.row_number().over(w) - 1)


def training_rows(history: DataFrame) -> DataFrame:
    """Appearances with six earlier ones: features ``lag_1..lag_6`` and ``label``."""
    w = Window.partitionBy("player_id").orderBy("pos")
    lags = [F.lag("xtotal", i).over(w).alias(f"lag_{i}") for i in range(1, LAGS + 1)]
    rows = history.select("player_id", "date", "pos", F.col("xtotal").alias("label"), *lags)
    return rows.where(F.col("pos") >= LAGS)


def latest_features(history: DataFrame) -> DataFrame:
    """Each player's latest six xTotals as ``lag_1..lag_6`` (players with at least six)."""
    w = Window.partitionBy("player_id").orderBy(F.col("pos").desc())
    newest = history.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= LAGS)
    per_player = newest.groupBy("player_id").agg(
        F.max_by("league", "pos").alias("league"), F.max_by("season", "pos").alias("season"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("matches_used"),
        *[F.max(F.when(F.col("_back") == i, F.col("xtotal"))).alias(f"lag_{i}") for i in range(1, LAGS + 1)])
    return per_player.where(F.col("matches_used") == LAGS)


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def _rmse(df: DataFrame, prediction: str) -> tuple[float | None, int]:
    row = df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col("label"), 2))).alias("rmse"),
                 F.count(F.lit(1)).alias("n")).first()
    return row["rmse"], row["n"]


def fit_xtotal_model(appearances: DataFrame, holdout: float = 0.2, reg: float = 0.0,
                     stage: Callable[[DataFrame], DataFrame] = lambda df: df) -> XTotalModel:
    """Fit on the earlier matches and measure the error on the held-out later ones.

    ``stage`` stores the training rows, which are read several times.
    """
    rows = stage(training_rows(xtotal_history(appearances)))
    # The date cut is one quantile of the distinct match dates.
    dates = rows.select(F.col("date").cast("timestamp").cast("double").alias("d")).distinct()
    quantile = dates.approxQuantile("d", [1.0 - holdout], 0.0)
    cutoff = F.lit(quantile[0]).cast("timestamp").cast("date") if quantile else F.lit(None).cast("date")
    train = rows.where(F.col("date") < cutoff) if quantile and holdout > 0 else rows
    test = rows.where(F.col("date") >= cutoff) if quantile and holdout > 0 else rows.limit(0)
    if train.isEmpty():
        return XTotalModel(None, None, None, 0, None)
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=reg,
                             elasticNetParam=0.0, standardization=False).fit(_assembled(train))
    scored = model.transform(_assembled(test)).withColumn(
        "baseline", sum(F.col(c) for c in FEATURES) / F.lit(float(LAGS)))
    model_rmse, n = _rmse(scored, "prediction")
    base_rmse, _ = _rmse(scored, "baseline")
    first_held = test.agg(F.min("date")).first()[0]
    return XTotalModel(model, model_rmse, base_rmse, n, first_held)


def score_players(appearances: DataFrame, fitted: XTotalModel, season: int | None = None) -> DataFrame:
    """Predicted next xTotal for every player with six scored matches, best first.

    With ``season``, only players whose latest match is of that season or a later one.
    The order is a distributed sort (range-partitioned), not a global
    window, so no single task receives every player.
    """
    feats = latest_features(xtotal_history(appearances))
    if season is not None:
        feats = feats.where(F.col("season") >= season)
    if fitted.model is None:
        scored = feats.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = fitted.model.transform(_assembled(feats))
    return scored.select(
        "player_id", "league", "season", "last_date", "matches_used",
        (sum(F.col(c) for c in FEATURES) / F.lit(float(LAGS))).alias("recent_mean"),
        F.col("prediction").alias("predicted_xtotal"),
        F.lit(fitted.holdout_rmse).cast("double").alias("holdout_rmse"),
        F.lit(fitted.baseline_rmse).cast("double").alias("baseline_rmse"),
        F.lit(fitted.holdout_rows).cast("bigint").alias("holdout_rows"),
    ).select(*SCORE_COLUMNS).orderBy(F.col("predicted_xtotal").desc(), F.col("player_id"))


def next_match_xtotal_model(appearances: DataFrame, holdout: float = 0.2, season: int | None = None,
                            stage: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Fit on earlier matches, check on later ones, and score the next match of the season's players."""
    return score_players(appearances, fit_xtotal_model(appearances, holdout, stage=stage), season)

"""Backtest jobs of the last-month forecast and the leaderboard reports built on it.

The last-month forecast (predicted = price_lag_1) needs no training, so these
jobs give every series a value-checkable leaderboard; the learned leaderboards
in :mod:`agriprice.plans.training` share the same metric and report operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.operators import metrics, reports
from agriprice.plans import inputs

OBS_KEYS = inputs.OBS_KEYS


def naive_scored_from(split: DataFrame, lag: str = "price_lag_1") -> DataFrame:
    """Split feature rows with actual_price and a lag as predicted_price."""
    return split.select(*OBS_KEYS, "date", "split",
                        F.col("avg_price").alias("actual_price"), F.col(lag).alias("predicted_price"))


def naive_scored(spark: SparkSession, tables_dir: str, lag: str = "price_lag_1") -> DataFrame:
    return naive_scored_from(inputs.split_features(spark, tables_dir), lag)


def naive_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row errors of the last-month forecast on test months."""
    test = naive_scored(spark, tables_dir).filter(F.col("split") == "test").drop("split")
    return metrics.prediction_errors(test)


def error_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the last-month forecast's test errors."""
    return metrics.histogram(naive_forecast_errors(spark, tables_dir), "error", bins)


def naive_backtest_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard row per modellable series for the last-month forecast.

    The monthly table is materialised once; splits and spans both derive from it.
    """
    m = inputs.observation_monthly(spark, tables_dir, materialize=True)
    test = naive_scored_from(inputs.split_from_monthly(m)).filter(F.col("split") == "test")
    return metrics.leaderboard(test, m, OBS_KEYS)


def regression_metrics_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the last-month forecast per series and split."""
    m = metrics.regression_metrics(naive_scored(spark, tables_dir), [*OBS_KEYS, "split"])
    return m.select(*OBS_KEYS, "split", "n", "mae", "rmse", "r2", "accuracy")


def compare_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-month forecast (candidate) against the two-months-back forecast (baseline)."""
    test = inputs.split_features(spark, tables_dir).filter(F.col("split") == "test")
    cand = metrics.regression_metrics(naive_scored_from(test, "price_lag_1"), OBS_KEYS)
    base = metrics.regression_metrics(naive_scored_from(test, "price_lag_2"), OBS_KEYS)
    return reports.compare_models(cand, base, OBS_KEYS)


def score_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_by_group(naive_backtest_leaderboard(spark, tables_dir))


def score_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_pivot(naive_backtest_leaderboard(spark, tables_dir))


def leaderboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leaderboard_summary(naive_backtest_leaderboard(spark, tables_dir))


def best_and_worst_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_and_worst(naive_backtest_leaderboard(spark, tables_dir), 3)


def best_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = reports.best_per_group(naive_backtest_leaderboard(spark, tables_dir), "state", "commodity")
    return board.select("state", "commodity", "category", "records", "accuracy", "mae", "rmse")


def publication_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publication_summary(naive_backtest_leaderboard(spark, tables_dir))

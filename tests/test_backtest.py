import pytest
from oracle import assert_matches

from agriprice.operators import metrics
from agriprice.plans import backtest
from agriprice.plans import backtest_sql as B

CASES = [
    ("naive_forecast_errors", B.NAIVE_FORECAST_ERRORS_SQL),
    ("error_histogram", B.ERROR_HISTOGRAM_SQL),
    ("naive_backtest_leaderboard", B.NAIVE_BACKTEST_LEADERBOARD_SQL),
    ("regression_metrics_by_split", B.REGRESSION_METRICS_BY_SPLIT_SQL),
    ("compare_forecasters", B.COMPARE_FORECASTERS_SQL),
    ("score_by_group", B.SCORE_BY_GROUP_SQL),
    ("score_pivot", B.SCORE_PIVOT_SQL),
    ("leaderboard_summary", B.LEADERBOARD_SUMMARY_SQL),
    ("best_and_worst_series", B.BEST_AND_WORST_SERIES_SQL),
    ("best_per_state", B.BEST_PER_STATE_SQL),
    ("publication_summary", B.PUBLICATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_backtest_jobs_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(backtest, name)(spark, odd_dir), sql, odd_dir)


def test_metrics_worked_case(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "actual_price double, predicted_price double")
    r = metrics.regression_metrics(df, []).first()
    assert r.mae == pytest.approx(10.0)
    assert r.rmse == pytest.approx(10.0)
    assert r.r2 == pytest.approx(-149.0)


def test_metrics_constant_actuals_and_single_row(spark):
    df = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 5.0, 6.0), ("b", 5.0, 6.0),
                                ("c", 1.0, 2.0)], "k string, actual_price double, predicted_price double")
    got = {r.k: r.r2 for r in metrics.regression_metrics(df, ["k"]).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    got = [(r["bin"], r["count"]) for r in metrics.histogram(df, "v", 2).orderBy("bin").collect()]
    assert got == [(0, 1), (1, 2)]
    one = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = metrics.histogram(one, "v", 10).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(2.5) and rows[-1].upper == pytest.approx(3.5)
    assert sum(r["count"] for r in rows) == 2

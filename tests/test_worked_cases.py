import datetime as dt

import pytest
from pyspark.sql import functions as F

from agriprice.operators import advice, features, monthly, series_stats


def _months(n, start=dt.date(2000, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(n)]


@pytest.mark.parametrize("n,train_side,test,train", [(29, 23, 6, 18), (30, 24, 6, 19), (56, 44, 12, 35)])
def test_chronological_split_sizes(spark, n, train_side, test, train):
    df = spark.createDataFrame([("s", "c", d) for d in _months(n)], "state string, commodity string, date date")
    got = {r["split"]: r["count"] for r in
           features.chronological_split(df, ["state", "commodity"]).groupBy("split").count().collect()}
    assert got.get("test") == test
    assert got.get("train", 0) + got.get("validation", 0) == train_side
    assert got.get("train") == train


def test_history_gate_boundaries(spark):
    monthly_rows = spark.createDataFrame([("a", "x", 40), ("a", "x", 9), ("b", "x", 50), ("c", "x", 50)],
                                         "state string, commodity string, row_count long")
    feats = spark.createDataFrame([("a", "x")] * 40 + [("b", "x")] * 30 + [("c", "x")] * 29,
                                  "state string, commodity string")
    got = {r.state: r.passes for r in features.history_gate(monthly_rows, feats).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_worked_series_stats_and_request_features(spark):
    # One invented series: March missing, April with one price.
    rows = [("2024-01-15", 100.0), ("2024-01-20", 110.0), ("2024-02-15", 120.0), ("2024-02-16", 140.0),
            ("2024-04-15", 150.0), ("2024-05-15", 160.0), ("2024-05-16", 180.0), ("2024-06-15", 200.0),
            ("2024-06-16", 200.0)]
    obs = spark.createDataFrame([("S", "Rice", d, p) for d, p in rows],
                                "state string, commodity string, d string, price double")
    obs = obs.withColumn("date", F.to_date("d")).drop("d")
    m = monthly.monthly_series_prices(obs, unit_rule=False)
    feats = {r.date.month: r for r in features.series_features(m).collect()}
    assert sorted(feats) == [5, 6]
    assert (feats[5].price_lag_1, feats[5].price_lag_2, feats[5].price_rolling_3) == (150.0, 130.0, 150.0)
    stats = series_stats.recent_stats(m, "commodity", 12).first()
    assert (stats.lag_1, stats.lag_2, stats.min_price, stats.max_price) == (200.0, 170.0, 100.0, 200.0)
    assert stats.std_price == pytest.approx(36.4692, abs=1e-4)
    req = spark.createDataFrame([(1, "Rice", 250.0, 10, 4, "Rice")],
                                "request_id long, crop_name string, current_price double, month int, quarter int, "
                                "stats_key string")
    s = spark.createDataFrame([(stats.lag_1, stats.min_price, stats.max_price, stats.std_price)],
                              "s_lag_1 double, s_min_price double, s_max_price double, s_std_price double")
    factors = spark.createDataFrame([("Rice", 10, 1.1)], "crop string, month int, factor double")
    r = advice.request_features(req.join(s, how="inner", on=F.lit(True)), factors).first()
    assert (r.quarter, r.price_lag_1, r.price_lag_2) == (4, 250.0, 200.0)
    assert r.price_rolling_3 == pytest.approx(233.3333, abs=1e-4)
    assert (r.min_price, r.max_price) == (125.0, 250.0)
    assert r.std_price == pytest.approx(45.5865, abs=1e-4)


def test_recommendation_bands(spark):
    df = spark.createDataFrame([(2000.0, p) for p in (2101.0, 2100.0, 1900.0, 1899.0)], "c double, p double")
    rec = advice.recommendation(F.col("c"), F.col("p"))
    got = [r[0] for r in df.select(rec["status"]).collect()]
    assert got == ["WAIT", "NEUTRAL", "NEUTRAL", "SELL"]


def test_equal_outlook_marks_january_best_and_no_worst(spark):
    df = spark.createDataFrame([(1, m, 500.0) for m in range(1, 13)], "request_id long, month int, prediction double")
    rows = {r.month: r for r in advice.best_worst(df).collect()}
    assert rows[1].label == "Best"
    assert all(rows[m].label is None for m in range(2, 13))
    assert all(r.price_range == 0.0 for r in rows.values())


def test_best_and_worst_month_are_found_without_sorting_the_months(spark):
    prices = {1: [5.0, 9.0, 9.0, 2.0, 2.0, *[5.0] * 7], 2: [3.0] * 11 + [1.0]}
    df = spark.createDataFrame([(i, m + 1, p, 10.0 * i) for i, year in prices.items() for m, p in enumerate(year)],
                               "request_id long, month int, prediction double, current_price double")
    out = advice.best_worst(df, ("current_price",))
    rows = {(r.request_id, r.month): r for r in out.collect()}
    assert {k: r.label for k, r in rows.items() if r.label} == {(1, 2): "Best", (1, 4): "Worst", (2, 1): "Best", (2, 12): "Worst"}
    assert {k: r.prediction for k, r in rows.items()} == {(i, m + 1): p for i, year in prices.items() for m, p in enumerate(year)}
    assert all((r.price_range, r.current_price) == ((7.0, 10.0) if i == 1 else (2.0, 20.0)) for (i, _), r in rows.items())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan

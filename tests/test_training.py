import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from agriprice.operators import features, metrics, mllib_trees, trees
from agriprice.plans import inputs, training


def _labels(split):
    return split.filter("split <> 'test'").agg(F.min("avg_price"), F.max("avg_price")).first()


def test_shared_forest_leaderboards(spark, small_dir):
    rows = training.regional_forest_leaderboards(spark, small_dir).toPandas()
    every = rows[rows.study == "all"]
    split = inputs.split_features(spark, small_dir)
    tests = {(r.state, r.commodity): r["count"] for r in
             split.filter("split = 'test'").groupBy("state", "commodity").count().collect()}
    assert {(r.state, r.commodity): r.test_rows for r in every.itertuples()} == tests
    assert (rows.rmse >= rows.mae - 1e-9).all()
    for _, study in rows.groupby("study"):
        assert sorted(study["rank"]) == list(range(1, len(study) + 1))
        assert study.sort_values("rank").accuracy.is_monotonic_decreasing
    columns = ["accuracy", "r2", "mae", "rmse", "records"]
    assert (rows.groupby(["state", "commodity"])[columns].nunique() <= 1).all().all()
    assert set(rows[rows.study == "wheat_belt"].commodity) <= {"Wheat"}
    groups = training.forest_leaderboard_group_scores(spark, small_dir).filter("grouping = 'state'").toPandas()
    want = every.groupby("state").accuracy.mean()
    assert dict(zip(groups.grp, groups.mean_accuracy)) == pytest.approx(want.to_dict())


def test_study_membership_and_tiers(spark):
    board = spark.createDataFrame(
        [("Punjab", "Wheat", 60.0), ("Tamil Nadu", "Rice", 86.0), ("Kerala", "Rice", 70.0), ("Punjab", "Rice", None)],
        "state string, commodity string, accuracy double")
    got = {(r.study, r.state, r.commodity): (r.rank, r.tier) for r in training.regional_studies(board).collect()}
    assert got == {
        ("all", "Tamil Nadu", "Rice"): (1, 1), ("all", "Kerala", "Rice"): (2, 3), ("all", "Punjab", "Wheat"): (3, 3),
        ("all", "Punjab", "Rice"): (4, None), ("tamil_nadu", "Tamil Nadu", "Rice"): (1, 1),
        ("south", "Tamil Nadu", "Rice"): (1, 1), ("south", "Kerala", "Rice"): (2, 3), ("wheat_belt", "Punjab", "Wheat"): (1, 2)}


def test_single_series_reports_agree_with_its_predictions(spark, small_dir):
    preds = training.single_series_forest(spark, small_dir)
    rows = inputs.observation_features(spark, small_dir).filter("state = 'Tamil Nadu' and commodity = 'Rice'")
    split = features.chronological_split(rows, ["state", "commodity"], validation=0.0)
    low, high = _labels(split)
    got = preds.toPandas()
    assert len(got) == split.filter("split = 'test'").count() > 0
    assert got.predicted_price.between(low - 1e-6, high + 1e-6).all()
    want = metrics.regression_metrics(preds, []).first()
    report = training.single_series_metrics(spark, small_dir).first()
    assert (report.n, report.mae, report.rmse) == pytest.approx((want.n, want.mae, want.rmse))
    importance = training.single_series_importance(spark, small_dir).toPandas()
    assert len(importance) == 9 and importance.importance.sum() == pytest.approx(1)
    profile = training.single_series_seasonal_profile(spark, small_dir).toPandas()
    assert len(profile) == rows.select("month").distinct().count()


def test_pooled_forest_reports_agree_with_its_predictions(spark, small_dir):
    preds = training.pooled_forest_backtest(spark, small_dir).toPandas()
    report = training.pooled_forest_metrics(spark, small_dir).filter("split = 'test'").first()
    assert (report.n, report.mae) == (len(preds), pytest.approx(preds.error.abs().mean()))
    assert np.allclose(preds.error, preds.actual_price - preds.predicted_price)
    assert training.pooled_forest_importance(spark, small_dir).agg(F.sum("importance")).first()[0] == pytest.approx(1)


def test_pooled_shapley_reports(spark, small_dir):
    fit = training.fit_pooled_forest(spark, small_dir, with_year=True)
    shap = training.pooled_forest_shapley(spark, small_dir).toPandas()
    total = shap.groupby(["state_name", "date"]).agg(phi=("phi", "sum"), base=("base_value", "first")).sum(axis=1)
    predicted = fit.test.toPandas().set_index(["state_name", "date"]).predicted_price
    assert np.allclose(total.sort_index(), predicted.sort_index())
    importance = training.pooled_shapley_importance(spark, small_dir).toPandas().set_index("feature")
    want = shap.assign(size=shap.phi.abs()).groupby("feature")["size"].mean()
    assert importance.mean_abs_phi.to_dict() == pytest.approx(want.to_dict())
    first = shap[shap.state_name == shap.state_name.min()]
    first = first[first.date == first.date.min()]
    factors = training.pooled_first_row_factors(spark, small_dir).toPandas().sort_values("rank")
    assert sorted(factors.phi.abs(), reverse=True) == pytest.approx(sorted(first.phi.abs(), reverse=True)[:3])
    assert factors.effect.str.startswith(("This increases price by", "This decreases price by")).all()


def test_sequence_reports_come_from_one_fit(spark, small_dir):
    preds = training.sequence_forecast_backtest(spark, small_dir).toPandas()
    history = training.boosting_training_history(spark, small_dir).toPandas().sort_values("round")
    assert history.kept.sum() == 1 and (history.train_loss.diff().dropna() <= 1e-12).all()
    assert history.loc[history.kept, "validation_loss"].item() == history.validation_loss.min()
    series = training.sequence_series_metrics(spark, small_dir).toPandas().set_index(["state", "commodity"])
    assert series.mae.to_dict() == pytest.approx(
        preds.assign(size=preds.error.abs()).groupby(["state", "commodity"])["size"].mean().to_dict())
    verdicts = training.sequence_vs_forest(spark, small_dir).toPandas().dropna()
    better = verdicts.candidate_accuracy > verdicts.baseline_accuracy
    assert ((verdicts.verdict == "beats baseline") == better).all()


def test_next_month_forecast_uses_only_earlier_prices(spark, small_dir):
    rows = training.next_month_forecast(spark, small_dir).toPandas()
    assert len(rows) == inputs.series_gate(spark, small_dir).filter("passes").count() > 0
    assert rows.predicted_price.notna().all()
    low, high = features.causal_features(inputs.observation_monthly(spark, small_dir)).agg(
        F.min("avg_price"), F.max("avg_price")).first()
    assert rows.predicted_price.between(low, high).all()
    for r in rows.itertuples():
        assert r.forecast_date == (r.last_date.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        assert r.status == ("WAIT" if r.change_pct > 5 else "SELL" if r.change_pct < -5 else "NEUTRAL")


def test_a_fit_is_shared_until_the_input_changes(spark, scratch):
    fits = []

    @training.fit_once("prices")
    def counted(spark, tables_dir, scale=1):
        fits.append(scale)
        return len(fits)

    spark.range(5).write.parquet(f"{scratch}/prices.parquet")
    assert counted(spark, scratch) == counted(spark, scratch) == 1
    assert counted(spark, scratch, scale=2) == 2
    spark.range(1).write.mode("append").parquet(f"{scratch}/prices.parquet")
    assert counted(spark, scratch, scale=2) == 3


def test_no_training_rows_give_no_forest(spark):
    empty = spark.createDataFrame([], "avg_price double, month double")
    assert training.fit_forest(empty, ["month"]) is None
    assert training.forest_predictions(None, empty, ["month"]).columns == ["actual_price", "month", "predicted_price"]


def test_save_replaces_only_written_keys(spark, scratch):
    nodes_a = spark.createDataFrame([("k1", 0, 1.0, 0, None, None, None, None, 5.0, 1.0, None),
                                     ("k2", 0, 1.0, 0, None, None, None, None, 7.0, 1.0, None)], trees.NODE_SCHEMA)
    reg = spark.createDataFrame([("k1", "p", "s", "forest", ["month"], 0.0, None, None, "x", None, None, None),
                                 ("k2", "p", "s", "forest", ["month"], 0.0, None, None, "x", None, None, None)],
                                trees.REGISTRY_SCHEMA)
    training.save_models(nodes_a, reg, scratch)
    nodes_b = spark.createDataFrame([("k1", 0, 1.0, 0, None, None, None, None, 9.0, 1.0, None)], trees.NODE_SCHEMA)
    training.save_models(nodes_b, reg.filter("model_id = 'k1'"), scratch)
    n, r = training.load_saved_models(spark, scratch)
    got = {row.model_id: row.value for row in n.collect()}
    assert got == {"k1": 9.0, "k2": 7.0}
    assert r.count() == 2


def test_mllib_forest_as_node_table_scores_like_transform(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(100 + 20 * a - 5 * b + rng.normal())) for a, b in rng.normal(size=(120, 2))]
    df = spark.createDataFrame(rows, "a double, b double, y double").withColumn("rid", F.monotonically_increasing_id())
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    for est in (RandomForestRegressor(labelCol="y", numTrees=5, maxDepth=4, seed=42, featureSubsetStrategy="all"),
                GBTRegressor(labelCol="y", maxIter=8, maxDepth=3, seed=42)):
        model = est.fit(vec)
        nodes = mllib_trees.ensemble_nodes(spark, model, ["a", "b"], "m", f"{scratch}/{type(est).__name__}")
        reg = spark.createDataFrame([("m", ["a", "b"], 0.0)], "model_id string, features array<string>, base double")
        scored = trees.score(df.withColumn("model_id", F.lit("m")), nodes, reg, ["rid"])
        ref = model.transform(vec).select("rid", F.col("prediction").alias("ref"))
        d = scored.join(ref, "rid").agg(F.max(F.abs(F.col("prediction") - F.col("ref")))).first()[0]
        assert d < 1e-6
        # Parent cover equals the sum of its children's covers.
        pn = nodes.alias("p").join(nodes.alias("l"), (F.col("p.tree") == F.col("l.tree")) &
                                   (F.col("p.left_node") == F.col("l.node"))).join(
            nodes.alias("r"), (F.col("p.tree") == F.col("r.tree")) & (F.col("p.right_node") == F.col("r.node")))
        bad = pn.filter(F.abs(F.col("p.cover") - F.col("l.cover") - F.col("r.cover")) > 1e-6).count()
        assert bad == 0


def test_early_stopping_keeps_one_round():
    rows, best = training.early_stopping([5, 4, 3, 2, 1.5, 1.4, 1.3] + [1.2] * 20,
                                         [9, 8, 7, 7.5, 6.9, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7])
    assert best == 5
    assert len(rows) == 15
    assert sum(1 for r in rows if r[4]) == 1


def test_mllib_boosting_with_more_rounds_extends_fewer_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float(3 * a - b * b + rng.normal())) for a, b in rng.normal(size=(150, 2))]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double, y double"))
    short = GBTRegressor(labelCol="y", maxIter=6, maxDepth=3, stepSize=0.1, seed=42).fit(df)
    long = GBTRegressor(labelCol="y", maxIter=12, maxDepth=3, stepSize=0.1, seed=42).fit(df)
    a = short.evaluateEachIteration(df, "squared")
    b = long.evaluateEachIteration(df, "squared")[:6]
    assert a == pytest.approx(b, rel=1e-12)


def test_boosting_ends_when_patience_does(spark, scratch):
    """The blocks' trees together are the model whose losses the history shows."""
    r = random.Random(7)
    rows = [(x := r.random(), r.random(), (x > 0.5) + r.gauss(0, 0.3), "train" if i % 3 else "validation") for i in range(600)]
    df = spark.createDataFrame(rows, "a double, b double, label double, split string")
    nodes, history, best = training.boost_until_no_gain(df, ["a", "b"], scratch, max_rounds=60, patience=4)
    assert [h[0] for h in history] == list(range(1, best + 4 + 1)) and [h[0] for h in history if h[4]] == [best]
    assert all(later[1] <= earlier[1] + 1e-12 for earlier, later in zip(history, history[1:]))
    registry = spark.createDataFrame([("sequence", ["a", "b"], 0.0)], "model_id string, features array<string>, base double")
    scored = trees.score(df.withColumn("model_id", F.lit("sequence")), nodes, registry, ["label", "split"])
    loss = {s.split: s.loss for s in scored.groupBy("split").agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("loss")).collect()}
    assert loss["train"] == pytest.approx(history[best - 1][1]) and loss["validation"] == pytest.approx(history[best - 1][2])


def test_feature_sets_are_compared_on_the_same_rows(spark, small_dir):
    board = training.feature_set_comparison(spark, small_dir).toPandas()
    sets = {name: part.set_index(["state", "commodity"]).sort_index() for name, part in board.groupby("feature_set")}
    assert set(sets) == {"past", "past_and_series", "same_month"}
    for part in sets.values():
        assert (part["rmse"] >= part["mae"] - 1e-9).all()
        assert part["test_rows"].equals(sets["past"]["test_rows"]) and part["naive_mae"].round(6).equals(sets["past"]["naive_mae"].round(6))
    assert sets["same_month"]["mae"].mean() < sets["past"]["mae"].mean()


def test_forecasts_a_year_ahead(spark, small_dir, scratch):
    got = training.forecast_year_ahead(spark, small_dir, scratch).toPandas()
    monthly = inputs.observation_monthly(spark, small_dir).where("avg_price is not null").toPandas()
    prices = {k: dict(zip(part["date"], part["avg_price"])) for k, part in monthly.groupby(["state", "commodity"])}
    later = lambda d, h: dt.date(d.year + (d.month - 1 + h) // 12, (d.month - 1 + h) % 12 + 1, 1)
    for key, part in got.groupby(["state", "commodity"]):
        own = prices[key]
        assert sorted(part["horizon"]) == list(range(1, 13)) and (part["last_date"] == max(own)).all()
        assert part["best"].sum() == 1 and part.loc[part["best"], "predicted_price"].item() == part["predicted_price"].max()
        for r in part.itertuples():
            pairs = [(own[d], own[later(d, r.horizon)]) for d in sorted(own) if later(d, r.horizon) in own]
            held = pairs[len(pairs) * 4 // 5:]
            assert r.forecast_date == later(r.last_date, r.horizon) and r.predicted_price >= 0 and r.test_rows == len(held)
            assert not held or r.naive_mae == pytest.approx(np.mean([abs(b - a) for a, b in held]))

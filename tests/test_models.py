import itertools

import numpy as np
import pandas as pd
import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from agriprice.operators import trees
from agriprice.plans import models
from agriprice.plans import models_sql as M

CASES = [
    ("fixed_model_predictions", M.FIXED_MODEL_PREDICTIONS_SQL),
    ("evaluate_saved_model", M.EVALUATE_SAVED_MODEL_SQL),
    ("impurity_importance", M.IMPURITY_IMPORTANCE_SQL),
    ("advice_backtest", M.ADVICE_BACKTEST_SQL),
    ("top_features", M.TOP_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_jobs_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(models, name)(spark, odd_dir), sql, odd_dir)


def _stumps(spark):
    """Two weight-0.5 stumps: price_lag_1 <= 4000 and month <= 6."""
    rows = [
        ("m", 0, 0.5, 0, "price_lag_1", 4000.0, 1, 2, 4200.0, 100.0, 2160000.0),
        ("m", 0, 0.5, 1, None, None, None, None, 3000.0, 60.0, None),
        ("m", 0, 0.5, 2, None, None, None, None, 6000.0, 40.0, None),
        ("m", 1, 0.5, 0, "month", 6.0, 1, 2, 4500.0, 100.0, 250000.0),
        ("m", 1, 0.5, 1, None, None, None, None, 4000.0, 50.0, None),
        ("m", 1, 0.5, 2, None, None, None, None, 5000.0, 50.0, None),
    ]
    nodes = spark.createDataFrame(rows, trees.NODE_SCHEMA)
    reg = spark.createDataFrame(
        [("m", "x", "y", "forest", ["month", "price_lag_1"], 0.0, None, None, "test", None, None, None)],
        trees.REGISTRY_SCHEMA)
    return nodes, reg


def _random_tree(rng, n_features, depth, node_id=0, nodes=None, cover=100.0):
    nodes = nodes if nodes is not None else {}
    if depth == 0 or rng.random() < 0.2:
        nodes[node_id] = (None, None, None, None, float(rng.normal(100, 30)), cover)
        return nodes
    left_id, right_id = 2 * node_id + 1, 2 * node_id + 2
    share = float(rng.uniform(0.2, 0.8))
    f = int(rng.integers(n_features))
    nodes[node_id] = (f, float(rng.normal()), left_id, right_id, 0.0, cover)
    _random_tree(rng, n_features, depth - 1, left_id, nodes, cover * share)
    _random_tree(rng, n_features, depth - 1, right_id, nodes, cover * (1 - share))
    return nodes


def _t_of_set(nodes, x, s, node=0):
    f, thr, left, right, value, cover = nodes[node]
    if f is None:
        return value
    if f in s:
        return _t_of_set(nodes, x, s, left if x[f] <= thr else right)
    lc, rc = nodes[left][5], nodes[right][5]
    return (lc * _t_of_set(nodes, x, s, left) + rc * _t_of_set(nodes, x, s, right)) / cover


def test_relational_scoring_equals_broadcast(spark, odd_dir):
    served, nodes, reg = models._served(spark, odd_dir)
    keys = ["state", "commodity", "date"]
    a = trees.score_relational(served, nodes, reg, keys).withColumnRenamed("prediction", "a")
    b = trees.score(served, nodes, reg, keys).withColumnRenamed("prediction", "b")
    j = a.join(b, [*keys, "model_id"], "full")
    r = j.agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d"), F.count_if(F.col("a").isNull() | F.col("b").isNull()).alias("miss")).first()
    assert r.miss == 0 and r.d < 1e-9


def test_shapley_additivity_on_saved_models(spark, odd_dir):
    sv = models.shapley_values(spark, odd_dir)
    tot = sv.groupBy(*models.EXPLAINED).agg((F.first("base_value") + F.sum("phi")).alias("tot"))
    fp = models.fixed_model_predictions(spark, odd_dir)
    j = tot.join(fp, models.EXPLAINED, "inner")
    assert j.count() == tot.count() > 0
    assert j.agg(F.max(F.abs(F.col("tot") - F.col("prediction")) / F.abs(F.col("prediction")))).first()[0] < 1e-6
    wf = models.shap_waterfall(sv)
    last = wf.groupBy(*models.EXPLAINED).agg(F.max_by("cumulative", "step").alias("c"))
    d = last.join(fp, models.EXPLAINED).agg(F.max(F.abs(F.col("c") - F.col("prediction")))).first()[0]
    assert d < 1e-6


def test_both_scoring_paths_keep_rows_without_a_model(spark):
    nodes, reg = _stumps(spark)
    rows = spark.createDataFrame([(1, "m", 10.0, 2500.0), (2, "unknown", 3.0, 100.0), (3, None, 3.0, 100.0)],
                                 "rid long, model_id string, month double, price_lag_1 double")
    for scored in (trees.score(rows, nodes, reg, ["rid"]), trees.score_relational(rows, nodes, reg, ["rid"])):
        got = {r.rid: r.prediction for r in scored.collect()}
        assert got == {1: pytest.approx(4000.0), 2: None, 3: None}


def test_a_feature_missing_from_the_rows_counts_as_null(spark):
    nodes, reg = _stumps(spark)
    rows = spark.createDataFrame([(1, "m", 10.0)], "rid long, model_id string, month double")
    # price_lag_1 is absent: its split sends the row right (6000), month 10 goes right (5000).
    for scored in (trees.score(rows, nodes, reg, ["rid"]), trees.score_relational(rows, nodes, reg, ["rid"])):
        assert scored.first().prediction == pytest.approx(5500.0)


def test_shapley_reports_on_worked_values(spark):
    rows = [("m", "S", "Rice", pd.Timestamp(2024, month, 1).date(), feature, value, phi, 100.0)
            for month, effects in ((1, (30.0, -20.0, 5.0)), (2, (-10.0, 40.0, 5.0)))
            for feature, value, phi in zip(("price_lag_1", "min_price", "month"), (1450.0, 900.0, float(month)), effects)]
    shap = spark.createDataFrame(rows, "model_id string, state string, commodity string, date date, feature string, "
                                       "value double, phi double, base_value double")
    importance = {r.feature: (r.mean_abs_phi, r["rank"]) for r in models.shap_importance(shap).collect()}
    assert importance == {"min_price": (30.0, 1), "price_lag_1": (20.0, 2), "month": (5.0, 3)}
    top = models.top_contributions_of(shap, 2).orderBy("date", "rank").collect()
    assert [(r.date.month, r.feature) for r in top] == [
        (1, "price_lag_1"), (1, "min_price"), (2, "min_price"), (2, "price_lag_1")]
    told = {(r.date.month, r["rank"]): (r.factor, r.effect) for r in models.explain_prediction_of(shap).collect()}
    assert told[1, 1][0].startswith("Last month's price was") and told[1, 1][1].startswith("This increases price by")
    assert told[1, 2][0].startswith("Minimum market price was") and told[1, 2][1].startswith("This decreases price by")
    assert told[2, 3][0] == "Month is Feb"


def test_shapley_reports_cover_every_explained_prediction(spark, small_dir):
    shap = models.shapley_values(spark, small_dir).cache()
    explained = shap.select(models.EXPLAINED).distinct().count()
    assert explained > 0
    assert models.explain_prediction(spark, small_dir).count() == 3 * explained
    importance = {(r.model_id, r.feature): r["rank"] for r in models.shapley_importance(spark, small_dir).collect()}
    pairs = models.shapley_dependence(spark, small_dir)
    assert {(r.model_id, r.feature) for r in pairs.select("model_id", "feature").distinct().collect()} == {
        key for key, rank in importance.items() if rank <= 5 and key[0] in {m for m, _ in importance}}
    shap.unpersist()


def test_only_models_in_use_are_loaded(spark, small_dir):
    every = [r.model_id for r in models.load_models(spark, small_dir)[1].collect()]
    rows = spark.createDataFrame([(every[0],), (every[0],), (None,)], "model_id string")
    nodes, registry = models.models_in_use(spark, small_dir, rows)
    assert [r.model_id for r in registry.collect()] == every[:1]
    assert {r.model_id for r in nodes.select("model_id").distinct().collect()} <= set(every[:1])

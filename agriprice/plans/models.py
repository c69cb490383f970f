"""Jobs over saved tree ensembles: scoring, hold-out evaluation, importance, Shapley values.

A registry model serves the series (state, commodity) whose catalog state has
the model's prefix and whose commodity slug equals the model's slug. The
catalog and registry are small dimension tables (one row per state / per
model), joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.functions.calendar import short_month_of_number
from agriprice.functions.formatting import RUPEE, plain_amount
from agriprice.functions.names import commodity_slug
from agriprice.operators import advice, features, metrics, trees, treeshap
from agriprice.plans import inputs
from agriprice.session import cut_lineage

SERIES_KEYS = ["state", "commodity", "date"]


def load_models(spark: SparkSession, tables_dir: str, model_ids=None) -> tuple[DataFrame, DataFrame]:
    """Node table and registry, optionally only the given model keys (filters push into the scan)."""
    nodes = inputs.dimension(spark, tables_dir, "tree_nodes")
    registry = inputs.dimension(spark, tables_dir, "model_registry")
    if model_ids is not None:
        nodes = nodes.filter(F.col("model_id").isin(*model_ids))
        registry = registry.filter(F.col("model_id").isin(*model_ids))
    return nodes, registry


def served_features(feats: DataFrame, catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Feature rows of served series with the serving model_id."""
    cat = catalog.select("state", F.col("model_prefix").alias("prefix"))
    reg = registry.select("model_id", "prefix", "slug")
    f = feats.withColumn("slug", commodity_slug("commodity"))
    return (f.join(F.broadcast(cat), "state", "inner")
            .join(F.broadcast(reg), ["prefix", "slug"], "inner")
            .drop("prefix", "slug"))


def models_in_use(spark: SparkSession, tables_dir: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node table and registry of the models that ``rows`` name in ``model_id``."""
    used = rows.select("model_id").where("model_id is not null").distinct()
    return load_models(spark, tables_dir, [r.model_id for r in used.collect()])  # at most one per registry row


def _served(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feature rows of served series, and the models that serve them."""
    served = cut_lineage(served_features(
        inputs.observation_features(spark, tables_dir), inputs.dimension(spark, tables_dir, "state_catalog"),
        inputs.dimension(spark, tables_dir, "model_registry")))
    return served, *models_in_use(spark, tables_dir, served)


def served_test_rows(served: DataFrame, test: float = 0.2) -> DataFrame:
    """Rows after the first floor(4n/5) of each served series, by date."""
    keys = ["model_id", "state", "commodity"]
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    keep = round((1 - test) * 100)
    return (served.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
            .filter(F.col("_rn") > F.floor(F.col("_n") * keep / 100)).drop("_rn", "_n"))


def fixed_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of every saved model on every feature row of its served series."""
    served, nodes, registry = _served(spark, tables_dir)
    scored = trees.score(served, nodes, registry, [*SERIES_KEYS, "avg_price"])
    return scored.select("model_id", "state", "commodity", "date", "avg_price", "prediction")


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of each saved model on the last fifth of its served series."""
    served, nodes, registry = _served(spark, tables_dir)
    test = served_test_rows(served)
    scored = trees.score(test, nodes, registry, [*SERIES_KEYS, "avg_price"])
    m = metrics.regression_metrics(scored, ["model_id"], "avg_price", "prediction")
    out = inputs.dimension(spark, tables_dir, "model_registry").select("model_id").join(m, "model_id", "left")
    return out.select("model_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "mae", "rmse", "r2")


def advice_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each saved model's sell-or-wait advice was right in the months after its training.

    The advice for a month rests on features known before it began. WAIT is right when the price rose, SELL when it
    fell, NEUTRAL when it stayed within the advice band.
    """
    registry = inputs.dimension(spark, tables_dir, "model_registry")
    rows = served_features(features.causal_features(inputs.observation_monthly(spark, tables_dir)),
                           inputs.dimension(spark, tables_dir, "state_catalog"), registry)
    trained = registry.select("model_id", "train_end")  # one row per model
    rows = cut_lineage(rows.join(F.broadcast(trained), "model_id").where("date > train_end and price_lag_1 > 0"))
    scored = trees.score(rows, *models_in_use(spark, tables_dir, rows), [*SERIES_KEYS, "avg_price", "price_lag_1"])
    told = advice.recommendation(F.col("price_lag_1"), advice.clamp_prediction(F.col("prediction")))
    actual = F.lit(100.0) * (F.col("avg_price") - F.col("price_lag_1")) / F.col("price_lag_1")
    status = F.col("status")
    right = (F.when(status == "WAIT", F.col("actual") > 0).when(status == "SELL", F.col("actual") < 0)
             .otherwise(F.abs("actual") <= advice.BAND_PCT))
    months = scored.withColumns({"status": told["status"], "actual": actual}).groupBy(
        "model_id", "state", "commodity", "status").agg(
        F.count("*").alias("months"), F.count_if(right).alias("right_months"), F.avg("actual").alias("mean_actual_pct"))
    return months.select("model_id", "state", "commodity", "status", "months", "right_months",
                         (F.lit(100.0) * F.col("right_months") / F.col("months")).alias("hit_rate"), "mean_actual_pct")


def impurity_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, registry = load_models(spark, tables_dir)
    return trees.impurity_importance(nodes, registry)


def top_features(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return trees.top_features(impurity_importance(spark, tables_dir), k)


def shapley_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path-dependent Shapley values of each saved model on its test rows."""
    served, nodes, registry = _served(spark, tables_dir)
    models = trees.pack_models(nodes, registry)
    test = served_test_rows(served)
    if models is None:
        out = treeshap.explain_cogrouped(test, nodes, registry, SERIES_KEYS)
    else:
        out = treeshap.explain(test, models, SERIES_KEYS)
    return out.select("model_id", "state", "commodity", "date", "feature", "value", "phi", "base_value")


def shapley_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shap_importance(shapley_values(spark, tables_dir))


def shap_importance(shap: DataFrame) -> DataFrame:
    """Mean |phi| per model and feature, ranked within the model."""
    imp = shap.groupBy("model_id", "feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.partitionBy("model_id").orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w))


def shapley_dependence(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(value, phi) pairs of each model's k most influential features."""
    shap = cut_lineage(shapley_values(spark, tables_dir))
    top = shap_importance(shap).filter(F.col("rank") <= k).select("model_id", "feature", "rank")
    # ``top`` has at most k rows per model.
    return shap.join(F.broadcast(top), ["model_id", "feature"], "inner").select(
        "model_id", "feature", "rank", "state", "commodity", "date", "value", "phi")


EXPLAINED = ["model_id", "state", "commodity", "date"]


def shap_waterfall(shap: DataFrame, keys=EXPLAINED) -> DataFrame:
    """Steps from the expected value to the prediction, smallest |phi| first."""
    w = Window.partitionBy(*keys).orderBy(F.abs("phi").asc(), F.col("feature").asc())
    running = F.sum("phi").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shap.select(*keys, F.row_number().over(w).alias("step"), "feature", "phi",
                       (F.col("base_value") + running).alias("cumulative"))


def shapley_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shap_waterfall(shapley_values(spark, tables_dir))


def top_contributions_of(shap: DataFrame, k: int, keys=EXPLAINED) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.abs("phi").desc(), F.col("feature").asc())
    return shap.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_contributions(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    t = top_contributions_of(shapley_values(spark, tables_dir), k)
    return t.select(*EXPLAINED, "rank", "feature", "value", "phi")


def factor_text(feature: str = "feature", value: str = "value"):
    """Plain-language description of a feature's value."""
    f, v = F.col(feature), plain_amount(value)
    return (F.when(f == "price_lag_1", F.concat(F.lit(f"Last month's price was {RUPEE}"), v))
            .when(f.isin("min_price", "avg_min"), F.concat(F.lit(f"Minimum market price was {RUPEE}"), v))
            .when(f.isin("max_price", "avg_max"), F.concat(F.lit(f"Maximum market price was {RUPEE}"), v))
            .when(f == "month", F.concat(F.lit("Month is "), short_month_of_number(F.col(value))))
            .otherwise(F.concat(f, F.lit(" = "), v)))


def effect_text(phi: str = "phi"):
    amount = plain_amount(F.abs(F.col(phi)))
    return F.when(F.col(phi) > 0, F.concat(F.lit(f"This increases price by {RUPEE}"), amount)).otherwise(
        F.concat(F.lit(f"This decreases price by {RUPEE}"), amount))


def explain_prediction_of(shap: DataFrame, k: int = 3) -> DataFrame:
    t = top_contributions_of(shap, k)
    return t.select(*EXPLAINED, "rank", "feature", "phi", factor_text().alias("factor"),
                    effect_text().alias("effect"))


def explain_prediction(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return explain_prediction_of(shapley_values(spark, tables_dir), k)

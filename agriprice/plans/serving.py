"""Requests answered with what was known when they arrived: statistics, and models that are trained here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.functions.names import commodity_slug
from agriprice.operators import advice, features, mllib_trees, series_stats, trees
from agriprice.operators.features import SERIES8
from agriprice.plans import inputs
from agriprice.plans.models import models_in_use
from agriprice.plans.requests import respond
from agriprice.plans.series import DEFAULT_STATE, STATS_CROPS
from agriprice.plans.training import fit_forest, load_saved_models, save_models
from agriprice.session import cut_lineage, job_folder, run_folder
from agriprice.sources.sinks import replace_table

OBS_KEYS = inputs.OBS_KEYS
SERVED_SCHEMA = "model_id string, state string, slug string, trained_to date"


def requests_with_known_features(spark: SparkSession, tables_dir: str, monthly: DataFrame) -> DataFrame:
    """One row per request with defaults and features as of the month ``asked_in`` in which it arrived."""
    requests = inputs.dimension(spark, tables_dir, "price_requests").withColumn("asked_in", F.trunc("received_at", "month"))
    latest = requests.agg(F.max("asked_in")).first()[0]
    crops = monthly.where((F.col("state") == DEFAULT_STATE) & F.col("commodity").isin(*STATS_CROPS))
    asked = advice.normalize_requests(requests, F.col("received_at").cast("date"), ("asked_in",))
    known = advice.lookup_stats_as_of(asked, series_stats.recent_stats_as_of(crops, latest), "asked_in")
    return advice.request_features(known, inputs.dimension(spark, tables_dir, "seasonal_factors"))


def score_requests_as_of(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers from the saved models, with the statistics that were known when each request arrived."""
    feats = requests_with_known_features(spark, tables_dir, inputs.observation_monthly(spark, tables_dir))
    feats = advice.resolve_models(feats, *(inputs.dimension(spark, tables_dir, t) for t in ("state_catalog", "model_registry")))
    out = respond(feats, trees.prepare_models(*models_in_use(spark, tables_dir, feats)), ["stats_key", "stats_month"])
    first = ["request_id", "crop_name", "state", "stats_key", "stats_month", "model_id"]
    out = out.select(*first, *[c for c in out.columns if c not in first])
    return replace_table(out, f"{out_dir or job_folder(spark, 'responses_as_of', tables_dir)}/responses")


# Versions of a model trained here ----------------------------------------------------------------


def train_version(monthly: DataFrame, version, store: str) -> None:
    """Train one forest over all series that could be modelled on the date ``version``, and save it with what it learnt."""
    spark, name = monthly.sparkSession, version.isoformat()
    past = monthly.where(F.col("date") < F.lit(version))
    gate = features.history_gate(past, features.series_features(past, OBS_KEYS), OBS_KEYS)
    rows = cut_lineage(features.causal_features(features.modellable(past, gate, OBS_KEYS), OBS_KEYS))
    model = fit_forest(rows, SERIES8)
    start, end = rows.agg(F.min("date"), F.max("date")).first()
    nodes = trees.empty_models(spark)[0] if model is None else mllib_trees.ensemble_nodes(spark, model, SERIES8, name, f"{store}/mllib/{name}")
    registry = [(name, "all", "all", "forest", SERIES8, 0.0, start, end, "price_observations", None, None, None)]
    served = rows.select(F.lit(name).alias("model_id"), "state", commodity_slug("commodity").alias("slug"), F.lit(end).cast("date").alias("trained_to"))
    served.distinct().write.mode("append").parquet(f"{store}/served")
    save_models(nodes, spark.createDataFrame(registry, trees.REGISTRY_SCHEMA), store)


def serve_trained_models(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Answer each request with the model version of the quarter in which it arrived.

    Versions missing from ``store`` are trained from the prices before their quarter; those already there are used as they are, so a
    request gets the same answer whenever it is replayed.
    """
    store = store or run_folder(spark, "model_versions")
    monthly = inputs.observation_monthly(spark, tables_dir, materialize=True)
    feats = requests_with_known_features(spark, tables_dir, monthly).withColumn("model_version", F.trunc("asked_in", "quarter"))
    saved = {r.model_id for r in load_saved_models(spark, store)[1].select("model_id").collect()}
    versions = [r[0] for r in feats.select("model_version").distinct().collect()]
    for version in sorted(versions):
        if version.isoformat() not in saved:
            train_version(monthly, version, store)

    feats = feats.withColumns({"model_id": F.col("model_version").cast("string"), "slug": commodity_slug("crop_name")})
    served = spark.read.schema(SERVED_SCHEMA).parquet(f"{store}/served") if versions else spark.createDataFrame([], SERVED_SCHEMA)
    own = served.withColumnRenamed("trained_to", "_own")
    default = served.where(F.col("state") == DEFAULT_STATE).select("model_id", "slug", F.col("trained_to").alias("_default"))
    feats = feats.join(own, ["model_id", "state", "slug"], "left").join(default, ["model_id", "slug"], "left")
    feats = feats.withColumn("trained_to", F.coalesce("_own", "_default")).withColumn(
        "model_error", F.when(F.col("trained_to").isNull(), F.lit("model not found")))
    models = trees.prepare_models(*load_saved_models(spark, store, [v.isoformat() for v in versions]))
    out = respond(feats, models, ["model_version", "trained_to"])
    known = lambda c: F.when(F.col("error").isNull(), F.col(c)).alias(c)
    out = out.select("request_id", "crop_name", "state", known("model_version"), known("trained_to"), "predicted_price", "change_pct", "status", "error")
    return replace_table(out, f"{job_folder(spark, 'served_responses', tables_dir)}/responses")


def models_to_train_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crops and states that are asked for without a model of their own, those with enough prices to train one first."""
    name = lambda c: F.lower(F.trim(c))
    asked = advice.normalize_requests(inputs.dimension(spark, tables_dir, "price_requests"))
    catalog, registry = (inputs.dimension(spark, tables_dir, t) for t in ("state_catalog", "model_registry"))
    asked = advice.resolve_models(asked, catalog, registry).groupBy(name("state").alias("state"), commodity_slug(name("crop_name")).alias("slug")).agg(
        F.count("*").alias("requests"), F.count("model_error").alias("unanswered"))
    prefixes = catalog.select(name("state").alias("state"), "model_prefix")
    own = asked.join(prefixes, "state").withColumn("model_id", F.concat("model_prefix", F.lit("_"), "slug")).join(registry, "model_id", "left_semi")
    gate = inputs.series_gate(spark, tables_dir).groupBy(name("state").alias("state"), commodity_slug(name("commodity")).alias("slug")).agg(
        F.max("feature_rows").alias("feature_rows"), F.max("passes").alias("trainable"))
    out = asked.join(own.select("state", "slug"), ["state", "slug"], "left_anti").join(gate, ["state", "slug"], "left").fillna({"feature_rows": 0, "trainable": False})
    # One row per state and crop.
    place = F.row_number().over(Window.orderBy(F.desc("trainable"), F.desc("requests"), "state", "slug"))
    return out.select("state", "slug", "requests", "unanswered", "feature_rows", "trainable", place.alias("rank"))

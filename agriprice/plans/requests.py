"""Jobs that answer price requests: defaults, model, features, forecast, advice, outlook.

The request table is read as a batch here; :mod:`agriprice.streaming.requests`
runs the same scoring continuously. ``as_of`` is the reporting date used for
missing months and years; it is a parameter, never the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.functions.formatting import rupees, signed_percent
from agriprice.operators import advice, trees
from agriprice.plans import inputs, series
from agriprice.plans.models import load_models, models_in_use
from agriprice.session import cut_lineage, run_folder
from agriprice.sources.sinks import write_table

AS_OF = advice.DEFAULT_AS_OF

RESPONSE_COLUMNS = ["request_id", "crop_name", "state", "model_id", "predicted_price", "status",
                    "change_pct", "change_amount", "target_month", "target_year", "base_price", "error"]


@dataclass
class ScoringContext:
    """Static inputs of request scoring, built once per job or per stream."""
    catalog: DataFrame
    registry: DataFrame
    factors: DataFrame
    stats: DataFrame
    models: trees.ModelSet | None


def scoring_context(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None,
                    with_models: bool = True) -> ScoringContext:
    """Catalog, registry, seasonal factors, recent crop statistics and prepared models,
    built once per job or per stream. With ``requests``, only the models that they use are loaded."""
    # One row per crop, checkpointed so the price survey is scanned once per job (or stream),
    # not once per use; the files go when the DataFrame is no longer referenced.
    stats = cut_lineage(series.recent_crop_stats_frame(spark, tables_dir))
    catalog = inputs.dimension(spark, tables_dir, "state_catalog")
    registry = inputs.dimension(spark, tables_dir, "model_registry")
    models = None
    if with_models:
        loaded = load_models(spark, tables_dir)
        if requests is not None:
            asked = requests.select(F.coalesce("state", F.lit(advice.DEFAULT_STATE)).alias("state"), "crop_name").distinct()
            resolved = advice.resolve_models(asked.withColumn("request_id", F.lit(0)), catalog, registry)
            loaded = models_in_use(spark, tables_dir, resolved)
        models = trees.prepare_models(*loaded)
    return ScoringContext(catalog, registry, inputs.dimension(spark, tables_dir, "seasonal_factors"), stats, models)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.dimension(spark, tables_dir, "price_requests")


def normalize_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    n = advice.normalize_requests(_requests(spark, tables_dir), as_of)
    return n.select("request_id", "crop_name", "state", "current_price", "month", "year", "quarter", "error")


def resolve_request_model(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    norm = advice.normalize_requests(_requests(spark, tables_dir), as_of)
    r = advice.resolve_models(norm, inputs.dimension(spark, tables_dir, "state_catalog"),
                              inputs.dimension(spark, tables_dir, "model_registry"))
    return r.select("request_id", "prefix", "slug", "model_id", F.col("model_error").alias("error"))


def request_stats_lookup(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    norm = advice.normalize_requests(_requests(spark, tables_dir), as_of)
    s = advice.lookup_stats(norm, series.recent_crop_stats_frame(spark, tables_dir))
    return s.select("request_id", "stats_key", *[F.col(f"s_{c}").alias(c) for c in advice.STAT_FIELDS])


def _featurized(spark: SparkSession, tables_dir: str, requests: DataFrame, as_of: dt.date,
                ctx: ScoringContext | None = None) -> DataFrame:
    """Normalized requests with model, stats and the eight features."""
    norm = advice.normalize_requests(requests, as_of)
    ctx = ctx or scoring_context(spark, tables_dir, with_models=False)
    catalog, registry, stats, factors = ctx.catalog, ctx.registry, ctx.stats, ctx.factors
    r = advice.resolve_models(norm, catalog, registry)
    s = advice.lookup_stats(r, stats)
    return advice.request_features(s, factors)


def request_features(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = _featurized(spark, tables_dir, _requests(spark, tables_dir), as_of)
    return f.select("request_id", "source", "month", "quarter", "price_lag_1", "price_lag_2",
                    "price_rolling_3", "min_price", "max_price", "std_price")


def score_requests_frame(spark: SparkSession, tables_dir: str, requests: DataFrame,
                         as_of: dt.date = AS_OF, keep_features: bool = False,
                         ctx: ScoringContext | None = None) -> DataFrame:
    """Responses for a DataFrame of raw requests (batch or one streaming micro-batch)."""
    ctx = ctx or scoring_context(spark, tables_dir, requests)
    kept = ["clamped_prediction", "stats_key", "season_factor", "s_lag_1", "s_min_price", "s_max_price", "s_std_price"]
    return respond(_featurized(spark, tables_dir, requests, as_of, ctx), ctx.models, kept if keep_features else [])


def respond(feats: DataFrame, models: trees.ModelSet, keep: list[str]) -> DataFrame:
    """Responses for requests with their model (``model_id``, ``model_error``) and features, and the columns ``keep``."""
    # One pass: every request goes through the scorer (unknown models give NULL), so the
    # request table is read and deduplicated once, with no join back.
    carried = ["request_id", "crop_name", "state", "current_price", "month", "year", "error", "model_error",
               *[c for c in keep if c != "clamped_prediction"]]
    j = trees.score(feats, models.nodes, models.registry, carried, out_col="raw_prediction", prepared=models)
    bad = F.col("error").isNotNull() | F.col("model_error").isNotNull()
    p = advice.clamp_prediction(F.col("raw_prediction"))
    rec = advice.recommendation(F.col("current_price"), p)
    null_d = F.lit(None).cast("double")
    j = j.withColumn("clamped_prediction", F.when(bad, null_d).otherwise(p))
    return j.select(
        "request_id", "crop_name", "state", "model_id",
        F.when(bad, null_d).otherwise(F.round(p, 2)).alias("predicted_price"),
        F.when(bad, F.lit(None).cast("string")).otherwise(rec["status"]).alias("status"),
        F.when(bad, null_d).otherwise(rec["change_pct"]).alias("change_pct"),
        F.when(bad, null_d).otherwise(rec["change_amount"]).alias("change_amount"),
        F.col("month").alias("target_month"), F.col("year").alias("target_year"),
        F.col("current_price").alias("base_price"),
        F.coalesce(F.col("error"), F.col("model_error")).alias("error"), *keep)


def score_price_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Score the request table and write the responses; returns them read back."""
    out_dir = out_dir or run_folder(spark, "responses")
    write_table(score_requests_frame(spark, tables_dir, _requests(spark, tables_dir), as_of), f"{out_dir}/responses")
    return spark.read.parquet(f"{out_dir}/responses")


def _scored_ok(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    s = score_requests_frame(spark, tables_dir, _requests(spark, tables_dir), as_of, keep_features=True)
    return s.filter(F.col("error").isNull())


def _outlook(spark: SparkSession, tables_dir: str, as_of: dt.date, ctx: ScoringContext | None = None) -> DataFrame:
    """Twelve independent predictions per scorable request, with its current price."""
    requests = _requests(spark, tables_dir)
    ctx = ctx or scoring_context(spark, tables_dir, requests)
    feats = _featurized(spark, tables_dir, requests, as_of, ctx)
    ok = feats.filter(F.col("error").isNull() & F.col("model_error").isNull())
    base = ok.select("request_id", "crop_name", "current_price", "model_id", "stats_key",
                     *[f"s_{c}" for c in advice.STAT_FIELDS])
    months = advice.months_of_year(base)
    monthly_feats = advice.request_features(months, ctx.factors, month="_m", quarter="_q")
    scored = trees.score(monthly_feats, ctx.models.nodes, ctx.models.registry,
                         ["request_id", "month", "quarter", "current_price"], prepared=ctx.models)
    return scored.select("request_id", F.col("month").cast("int").alias("month"),
                         F.col("quarter").cast("int").alias("quarter"),
                         advice.clamp_prediction(F.col("prediction")).alias("prediction"),
                         "current_price")


def year_outlook(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Twelve independent predictions per request, one per calendar month of the target year."""
    return _outlook(spark, tables_dir, as_of).select("request_id", "month", "quarter", "prediction")


def outlook_best_worst(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    o = advice.best_worst(_outlook(spark, tables_dir, as_of), ("current_price",))
    change = F.lit(100.0) * (F.col("prediction") - F.col("current_price")) / F.col("current_price")
    return o.select("request_id", "month", "prediction", "label", "price_range", change.alias("change_pct"))


def farmer_advice(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The whole answer to each scorable request: headline, advice, best and worst month, usual selling period."""
    requests = _requests(spark, tables_dir)
    ctx = scoring_context(spark, tables_dir, requests)
    told = score_requests_frame(spark, tables_dir, requests, as_of, ctx=ctx).where("error is null")
    months = advice.months_in_row(_outlook(spark, tables_dir, as_of, ctx)).select("request_id", "best_month", "worst_month")
    periods = selling_period_lookup(spark, tables_dir).select(
        F.col("crop_name").alias("_crop"), F.col("months").alias("selling_months"), F.col("reason").alias("selling_reason"))
    texts = advice.advice_texts(F.col("status"), F.col("change_pct"))
    out = told.join(months, "request_id", "left").join(periods, F.col("crop_name").eqNullSafe(F.col("_crop")), "left").select(
        "request_id", "status", texts["message"].alias("message"), texts["advice"].alias("advice"),
        "best_month", "worst_month", "selling_months", "selling_reason")
    out_dir = out_dir or run_folder(spark, "farmer_advice")
    write_table(out, f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def history_with_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                          state: str = advice.DEFAULT_STATE, n: int = 12) -> DataFrame:
    """Last n monthly prices of the request's stats crop, then its forecast at the next month end."""
    from pyspark.sql import Window

    scored = _scored_ok(spark, tables_dir, as_of).filter(F.col("stats_key").isNotNull())
    monthly = inputs.observation_monthly(spark, tables_dir).filter(F.col("state") == state)
    w = Window.partitionBy("commodity").orderBy(F.col("date").desc())
    # At most n rows per crop of one state: a small table, joined by broadcast.
    hist = (monthly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select(F.col("commodity").alias("stats_key"), "date", "avg_price", "_r"))
    last = hist.groupBy("stats_key").agg(F.max("date").alias("_last"), F.count(F.lit(1)).alias("_k"))
    req = scored.select("request_id", "stats_key", "clamped_prediction")
    h = req.join(F.broadcast(hist), "stats_key", "inner").join(F.broadcast(last), "stats_key", "inner")
    history = h.select("request_id", (F.col("_k") - F.col("_r") + 1).cast("int").alias("point"),
                       F.lit("history").alias("kind"), F.last_day("date").alias("date"),
                       F.col("avg_price").alias("price"))
    f = req.join(F.broadcast(last), "stats_key", "inner").select(
        "request_id", (F.col("_k") + 1).cast("int").alias("point"), F.lit("forecast").alias("kind"),
        F.last_day(F.add_months("_last", 1)).alias("date"), F.col("clamped_prediction").alias("price"))
    return history.unionByName(f)


def display_amounts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = score_requests_frame(spark, tables_dir, _requests(spark, tables_dir), as_of).filter(F.col("error").isNull())
    return s.select("request_id", rupees("predicted_price").alias("predicted_text"),
                    rupees("base_price").alias("base_text"), signed_percent("change_pct").alias("change_text"))


def catalog_lookup(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Crops and districts offered for each catalog or requested state, with defaults."""
    catalog = inputs.dimension(spark, tables_dir, "state_catalog")
    req_states = advice.normalize_requests(_requests(spark, tables_dir), as_of).select("state").distinct()
    states = catalog.select("state").union(req_states).distinct()
    c = catalog.select("state", "crops", "districts", F.lit(True).alias("_in"))
    j = states.join(F.broadcast(c), "state", "left")
    return j.select(
        "state", F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("crops"), F.array().cast("array<string>")).alias("crops"),
        F.coalesce(F.col("districts"), F.array(F.lit("All Districts"))).alias("districts"))


def selling_period_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    crops = _requests(spark, tables_dir).select("crop_name").distinct()
    p = inputs.dimension(spark, tables_dir, "selling_periods")
    j = crops.join(F.broadcast(p), crops.crop_name == p.crop, "left")
    return j.select("crop_name", F.coalesce(p.months, F.lit("Varies")).alias("months"),
                    F.coalesce(p.reason, F.lit("Consult local agricultural officer")).alias("reason"))


def _measured(c: str):
    """A registry measurement; NaN counts as unmeasured."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def model_info_lookup(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Measured facts of the model serving each requested (state, crop)."""
    norm = advice.normalize_requests(_requests(spark, tables_dir), as_of)
    pairs = norm.select("state", "crop_name").distinct().withColumn("request_id", F.lit(0))
    registry = inputs.dimension(spark, tables_dir, "model_registry")
    r = advice.resolve_models(pairs, inputs.dimension(spark, tables_dir, "state_catalog"), registry)
    reg = registry.select(
        "model_id", (_measured("r2") * 100).alias("accuracy"), _measured("mae").alias("mae"),
        _measured("rmse").alias("rmse"), "kind", F.size("features").cast("int").alias("feature_count"),
        F.concat_ws("-", F.year("train_start").cast("string"), F.year("train_end").cast("string")).alias(
            "training_period"), "source")
    j = r.join(F.broadcast(reg), "model_id", "left")
    return j.select("state", "crop_name", "model_id", "accuracy", "mae", "rmse", "kind", "feature_count",
                    "training_period", "source")

"""Training jobs: a forest shared by all series, pooled and single-series forests, a sequence forecaster.

Models are fitted with MLlib's distributed learners and stored as node rows plus a registry row;
saving is partitioned by model_id with dynamic overwrite, so a later save of a key replaces exactly
that model. The reports of a job (metrics, importances, training history) come from one fit: see
:func:`fit_once`.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.functions.names import commodity_slug
from agriprice.operators import advice, features, metrics, mllib_trees, reports, trees, treeshap
from agriprice.operators.features import MARKET9, MARKET10, SERIES8, SERIES9
from agriprice.operators.series_stats import seasonal_profile
from agriprice.plans import inputs, quotes
from agriprice.plans.models import effect_text, factor_text, shap_importance
from agriprice.plans.series import STATS_CROPS
from agriprice.session import cut_lineage, job_folder, run_folder
from agriprice.sources.sinks import replace_table, write_table

OBS_KEYS = inputs.OBS_KEYS

_latest: dict[str, tuple] = {}


def fit_once(table: str) -> Callable:
    """Let the reports of a session share a fit for as long as the files of ``table`` stay the same.

    Only the latest fit of each function is kept.
    """

    def shared(fit: Callable) -> Callable:
        @functools.wraps(fit)
        def call(spark: SparkSession, tables_dir: str, **options):
            asked = (spark.sparkContext.applicationId, tables_dir, options, inputs.file_state(spark, tables_dir, table))
            if _latest.get(fit.__name__, (None,))[0] != asked:
                _latest[fit.__name__] = (asked, fit(spark, tables_dir, **options))
            return _latest[fit.__name__][1]

        return call

    return shared


# Forests -----------------------------------------------------------------------------------------


# Memory that a training task may use for the nodes it splits in one pass; deep forests take more passes instead.
TASK_MB = 32


def fit_forest(train: DataFrame, names: Sequence[str], bins: int = 32,
               share: float = 1.0, depth: int = 10) -> RandomForestRegressionModel | None:
    """Random forest of ``avg_price`` on the named features, each tree on a ``share`` of the rows; None without training rows."""
    if train.isEmpty():
        return None
    learner = RandomForestRegressor(labelCol="avg_price", numTrees=100, maxDepth=depth, featureSubsetStrategy="all", seed=42,
                                    maxBins=bins, subsamplingRate=share, maxMemoryInMB=TASK_MB)
    return learner.fit(VectorAssembler(inputCols=list(names), outputCol="features").transform(train))


def forest_predictions(model: RandomForestRegressionModel | None, rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows with ``actual_price`` and ``predicted_price`` (NULL without a model)."""
    if model is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = model.transform(VectorAssembler(inputCols=list(names), outputCol="features").transform(rows))
    return scored.drop("features").withColumnsRenamed({"avg_price": "actual_price", "prediction": "predicted_price"})


@dataclass
class ForestFit:
    """A fitted forest: scored rows of every split, metrics per split, importances and the saved model."""
    scored: DataFrame
    metrics: DataFrame
    importances: DataFrame
    nodes: DataFrame
    registry: DataFrame

    @property
    def test(self) -> DataFrame:
        return self.scored.filter("split = 'test'").drop("split")


def fit_split_forest(split: DataFrame, names: Sequence[str], key: tuple[str, str], source: str, out_dir: str) -> ForestFit:
    """Fit on every row outside the test split, score all rows, and save model and reports under ``out_dir``.

    ``key`` is the prefix and slug that name the model.
    """
    spark = split.sparkSession
    model_id = "_".join(key)
    train = split.filter("split <> 'test'")
    model = fit_forest(train, names)
    scored = cut_lineage(forest_predictions(model, split, names))
    by_split = cut_lineage(metrics.regression_metrics(scored, ["split"]))
    nodes = trees.empty_models(spark)[0] if model is None else cut_lineage(
        mllib_trees.ensemble_nodes(spark, model, names, model_id, f"{out_dir}/mllib"))
    start, end = train.agg(F.min("date"), F.max("date")).first()
    held_out = by_split.filter("split = 'test'").select("r2", "mae", "rmse").first() or (None, None, None)
    registry = spark.createDataFrame(
        [(model_id, *key, "forest", list(names), 0.0, start, end, source, *held_out)], trees.REGISTRY_SCHEMA)
    importances = trees.impurity_importance(nodes, registry)
    save_models(nodes, registry, f"{out_dir}/models")
    write_table(by_split, f"{out_dir}/metrics")
    write_table(importances, f"{out_dir}/importances")
    return ForestFit(scored, by_split, spark.read.parquet(f"{out_dir}/importances"), nodes, registry)


def model_keys(spark: SparkSession, tables_dir: str, series: DataFrame) -> DataFrame:
    """model_id = catalog prefix of the state (else the state's own slug) + '_' + commodity slug."""
    cat = inputs.dimension(spark, tables_dir, "state_catalog").select("state", F.col("model_prefix"))
    j = series.join(F.broadcast(cat), "state", "left")
    prefix = F.coalesce(F.col("model_prefix"), commodity_slug("state"))
    return j.withColumn("prefix", prefix).withColumn("slug", commodity_slug("commodity")).withColumn(
        "model_id", F.concat(F.col("prefix"), F.lit("_"), F.col("slug"))).drop("model_prefix")


def save_models(nodes: DataFrame, registry: DataFrame, path: str) -> None:
    """Write node rows and registry rows under ``path``, replacing only the models written."""
    for name, df in (("tree_nodes", nodes), ("model_registry", registry)):
        (df.withColumn("key", F.col("model_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("key").parquet(f"{path}/{name}"))


def load_saved_models(spark: SparkSession, path: str, model_ids=None) -> tuple[DataFrame, DataFrame]:
    """Saved (node rows, registry rows), optionally only some keys (pruned by partition)."""
    try:
        nodes = spark.read.parquet(f"{path}/tree_nodes")
        reg = spark.read.parquet(f"{path}/model_registry")
    except AnalysisException:
        return trees.empty_models(spark)
    if model_ids is not None:
        nodes = nodes.filter(F.col("key").isin(*model_ids))
        reg = reg.filter(F.col("key").isin(*model_ids))
    return nodes.drop("key"), reg.drop("key")


# One forest over all modellable series -----------------------------------------------------------

SOUTH = ["Tamil Nadu", "Karnataka", "Andhra Pradesh", "Kerala"]
SOUTH_CROPS = ["Rice", "Wheat", "Potatoes", "Onions", "Tomatoes", "Chickpeas", "Lentils (moong)", "Lentils (masur)",
               "Lentils (urad)"]
WHEAT_BELT = ["Punjab", "Haryana", "Uttar Pradesh", "Madhya Pradesh", "Rajasthan"]


@fit_once("price_observations")
def shared_forest_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard row per modellable series, scored by one forest that learnt from all of them."""
    m = inputs.observation_monthly(spark, tables_dir, materialize=True)
    fit = fit_split_forest(cut_lineage(inputs.split_from_monthly(m)), SERIES8, ("shared", "series"), "price_observations",
                           run_folder(spark, "shared_forest"))
    return cut_lineage(metrics.leaderboard(fit.test, m, OBS_KEYS))


def regional_studies(board: DataFrame) -> DataFrame:
    """Rank a leaderboard as a whole and within three regional studies, with a tier by accuracy.

    A series has one row in every study it belongs to. Tiers are cut at 85 and 70, in the wheat belt at 70 and 50.
    """
    state, crop = F.col("state"), F.col("commodity")
    member = {
        "all": F.lit(True),
        "tamil_nadu": (state == "Tamil Nadu") & crop.isin(STATS_CROPS),
        "south": state.isin(SOUTH) & crop.isin(SOUTH_CROPS),
        "wheat_belt": state.isin(WHEAT_BELT) & (crop == "Wheat"),
    }
    studies = F.array_compact(F.array(*[F.when(belongs, F.lit(study)) for study, belongs in member.items()]))
    order = Window.partitionBy("study").orderBy(F.col("accuracy").desc_nulls_last(), "state", "commodity")
    belt = F.col("study") == "wheat_belt"
    tier = (F.when(F.col("accuracy").isNull(), F.lit(None))
            .when(F.col("accuracy") > F.when(belt, 70).otherwise(85), 1)
            .when(F.col("accuracy") > F.when(belt, 50).otherwise(70), 2).otherwise(3))
    return board.withColumn("study", F.explode(studies)).select(
        "study", F.row_number().over(order).alias("rank"), *board.columns, tier.cast("int").alias("tier"))


def regional_forest_leaderboards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboards of the shared forest: all series and the regional studies, written as a table."""
    out_dir = out_dir or job_folder(spark, "forest_leaderboards", tables_dir)
    return replace_table(regional_studies(shared_forest_leaderboard(spark, tables_dir)), f"{out_dir}/leaderboard")


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out errors of forests that know past prices, also the series, or the month's own price statistics.

    The third set contains what it predicts; the distance to the first shows how much of its accuracy comes from that.
    """
    m = inputs.observation_monthly(spark, tables_dir, materialize=True)
    same = features.series_features(m, OBS_KEYS)
    past = features.causal_features(features.modellable(m, features.history_gate(m, same, OBS_KEYS), OBS_KEYS), OBS_KEYS)
    keys = [*OBS_KEYS, "date"]
    both = past.join(same.select(*keys, *[F.col(c).alias(f"same_{c}") for c in SERIES8]), keys)
    series = StringIndexer(inputCol="series", outputCol="series_number", stringOrderType="alphabetAsc")
    both = both.withColumn("series", F.to_json(F.struct(*OBS_KEYS)))
    split = cut_lineage(features.chronological_split(both, OBS_KEYS, validation=0.0))
    if split.isEmpty():
        numbered, count = split.withColumn("series_number", F.lit(0.0)), 0
    else:
        indexed = series.fit(split)
        numbered, count = indexed.transform(split), len(indexed.labels)
    sets = {"past": SERIES8, "past_and_series": [*SERIES8, "series_number"], "same_month": [f"same_{c}" for c in SERIES8]}
    boards = []
    for name, columns in sets.items():
        # Splits on a category need a bin for each of its values.
        model = fit_forest(numbered.filter("split = 'train'"), columns, bins=max(32, count))
        scored = forest_predictions(model, numbered.filter("split = 'test'"), columns)
        naive = scored.groupBy(*OBS_KEYS).agg(F.avg(F.abs(F.col("actual_price") - F.col("price_lag_1"))).alias("naive_mae"))
        board = metrics.regression_metrics(scored, OBS_KEYS).join(naive, OBS_KEYS)
        boards.append(cut_lineage(board.select(F.lit(name).alias("feature_set"), *OBS_KEYS, F.col("n").alias("test_rows"), "mae", "rmse", "accuracy", "naive_mae")))
    return functools.reduce(DataFrame.unionByName, boards)


def forest_leaderboard_group_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accuracy of the shared forest and series count per category and per state."""
    return reports.score_by_group(shared_forest_leaderboard(spark, tables_dir))


def next_month_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next month's price of every modellable series, from earlier prices only, with advice and hold-out errors.

    The forecast comes from a forest over all causal feature rows; ``mae`` from one that never saw the last fifth of any
    series, beside the error of repeating last month's price.
    """
    m = inputs.observation_monthly(spark, tables_dir, materialize=True)
    gate = features.history_gate(m, features.series_features(m, OBS_KEYS), OBS_KEYS)
    m = features.modellable(m, gate, OBS_KEYS)
    rows = cut_lineage(features.chronological_split(features.causal_features(m, OBS_KEYS), OBS_KEYS, validation=0.0))

    last = m.filter("avg_price is not null").groupBy(*OBS_KEYS).agg(
        F.max("date").alias("last_date"), F.max_by("avg_price", "date").alias("last_price"))
    coming = last.select(*OBS_KEYS, F.add_months("last_date", 1).alias("date"))
    known = m.join(last, OBS_KEYS).filter("date <= last_date").select(m.columns)
    ahead = known.unionByName(coming, allowMissingColumns=True).select(*OBS_KEYS, "date", *features.causal_columns(OBS_KEYS))
    ahead = ahead.join(coming, [*OBS_KEYS, "date"], "left_semi").fillna(0.0, ["std_price"]).withColumns(
        {c: F.coalesce(c, "price_lag_1") for c in ("price_lag_2", "price_rolling_3")})
    forecast = forest_predictions(fit_forest(rows, SERIES8), ahead, SERIES8).select(
        *OBS_KEYS, F.col("date").alias("forecast_date"), "predicted_price")

    held_out = forest_predictions(fit_forest(rows.filter("split = 'train'"), SERIES8), rows.filter("split = 'test'"), SERIES8)
    errors = held_out.groupBy(*OBS_KEYS).agg(
        F.count("*").alias("test_rows"), F.avg(F.abs(F.col("actual_price") - F.col("predicted_price"))).alias("mae"),
        F.avg(F.abs(F.col("actual_price") - F.col("price_lag_1"))).alias("naive_mae"))
    priced = F.when(F.col("last_price") != 0, F.col("last_price"))
    told = advice.recommendation(priced, F.col("predicted_price"))
    out = last.join(forecast, OBS_KEYS).join(errors, OBS_KEYS, "left").select(
        *OBS_KEYS, "last_date", "last_price", "forecast_date", "predicted_price", told["change_pct"].alias("change_pct"),
        F.when(priced.isNotNull(), told["status"]).alias("status"), F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        "mae", "naive_mae")
    return replace_table(out, f"{out_dir or job_folder(spark, 'next_month_forecast', tables_dir)}/forecast")


# A year ahead -----------------------------------------------------------------------------------

HORIZONS = 12
AHEAD = ["horizon", "month", "price_lag_1", "price_rolling_3", "min_price", "max_price", "std_price"]


def months_ahead(monthly: DataFrame) -> DataFrame:
    """Every priced month of a series with each horizon: what was known then (as shares of its price), and the month it leads to."""
    w = Window.partitionBy(*OBS_KEYS).orderBy("date")
    price = F.col("avg_price")
    share = lambda c, missing: F.coalesce(F.try_divide(c, price), F.lit(missing))
    return monthly.where(price.isNotNull()).select(
        *OBS_KEYS, F.col("date").alias("known"), price.alias("price"), share(F.lag(price).over(w), 1.0).alias("price_lag_1"),
        share(F.avg(price).over(w.rowsBetween(-2, 0)), 1.0).alias("price_rolling_3"), share(F.col("min_price"), 1.0).alias("min_price"),
        share(F.col("max_price"), 1.0).alias("max_price"), share(F.col("std_price"), 0.0).alias("std_price"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZONS))).alias("horizon"),
    ).withColumn("date", F.add_months("known", F.col("horizon"))).withColumn("month", F.month("date"))


def ahead_predictions(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``predicted_price`` from one forest over all horizons, which learns by how much prices change.

    Each tree sees a fifth of the pairs, drawn anew: a series has twelve for every month. Without pairs, prices stay as they are.
    """
    changes = pairs.where("price > 0 and later_price > 0").withColumn("avg_price", F.ln(F.col("later_price") / F.col("price")))
    model = fit_forest(changes, AHEAD, share=0.2, depth=7)
    change = F.coalesce(F.exp("predicted_price"), F.lit(1.0))
    return forest_predictions(model, rows, AHEAD).withColumn("predicted_price", F.greatest(F.col("price") * change, F.lit(0.0)))


def forecast_year_ahead(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each of the next twelve months' price of every modellable series, the best month to sell, and hold-out errors by horizon."""
    m = inputs.observation_monthly(spark, tables_dir, materialize=True)
    m = features.modellable(m, features.history_gate(m, features.series_features(m, OBS_KEYS), OBS_KEYS), OBS_KEYS)
    ahead = cut_lineage(months_ahead(m))
    later = m.where("avg_price is not null").select(*OBS_KEYS, "date", F.col("avg_price").alias("later_price"))
    pairs = cut_lineage(features.chronological_split(ahead.join(later, [*OBS_KEYS, "date"]), [*OBS_KEYS, "horizon"], validation=0.0))

    last = ahead.groupBy(*OBS_KEYS).agg(F.max("known").alias("known"))
    coming = ahead_predictions(pairs, ahead.join(last, [*OBS_KEYS, "known"]))
    best = Window.partitionBy(*OBS_KEYS).orderBy(F.desc("predicted_price"), "horizon")
    off = lambda c: F.avg(F.abs(F.col("later_price") - F.col(c)))
    errors = ahead_predictions(pairs.where("split = 'train'"), pairs.where("split = 'test'")).groupBy(*OBS_KEYS, "horizon").agg(
        F.count("*").alias("test_rows"), off("predicted_price").alias("mae"), off("price").alias("naive_mae"))
    out = coming.withColumn("best", F.row_number().over(best) == 1).join(errors, [*OBS_KEYS, "horizon"], "left").select(
        *OBS_KEYS, "horizon", F.col("known").alias("last_date"), F.col("price").alias("last_price"), F.col("date").alias("forecast_date"),
        "predicted_price", "best", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "mae", "naive_mae")
    return replace_table(out, f"{out_dir or job_folder(spark, 'year_ahead', tables_dir)}/forecast")


# One series on its own ---------------------------------------------------------------------------


@fit_once("price_observations")
def fit_single_series(spark: SparkSession, tables_dir: str, state: str = "Tamil Nadu", commodity: str = "Rice",
                      out_dir: str | None = None) -> ForestFit:
    """Random forest on one series' own history (year first), without the row-count gate."""
    rows = inputs.observation_features(spark, tables_dir).filter(
        (F.col("state") == state) & (F.col("commodity") == commodity))
    split = cut_lineage(features.chronological_split(rows, OBS_KEYS, validation=0.0))
    key = model_keys(spark, tables_dir, spark.createDataFrame([(state, commodity)], "state string, commodity string")).first()
    out_dir = out_dir or run_folder(spark, "single_series_forest")
    write_table(seasonal_profile(split, OBS_KEYS), f"{out_dir}/seasonal_profile")
    return fit_split_forest(split, SERIES9, (key.prefix, key.slug), "price_observations", out_dir)


def single_series_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the single-series forest."""
    return fit_single_series(spark, tables_dir).test.select("date", "actual_price", "predicted_price")


def single_series_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy (100 R2), RMSE and MAE of the single-series forest."""
    return fit_single_series(spark, tables_dir).metrics.filter("split = 'test'").select("n", "accuracy", "r2", "rmse", "mae")


def single_series_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of split gain per feature of the single-series forest."""
    return fit_single_series(spark, tables_dir).importances


def single_series_seasonal_profile(spark: SparkSession, tables_dir: str, state: str = "Tamil Nadu",
                                   commodity: str = "Rice") -> DataFrame:
    """Seasonal profile of the single modelled series (side report of :func:`single_series_forest`)."""
    feats = inputs.observation_features(spark, tables_dir).filter(
        (F.col("state") == state) & (F.col("commodity") == commodity))
    return seasonal_profile(feats, OBS_KEYS)


# Pooled wheat forest -----------------------------------------------------------------------------


@fit_once("market_quotes")
def fit_pooled_forest(spark: SparkSession, tables_dir: str, with_year: bool = False) -> ForestFit:
    """Forest over pooled wheat features (one chronological cut across states)."""
    split = cut_lineage(features.pooled_split(quotes.market_features(spark, tables_dir, with_year=with_year)))
    return fit_split_forest(split, MARKET10 if with_year else MARKET9, ("pooled", "wheat_year" if with_year else "wheat"),
                            "market_quotes", run_folder(spark, "pooled_forest"))


def pooled_forest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions and errors of the pooled wheat forest."""
    test = fit_pooled_forest(spark, tables_dir).test
    return metrics.prediction_errors(test.select("state_name", "date", "actual_price", "predicted_price"))


def pooled_forest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test MAE, RMSE, R2 and accuracy of the pooled wheat forest."""
    return fit_pooled_forest(spark, tables_dir).metrics.select("split", "n", "mae", "rmse", "r2", "accuracy")


def pooled_forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of split gain per feature of the pooled wheat forest."""
    return fit_pooled_forest(spark, tables_dir).importances


@fit_once("market_quotes")
def pooled_forest_shapley(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley values of the pooled forest (refitted with year) on its held-out rows."""
    fit = fit_pooled_forest(spark, tables_dir, with_year=True)
    rows = fit.test.withColumn("model_id", F.lit("pooled_wheat_year"))
    models = trees.pack_models(fit.nodes, fit.registry)
    if models is None:
        shap = treeshap.explain_cogrouped(rows, fit.nodes, fit.registry, ["state_name", "date"])
    else:
        shap = treeshap.explain(rows, models, ["state_name", "date"])
    return cut_lineage(shap.select("state_name", "date", "feature", "value", "phi", "base_value"))


def pooled_shapley_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute Shapley value per feature of the pooled forest, most important first."""
    shap = pooled_forest_shapley(spark, tables_dir).withColumn("model_id", F.lit("pooled_wheat_year"))
    return shap_importance(shap).select("feature", "mean_abs_phi", "rank")


def pooled_first_row_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three strongest factors of the first held-out pooled prediction, as sentences."""
    shap = pooled_forest_shapley(spark, tables_dir)
    first = shap.select("state_name", "date").distinct().orderBy("state_name", "date").limit(1)
    strongest = Window.partitionBy("state_name", "date").orderBy(F.abs("phi").desc(), F.col("feature").asc())
    top = shap.join(first, ["state_name", "date"]).withColumn("rank", F.row_number().over(strongest)).filter("rank <= 3")
    return top.select("state_name", "date", "rank", "feature", "phi", factor_text().alias("factor"),
                      effect_text().alias("effect"))


# Sequence forecaster ---------------------------------------------------------------------------

LOOKBACK = 12
MAX_ROUNDS = 100
PATIENCE = 10


def _window_columns(lookback: int) -> list[str]:
    return [f"w{i}" for i in range(lookback)]


@dataclass
class SequenceFit:
    predictions: DataFrame
    history: DataFrame
    best_round: int


def early_stopping(train_loss, val_loss, patience: int = PATIENCE):
    """Rows (round, train_loss, validation_loss, best_round, kept) up to the stopping round."""
    rows, best, best_round = [], float("inf"), 0
    for r, (tl, vl) in enumerate(zip(train_loss, val_loss), start=1):
        if vl < best:
            best, best_round = vl, r
        rows.append([r, float(tl), float(vl), best_round])
        if r - best_round >= patience:
            break
    return [tuple(row + [row[0] == best_round]) for row in rows], best_round


def boost_until_no_gain(rows: DataFrame, names: Sequence[str], out_dir: str, max_rounds: int = MAX_ROUNDS,
                        patience: int = PATIENCE) -> tuple[DataFrame, list[tuple], int]:
    """Boosted trees of ``label``, trained in blocks until ``patience`` rounds bring no validation gain.

    Each block is fitted on what the blocks before it left over, and is just long enough to tell whether to go on; so no round
    is trained beyond the last one of the history. Returns the node rows up to the best round, the history and that round.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"features": array_to_vector(F.array(*names)), "rest": F.col("label")})
    train_loss, validation_loss, nodes = [], [], []
    while True:
        history, best = early_stopping(train_loss, validation_loss, patience)
        done = len(train_loss)
        block = min(max_rounds, best + patience) - done
        if block <= 0:
            break
        rows = cut_lineage(rows)
        train, validation = (rows.filter(F.col("split") == part) for part in ("train", "validation"))
        if train.isEmpty():
            break
        model = GBTRegressor(labelCol="rest", maxIter=block, maxDepth=5, stepSize=0.1, seed=42).fit(train)
        train_loss += model.evaluateEachIteration(train, "squared")
        validation_loss += model.evaluateEachIteration(validation, "squared") if not validation.isEmpty() else [float("nan")] * block
        trees_of_block = mllib_trees.ensemble_nodes(spark, model, names, "sequence", f"{out_dir}/mllib/{done}")
        nodes.append(trees_of_block.withColumn("tree", F.col("tree") + done))
        rows = model.transform(rows).withColumn("rest", F.col("rest") - F.col("prediction")).drop("prediction")
    every = functools.reduce(DataFrame.unionByName, nodes, trees.empty_models(spark)[0])
    return cut_lineage(every.filter(F.col("tree") < max(best, 1))), history, best


@fit_once("price_observations")
def fit_sequence_forecaster(spark: SparkSession, tables_dir: str, lookback: int = LOOKBACK,
                            max_rounds: int = MAX_ROUNDS, out_dir: str | None = None) -> SequenceFit:
    """One boosted learner over all series' scaled windows, early-stopped on validation windows."""
    seq = features.lookback_sequences(inputs.observation_monthly(spark, tables_dir), OBS_KEYS, lookback)
    wcols = _window_columns(lookback)
    seq = seq.select(*OBS_KEYS, "date", "label", "lo", "hi", "avg_price",
                     *[F.col("window")[i].alias(c) for i, c in enumerate(wcols)])
    split = cut_lineage(features.chronological_split(seq, OBS_KEYS))
    nodes, rows, best = boost_until_no_gain(split, wcols, out_dir or run_folder(spark, "sequence_forecaster"), max_rounds)
    history = spark.createDataFrame(
        rows, "round int, train_loss double, validation_loss double, best_round int, kept boolean")
    registry = spark.createDataFrame([("sequence", wcols, 0.0)],
                                     "model_id string, features array<string>, base double")
    test = split.filter(F.col("split") == "test").withColumn("model_id", F.lit("sequence"))
    scored = trees.score(test, nodes, registry, [*OBS_KEYS, "date", "lo", "hi", "avg_price"])
    pred = scored.select(*OBS_KEYS, "date", F.col("avg_price").alias("actual_price"),
                         features.minmax_inverse("prediction").alias("predicted_price"))
    return SequenceFit(cut_lineage(metrics.prediction_errors(pred)), history, best)


def sequence_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-month predictions of the sequence forecaster in price units."""
    return fit_sequence_forecaster(spark, tables_dir).predictions


def boosting_training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per boosting round of the sequence forecaster, with the round kept."""
    return fit_sequence_forecaster(spark, tables_dir).history


def sequence_series_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series test accuracy, MAE and RMSE of the sequence forecaster."""
    seq = fit_sequence_forecaster(spark, tables_dir).predictions
    return metrics.regression_metrics(seq, OBS_KEYS).select(*OBS_KEYS, "n", "accuracy", "r2", "mae", "rmse")


def sequence_vs_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: sequence forecaster against the shared forest, with a verdict (competitive above 85)."""
    return reports.compare_models(sequence_series_metrics(spark, tables_dir),
                                  shared_forest_leaderboard(spark, tables_dir), OBS_KEYS)

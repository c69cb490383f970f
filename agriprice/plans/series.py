"""Jobs over the price survey: typed rows, monthly series, features and summaries.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame;
``tables_dir`` holds the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.functions.calendar import (
    long_month_label,
    month_number_of_name,
    short_month_label,
    year_month_label,
)
from agriprice.functions.names import base_commodity, commodity_category, commodity_slug
from agriprice.operators import cleaning, features, series_stats
from agriprice.plans import inputs
from agriprice.session import run_folder
from agriprice.sources.sinks import read_stats_json, write_stats_json, write_table

OBS_KEYS = inputs.OBS_KEYS

# Crops whose recent statistics are served to requests, as the price survey names them.
STATS_CROPS = ["Rice", "Wheat", "Potatoes", "Onions", "Tomatoes", "Lentils (moong)",
               "Chickpeas", "Oil (groundnut)", "Sugar"]
DEFAULT_STATE = "Tamil Nadu"


def read_price_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the tagged price survey and write it; rows with invalid dates go to quarantine.

    Writes ``observations`` and ``quarantine`` (raw text kept) under ``out_dir``
    (a new run folder by default) and returns the typed table read back.
    """
    out_dir = out_dir or run_folder(spark, "observations")
    typed, quarantined = cleaning.split_observations(inputs.raw_observations(spark, tables_dir))
    write_table(typed, f"{out_dir}/observations")
    write_table(quarantined, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/observations")


def observation_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series per state and commodity, per-kilogram prices made per-quintal."""
    return inputs.observation_monthly(spark, tables_dir)


def series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features per series and month; incomplete rows dropped."""
    return inputs.observation_features(spark, tables_dir)


def causal_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features known before each month began, so that no forecast sees the price it predicts."""
    return features.causal_features(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def unit_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose prices the per-kilogram rule treats in two ways, and the months where both kinds mix."""
    typed = inputs.typed_observations(spark, tables_dir).filter("price is not null")
    low = F.col("price") < 100
    months = typed.groupBy(*OBS_KEYS, F.trunc("date", "month").alias("month")).agg(
        F.count_if(low).alias("low"), F.count_if(~low).alias("high"),
        F.sum(F.when(low, F.col("price") * 100)).alias("low_sum"), F.sum(F.when(~low, F.col("price"))).alias("high_sum"))
    mixed = (F.col("low") > 0) & (F.col("high") > 0)
    within = lambda c: F.sum(F.when(mixed, F.col(c)))
    return months.groupBy(*OBS_KEYS).agg(
        F.sum("low").alias("converted_rows"), F.sum("high").alias("kept_rows"), F.count_if(mixed).alias("mixed_months"),
        F.min(F.when(mixed, F.col("month"))).alias("first_mixed"), F.max(F.when(mixed, F.col("month"))).alias("last_mixed"),
        F.try_divide(within("low_sum"), within("low")).alias("mean_converted"),
        F.try_divide(within("high_sum"), within("high")).alias("mean_kept"))


def series_history_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with >= 50 raw rows and >= 30 complete feature rows pass."""
    return inputs.series_gate(spark, tables_dir)


def per_series_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological train / validation / test labels per modellable series."""
    return inputs.split_features(spark, tables_dir).select(*OBS_KEYS, "date", "row_number", "split")


def lookback_sequences(spark: SparkSession, tables_dir: str, lookback: int = 12) -> DataFrame:
    """Windows of the previous scaled monthly prices, label and scaling bounds."""
    seq = features.lookback_sequences(inputs.observation_monthly(spark, tables_dir), OBS_KEYS, lookback)
    return seq.select(*OBS_KEYS, "date", "window", "label", "lo", "hi")


def train_scaled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows and labels for forecasting, scaled by training months only."""
    return features.train_scaled_sequences(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def minmax_scaled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' monthly price scaled to [0, 1] and mapped back."""
    m = inputs.observation_monthly(spark, tables_dir).filter(F.col("avg_price").isNotNull())
    m = features.minmax_bounds(m, OBS_KEYS)
    m = m.withColumn("scaled", features.minmax_scale("avg_price"))
    return m.select(*OBS_KEYS, "date", "avg_price", "scaled",
                    features.minmax_inverse("scaled").alias("restored"), "lo", "hi")


def monthly_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month change of the mean price within each series."""
    return features.price_changes(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table of the monthly measures behind the trend charts."""
    return series_stats.price_trends(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_summary(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def series_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_span(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.price_distribution(inputs.observation_monthly(spark, tables_dir), OBS_KEYS)


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.seasonal_profile(inputs.observation_features(spark, tables_dir), OBS_KEYS)


def month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every month with price-survey prices."""
    dates = inputs.observation_monthly(spark, tables_dir).select("date").distinct()
    long_label = long_month_label("date")
    return dates.select(
        "date",
        year_month_label("date").alias("year_month"),
        long_label.alias("long_label"),
        short_month_label("date").alias("short_label"),
        month_number_of_name(F.substring_index(long_label, " ", 1)).alias("month_number"),
    )


def state_commodity_check(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                          threshold: int = 100) -> DataFrame:
    """Price-survey rows per commodity of one state, most frequent first, and sufficiency."""
    from pyspark.sql import Window

    obs = inputs.typed_observations(spark, tables_dir).filter(F.col("state") == state)
    counts = obs.groupBy("commodity").agg(F.count(F.lit(1)).alias("rows"))
    # The count table has one row per commodity of one state, so a global rank is small.
    w = Window.orderBy(F.col("rows").desc(), F.col("commodity").asc())
    return counts.select("commodity", "rows", (F.col("rows") >= threshold).alias("sufficient"),
                         F.row_number().over(w).alias("rank"))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-survey rows for every catalog (state, crop) pair, zero when absent."""
    catalog = inputs.dimension(spark, tables_dir, "state_catalog")
    wanted = catalog.select("state", F.explode(F.array_distinct("crops")).alias("crop"))
    counts = (inputs.typed_observations(spark, tables_dir)
              .groupBy("state", "commodity").agg(F.count(F.lit(1)).alias("rows")))
    j = wanted.join(counts, (wanted.state == counts.state) & (wanted.crop == counts.commodity), "left")
    return j.select(wanted.state, wanted.crop, F.coalesce(counts.rows, F.lit(0)).cast("bigint").alias("rows"))


def recent_crop_stats_frame(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                            crops=None) -> DataFrame:
    """Recent statistics per crop of one state (see :func:`series_stats.recent_stats`)."""
    crops = crops or STATS_CROPS
    m = inputs.observation_monthly(spark, tables_dir)
    m = m.filter((F.col("state") == state) & F.col("commodity").isin(*crops))
    return series_stats.recent_stats(m, "commodity", 12)


def recent_crop_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Recent crop statistics, also written as one JSON object keyed by crop."""
    stats = recent_crop_stats_frame(spark, tables_dir)
    out_path = out_path or f"{run_folder(spark, 'crop_stats')}/crop_stats.json"
    write_stats_json(stats, out_path)
    return stats


def stats_json_round_trip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the statistics as a JSON object and read it back for serving."""
    out_path = out_path or f"{run_folder(spark, 'crop_stats')}/crop_stats.json"
    write_stats_json(recent_crop_stats_frame(spark, tables_dir), out_path)
    return read_stats_json(spark, out_path)


def commodity_name_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug, base name and category of every commodity or crop name in use."""
    # Price-survey names come from the raw text, tag rows excluded (dates need not be valid).
    raw_obs = inputs.raw_observations(spark, tables_dir)
    obs = raw_obs.filter(~F.col("date").eqNullSafe(F.lit("#date"))).select(F.col("commodity").alias("name"))
    cat = inputs.dimension(spark, tables_dir, "state_catalog").select(F.explode("crops").alias("name"))
    per = inputs.dimension(spark, tables_dir, "selling_periods").select(F.col("crop").alias("name"))
    req = inputs.dimension(spark, tables_dir, "price_requests").select(F.col("crop_name").alias("name"))
    names = obs.union(cat).union(per).union(req).filter(F.col("name").isNotNull()).distinct()
    return names.select(
        "name",
        commodity_slug("name").alias("slug"),
        base_commodity("name").alias("base"),
        commodity_category("name").alias("category"),
    )

"""Forecast errors, regression metrics, histograms and leaderboards.

Metrics are one grouped aggregate: every sum is partial-aggregated per task,
so even a series with many scored rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriprice.functions.names import commodity_category

OBS_KEYS = ["state", "commodity"]


def prediction_errors(df: DataFrame, actual: str = "actual_price", predicted: str = "predicted_price") -> DataFrame:
    """error = actual - predicted; error_percentage = |error / actual * 100| (NULL when actual is 0)."""
    err = F.col(actual) - F.col(predicted)
    return df.withColumn("error", err).withColumn(
        "error_percentage", F.abs(F.try_divide(F.col("error"), F.col(actual)) * 100))


def r2_from(sse: Column, sst: Column, n: Column) -> Column:
    """1 - SSE/SST; 1 or 0 for constant actuals (perfect fit or not); NULL under two rows."""
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - sse / sst))


def regression_metrics(df: DataFrame, by: Sequence[str], actual: str = "actual_price",
                       predicted: str = "predicted_price") -> DataFrame:
    """n, mae, rmse, r2 and accuracy (100 r2, never clamped) per group.

    SST is n times the population variance of the actuals, so everything comes
    from one aggregate pass.
    """
    e = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = r2_from(F.col("_sse"), F.col("_sst"), F.col("n"))
    return agg.withColumn("r2", r2).withColumn("accuracy", F.col("r2") * 100).drop("_sse", "_sst")


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram with empty bins; the last bin also holds the maximum.

    The bounds are one global aggregate (a single row, read as two scalars);
    each value's bin is arithmetic, counted per bin with partial aggregation,
    and a left join from all bins keeps the empty ones.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    all_bins = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def leaderboard(scored_test: DataFrame, monthly: DataFrame, keys: Sequence[str] = OBS_KEYS,
                actual: str = "actual_price", predicted: str = "predicted_price") -> DataFrame:
    """One row per scored series: category, records, test rows, accuracy, r2, mae, rmse, span.

    records / avg_price / date_range come from the series' monthly rows (before
    any feature row is dropped); the rest from its scored test rows.
    """
    m = regression_metrics(scored_test, keys, actual, predicted)
    span = monthly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("avg_price").alias("avg_price"),
        F.concat_ws("-", F.year(F.min("date")).cast("string"),
                    F.year(F.max("date")).cast("string")).alias("date_range"),
    )
    j = m.join(span, on=list(keys), how="left")
    return j.select(
        *keys, commodity_category(keys[-1]).alias("category"), "records",
        F.col("n").alias("test_rows"), "accuracy", "r2", "mae", "rmse", "avg_price", "date_range",
    )

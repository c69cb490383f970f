"""Per-series summaries of monthly prices.

All of these group monthly rows by the series key; a group holds at most one
row per month of one series, so exact aggregates (even exact percentiles)
stay cheap and bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBS_KEYS = ["state", "commodity"]
MEASURES = ["avg_price", "min_price", "max_price", "std_price"]


def series_summary(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """Mean/min/max monthly price, mean volatility (std) and number of months."""
    return monthly.groupBy(*keys).agg(
        F.avg("avg_price").alias("mean_price"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.avg("std_price").alias("volatility"),
        F.count(F.lit(1)).alias("months"),
    )


def series_span(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """Monthly record count, unweighted mean monthly price, 'YYYY-YYYY' range."""
    return monthly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("avg_price").alias("avg_price"),
        F.concat_ws("-", F.year(F.min("date")).cast("string"),
                    F.year(F.max("date")).cast("string")).alias("date_range"),
    )


def price_distribution(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS,
                       value: str = "avg_price") -> DataFrame:
    """Box-plot figures: linear quartiles, whiskers within 1.5 IQR, outlier count."""
    vals = monthly.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    q = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    j = vals.join(q, on=list(keys), how="inner")
    w = j.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"),
    )
    return w


def seasonal_profile(features: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """Mean price per calendar month over complete feature rows."""
    return features.groupBy(*keys, "month").agg(
        F.avg("avg_price").alias("avg_price"),
        F.count(F.lit(1)).alias("rows"),
    )


def price_trends(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS,
                 measures: Sequence[str] = MEASURES) -> DataFrame:
    """Long table (keys, date, measure, value); NULL values are kept."""
    return monthly.unpivot(
        ids=[*keys, "date"], values=list(measures), variableColumnName="measure",
        valueColumnName="value",
    )


def last_n_per_series(monthly: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The latest ``n`` observed months of each series, with ``recent_rank`` 1 = latest."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return monthly.withColumn("recent_rank", F.row_number().over(w)).filter(F.col("recent_rank") <= n)


def recent_stats(monthly: DataFrame, key: str = "commodity", n: int = 12) -> DataFrame:
    """Recent statistics per crop, used to build request features.

    lag_1 / lag_2 = last two monthly means (equal with one month). Over the last
    ``n`` months: least min_price, greatest max_price and the sample std of the
    monthly means. Missing min / max / std become 0.8 / 1.2 x lag_1 and 0.
    """
    recent = last_n_per_series(monthly, [key], n)
    agg = recent.groupBy(key).agg(
        F.max(F.when(F.col("recent_rank") == 1, F.col("avg_price"))).alias("lag_1"),
        F.max(F.when(F.col("recent_rank") == 2, F.col("avg_price"))).alias("_lag_2"),
        F.max(F.when(F.col("recent_rank") == 2, F.lit(1)).otherwise(F.lit(0))).alias("_has2"),
        F.min("min_price").alias("_min"),
        F.max("max_price").alias("_max"),
        F.stddev_samp("avg_price").alias("_std"),
    )
    lag2 = F.when(F.col("_has2") == 1, F.col("_lag_2")).otherwise(F.col("lag_1"))
    return agg.select(
        F.col(key).alias("crop"),
        F.col("lag_1"),
        lag2.alias("lag_2"),
        F.coalesce(F.col("_min"), 0.8 * F.col("lag_1")).alias("min_price"),
        F.coalesce(F.col("_max"), 1.2 * F.col("lag_1")).alias("max_price"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_price"),
    )


def recent_stats_as_of(monthly: DataFrame, until, key: str = "commodity", n: int = 12) -> DataFrame:
    """:func:`recent_stats` as they stood in every month: ``known_in`` sees the months before it only.

    A month's figures hold from the next month to that of the series' next price, for the last one to ``until`` (a date).
    ``stats_month`` is the latest month in them.
    """
    order = Window.partitionBy(key).orderBy("date")
    last = order.rowsBetween(1 - n, 0)
    price = F.col("avg_price")
    rows = monthly.select(
        F.col(key).alias("crop"), F.col("date").alias("stats_month"), price.alias("lag_1"),
        F.when(F.row_number().over(order) > 1, F.lag(price).over(order)).otherwise(price).alias("lag_2"),
        F.coalesce(F.min("min_price").over(last), 0.8 * price).alias("min_price"),
        F.coalesce(F.max("max_price").over(last), 1.2 * price).alias("max_price"),
        F.coalesce(F.stddev_samp("avg_price").over(last), F.lit(0.0)).alias("std_price"),
        F.add_months("date", 1).alias("_from"), F.coalesce(F.lead("date").over(order), F.trunc(F.lit(until), "month")).alias("_to"))
    months = F.sequence("_from", "_to", F.expr("interval 1 month"))
    return rows.where("_from <= _to").withColumn("known_in", F.explode(months)).drop("_from", "_to")

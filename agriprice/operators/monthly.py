"""Monthly price series.

Both aggregates group by the series key plus the month start. Spark runs them
as a partial (map-side) hash aggregate followed by a final aggregate, so a hot
market or series is combined before the shuffle and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriprice.functions.calendar import month_start

OBS_KEYS = ["state", "commodity"]
QUOTE_KEYS = ["state_name", "commodity_name"]


def normalize_price_unit(c: Column | str, below: float = 100.0, factor: float = 100.0) -> Column:
    """Per-kilogram prices (strictly under ``below``) times ``factor``; NULL stays NULL."""
    p = F.col(c) if isinstance(c, str) else c
    return F.when(p < below, p * factor).otherwise(p)


def monthly_market_prices(quotes: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """One row per series and month of cleaned quotes.

    avg_price and std_price (sample) of p_modal, record_count quotes, and the
    means of the non-null p_min and p_max. Months without quotes are not filled.
    """
    return (
        quotes.groupBy(*keys, month_start("date").alias("date"))
        .agg(
            F.avg("p_modal").alias("avg_price"),
            F.avg("p_min").alias("avg_min"),
            F.avg("p_max").alias("avg_max"),
            F.stddev_samp("p_modal").alias("std_price"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .select(*keys, "date", "avg_price", "avg_min", "avg_max", "std_price", "record_count")
    )


def monthly_series_prices(obs: DataFrame, keys: Sequence[str] = OBS_KEYS,
                          unit_rule: bool = True) -> DataFrame:
    """One row per series and month of typed price-survey rows.

    With ``unit_rule`` a price under 100 (per kilogram) becomes per quintal first.
    avg/min/max/std of the non-null prices, price_count non-null prices and
    row_count all rows; an all-NULL month keeps its row with NULL statistics.
    """
    price = normalize_price_unit("price") if unit_rule else F.col("price")
    return (
        obs.select(*keys, month_start("date").alias("date"), price.alias("price"))
        .groupBy(*keys, "date")
        .agg(
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("price").alias("std_price"),
            F.count("price").alias("price_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )

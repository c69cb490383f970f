"""Jobs that compare markets and periods of the quote history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.functions.calendar import month_start
from agriprice.operators.monthly import QUOTE_KEYS
from agriprice.plans import inputs
from agriprice.session import job_folder
from agriprice.sources.sinks import replace_table

# Sketch sizes: a quantile's rank is off by about 0.4 % of the quotes, a count of markets by about 1 %.
QUANTILE_ITEMS = 800
MARKET_REGISTERS_LOG2 = 14


def quote_summaries(quotes: DataFrame) -> DataFrame:
    """One mergeable summary per series and month of cleaned quotes: sums and sketches of markets and prices.

    Any set of months can be merged later without the quotes: see :func:`merged`.
    """
    return quotes.groupBy(*QUOTE_KEYS, month_start("date").alias("date")).agg(
        F.count("*").alias("quotes"), F.avg("p_modal").alias("avg_price"),
        F.hll_sketch_agg("market_name", MARKET_REGISTERS_LOG2).alias("markets"),
        F.kll_sketch_agg_double("p_modal", QUANTILE_ITEMS).alias("prices"))


def merged(sketches: Column, union) -> Column:
    """An array of sketches as one; ``union`` merges two."""
    return F.aggregate(F.slice(sketches, 2, F.size(sketches)), sketches[0], union)


def trailing_price_bands(spark: SparkSession, tables_dir: str, months: int = 12, out_dir: str | None = None) -> DataFrame:
    """How each month's price stands against the quotes of the last ``months`` months with quotes."""
    out_dir = out_dir or job_folder(spark, "quote_summaries", tables_dir)
    stored = replace_table(quote_summaries(inputs.clean_quotes(spark, tables_dir)), f"{out_dir}/summaries")
    trailing = Window.partitionBy(*QUOTE_KEYS).orderBy("date").rowsBetween(1 - months, 0)
    window = stored.select(*QUOTE_KEYS, "date", "avg_price", F.sum("quotes").over(trailing).alias("quotes"),
                           F.collect_list("markets").over(trailing).alias("markets"), F.collect_list("prices").over(trailing).alias("prices"))
    window = window.withColumns({
        "markets": merged(F.col("markets"), lambda a, b: F.hll_union(a, b)),
        "prices": merged(F.col("prices"), lambda a, b: F.kll_sketch_merge_double(a, b))})
    band = lambda share: F.kll_sketch_get_quantile_double("prices", F.lit(share))
    return window.select(*QUOTE_KEYS, "date", "avg_price", "quotes", F.hll_sketch_estimate("markets").alias("markets"),
                         band(0.1).alias("low"), band(0.5).alias("median"), band(0.9).alias("high"))


def best_paying_markets(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Markets of each state by what they paid above the state's mean in its last ``months`` months with quotes."""
    market = ["district_name", "market_name"]
    monthly = inputs.clean_quotes(spark, tables_dir).groupBy(*QUOTE_KEYS, month_start("date").alias("month"), *market).agg(
        F.sum("p_modal").alias("total"), F.count("*").alias("quotes"))
    state = monthly.groupBy(*QUOTE_KEYS, "month").agg((F.sum("total") / F.sum("quotes")).alias("state_price"))
    latest = Window.partitionBy(*QUOTE_KEYS).orderBy(F.desc("month"))
    state = state.withColumn("_recent", F.row_number().over(latest)).where(F.col("_recent") <= months).drop("_recent")
    price = F.col("total") / F.col("quotes")
    gap = F.try_divide(100 * (price - F.col("state_price")), F.col("state_price"))
    paid = monthly.join(state, [*QUOTE_KEYS, "month"]).groupBy(*QUOTE_KEYS, *market).agg(
        F.count("*").alias("months"), F.avg(price).alias("avg_price"), F.round(F.avg(gap), 6).alias("premium_pct"))
    place = Window.partitionBy(*QUOTE_KEYS).orderBy(F.desc_nulls_last("premium_pct"), *market)
    return paid.withColumn("rank", F.row_number().over(place))

"""Jobs over market quotes and raw-source profiles.

Every job is a function of ``(spark, tables_dir)``; jobs that persist a table
make it the current version of the job's table (under the shared checkpoint root
unless an ``out_dir`` is given), and return what they wrote, read back.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriprice.operators import cleaning, features, profiling, series_stats
from agriprice.plans import inputs
from agriprice.session import cut_lineage, job_folder, run_folder
from agriprice.sources.readers import TAG_DATE
from agriprice.sources.sinks import read_stage, replace_table, write_table

RAW_SOURCES = ["market_quotes", "price_observations", "commodity_months"]
QUOTE_ORDER = ["date", "state_name", "district_name", "market_name", "commodity_name", "variety", "p_modal", "p_min", "p_max"]

MONTHLY_QUOTE_SCHEMA = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("commodity_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_min", T.DoubleType()),
    T.StructField("avg_max", T.DoubleType()),
    T.StructField("std_price", T.DoubleType()),
    T.StructField("record_count", T.LongType()),
])


@dataclass
class CleaningResult:
    cleaned: DataFrame
    audit: DataFrame


def clean_and_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> CleaningResult:
    """Clean the raw quotes, write the cleaned table (replacing earlier output) and audit per file."""
    out_dir = out_dir or job_folder(spark, "clean_quotes", tables_dir)
    raw = inputs.raw_quotes(spark, tables_dir)
    return CleaningResult(replace_table(cleaning.clean_market_quotes(raw), f"{out_dir}/clean_quotes"), cleaning.cleaning_audit(raw))


def clean_market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated quotes; rows without a modal price or a valid date are dropped."""
    return clean_and_audit(spark, tables_dir).cleaned


def quote_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows before and after cleaning, removed and percent removed."""
    return cleaning.cleaning_audit(inputs.raw_quotes(spark, tables_dir))


def market_monthly_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly quote series per state and commodity, written and read back."""
    out_dir = out_dir or job_folder(spark, "monthly_quotes", tables_dir)
    return replace_table(inputs.quote_monthly(spark, tables_dir), f"{out_dir}/monthly_quotes")


def market_features(spark: SparkSession, tables_dir: str, with_year: bool = False) -> DataFrame:
    """Pooled wheat features for Punjab and Haryana from the written monthly table.

    The monthly table is written as CSV and reloaded with its schema, restoring
    the date type, as a later stage would read it.
    """
    path = f"{run_folder(spark, 'monthly_quotes')}/monthly_quotes"
    write_table(inputs.quote_monthly(spark, tables_dir), path, "csv")
    monthly_quotes = read_stage(spark, path, MONTHLY_QUOTE_SCHEMA, fmt="csv")
    return features.market_features(monthly_quotes, with_year=with_year)


def pooled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chronological cut over pooled wheat rows ordered by state then date."""
    return features.pooled_split(market_features(spark, tables_dir)).select(
        "state_name", "date", "position", "split")


def state_market_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.state_market_counts(inputs.clean_quotes(spark, tables_dir))


def quote_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned quotes in date order (a top-k, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in QUOTE_ORDER]
    top = inputs.clean_quotes(spark, tables_dir).orderBy(*order).limit(n)
    # Numbering the at most n rows of the top-k result.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "date", "state_name", "district_name", "market_name",
                      "commodity_name", "variety", "p_min", "p_max", "p_modal")


def sorted_quote_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All cleaned quotes as one table in date order, each with its position.

    The sort deals ranges of quotes to tasks, and each task sorts its own. Positions need no second sort: a range's rows follow
    those of the ranges before it, whose sizes are counted from the sorted copy. Files in name order are in position
    order, so a job that reads a period skips the other files by their date statistics.
    """
    out_dir = out_dir or job_folder(spark, "sorted_quotes", tables_dir)
    in_order = cut_lineage(inputs.clean_quotes(spark, tables_dir).orderBy(*[F.col(c).asc_nulls_first() for c in QUOTE_ORDER]))
    sizes = dict(in_order.groupBy(F.spark_partition_id().alias("range")).count().collect())
    before = [0, *itertools.accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    # An id holds the number of the range above 33 bits and the row's place in the range below.
    place = F.monotonically_increasing_id()
    offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    start = F.get(offsets, F.shiftright(place, 33).cast("int"))
    numbered = in_order.select((start + place.bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("position"), "date", "state_name", "district_name",
                               "market_name", "commodity_name", "variety", "p_min", "p_max", "p_modal")
    return replace_table(numbered, f"{out_dir}/quotes")


def approx_quote_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quartiles(inputs.clean_quotes(spark, tables_dir),
                                      ["state_name", "commodity_name"], "p_modal")


def explore_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, valid date range and price range of each raw source."""
    q, o, c = (inputs.dimension(spark, tables_dir, name) for name in RAW_SOURCES)
    o = o.filter(~F.col("date").eqNullSafe(F.lit(TAG_DATE)))
    return (profiling.profile_source(q, "market_quotes", F.col("t"), F.col("p_modal"))
            .unionByName(profiling.profile_source(o, "price_observations", F.col("date"), F.col("price")))
            .unionByName(profiling.profile_source(c, "commodity_months", None, F.col("modal_price"))))


def raw_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of each raw source (only columns with some)."""
    counts = [profiling.null_counts(inputs.dimension(spark, tables_dir, name), name) for name in RAW_SOURCES]
    return functools.reduce(DataFrame.unionByName, counts)


def commodity_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commodity names per raw source with row counts."""
    o = inputs.raw_observations(spark, tables_dir).filter(~F.col("date").eqNullSafe(F.lit(TAG_DATE)))
    return (profiling.name_counts(inputs.raw_quotes(spark, tables_dir), "market_quotes", "commodity_name")
            .unionByName(profiling.name_counts(o, "price_observations", "commodity"))
            .unionByName(profiling.name_counts(inputs.raw_commodity_months(spark, tables_dir),
                                               "commodity_months", "commodity_name")))


def commodity_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.commodity_table_profile(inputs.raw_commodity_months(spark, tables_dir))


def market_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of monthly quote prices per state and commodity."""
    return series_stats.price_distribution(inputs.quote_monthly(spark, tables_dir),
                                           ["state_name", "commodity_name"])


def quote_monthly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month change of the monthly quote mean within each state and commodity."""
    return features.price_changes(inputs.quote_monthly(spark, tables_dir), ["state_name", "commodity_name"])


# Commodities that both sources report, by quote name and survey name.
SAME_COMMODITY = {"Wheat": "Wheat", "Onion": "Onions", "Potato": "Potatoes", "Tomato": "Tomatoes",
                  "Green Gram (Moong)": "Lentils (moong)"}


def compare_price_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far market quotes and the price survey agree per state and commodity, over the months both cover."""
    survey_name = F.create_map(*[F.lit(n) for pair in SAME_COMMODITY.items() for n in pair])
    quoted = inputs.quote_monthly(spark, tables_dir).where(F.col("commodity_name").isin(*SAME_COMMODITY)).select(
        F.col("state_name").alias("state"), survey_name[F.col("commodity_name")].alias("commodity"), "date",
        F.col("avg_price").alias("quote"))
    surveyed = inputs.observation_monthly(spark, tables_dir).where("avg_price is not null").select(
        "state", "commodity", "date", F.col("avg_price").alias("survey"))
    both = quoted.join(surveyed, ["state", "commodity", "date"]).groupBy("state", "commodity").agg(
        F.count("*").alias("months"), F.avg("quote").alias("quote_price"), F.avg("survey").alias("survey_price"),
        F.when((F.min("quote") < F.max("quote")) & (F.min("survey") < F.max("survey")), F.corr("quote", "survey"))
        .alias("correlation"))
    gap = F.try_divide(F.lit(100.0) * (F.col("survey_price") - F.col("quote_price")), F.col("quote_price"))
    return both.select("state", "commodity", "months", "quote_price", "survey_price", gap.alias("gap_pct"), "correlation")

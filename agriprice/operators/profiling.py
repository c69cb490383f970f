"""Profiles of raw sources: sizes, ranges, missing values and distinct names.

Each profile is one aggregate pass per table (partial aggregation per task,
then a tiny final merge); nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriprice.functions.parse import is_missing_text, parse_iso_date, parse_number


def profile_source(df: DataFrame, source: str, date: Column | None, price: Column) -> DataFrame:
    """One row: rows, columns, valid date range and numeric price min / max / mean."""
    d = parse_iso_date(date) if date is not None else F.lit(None).cast("date")
    p = parse_number(price)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("date_min"),
        F.max(d).alias("date_max"),
        F.min(p).alias("price_min"),
        F.max(p).alias("price_max"),
        F.avg(p).alias("price_mean"),
    ).select(
        F.lit(source).alias("source"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"),
        "date_min", "date_max", "price_min", "price_max", "price_mean",
    )


def null_counts(df: DataFrame, source: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NULL or a missing-value text), only columns above zero."""
    columns = list(columns or df.columns)
    quoted = [f"`{c.replace('`', '``')}`" for c in columns]
    agg = df.agg(*[F.count_if(is_missing_text(F.col(q).cast("string"))).alias(c) for q, c in zip(quoted, columns, strict=True)])
    long = agg.unpivot(ids=[], values=quoted, variableColumnName="column_name", valueColumnName="missing")
    return long.filter(F.col("missing") > 0).select(F.lit(source).alias("source"), "column_name", "missing")


def name_counts(df: DataFrame, source: str, name_col: str) -> DataFrame:
    """Rows per distinct exact name."""
    return df.groupBy(F.col(name_col).alias("commodity")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), "commodity", "rows")


def commodity_table_profile(cm: DataFrame) -> DataFrame:
    """Per commodity: rows, distinct month labels, distinct markets, numeric modal price range."""
    p = parse_number("modal_price")
    return cm.groupBy("commodity_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("month").alias("month_labels"),
        F.count_distinct("market_name").alias("markets"),
        F.min(p).alias("price_min"),
        F.max(p).alias("price_max"),
        F.avg(p).alias("price_mean"),
    )


def state_market_counts(quotes: DataFrame) -> DataFrame:
    """Exact distinct districts and markets, and quotes, per state."""
    return quotes.groupBy("state_name").agg(
        F.count_distinct("district_name").alias("districts"),
        F.count_distinct("market_name").alias("markets"),
        F.count(F.lit(1)).alias("quotes"),
    )


def approx_quartiles(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles per group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it has a
    partial aggregate and its memory does not grow with a hot group's rows; its
    rank error is at most n / accuracy.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))

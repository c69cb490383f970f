"""Typing and validation of raw quotes and price-survey rows.

Each step is one projection plus one filter over the raw text, so the whole
cleaning runs as a single scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriprice.functions.parse import parse_iso_date, parse_number
from agriprice.sources.readers import drop_tag_rows

CLEAN_QUOTE_COLUMNS = [
    "date", "state_name", "district_name", "market_name", "commodity_name",
    "variety", "p_min", "p_max", "p_modal",
]


def type_market_quotes(raw: DataFrame) -> DataFrame:
    """Parse date and prices of raw quotes; names are copied unchanged."""
    return raw.select(
        parse_iso_date("t").alias("date"),
        "state_name", "district_name", "market_name", "commodity_name", "variety",
        parse_number("p_min").alias("p_min"),
        parse_number("p_max").alias("p_max"),
        parse_number("p_modal").alias("p_modal"),
        "source_file",
    )


def clean_market_quotes(raw: DataFrame) -> DataFrame:
    """Keep quotes with a numeric modal price and a valid date; no de-duplication.

    p_min and p_max may stay missing. Output rows = input rows minus rows with a
    missing modal price or an invalid date.
    """
    typed = type_market_quotes(raw)
    return typed.filter(F.col("p_modal").isNotNull() & F.col("date").isNotNull()).select(
        *CLEAN_QUOTE_COLUMNS
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows before and after cleaning, rows removed and percent removed.

    One pass with partial aggregation per file; ``count_if`` evaluates the same
    validity test as :func:`clean_market_quotes`.
    """
    valid = parse_number("p_modal").isNotNull() & parse_iso_date("t").isNotNull()
    agg = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(valid).alias("rows_after"),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return agg.select(
        "source_file", "rows_before", "rows_after",
        removed.alias("rows_removed"),
        (F.lit(100.0) * removed / F.col("rows_before")).alias("pct_removed"),
    )


def split_observations(raw_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop tag rows, then split the price survey into typed rows and quarantined rows.

    Returns ``(typed, quarantined)``. Typed rows carry date, state, district,
    market, commodity, pricetype and a numeric price (NULL when unparsable; no
    unit rule). Quarantined rows have an invalid date and keep their raw text.
    """
    body = drop_tag_rows(raw_text).withColumn("_date", parse_iso_date("date"))
    typed = body.filter(F.col("_date").isNotNull()).select(
        F.col("_date").alias("date"),
        F.col("admin1").alias("state"),
        F.col("admin2").alias("district"),
        "market", "commodity", "pricetype",
        parse_number("price").alias("price"),
    )
    quarantined = body.filter(F.col("_date").isNull()).drop("_date")
    return typed, quarantined


def typed_observations(raw_text: DataFrame) -> DataFrame:
    """The typed price-survey rows of :func:`split_observations`."""
    return split_observations(raw_text)[0]

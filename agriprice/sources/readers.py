"""Readers for the raw inputs.

Raw quote and price-survey files are CSV with a header; every field is read as text
and columns are selected by header name, so extra or reordered columns are
harmless. The same readers accept Parquet holding the same text columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of each raw source, as named in the files' headers.
MARKET_QUOTE_COLUMNS = [
    "t", "state_name", "district_name", "market_name", "commodity_name",
    "variety", "p_min", "p_max", "p_modal", "source_file",
]
OBSERVATION_COLUMNS = [
    "date", "admin1", "admin2", "market", "category", "commodity", "unit",
    "priceflag", "pricetype", "currency", "price", "usdprice",
]
COMMODITY_MONTH_COLUMNS = [
    "commodity_name", "month", "state_name", "market_name", "arrivals_tonnes", "modal_price",
]

TAG_DATE = "#date"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_text_source(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     fmt: str | None = None) -> DataFrame:
    """Read raw files as text and select ``columns`` by header name.

    ``fmt`` is 'csv' or 'parquet'; by default it is taken from the first path's
    extension. CSV is read with a header and an all-string schema (no inference),
    so a value such as '1,450' or '2019-02-30' reaches the cleaning step intact.
    A source file name is added as ``source_file`` when the files lack one.
    """
    if isinstance(paths, str):
        paths = [paths]
    fmt = fmt or ("parquet" if str(paths[0]).rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("mode", "PERMISSIVE").csv(list(paths)))
    else:
        df = spark.read.parquet(*paths)
    present = set(df.columns)
    cols = []
    for c in columns:
        if c in present:
            cols.append(F.col(c).cast(T.StringType()).alias(c))
        elif c == "source_file":
            cols.append(F.element_at(F.split(F.input_file_name(), "/"), -1).alias(c))
        else:
            cols.append(F.lit(None).cast(T.StringType()).alias(c))
    return df.select(*cols)


def read_market_quotes(spark: SparkSession, paths, fmt: str | None = None) -> DataFrame:
    """Raw market quotes (one file per state and commodity), all text."""
    return read_text_source(spark, paths, MARKET_QUOTE_COLUMNS, fmt)


def read_observation_text(spark: SparkSession, paths, fmt: str | None = None) -> DataFrame:
    """Raw tagged price survey, all text, tag rows included."""
    return read_text_source(spark, paths, OBSERVATION_COLUMNS, fmt)


def read_commodity_months(spark: SparkSession, paths, fmt: str | None = None) -> DataFrame:
    """Raw commodity-by-month table, all text."""
    return read_text_source(spark, paths, COMMODITY_MONTH_COLUMNS, fmt)


def drop_tag_rows(df: DataFrame, tag: str = TAG_DATE) -> DataFrame:
    """Drop the price survey's tag rows, whose date field holds the tag text."""
    return df.filter(~F.col("date").eqNullSafe(F.lit(tag)))

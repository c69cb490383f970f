"""Shared inputs of the jobs: typed price-survey rows, monthly series, features, gates.

Each function takes a tables folder holding the raw tables as Parquet
(``<name>.parquet``) and returns a lazy DataFrame, so a job that needs several
of them still builds one plan for Catalyst to optimise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.operators import cleaning, features, monthly
from agriprice.session import cut_lineage
from agriprice.sources.readers import (
    read_commodity_months,
    read_market_quotes,
    read_observation_text,
    read_table,
    table_path,
)

OBS_KEYS = ["state", "commodity"]


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_market_quotes(spark, table_path(tables_dir, "market_quotes"))


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observation_text(spark, table_path(tables_dir, "price_observations"))


def raw_commodity_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_commodity_months(spark, table_path(tables_dir, "commodity_months"))


def clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_market_quotes(raw_quotes(spark, tables_dir))


def quote_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_market_prices(clean_quotes(spark, tables_dir))


def typed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_observations(raw_observations(spark, tables_dir))


def observation_monthly(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """Monthly price-survey series. With ``materialize`` it is checkpointed to the shared
    folder, so a job that derives several things from it scans the price survey once."""
    m = monthly.monthly_series_prices(typed_observations(spark, tables_dir), OBS_KEYS)
    return cut_lineage(m) if materialize else m


def observation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.series_features(observation_monthly(spark, tables_dir), OBS_KEYS)


def series_gate(spark: SparkSession, tables_dir: str, raw_min: int = 50, feature_min: int = 30) -> DataFrame:
    """The modelling gate, from the monthly table alone.

    A series' raw rows are the sum of its monthly ``row_count`` (which counts
    NULL prices and repeats), so raw counts, features and spans all derive from
    one monthly aggregate and the price survey is scanned once per plan.
    """
    m = observation_monthly(spark, tables_dir, materialize=True)
    return features.history_gate(m, features.series_features(m, OBS_KEYS), OBS_KEYS, raw_min, feature_min)


def split_from_monthly(m: DataFrame) -> DataFrame:
    """Feature rows of modellable series, with row_number and split, from a monthly table."""
    feats = features.series_features(m, OBS_KEYS)
    gate = features.history_gate(m, feats, OBS_KEYS)
    return features.chronological_split(features.modellable(feats, gate, OBS_KEYS), OBS_KEYS)


def file_state(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """A value that changes whenever a file of the table is added, removed or rewritten."""
    files = read_table(spark, tables_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first())


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of modellable series with row_number and split columns."""
    return split_from_monthly(observation_monthly(spark, tables_dir, materialize=True))


def dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A fixed dimension table (catalog, factors, periods, registry, nodes)."""
    return read_table(spark, tables_dir, name)

"""Writers for result tables and the recent-statistics JSON object."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAT_FIELDS = ["lag_1", "lag_2", "min_price", "max_price", "std_price"]

STATS_SCHEMA = T.StructType(
    [T.StructField("crop", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in STAT_FIELDS]
)

_STATS_MAP_TYPE = T.MapType(
    T.StringType(), T.StructType([T.StructField(f, T.DoubleType()) for f in STAT_FIELDS])
)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a table, replacing earlier output at ``path``.

    CSV is written with a header, missing values as empty fields and text kept
    exactly; Parquet keeps types between stages.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        # Keep names byte-exact: the CSV writer trims white space unless told not to.
        (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        w.format(fmt).save(path)


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``folder`` and return it, read back.

    A version is written beside the earlier ones and counts once it is listed, so a failed run changes nothing and readers
    of an earlier version go on undisturbed. Old versions stay on disk until whoever runs the job removes them.
    """
    spark = df.sparkSession
    last = _last_version(spark, folder)
    name = uuid.uuid4().hex
    df.write.parquet(f"{folder}/data/{name}")
    spark.createDataFrame([((last.number if last else 0) + 1, name)], "number long, name string").coalesce(1).write.mode("append").parquet(
        f"{folder}/versions")
    return spark.read.parquet(f"{folder}/data/{name}")


def _last_version(spark: SparkSession, folder: str):
    try:
        return spark.read.parquet(f"{folder}/versions").orderBy("number", "name", ascending=False).first()
    except AnalysisException:
        return None


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest version that :func:`replace_table` wrote, or None."""
    last = _last_version(spark, folder)
    return spark.read.parquet(f"{folder}/data/{last.name}") if last else None


def read_stage(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Reload an earlier stage's output; a schema restores the column types of CSV stages."""
    r = spark.read
    if fmt == "csv":
        r = r.option("header", True)
        if schema is not None:
            r = r.schema(schema)
        return r.csv(path)
    return r.parquet(path)


def write_stats_json(stats: DataFrame, path: str) -> None:
    """Write per-crop statistics as ONE JSON object ``{crop: {lag_1, ...}}``.

    ``stats`` has one row per crop (a bounded list), so the object is built by one
    global aggregate into a single row and written as a single text file.
    """
    entry = F.struct(F.col("crop"), F.struct(*[F.col(f).cast("double").alias(f) for f in STAT_FIELDS]))
    obj = stats.agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("value"))
    obj = obj.select(F.coalesce(F.col("value"), F.lit("{}")).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)


def read_stats_json(spark: SparkSession, path: str) -> DataFrame:
    """Load the statistics object back into rows; a missing path gives no rows."""
    try:
        raw = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], STATS_SCHEMA)
    parsed = raw.select(F.explode(F.from_json(F.col("value"), _STATS_MAP_TYPE)).alias("crop", "s"))
    return parsed.select("crop", *[F.col(f"s.{f}").alias(f) for f in STAT_FIELDS])

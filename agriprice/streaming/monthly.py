"""The monthly market price table, kept current as quote files arrive.

The stream cleans quotes and aggregates them with the plan of the batch job. Spark keeps each month's mergeable partial
aggregate (counts, means, squared deviations) as keyed state in a RocksDB store, so a new file costs its own rows and the months it
touches, whatever arrived before. Late quotes count in their own month: there is no watermark, and the state has one row per series and month.

A batch writes the new values of the months it changed; the latest value of each month is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriprice.operators.cleaning import clean_market_quotes
from agriprice.operators.monthly import QUOTE_KEYS, monthly_market_prices
from agriprice.session import run_folder
from agriprice.sources.readers import MARKET_QUOTE_COLUMNS, table_path
from agriprice.streaming import files

QUOTE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MARKET_QUOTE_COLUMNS])
KEYS = [*QUOTE_KEYS, "date"]


def start_quote_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start keeping the monthly table at ``out_dir``; returns the StreamingQuery."""
    quotes = clean_market_quotes(files.read_files(spark, source, QUOTE_SCHEMA, fmt, max_files_per_trigger))
    with files.state_on_disk(spark):
        return files.start(monthly_market_prices(quotes).writeStream.outputMode("update"),
                           lambda changed, batch_id: files.write_batch(changed, batch_id, out_dir), checkpoint, available_now)


def read_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as of the last finished batch."""
    changes = spark.read.parquet(out_dir)
    values = [c for c in changes.columns if c not in (*KEYS, "batch_id")]
    latest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*KEYS, "latest.*")


def live_monthly_prices(spark: SparkSession, tables_dir: str, source: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Stream the quote table into the monthly table until all files are read; return the table."""
    run_dir = run_dir or run_folder(spark, "live_monthly_prices")
    start_quote_stream(spark, source or table_path(tables_dir, "market_quotes"), f"{run_dir}/changes", f"{run_dir}/checkpoint").awaitTermination()
    return read_monthly(spark, f"{run_dir}/changes")

"""Continuous scoring of price requests arriving as files.

Source: a file stream of request rows (Parquet, or CSV with the request
schema). Each micro-batch is scored with the same plan as the batch job
(:func:`agriprice.plans.requests.score_requests_frame`), with models, catalog,
statistics and seasonal factors as static inputs.

Exactly one response per request, across stops and restarts:

* the stream's checkpoint records which files each batch read, so a restart
  resumes after the last committed batch and re-runs an uncommitted one with
  the same batch id and the same files;
* a batch writes its responses into its own partition (``batch_id=N``) with
  dynamic partition overwrite, so re-running it replaces, never duplicates;
* redelivered copies are dropped by keyed state: the stream remembers every
  ``request_id`` in a RocksDB store, so a batch costs the same however many
  responses were written before. No watermark is used: late rows are scored like
  any other. The store holds one id per request and lies on disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agriprice.operators.advice import DEFAULT_AS_OF
from agriprice.plans import requests as request_jobs
from agriprice.session import run_folder
from agriprice.sources.readers import table_path
from agriprice.streaming import files

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("crop_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def start_request_stream(spark: SparkSession, tables_dir: str, source: str, out_dir: str,
                         checkpoint: str, as_of: dt.date = DEFAULT_AS_OF, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming scorer; returns the StreamingQuery."""
    # Static inputs are built once: statistics checkpointed, models broadcast once.
    ctx = request_jobs.scoring_context(spark, tables_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(request_jobs.score_requests_frame(batch.sparkSession, tables_dir, batch, as_of, ctx=ctx), batch_id, out_dir)

    once = files.read_files(spark, source, REQUEST_SCHEMA, fmt, max_files_per_trigger).dropDuplicates(["request_id"])
    with files.state_on_disk(spark):
        return files.start(once.writeStream, process, checkpoint, available_now)


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The response table written by the stream (one row per request)."""
    return spark.read.parquet(out_dir).select(*request_jobs.RESPONSE_COLUMNS)


def score_request_stream(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         source: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Stream the request table through the scorer until all input is processed; return the responses."""
    run_dir = run_dir or run_folder(spark, "request_stream")
    source = source or table_path(tables_dir, "price_requests")
    q = start_request_stream(spark, tables_dir, source, f"{run_dir}/responses", f"{run_dir}/checkpoint", as_of)
    q.awaitTermination()
    return read_responses(spark, f"{run_dir}/responses")

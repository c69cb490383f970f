"""What the streams share: sources of files, keyed state on disk, and output that a repeated batch replaces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Write what a batch changed, not the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their keyed state in RocksDB, outside the executors' heap."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def stream_path(source: str) -> str:
    """A file stream watches a folder or a glob; a single table file becomes a one-file glob."""
    path = source.rstrip("/")
    folder, _, name = path.rpartition("/")
    if name.endswith((".parquet", ".csv")) and not any(ch in name for ch in "*?[{"):
        return f"{folder}/[{name[0]}]{name[1:]}"
    return source


def read_files(spark: SparkSession, source: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files as they arrive in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = stream_path(source)
    return reader.option("header", True).csv(source) if fmt == "csv" else reader.parquet(source)


def write_batch(df: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write a batch as its own partition; the same batch run again after a failure replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(out_dir))


def start(writer: DataStreamWriter, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands every batch to ``process``: until all files are read, or for good."""
    writer = writer.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

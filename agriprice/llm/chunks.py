"""Corpus-wide lookups without broadcasts: chunks of documents ask, shards of the key space answer.

A chunk is a run of whole documents of bounded size, packed into one row. Each chunk
sends its distinct 64-bit keys, once each and pre-counted, to the shards that own
them; a shard sees every chunk's counts of its keys and sends one value per key back.
Neither a task nor the driver ever holds all keys of the corpus, and a key that is in
every document reaches its shard only once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.session import run_folder

CHUNK_BYTES = 16 << 20
_REQUEST = "kind int, shard int, chunk long, keys binary, counts binary"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later jobs reread the files after the loss of an executor instead of computing them again.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack(docs: DataFrame, job: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Documents (with a ``text`` column) as chunks: ``chunk`` long, ``docs`` binary."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, number = TaskContext.get().partitionId(), [], 0, 0

        def close() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
                for b in held:
                    out.write_batch(b)
            return pa.record_batch({"chunk": pa.array([part << 32 | number], pa.int64()),
                                    "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            lengths = np.diff(_offsets(batch.column("text"))) + 64
            ends, start = np.cumsum(lengths), 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + chunk_bytes - size, "right")))
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1] - done)
                start = end
                if size >= chunk_bytes or start < len(batch):
                    yield close()
                    held, size, number = [], 0, number + 1
        if held:
            yield close()

    return stored(docs.mapInArrow(packed, "chunk long, docs binary"), job)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)


def unpack(blob: bytes) -> pa.Table:
    with pa.ipc.open_stream(blob) as source:
        return source.read_all()


def shard_bits(chunks: DataFrame) -> int:
    """Bits of the key that name its shard: about one shard for every two chunks."""
    return min(16, max(3, (chunks.count() // 2).bit_length()))


def ask(chunks: DataFrame, bits: int,
        keys_of: Callable[[pa.Table], dict[int, tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """One row per chunk, kind of key and shard with the chunk's sorted keys and their counts.

    ``keys_of`` gives sorted distinct keys and counts per kind; the top ``bits`` of a key name its shard.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, blob in zip(batch.column("chunk").to_pylist(), batch.column("docs"), strict=True):
                yield from _requests(chunk, bits, keys_of(unpack(blob.as_py())))

    return chunks.mapInArrow(asked, _REQUEST)


def ask_further(chunks: DataFrame, answers: DataFrame, bits: int,
                keys_of: Callable[[pa.Table, dict], dict[int, tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Like ``ask``, for keys that depend on the answers to earlier ones."""

    def asked(docs: pa.Table, got: pa.Table) -> pa.Table:
        keys = keys_of(unpack(docs.column("docs")[0].as_py()), _known(got))
        return pa.Table.from_batches(_requests(docs.column("chunk")[0].as_py(), bits, keys))

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(asked, _REQUEST)


def _requests(chunk: int, bits: int, found: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for kind, (keys, counts) in found.items():
        cuts = _cuts(keys, bits)
        parts = list(zip(cuts[:-1], cuts[1:], strict=True))
        yield pa.record_batch({
            "kind": pa.array([kind] * len(parts), pa.int32()),
            "shard": pa.array(range(len(parts)), pa.int32()),
            "chunk": pa.array([chunk] * len(parts), pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
        })


def _cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    bounds = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def merged(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The requests of one shard: each chunk's keys, and all distinct keys with total counts."""
    from agriprice.llm.words import tally

    asked = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    counts = [np.frombuffer(c.as_py(), np.uint32).astype(np.int64) for c in table.column("counts")]
    return asked, *tally(np.concatenate(asked), np.concatenate(counts))


def answer(requests: DataFrame, values_of: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]]) -> DataFrame:
    """Answer every request: one row per kind, shard and chunk with ``values`` in the order of its keys.

    ``values_of(kind, keys, counts)`` gives a value for each distinct key of a shard, and totals of the shard
    that every chunk gets to know.
    """

    def answered(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        asked, keys, counts = merged(table)
        values, totals = values_of(kind, keys, counts)
        return pa.table({
            "kind": table.column("kind"), "shard": table.column("shard"), "chunk": table.column("chunk"),
            "values": pa.array([values[np.searchsorted(keys, k)].tobytes() for k in asked], pa.binary()),
            "totals": pa.array([totals] * len(asked), pa.list_(pa.int64())),
        })

    return requests.groupBy("kind", "shard").applyInArrow(
        answered, "kind int, shard int, chunk long, values binary, totals array<long>")


def deliver(chunks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, dict], pa.Table], schema: str) -> DataFrame:
    """Hand each chunk its documents with the values of its keys: ``{kind: (value bytes, summed totals)}``."""

    def delivered(docs: pa.Table, got: pa.Table) -> pa.Table:
        return work(unpack(docs.column("docs")[0].as_py()), _known(got))

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(delivered, schema)


def _known(got: pa.Table) -> dict[int, tuple[bytes, np.ndarray]]:
    by_kind: dict[int, list] = {}
    for r in sorted(got.select(["kind", "shard", "values", "totals"]).to_pylist(), key=lambda r: (r["kind"], r["shard"])):
        by_kind.setdefault(r["kind"], []).append((r["values"], r["totals"]))
    return {k: (b"".join(v for v, _ in rows), np.sum([t for _, t in rows], axis=0)) for k, rows in by_kind.items()}


def split_of(doc_id: str, parts: int):
    """Column: crc32 of the id as text modulo ``parts``, the fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts

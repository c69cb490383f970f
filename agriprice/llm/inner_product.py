"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length into buckets of equal size. A bucket's longest vector and a query's k-th best product so
far give the smallest cosine that could still matter there. Above 1 the bucket is left out. Otherwise a high bound prunes by
coordinates (each strong coordinate of the query limits the matching coordinate of a candidate) and a low one by length;
what remains is verified by its whole product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
GROUP_BUCKETS = 16
GROUP_BLOCKS = 16
COORDINATE_COSINE = 0.6
STRONG_COORDINATES = 4


def _pack(vectors: DataFrame, rows: int, job: str) -> DataFrame:
    """Vectors sorted by falling length, as blocks of at most ``rows`` in one row each.

    ``place`` numbers the ranges of lengths from the longest on, each of about ``rows`` vectors.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.array([TaskContext.get().partitionId()], pa.int32())
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                values = part.column("vector")
                sizes = values.value_lengths().to_numpy()
                matrix = np.zeros((len(part), int(sizes.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
                yield pa.record_batch({
                    "place": place, "longest": part.column("norm")[:1], "ids": pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()),
                    "data": pa.array([matrix.tobytes()], pa.binary()), "width": pa.array([matrix.shape[1]], pa.int32())})

    count = vectors.count()
    return stored(vectors.repartitionByRange(max(1, -(-count // rows)), F.desc("norm"), "vec_id")
                  .sortWithinPartitions(F.desc("norm"), "vec_id")
                  .mapInArrow(packed, "place int, longest double, ids binary, data binary, width int"), job)


def _unpack(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    out = np.zeros((len(ids), width), np.int64)
    out[:, : row["width"]] = np.frombuffer(row["data"], np.int64).reshape(len(ids), row["width"])
    return ids, out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point only where it holds every sum exactly."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[-1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int, bound: np.ndarray):
        self.k, self.bound = k, bound.copy()
        self.scores, self.ids = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n

    def add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bound[i]
        ids, scores = np.concatenate((self.ids[i], ids[good])), np.concatenate((self.scores[i], scores[good]))
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[i], self.scores[i] = ids[order], scores[order]
        if len(order) == self.k:
            self.bound[i] = max(self.bound[i], scores[order[-1]])


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Offer a bucket (sorted by falling length) to every query that it can still improve."""
    lengths, strengths = np.sqrt((vectors.astype(float) ** 2).sum(1)), np.sqrt((queries.astype(float) ** 2).sum(1))
    bound = best.bound / np.maximum(strengths * lengths[0], 1e-300) * (1 - 1e-9) if lengths[0] else np.where(best.bound > 0, 2.0, -1.0)
    by_length = np.flatnonzero((bound <= 1) & (bound < COORDINATE_COSINE))
    if len(by_length):
        need = np.where(best.bound[by_length] > 0, best.bound[by_length] / np.maximum(strengths[by_length], 1e-300) * (1 - 1e-9), -1)
        reach = np.searchsorted(-lengths, -need, "right")
        products = _products(queries[by_length], vectors[: int(reach.max())])
        for row, i, n in zip(products, by_length, reach, strict=True):
            other = np.flatnonzero((row[:n] >= best.bound[i]) & (ids[:n] != query_ids[i]))
            best.add(i, ids[other], row[other])
    unit = vectors / np.maximum(lengths, 1e-300)[:, None] if len(by_length) < len(queries) else None
    for i in np.flatnonzero((bound <= 1) & (bound >= COORDINATE_COSINE)):
        q = queries[i] / strengths[i]
        strong = np.argsort(-np.abs(q))[:STRONG_COORDINATES]
        slack = np.sqrt((1 - bound[i] ** 2) * np.maximum(0, 1 - q[strong] ** 2)) + 1e-9
        # A unit vector with a cosine of at least the bound lies within these limits, unless it is nearer to the query.
        low = np.where(q[strong] <= -bound[i], -1.0, q[strong] * bound[i] - slack)
        high = np.where(q[strong] >= bound[i], 1.0, q[strong] * bound[i] + slack)
        kept = np.flatnonzero(((unit[:, strong] >= low) & (unit[:, strong] <= high)).all(1) & (ids != query_ids[i]))
        best.add(i, ids[kept], _products(queries[i: i + 1], vectors[kept])[0])


def top_products(vectors: DataFrame, query: str, k: int = 5, job: str = "top-products") -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows.

    ``vectors`` has distinct ``vec_id`` and ``vector`` (array of long); ``query`` is the condition that makes a row a
    query. Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``; fewer rows than ``k`` give all of
    them. Null vectors take no part, shorter vectors count as padded with zeros, and an empty table gives no rows.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors = stored(vectors.where("vector is not null").select("vec_id", "vector", norm.alias("norm"), F.expr(query).alias("query")), job)
    # The longest vectors are part 0; groups of neighbouring buckets follow.
    buckets = _pack(vectors, BUCKET_ROWS, job).withColumn("part", F.ceil(F.col("place") / GROUP_BUCKETS).cast("int"))
    asked = _pack(vectors.where("query"), QUERY_ROWS, job).withColumns({
        "block": F.xxhash64("ids"), "slice": F.floor(F.col("place") / GROUP_BLOCKS).cast("int")})

    def work(found: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        rows = sorted(found.to_pylist(), key=lambda r: -r["longest"])
        for block in queries.to_pylist() if rows else []:
            width = max([block["width"], *(r["width"] for r in rows)])
            query_ids, matrix = _unpack(block, width)
            least = dict(block["bounds"] or [])
            best = Best(len(query_ids), k, np.array([least.get(i, -(2**62)) for i in query_ids.tolist()], np.int64))
            for r in rows:
                search_bucket(*_unpack(r, width), query_ids, matrix, best)
            for q, ids, scores in zip(query_ids.tolist(), best.ids, best.scores, strict=True):
                out["query_id"] += [q] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += scores.tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    def searched(blocks: DataFrame) -> DataFrame:
        """Query blocks against the buckets of their ``part``; a part is copied once for each slice of blocks that needs it."""
        near = buckets.join(blocks.select("part", F.col("slice").alias("asker")).distinct(), "part")
        return near.groupBy("part", "asker").cogroup(blocks.groupBy("part", "slice")).applyInArrow(work, "query_id long, vec_id long, score long")

    best = stored(searched(asked.withColumns({"part": F.lit(0), "bounds": F.lit(None).cast("map<long,long>")})), job)
    last = buckets.agg(F.max("part")).first()[0]
    if last:
        best = best.union(searched(stored(_open_parts(asked, buckets, best, k, last), job)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _open_parts(asked: DataFrame, buckets: DataFrame, best: DataFrame, k: int, last: int) -> DataFrame:
    """Query blocks, once for each later part whose longest vector can still improve one of their queries.

    ``bounds`` holds the k-th best product so far of each query that has as many.
    """
    least = best.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    known = F.when(F.col("least").isNotNull(), F.struct("query_id", "least"))
    need = F.coalesce(F.when(F.col("strength") > 0, F.col("least") / F.col("strength")), F.lit(-1.0))
    bounds = (asked.select("block", "ids", "data").mapInArrow(_owners, "block long, query_id long, strength double")
              .join(least, "query_id", "left").groupBy("block")
              .agg(F.map_from_entries(F.collect_list(known)).alias("bounds"), F.min(need).alias("need")))
    reach = buckets.where("part > 0").groupBy("part").agg(F.max("longest").alias("reach"))
    open_ = (bounds.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(last)))).join(reach, "part")
             .where(F.col("reach") * (1 + 1e-9) >= F.col("need")).select("block", "part", "bounds"))
    return asked.join(open_, "block")


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            values = np.frombuffer(row["data"], np.int64).reshape(len(ids), len(row["data"]) // 8 // len(ids)).astype(float)
            yield pa.record_batch({"block": np.full(len(ids), row["block"]), "query_id": ids, "strength": np.sqrt((values**2).sum(1))})


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest products of every fiftieth embedding with all others, on components in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors.select("vec_id", F.when(fit, whole).alias("vector")), "vec_id % 50 = 0")

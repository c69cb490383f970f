"""Document quality by a regularised quadratic discriminant.

Each text becomes ten transformed statistics. Every class has its own mean and a covariance shrunk
towards its diagonal; a document's score compares its Mahalanobis log-densities under both classes, computed
with Cholesky factors that are inverted once. Class moments are sums over all labelled training rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriprice.llm import words as wd
from agriprice.llm.chunks import split_of, stored

STATISTICS = ("size", "word_length", "letters", "capitals", "digits", "marks", "lines", "distinct_words",
              "distinct_runs", "repeats")
SHRINKAGE = 0.1
_CLASS = np.zeros((5, 256), np.int64)
_CLASS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASS[1, 65:91] = 1
_CLASS[2, 48:58] = 1
_CLASS[3, [b for b in range(33, 127) if not chr(b).isalnum()]] = 1
_CLASS[4, 10] = 1


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, on logarithmic and log-odds scales; empty texts read as neutral shares."""
    out = []
    for _, data, offsets in wd.blocks(texts):
        starts, ends, at = wd.word_bounds(data, offsets)
        words, size, n = wd.word_hashes(data, starts, ends), np.diff(offsets), np.diff(at)
        per_text = lambda x, cut: np.diff(np.concatenate(([0], np.cumsum(x)))[cut])
        shares = [(per_text(c[data], offsets), size) for c in _CLASS]
        distinct = [(np.zeros(len(n)), np.maximum(0, n - k + 1)) for k in (1, 3)]
        for k, (found, _) in zip((1, 3), distinct, strict=True):
            runs = wd.grams(words, k)
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                if b - a >= k:
                    run = np.sort(runs[a: b - k + 1])
                    found[i] = 1 + np.count_nonzero(run[1:] != run[:-1])
        same = np.zeros(len(words), np.int64)
        same[1:] = words[1:] == words[:-1]
        shares += [*distinct, (per_text(same, at), n)]
        odds = [np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5)) for part, whole in shares]
        out.append(np.stack([np.log1p(size), np.log1p(per_text(ends - starts, at) / np.maximum(n, 1)), *odds], 1))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's ``x`` (array of double)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "x": pa.array(list(x), pa.list_(pa.float64()))})

    return docs.select("doc_id", "text").mapInArrow(measured, "doc_id long, x array<double>")


class Discriminant:
    """Class densities from moments: ``{label: (rows, sums, sums of products)}``."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        self.total = sum(m[0] for m in moments.values())
        self.share = moments[1][0] / self.total if 1 in moments else 0.5 if not moments else 0.0
        self.classes = {}
        for label, (n, sums, products) in moments.items():
            mean = sums / n
            covariance = products / n - np.outer(mean, mean)
            spread = np.maximum(np.diag(covariance), 1e-4)
            covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(spread) + 1e-4 * np.eye(len(mean))
            factor = np.linalg.cholesky(covariance)
            self.classes[label] = (np.log(n / self.total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Evidence for class 1 per statistic, from 0 to 1; one known class gives a constant score."""
        if len(self.classes) < 2:
            return np.full(len(x), self.share)
        density = {c: base - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for c, (base, mean, inverse) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / len(STATISTICS), -700, 700)))


def fit_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all rows of ``measured`` that have a label 0 or 1 (``doc_id``, ``quality``)."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = F.col("x")
    rows = (measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").groupBy("quality")
            .agg(F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
                 *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect())
    moments = {}
    for r in rows:
        products = np.zeros((d, d))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        moments[int(r.quality)] = r.n, np.array([r[f"s{i}"] for i in range(d)]), products
    return Discriminant(moments)


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``measured`` with ``score`` (0 to 1, higher for class 1) and ``predicted`` (1 from 0.5 on) in place of ``x``."""
    kept = [c for c in measured.columns if c != "x"]

    schema = T.StructType([*measured.select(kept).schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            score = model.score(x)
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  names=[*kept, "score", "predicted"])

    return measured.mapInArrow(scored, schema)


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from the labels of two thirds of them."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    measured = stored(with_statistics(docs), "quality").withColumn("held_out", split_of("doc_id", 3) == 1)
    model = fit_quality(measured.where("not held_out"), labels)
    return score_quality(measured.select("doc_id", "held_out", "x"), model)

"""Whitening of embeddings by the leading components of their covariance.

The covariance is added up on the executors; only sums of fixed size (one matrix of the vectors' length squared) reach
the driver. There, inertia counts cut the top of the spectrum into intervals of few eigenvalues. In each interval a contour integral
of shifted solves (FEAST) filters random vectors down to the interval's eigenvectors, and Rayleigh-Ritz extracts them. The
counts tell when none is missing.

Vectors that are null, empty, of another length than most, or hold null or non-finite entries take no part; they neither
count nor get a result. Repeated rows count each time. Without spread there are no components, and no rows come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERVAL_COMPONENTS = 8
QUADRATURE_NODES = 8


# Sums over all vectors ---------------------------------------------------------------------------


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has the most common length and only finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    vectors = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    common = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size(column) == common.length) if common else vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows, whole numbers as long and all others as double."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows.astype(np.int64 if rows.dtype.kind == "i" else np.float64, copy=False)


def _added(vectors: DataFrame, column: str, part_of: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray | None:
    """Sum of ``part_of(vectors as rows)``, in long if ``whole``, added up per task and then in two steps."""
    kind = np.int64 if whole else np.float64

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in parts:
            held = part if held is None else held + part
        if held is not None:
            yield pa.record_batch({"part": pa.array([held.tobytes()], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part_of(_matrix(b.column(column))) for b in batches if len(b))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(p.as_py(), kind) for b in batches for p in b.column("part"))

    parts = vectors.select(column).mapInArrow(first, "part binary")
    few = parts.repartition(16).mapInArrow(further, "part binary").repartition(1).mapInArrow(further, "part binary").first()
    return np.frombuffer(few.part, kind) if few else None


def _sums(vectors: DataFrame, column: str) -> np.ndarray | None:
    kind = vectors.schema[column].dataType.elementType
    return _added(vectors, column, lambda rows: rows.sum(axis=0), isinstance(kind, T.IntegralType))


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance (divisor ``count``) of a column of vectors, centred before multiplying."""

    def spread(rows: np.ndarray) -> np.ndarray:
        centred = rows.astype(np.float64) - mean
        return centred.T @ centred

    return _added(vectors, column, lambda rows: spread(rows).ravel()).reshape(len(mean), -1) / count


# Eigenvalues in intervals ------------------------------------------------------------------------


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a symmetric matrix after Householder reflections."""
    a = matrix.copy()
    beside = np.zeros(max(len(a) - 1, 0))
    for i in range(len(a) - 1):
        v = a[i + 1:, i].copy()
        beside[i] = np.linalg.norm(v)
        v[0] += np.copysign(beside[i], v[0])
        length = np.linalg.norm(v)
        if length and len(v) > 1:
            v /= length
            rest = a[i + 1:, i + 1:]
            w = rest @ v
            w -= v * (v @ w)
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(a).copy(), beside ** 2


def _inertia(tridiagonal: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted matrix."""
    diagonal, beside = tridiagonal
    above, pivot = 0, 1.0
    for i, d in enumerate(diagonal):
        pivot = d - shift - (beside[i - 1] / pivot if i else 0.0)
        pivot = pivot or -np.finfo(float).tiny ** 0.5
        above += pivot > 0
    return above


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    at, weight = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    turn = np.exp(0.5j * np.pi * (at + 1))  # nodes on the upper half circle; the lower half mirrors them
    tolerance = 64 * size * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    rng, columns = np.random.default_rng(1), min(size, 2 * count + 4)
    held = rng.standard_normal((size, columns))
    while True:
        for _ in range(8):
            if columns < size:  # a basis of the whole space needs no filter
                held = sum(w * (radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, held)).real
                           for t, w in zip(turn, weight, strict=True))
            basis = np.linalg.qr(held)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            held = basis @ mixed
            inside = (values > low) & (values <= high)
            off = np.linalg.norm(matrix @ held[:, inside] - held[:, inside] * values[inside], axis=0)
            if inside.sum() == count and (off <= tolerance).all():
                return held[:, inside]
        if columns == size:  # an eigenvalue on the border: rounding decides on which side it counts
            return held[:, np.argsort(np.abs(values - middle))[:count]]
        columns = min(size, 2 * columns)
        held = np.hstack([held, rng.standard_normal((size, columns - held.shape[1]))])


def leading_components(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns; zeros are left out."""
    counts = _tridiagonal(matrix)
    top = 1.01 * np.abs(matrix).sum(axis=1).max()
    nothing = len(matrix) * np.finfo(float).eps * top
    if not top or not (wanted := min(components, _inertia(counts, nothing))):
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, missed = nothing, top
    while _inertia(counts, low) > wanted + INTERVAL_COMPONENTS // 2 and missed - low > nothing:
        cut = (low + missed) / 2
        low, missed = (cut, missed) if _inertia(counts, cut) >= wanted else (low, cut)
    waiting, found = [(low, top)], []
    while waiting:
        a, b = waiting.pop()
        held = _inertia(counts, a) - _inertia(counts, b)
        if held > INTERVAL_COMPONENTS and b - a > nothing:
            waiting += [(a, (a + b) / 2), ((a + b) / 2, b)]
        elif held:
            found.append(_in_interval(matrix, a, b, held))
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ mixed[:, order]


# The operator ------------------------------------------------------------------------------------


@dataclass
class Whitening:
    """What whitening learnt: number of vectors, sum of each dimension, leading variances with their axes, all variance."""
    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float

    def apply(self, vectors: DataFrame, column: str, name: str = "whitened") -> DataFrame:
        """Add each vector's whitened components as an array."""
        mean, scaled = self.sums / max(self.count, 1), self.axes / np.sqrt(self.variances)
        vectors = vectors.drop(name)
        schema = vectors.withColumn(name, F.array().cast("array<double>")).schema

        def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                values = (_matrix(b.column(column)).astype(np.float64) - mean) @ scaled if len(b) else np.zeros((0, 1))
                ends = pa.array(np.arange(len(b) + 1) * values.shape[1], pa.int32())
                yield b.append_column(name, pa.ListArray.from_arrays(ends, pa.array(values.ravel())))

        return vectors.mapInArrow(whitened, schema)

    def explained(self) -> Column:
        """Share of all variance per component, as an array."""
        return F.array(*[F.lit(float(v / self.total)) for v in self.variances]).cast("array<double>")


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Learn from every row of ``vectors`` (see :func:`usable`)."""
    sums = _sums(vectors, column)
    if sums is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    count = vectors.count()
    spread = covariance(vectors, column, sums / count, count)
    return Whitening(count, sums, *leading_components(spread, components), float(np.trace(spread)))


def identity_error(whitened: DataFrame, column: str, count: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    mean = _sums(whitened, column) / count
    return float(np.abs(covariance(whitened, column, mean, count) - np.eye(len(mean))).max())

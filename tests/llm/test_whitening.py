"""Whitening: components equal a dense eigensolver's, and unusable rows stay out."""

import numpy as np
import pytest

from agriprice.llm import whitening


@pytest.mark.parametrize("shape", ["spread", "steep", "twins", "equal", "flat"])
@pytest.mark.parametrize("size", [1, 3, 40])
def test_leading_components_equal_a_dense_solver(shape, size):
    r = np.random.default_rng(size)
    rows = r.standard_normal((3 * size, size)) * np.geomspace(1, 1e-5 if shape == "steep" else 0.1, size)
    if shape == "twins":
        rows[:, size // 2:] = rows[:, : size - size // 2]
    matrix = {"equal": 3 * np.eye(size), "flat": np.zeros((size, size))}.get(shape, rows.T @ rows / len(rows))
    values, axes = whitening.leading_components(matrix, 8)
    dense = np.linalg.eigvalsh(matrix)[::-1]
    positive = int((dense > 1e-12 * max(dense[0], 1e-300)).sum())
    assert len(values) == min(8, positive)
    assert np.allclose(values, dense[: len(values)], rtol=1e-9, atol=1e-14)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-12) and np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    r = np.random.default_rng(3)
    rows = r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) + 1e5
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    data = [(i, v, "x", 1) for i, v in enumerate([*rows.tolist(), rows[0].tolist(), *odd])]
    df = spark.createDataFrame(data, "id long, v array<double>, whitened string, part int").repartition(5)
    good = whitening.usable(df, "v")
    model = whitening.fit(good, "v", 4)
    out = model.apply(good, "v")
    assert out.count() == model.count == 301
    assert whitening.identity_error(out, "whitened", model.count) < 1e-6
    got = {x.id: x.whitened for x in out.collect()}
    assert got[0] == pytest.approx(got[300])
    fitted = np.array([*rows, rows[0]])
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for j in range(4):
        expected = (fitted - fitted.mean(axis=0)) @ axes[:, -1 - j] / np.sqrt(values[-1 - j])
        mine = np.array([got[i][j] for i in range(301)])
        assert np.allclose(np.abs(mine), np.abs(expected), atol=1e-6)


def test_tables_without_spread_have_no_components(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, None)]):
        good = whitening.usable(spark.createDataFrame(rows, "id long, v array<double>"), "v")
        assert len(whitening.fit(good, "v").variances) == 0

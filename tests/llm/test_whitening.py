"""Spectrum slicing and whitened components."""

from __future__ import annotations

import math

import numpy as np
import pytest

from snaplake.llm import whitening as W


def covariance_with(values: list[float], seed: int) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9, 4, 1, 0.5], [5, 5, 5, 1, 1, 0.1], [1e6, 1.0001, 1, 1e-3], [3, 2, 0, 0], [2.0], [0.0, 0.0],
    list(np.linspace(1, 2, 40)), [7] * 12, [1 + 1e-13, 1, 0.5]])
def test_leading_components_are_the_eigenvectors(values):
    matrix = covariance_with(values, len(values))
    got, vectors = W.leading_components(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    kept = int((expected > 1e-12 * max(values)).sum())
    assert len(got) == min(32, kept)
    assert np.allclose(got, expected[:len(got)], rtol=1e-9, atol=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * got).max(initial=0) <= 1e-12 * max(values)


def test_counts_of_eigenvalues_above_a_shift():
    matrix = covariance_with([3, 2, 2, 1, 0, -1, -4], 1)
    assert [W.count_above(matrix, s) for s in (3.1, 2.5, 1.5, 0.5, -0.5, -2, -5)] == [0, 1, 3, 4, 5, 6, 7]
    # Zeros on the diagonal need pivots of two by two.
    assert W.count_above(np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]]), 0.0) == 1


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((700, 5)) @ rng.standard_normal((5, 5)) + 3
    data[3] *= 1e4
    rows = [(i, [float(v) for v in row], "x") for i, row in enumerate(data)]
    rows += [rows[0], (900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], ""), (902, [math.nan] * 5, ""),
             (903, [math.inf] * 5, ""), (904, [1.0], ""), (905, [], ""), (None, [0.0] * 5, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    got = W.whiten(W.fixed_point(table), 3).collect()

    used = [r for r in rows if r[0] is None or r[0] < 900]
    x = [[math.floor(64 * c) + 1_000_000 for c in r[1]] for r in used]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    centred = np.array([[(n * v - s) / n for v, s in zip(row, sums, strict=True)] for row in x])
    spread = centred.T @ centred / n
    values, vectors = np.linalg.eigh(spread)
    assert len(got) == 3 * n and {r.n for r in got} == {n}
    assert {(r.vec_id, int(r.deviation)) for r in got} == {
        (r[0], sum((n * v - s) ** 2 for v, s in zip(row, sums, strict=True)))
        for r, row in zip(used, x, strict=True)}
    for component in (1, 2, 3):
        mine = {r.vec_id: r for r in got if r.component == component}
        expected = centred @ vectors[:, -component] / math.sqrt(values[-component])
        sign = np.sign(expected[3] * mine[3].whitened)
        for r, value in zip(used, expected, strict=True):
            assert math.isclose(mine[r[0]].whitened, sign * value, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(mine[3].explained, values[-component] / values.sum(), rel_tol=1e-6)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-6


def test_vectors_that_do_not_vary_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert W.whiten(W.fixed_point(spark.createDataFrame(rows, schema))).collect() == []

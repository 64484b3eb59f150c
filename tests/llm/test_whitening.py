"""Components agree with numpy's, exact parts with whole-number arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from kassa.llm import whitening


def test_polynomial_and_roots_are_exact(spark):
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)  # rows at right angles, length 3
    matrix = np.zeros((5, 5), object)
    matrix[:3, :3] = turn.T @ np.diag(np.array([7, 7, 5], object)) @ turn
    matrix[3, 3] = 2
    got = whitening.characteristic_polynomial(spark, matrix)
    want = [1]
    for root in (63, 63, 45, 2, 0):
        want = [a - root * b for a, b in zip([0, *want], [*want, 0])]
    assert got == want
    assert whitening.largest_roots(got, 9) == [63, 63, 45, 2]
    assert [whitening.roots_above(got, x) for x in (0, 2, 44, 45, 62, 63)] == [4, 3, 3, 2, 2, 0]
    vectors = whitening.eigenvectors(matrix, [Fraction(x) for x in (63, 63, 45, 2)])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [63, 63, 45, 2], atol=1e-12)


def test_components_agree_with_numpy(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(0.1, 0.3, (400, 6)) @ draw.normal(0, 1, (6, 6))
    vectors[50:150] = vectors[50]  # equal vectors count once
    odd = [(1000, None, 1), (1001, [float("nan")] * 6, 1), (1002, [None] * 6, 1), (1003, [], 1),
           (1004, [float("-inf")] * 6, 1), (1005, [1.0, 2.0], 1), (7, vectors[7].tolist(), 1)]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<double>, n int")
    rows = whitening.whitened_components(frame).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (whole - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert len(rows) == 4 * 401 and {r["n"] for r in rows} == {n}
    got = np.zeros((400, 4))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == ((n * whole[r["vec_id"]] - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
        assert r["identity_error"] < 1e-9
    sign = np.sign((got * want).sum(0))
    assert np.allclose(got, want * sign, atol=1e-8)


def test_flat_vectors_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 1.0, 0.0]), (2, [2.0, 2.0, 0.0]), (2, [2.0, 2.0, 0.0])],
                                  "vec_id long, embedding array<float>")
    rows = whitening.whitened_components(frame).collect()
    assert [(r["vec_id"], r["component"], r["explained"]) for r in rows] == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]
    assert {round(abs(r["whitened"]), 12) for r in rows} == {1}
    for none in (frame.limit(0), frame.limit(1)):
        assert whitening.whitened_components(none).count() == 0


def test_products_of_huge_numbers():
    rows = np.array([[2**40, -(2**41)], [3, 5]])
    exact = rows.astype(object)
    assert (whitening._products(rows) == exact.T @ exact).all()

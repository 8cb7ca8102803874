"""Whitening against a full eigendecomposition, and what happens with odd rows."""

import numpy as np
import pytest

from tickwatch.llm.whitening import fit_whitening, whiten

DDL = "vec_id long, vector array<bigint>, whitened string"


def rows_of(matrix):
    return [(i, [int(x) for x in row], "mine") for i, row in enumerate(matrix)]


def by_decomposition(matrix, k):
    centred = matrix - matrix.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    return values[::-1][:k], (centred @ vectors[:, ::-1][:, :k]) / np.sqrt(values[::-1][:k])


@pytest.mark.parametrize(("d", "k"), [(40, 6), (12, 12), (3, 8)])
def test_whitened_vectors_equal_a_full_decomposition(spark, d, k):
    matrix = (np.random.default_rng(d).standard_normal((500, d)) * np.linspace(100, 300, d) + 1_000_000).astype(np.int64)
    vectors = spark.createDataFrame(rows_of(matrix), DDL).repartition(5)
    model = fit_whitening(vectors, components=k)
    values, want = by_decomposition(matrix.astype(float), min(k, d))
    got = np.array([r.whitened for r in whiten(vectors, model).orderBy("vec_id").collect()])
    assert model.sums == matrix.sum(axis=0).tolist() and model.n == 500
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert model.identity_error < 1e-10


def test_unusable_vectors_take_no_part(spark):
    odd = [(10, None), (11, []), (12, [1.0, None]), (13, [1.0, float("nan")]), (14, [float("inf"), 1.0]), (15, [1.0, 2.0, 3.0])]
    good = [(0, [1.0, 2.0]), (1, [3.0, 2.5]), (2, [3.0, 2.5]), (None, [0.0, 9.0])]
    vectors = spark.createDataFrame(odd + good, "vec_id long, vector array<double>")
    model = fit_whitening(vectors)
    assert model.n == 4 and len(model.variances) == 2 and abs(sum(model.explained) - 1) < 1e-12
    assert {r.vec_id for r in whiten(vectors, model).collect()} == {0, 1, 2, None}


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [5, 6]) for i in range(4)], "vec_id long, vector array<bigint>")
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id long, vector array<bigint>")
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 4
    assert len(fit_whitening(line).variances) == 1
    none = fit_whitening(same.limit(0))
    assert none.n == 0 and whiten(same, none).count() == 0


def test_equal_variances_are_resolved(spark):
    corners = np.array([[int(b) for b in f"{i:05b}"] for i in range(32)]) * 2 - 1
    vectors = spark.createDataFrame(rows_of(corners), DDL)
    model = fit_whitening(vectors, components=3)
    assert np.allclose(model.variances, 1) and model.identity_error < 1e-10

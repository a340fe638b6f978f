"""Whitening against an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np

from encore.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string")


def test_equals_an_eigendecomposition(spark):
    made = np.random.default_rng(1).standard_normal((200, 12)) @ np.diag(np.arange(1, 13)) + 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None] + [0.0] * 10, "x"), (903, [float("nan")] * 12, "x"), (904, [1.0], "x")]
    found = whitening.whiten(table(spark, rows + odd), 5).orderBy("vec_id", "component").toPandas()
    x = np.floor(made * 64)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    wanted = centred @ vectors[:, :5] / np.sqrt(values[:5])
    got = found.whitened.to_numpy().reshape(200, 5)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert np.allclose(found.explained[:5], values[:5] / values.sum(), rtol=1e-12)
    exact = [sum((200 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert found.deviation.to_list()[::5] == exact
    assert found.identity_error.max() < 1e-10 and set(found.n) == {200}


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0], "x") for i in range(4)]
    found = whitening.whiten(table(spark, rows), 3).collect()
    assert {r.component for r in found} == {1} and len(found) == 4
    assert abs(sum(r.whitened**2 for r in found) / 4 - 1) < 1e-12


def test_equal_vectors_and_empty_tables_give_nothing(spark):
    assert whitening.whiten(table(spark, [(i, [1.0, 2.0], "x") for i in range(3)])).collect() == []
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [(1, None, "x")])).collect() == []

"""Whitening of made-up vectors, against a general eigenvalue solver and exact sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwell.llm import whitening

RANDOM = np.random.default_rng(12)
MATRICES = {
    "random": RANDOM.normal(size=(300, 40)),
    "graded": RANDOM.normal(size=(300, 40)) * np.logspace(0, -6, 40),
    "equal values": np.vstack([np.eye(30)] * 3),
    "low rank": RANDOM.normal(size=(100, 5)) @ RANDOM.normal(size=(5, 40)),
    "repeated columns": np.repeat(RANDOM.normal(size=(200, 12)), 2, axis=1),
    "one column": RANDOM.normal(size=(9, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_equal_a_general_solver(name):
    centred = MATRICES[name] - MATRICES[name].mean(0)
    width = centred.shape[1]
    values, vectors = whitening.principal_directions(np.linalg.qr(np.vstack([centred, np.zeros((width, width))]), "r"), 32)
    wanted = np.linalg.svd(centred, compute_uv=False) ** 2
    assert len(values) == min(32, (wanted > 1e-20 * wanted[0]).sum())
    assert np.allclose(values, wanted[: len(values)], rtol=1e-11, atol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
    assert np.abs(centred.T @ (centred @ vectors) - vectors * values).max() < 1e-12 * values[0]


def test_whitened_vectors(spark):
    x = (RANDOM.normal(size=(500, 12)) @ RANDOM.normal(size=(12, 12)) * 100).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)]
    odd = [(900, None, 1.0), (901, [], 1.0), (902, [1, None], 1.0), (903, [5, 7], 1.0), (903, [5, 7], 1.0), (904, [5, 9], 1.0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, deviation double")
    found = {r["vec_id"]: r for r in whitening.whiten(vectors, 8).collect()}
    assert set(found) == {*range(500), 903, 904}
    white = np.array([found[i]["whitened"] for i in range(500)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-9 and found[0]["identity_error"] < 1e-9
    assert [int(found[i]["deviation"]) for i in range(500)] == ((500 * x - x.sum(0)) ** 2).sum(1).tolist()
    spread = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found[0]["explained"], spread[:8] / spread.sum())
    assert found[904]["n"] == 3 and found[904]["deviation"] == 16 and np.isclose(abs(found[904]["whitened"][0]), 2**0.5)


def test_large_squares_are_exact():
    assert [int(s.as_py()) for s in whitening._squares(np.array([[1 << 40, 3], [0, 1]]))] == [(1 << 80) + 9, 1]


def test_empty_table_and_odd_entries(spark):
    table = spark.createDataFrame([(1, [0.5, None]), (2, [float("nan")]), (3, None), (4, [0.5, -0.51])], "vec_id long, embedding array<float>")
    steps = table.select("vec_id", whitening.in_whole_steps("embedding").alias("x"))
    assert [r["x"] for r in steps.orderBy("vec_id").collect()] == [None, None, None, [1_000_032, 999_967]]
    assert whitening.whiten(steps.where(F.col("vec_id") > 4)).count() == 0
    assert whitening.whiten(steps).first()["whitened"] == []

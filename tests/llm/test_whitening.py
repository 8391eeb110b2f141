"""Whitening against a plain eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.llm.whitening import SCALE, fit, identity_error, principal_directions, whiten

RNG = np.random.default_rng(3)
WILKINSON = np.diag(np.abs(np.arange(-10, 11.0))) + np.eye(21, k=1) + np.eye(21, k=-1)
MATRICES = {
    "random": RNG.standard_normal((500, 40)),
    "steep": RNG.standard_normal((99, 30)) * 10.0 ** -np.arange(30),
    "close pairs": WILKINSON,
    "equal values": np.linalg.qr(RNG.standard_normal((99, 20)))[0],
    "copied columns": np.repeat(RNG.standard_normal((99, 8)), 3, axis=1),
    "few rows": RNG.standard_normal((4, 9)),
    "one column": RNG.standard_normal((9, 1)),
    "nothing": np.zeros((5, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_are_singular_vectors(name):
    matrix = MATRICES[name]
    triangle = np.linalg.qr(matrix, mode="r")
    size = matrix.shape[1]
    values, vectors = principal_directions(np.pad(triangle, ((0, size - len(triangle)), (0, 0))))
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (want > (size * np.finfo(float).eps) ** 2 * want.max()).sum()
    assert np.allclose(values, want[:len(values)], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    top = want.max(initial=1)
    assert np.allclose(matrix.T @ (matrix @ vectors) / top, vectors * values / top, atol=1e-13)


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, [float(x) for x in row], 1.0) for i, row in enumerate(RNG.standard_normal((400, 12)))]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    return spark.createDataFrame(rows + rows[:5] + [(*row, 1.0) for row in odd],
                                 "vec_id long, embedding array<double>, whitened double").repartition(5)


def test_whitened_rows_match_an_eigenvalue_decomposition(vectors):
    kept = vectors.where("vec_id < 900").orderBy("vec_id").toPandas()
    rows = np.floor(SCALE * np.array(kept["embedding"].tolist()))
    by = fit(vectors, 7)
    found = whiten(vectors, by)
    got = found.toPandas().sort_values("vec_id", ignore_index=True)
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :7]
    assert by.rows == 405 and got["vec_id"].tolist() == kept["vec_id"].tolist()
    assert np.allclose(np.abs(np.array(got["whitened"].tolist())), np.abs(want), atol=1e-9)
    assert np.allclose(by.explained, values[::-1][:7] / values.sum(), rtol=1e-9)
    whole = (len(rows) * rows - rows.sum(axis=0)).astype(int)
    assert [int(total) for total in got["deviation"]] == (whole ** 2).sum(axis=1).tolist()
    assert identity_error(found) < 1e-9


def test_without_variance_there_is_nothing_to_whiten(spark, vectors):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0])],
                                 "vec_id long, embedding array<double>")
    for table, rows in ((same, 3), (vectors.limit(0), 0), (vectors.where("vec_id >= 900"), 0)):
        by = fit(table)
        assert (by.rows, by.explained) == (rows, [])
        assert [row.whitened for row in whiten(table, by).collect()] == [[]] * rows
        assert identity_error(whiten(table, by)) == 0


def test_shorter_vectors_are_filled_with_zeros(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [0.0, 2.0]), (3, [])], "vec_id long, embedding array<double>")
    filled = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [0.0, 0.0])], table.schema)
    results = [{row.vec_id: np.abs(row.whitened) for row in whiten(t, fit(t)).collect()} for t in (table, filled)]
    assert all(np.allclose(results[0][i], results[1][i]) for i in (1, 2, 3))

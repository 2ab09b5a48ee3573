"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import queries, whitening


@pytest.fixture(scope="module")
def matrices():
    draw = np.random.default_rng(2)
    spread = draw.normal(size=(300, 20)) * np.linspace(9, 1, 20) + 1e5
    twins = np.diag([5.0, 5, 5, 2, 2, 1, 1e-9, 0])
    turned, _ = np.linalg.qr(draw.normal(size=(8, 8)))
    return [np.cov(spread.T, bias=True), twins, turned @ twins @ turned.T, np.eye(6), np.zeros((5, 5)), np.array([[3.0]]),
            np.array([[2.0, 1], [1, 2]]), np.ones((4, 4))]


def test_components_are_leading_eigenvectors(matrices):
    for matrix in matrices:
        values, vectors = whitening.leading_components(matrix, 6)
        true = np.linalg.eigvalsh(matrix)[::-1][:len(values)]
        np.testing.assert_allclose(values, true, rtol=1e-12, atol=1e-13 * np.trace(matrix))
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(np.trace(matrix), 1))


def test_directions_without_variance_are_left_out(matrices):
    assert [len(whitening.leading_components(m, 6)[0]) for m in matrices] == [6, 6, 6, 6, 0, 1, 2, 1]


def _write(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.whitened_vectors(spark, str(tmp_path)).collect()


def test_query_matches_numpy(spark, tmp_path):
    vectors = (np.random.default_rng(3).normal(size=(90, 12)) * np.linspace(3, 1, 12)).astype(np.float32)
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0, 2.0], [1e30] * 12]
    rows = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist()])]
    found = {(r["vec_id"], r["component"]): r for r in _write(spark, tmp_path, rows)}
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024).astype(int) + 100000
    ids, n = [*range(90), 97], len(x)
    assert set(found) == {(i, c) for i in ids for c in range(1, 9)}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    plain = (x - x.mean(0)) @ axes / np.sqrt(values)
    ours = np.array([[found[i, c]["whitened"] for c in range(1, 9)] for i in ids])
    np.testing.assert_allclose(ours * np.sign(ours[0]), plain * np.sign(plain[0]), atol=1e-8)
    for row, i in zip(x.tolist(), ids, strict=True):
        assert found[i, 1]["deviation"] == sum((n * a - s) ** 2 for a, s in zip(row, x.sum(0).tolist(), strict=True))
    assert {r["n"] for r in found.values()} == {n} and max(r["identity_error"] for r in found.values()) < 1e-9
    np.testing.assert_allclose([found[0, c]["explained"] for c in range(1, 9)], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)


def test_tables_without_variance_give_no_rows(spark, tmp_path):
    for name, rows in (("empty", []), ("null", [(1, None, 1)]), ("one", [(1, [1.0, 2.0], 1)]), ("same", [(i, [1.0, 2.0], 1) for i in range(9)])):
        assert _write(spark, tmp_path / name, rows) == []

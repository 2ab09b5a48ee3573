"""Nearest neighbours against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators import neighbours
from encore.plans import similar_tracks


def _lists(df, key="id"):
    found = {}
    for r in df.orderBy(key, "rank").collect():
        found.setdefault(r[key], []).append(r)
    return found


@pytest.mark.parametrize("cell_rows, visitors", [(2048, 1 << 14), (20, 50)])
def test_neighbours_match_all_pairs(spark, monkeypatch, cell_rows, visitors):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbours, "VISITORS", visitors)
    draw = np.random.default_rng(1)
    points = np.vstack([draw.random((300, 3)), draw.normal(0.5, 0.01, (100, 3)), np.full((60, 3), 0.25), np.full((3, 3), 9.0)])
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, vector array<double>")
    found = _lists(neighbours.nearest_neighbours(table, 7))
    assert len(found) == len(points)
    for i, rows in found.items():
        distances = np.linalg.norm(points - points[i], axis=1)
        others = [r["neighbour_id"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, 8)) and len(set(others)) == 7 and i not in others
        np.testing.assert_allclose([r["distance"] for r in rows], distances[others], atol=1e-12)
        np.testing.assert_allclose([r["distance"] for r in rows], np.sort(np.delete(distances, i))[:7], atol=1e-12)


def test_few_points(spark):
    table = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [5.0])], "id long, vector array<double>")
    assert {i: [r["neighbour_id"] for r in rows] for i, rows in _lists(neighbours.nearest_neighbours(table, 20)).items()} == {
        1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert neighbours.nearest_neighbours(table.limit(0), 20).count() == 0


def test_tracks_with_missing_features_and_differing_rows(spark):
    rows = [(1, 0.0, None), (1, 0.0, None), (2, 1.0, 4.0), (3, 2.0, 2.0), (4, 1.0, 1.0), (4, 1.0, 2.0)]
    table = spark.createDataFrame([(*r, None) for r in rows], "track_id long, a double, b double, c double")
    found = {r["track_id"]: r["vector"] for r in similar_tracks.sound_of_tracks(table, ["a", "b", "c"]).collect()}
    assert found == {1: [0.0, 3.0, 0.0], 2: [1.0, 4.0, 0.0], 3: [2.0, 2.0, 0.0]}


def test_stored_tracks(spark, odd):
    rows = _lists(similar_tracks.similar_tracks_by_audio_at(spark, odd), "track_id")
    assert len(rows) > 50 and {len(r) for r in rows.values()} == {20}

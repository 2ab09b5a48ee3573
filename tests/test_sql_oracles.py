"""Queries compared with the DuckDB SQL that states their results, over the stored tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from encore.plans import catalog, entities, feedback, features, validation

TABLES = ["catalog_tracks", "audio_features", "entity_lines", "vocab_versions", "dataset_manifests"]

CASES = [
    ("drop_empty_rows", catalog.drop_empty_rows_at, catalog.NON_EMPTY_CATALOG_ROWS_SQL),
    ("coerce_numeric", catalog.coerce_numeric_at, catalog.CATALOG_LISTENS_AS_NUMBERS_SQL),
    ("validate_catalog_tracks", validation.validate_catalog_tracks_at, catalog.CATALOG_RULE_REPORT_SQL),
    ("route_entities", entities.route_entities_at, entities.MEMBER_ENTITY_TYPES_SQL),
    ("select_features", features.select_features_at, features.KEYWORD_AUDIO_FEATURES_SQL),
    ("drop_sparse_rows", features.drop_sparse_rows_at, features.DENSE_NAMED_FEATURE_ROWS_SQL),
    ("minmax_scale", features.minmax_scale_at, features.MINMAX_SCALED_DESCRIPTORS_SQL),
    ("scale_tempo", features.scale_tempo_at, features.SCALED_TEMPO_SQL),
    ("resolve_vocab_version", feedback.resolve_vocab_version_at, feedback.LATEST_VOCAB_VERSION_SQL),
    ("read_baseline", feedback.read_baseline_at, feedback.MANIFEST_BASELINES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder_fixture, name, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    got = query(spark, folder)
    assert got.columns == cols
    got_rows = got.collect()
    if name == "validate_catalog_tracks":
        exp = {r[0]: r for r in expected_rows}
        for r in got_rows:
            e = exp[r.rule]
            assert (r.rejected, r.total_rows, r.accepted) == (e[1], e[3], e[4])
            assert abs(r.pct - e[2]) <= 0.01
        return
    assert _rows(got_rows) == _rows(expected_rows)

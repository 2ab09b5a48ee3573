"""Rule suites, reports and feature scaling on hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from encore.operators import features, quality


def test_report_counts_overlapping_rules(spark):
    df = spark.createDataFrame([(None, None, "x", "5"), (1, "a", "t", "-1"), (2, "b", "t", "3")],
                               "track_id bigint, artist_name string, track_title string, track_listens string")
    rules = quality.catalog_track_rules(df)
    report = {r.rule: r for r in quality.rule_report(df, rules).collect()}
    assert report["track_id not null"].rejected == 1
    assert report["artist_name not null"].rejected == 1
    assert report["track_listens >= 0"].rejected == 1
    assert report["track_id not null"].pct == 33.33
    assert report["track_id not null"].accepted == 1 and report["track_id not null"].total_rows == 3


def test_report_of_empty_table_has_null_percentages(spark):
    df = spark.createDataFrame([], "id bigint, playcount string")
    report = quality.rule_report(df, quality.log_user_rules(df)).collect()
    assert [r.pct for r in report] == [None, None]
    assert [r.total_rows for r in report] == [0, 0]


def test_failed_rules_in_rule_order(spark):
    df = spark.createDataFrame([(None, None, None, "n/a"), (3, "a", "t", " 88")],
                               "track_id bigint, artist_name string, track_title string, track_listens string")
    rows = quality.apply_rules(df, quality.catalog_track_rules(df)).collect()
    assert rows[0].failed_rules == ["track_id not null", "artist_name not null", "track_title not null"]
    assert rows[1].failed_rules == [] and rows[1].accepted


def test_play_count_rules(spark):
    df = spark.createDataFrame([(1, "a", "-1"), (2, "b", "0"), (3, "c", "x"), (4, "d", None)],
                               "id bigint, name string, playcount string")
    tracks = {r.id: r.failed_rules for r in quality.apply_rules(df, quality.log_track_rules(df)).collect()}
    users = {r.id: r.failed_rules for r in quality.apply_rules(df, quality.log_user_rules(df)).collect()}
    assert tracks == {1: ["playcount >= 0"], 2: [], 3: [], 4: []}
    assert users == {1: ["playcount > 0"], 2: ["playcount > 0"], 3: [], 4: []}


def test_rule_on_absent_column_passes(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, relations string").drop("relations")
    rows = quality.apply_rules(df, quality.log_track_rules(df)).collect()
    assert rows[0].failed_rules == []


def test_audio_rules_zero_and_null_vectors(spark):
    cols = features.NAMED_FEATURES
    zeros = tuple([1] + [0.0] * 8)
    gap = tuple([2] + [0.0] * 7 + [None])
    empty = tuple([3] + [None] * 8)
    df = spark.createDataFrame([zeros, gap, empty], "track_id bigint, " + ", ".join(f"{c} double" for c in cols))
    got = {r.track_id: r.failed_rules for r in quality.apply_rules(df, quality.audio_feature_rules(df)).collect()}
    assert got[1] == ["no all-zero feature vectors"]
    assert got[2] == []
    assert got[3] == ["no all-null rows"]


def test_minmax_scale_constant_and_null(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0), (3, None, None)], "track_id bigint, a double, b double")
    got = {r.track_id: (r.a, r.b) for r in features.minmax_scale(df, ["a", "b"]).collect()}
    assert got == {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (None, 0.0)}


def test_scale_tempo_constant_is_null(spark):
    df = spark.createDataFrame([(1, 120.0), (2, 120.0), (3, float("nan"))], "track_id bigint, tempo double")
    assert [r.tempo for r in features.scale_tempo(df).collect()] == [None, None, None]


def test_sparse_rows_threshold(spark):
    cols = features.NAMED_FEATURES
    five = tuple([1] + [0.5] * 5 + [None, float("nan"), None])
    six = tuple([2] + [0.5] * 6 + [None, float("nan")])
    df = spark.createDataFrame([five, six], "track_id bigint, " + ", ".join(f"{c} double" for c in cols))
    kept = features.drop_sparse_rows(df, cols, 6).collect()
    assert [r.track_id for r in kept] == [2]
    assert kept[0].valence is None


def test_keyword_selection_order():
    cols = ["track_id", "acousticness", "danceability", "energy", "tempo", "Loudness", "key", "mode"] + \
        [f"chroma_{i}" for i in range(20)]
    assert features.select_feature_columns(cols)[:6] == ["danceability", "energy", "tempo", "Loudness", "key", "mode"]
    assert len(features.select_feature_columns(cols)) == 20


def test_coercion_rejects_non_numbers(spark):
    from encore.functions.numbers import parse_double

    texts = ["3.0", "1e3", " 88", "-5", "n/a", "", "1,204", "NaN", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_double(F.col("t")).alias("v")).collect()]
    assert got == [3.0, 1000.0, 88.0, -5.0, None, None, None, None, None, None]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got if v is not None)

"""Skew-split joins give the plain join's rows, with hot keys joined by broadcast."""

from __future__ import annotations

import pytest

from encore.operators.skew import hot_keys, split_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    # One key holds a third of the rows; the others are spread thinly.
    rows = [(7, i) for i in range(300)] + [(i % 50, i) for i in range(600)] + [(None, 1)]
    big = spark.createDataFrame(rows, "k bigint, v bigint")
    small = spark.createDataFrame([(k, k * 10) for k in range(0, 60, 2)] + [(7, 70)], "k bigint, w bigint")
    counts = big.groupBy("k").count()
    hot = hot_keys(counts, "k", "count", big.count(), max_hot=10)
    assert [r.k for r in hot.collect()] == [7]
    got = sorted(map(tuple, split_join(big, small, "k", how, hot).collect()), key=repr)
    expected = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
    assert got == expected


def test_hot_keys_are_bounded(spark):
    big = spark.createDataFrame([(i % 1000,) for i in range(20000)], "k bigint")
    counts = big.groupBy("k").count()
    assert hot_keys(counts, "k", "count", 20000, max_hot=100).count() <= 100


def test_encoding_with_a_dominant_track_and_user(spark, monkeypatch):
    from encore.operators import skew, splits, vocab

    monkeypatch.setattr(skew.hot_keys, "__defaults__", (None, 5))  # few keys may be hot, so the test has some
    rows = [(str(i), 7 if i % 3 else i, 0, 9 if i % 3 else i, 0.0, 0.5) for i in range(300)]
    pruned = spark.createDataFrame(rows, "session_id string, user_id long, position long, track_id long, playtime double, playratio double")
    known = spark.createDataFrame([("item", 9, 1), ("item", 3, 2), ("user", 7, 1), ("user", 6, 2)], "kind string, id long, idx long")
    items, users = {9: 1, 3: 2}, {7: 1, 6: 2}
    got = vocab.encode_interactions(pruned, known).collect()
    assert sorted(map(tuple, got)) == sorted((s, p, items[t], users.get(u, 0), r) for s, u, p, t, _, r in rows if t in items)
    parts = splits.partition_by_holdout(pruned.withColumn("timestamp", pruned.position), spark.createDataFrame([(7,), (12,)], "user_id long"))
    assert {r.session_id: r.part for r in parts.collect()} == {r[0]: "holdout" if r[1] in (7, 12) else "pool" for r in rows}

"""Global ranking, the seeded holdout and the chronological cut."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.operators import splits
from encore.operators.ranking import global_row_number
from encore.operators.vocab import build_index


def test_index_is_dense_and_numeric(spark):
    df = spark.createDataFrame([(10,), (2,), (2,), (33,)], "track_id bigint")
    assert sorted((r.id, r.idx) for r in build_index(df, "track_id").collect()) == [(2, 1), (10, 2), (33, 3)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=0, max_size=300, unique=True), st.integers(1, 9))
def test_global_row_number_equals_sorted_position(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.rank for r in global_row_number(df, ["v"], "rank", num_partitions=parts).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_row_number_orders_by_all_keys(spark):
    rows = [(5, "9"), (5, "10"), (1, "z"), (5, "1")]
    df = spark.createDataFrame(rows, "timestamp bigint, session_id string")
    ranked = sorted((r.rank, r.session_id) for r in global_row_number(df, ["timestamp", "session_id"]).collect())
    assert [s for _, s in ranked] == ["z", "1", "10", "9"]


def test_numbering_passes_no_rows_through_python(spark, monkeypatch):
    df = spark.range(40, 0, -1)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert sorted((r.id, r.rank) for r in global_row_number(df, ["id"], "rank", 3).collect()) == [(i, i) for i in range(1, 41)]


def _sessions(spark, users, n):
    rows = [(str(i), users[i % len(users)], i) for i in range(n)]
    return spark.createDataFrame(rows, "session_id string, user_id bigint, timestamp bigint")


def test_holdout_size_is_floor_of_fraction(spark):
    assert splits.holdout_users(_sessions(spark, list(range(6)), 12)).count() == 0
    held = splits.holdout_users(_sessions(spark, list(range(7)), 14)).collect()
    assert len(held) == 1
    digests = sorted(range(7), key=lambda u: hashlib.md5(f"42:{u}".encode()).hexdigest())
    assert held[0].user_id == digests[0]


def test_pool_of_nine_gives_seven_train(spark):
    cut = splits.chronological_cut(_sessions(spark, [1], 9)).collect()
    assert sum(r.split == "train" for r in cut) == 7
    assert max(r.timestamp for r in cut if r.split == "train") < min(r.timestamp for r in cut if r.split == "test")


def test_split_marks_holdout_sessions_test(spark):
    sessions = _sessions(spark, list(range(20)), 60)
    split = splits.train_test_split(sessions).collect()
    held = {r.user_id for r in split if r.reason == "holdout"}
    assert len(held) == 3
    assert all(r.split == "test" for r in split if r.user_id in held)
    assert len(split) == 60

"""The session dataset build against a plain-Python version of the same rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from encore.operators import sessions as S
from encore.operators.sessions import DatasetParams
from encore.plans import session_dataset as D
from encore.plans import sessions as Q


def _records(folder):
    return pq.read_table(f"{folder}/session_records.parquet").to_pylist()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_sessions_plays_and_dataset_match_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected, aux = bf.dataset(_records(folder))
    got_sessions = {r.session_id: r.asDict() for r in Q.engaged_length_at(spark, folder).collect()}
    exp_sessions = {s["session_id"]: s for s in aux["sessions"]}
    assert got_sessions == exp_sessions
    got_plays = sorted(tuple(r) for r in Q.explode_interactions_at(spark, folder).collect())
    assert got_plays == sorted(aux["plays"])
    ds = D.build_dataset(spark.read.parquet(f"{folder}/session_records.parquet"))
    got = {r.session_id: (r.user_idx, list(r.item_idxs), list(r.playratios), r.split) for r in ds.dataset.collect()}
    assert got == expected


def test_train_and_test_are_disjoint_complete_and_ordered(spark, sf01):
    ds = D.build_dataset(spark.read.parquet(f"{sf01}/session_records.parquet"))
    split = {r.session_id: r for r in ds.split.collect()}
    survivors = {r.session_id: r for r in ds.survivors.collect()}
    assert set(split) == set(survivors)
    held = {r.user_id for r in split.values() if r.reason == "holdout"}
    assert not any(r.split == "train" and r.user_id in held for r in split.values())
    users = {r.user_id for r in survivors.values()}
    assert len(held) == int(len(users) * 0.15)
    train = [survivors[k] for k, r in split.items() if r.split == "train"]
    chrono = [survivors[k] for k, r in split.items() if r.reason == "chronological"]
    assert max((s.timestamp, s.session_id) for s in train) < min((s.timestamp, s.session_id) for s in chrono)
    pool = len(train) + len(chrono)
    assert len(train) == int(pool * 0.8)


def test_vocabularies_are_dense_and_numeric_order(spark, sf01):
    vocab = Q.build_vocab_at(spark, sf01).collect()
    for kind in ("item", "user"):
        rows = sorted((r.id, r.idx) for r in vocab if r.kind == kind)
        assert [idx for _, idx in rows] == list(range(1, len(rows) + 1))


def test_result_does_not_depend_on_partitioning(spark, sf001):
    records = spark.read.parquet(f"{sf001}/session_records.parquet")
    a = D.build_dataset(records).dataset.collect()
    b = D.build_dataset(records.repartition(7, "chunk")).dataset.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_manifest_stats_agree_with_tables(spark, sf001):
    ds = D.build_dataset(spark.read.parquet(f"{sf001}/session_records.parquet"))
    stats = D.dataset_stats(ds).collect()[0]
    assert stats.raw_interactions == ds.pruned.count()
    assert stats.train_sequences + stats.test_sequences == stats.raw_sessions
    assert stats.num_items == ds.items.count()


def _chain_interactions(spark):
    # One user; session k holds items k and k + 1, for k in 1..12.
    rows = []
    for k in range(1, 13):
        rows.append((str(k), 1, 0, k, 0.0, 1.0))
        rows.append((str(k), 1, 1, k + 1, 0.0, 1.0))
    return spark.createDataFrame(rows, "session_id string, user_id bigint, position bigint, track_id bigint, "
                                       "playtime double, playratio double")


def test_pruning_stops_after_five_rounds_without_fixed_point(spark):
    from encore.operators import pruning

    inter = _chain_interactions(spark)
    pruned, rounds = pruning.prune_interactions(inter, 2, 2, 1, 5)
    assert rounds == 5
    assert sorted({r.session_id for r in pruned.collect()}) == ["6", "7"]
    fixed = pruning.prune_to_fixed_point(inter, 2, 2, 1).collect()
    assert fixed == [] or all(r.rounds == 7 for r in fixed)


def test_pruning_round_counts_follow_the_chain(spark):
    from encore.operators import pruning

    inter = _chain_interactions(spark)
    sizes = []
    for _ in range(6):
        inter = pruning.prune_round(inter, 2, 2, 1).checkpoint(eager=True)
        sizes.append(inter.count())
    assert sizes == [20, 16, 12, 8, 4, 0]


def test_a_round_that_removes_nothing_stores_nothing(spark):
    from encore.operators import pruning

    inter = _chain_interactions(spark)
    assert pruning.prune_round(inter, 1, 2, 12) is inter
    assert pruning.prune_round(inter, 1, 2, 13).count() == 0
    nameless = inter.unionByName(inter.limit(2).withColumn("track_id", F.lit(None).cast("bigint")))
    assert pruning.prune_round(nameless, 1, 2, 12).count() == 24
    unchanged, rounds = pruning.prune_interactions(inter, 1, 2, 12)
    assert rounds == 1 and sorted(unchanged.collect()) == sorted(inter.collect())


def test_item_support_counts_rows_within_a_session(spark):
    from encore.operators import pruning

    rows = [("s", 1, i, 7, 0.0, 1.0) for i in range(5)] + [("s", 1, 5, 8, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "session_id string, user_id bigint, position bigint, track_id bigint, "
                                     "playtime double, playratio double")
    assert sorted(r.track_id for r in pruning.min_item_support(df, 5).collect()) == [7] * 5


def _records_frame(spark, rows):
    return spark.createDataFrame(rows, "chunk string, id bigint, timestamp bigint, properties string, relations string")


def test_session_rules_on_hand_built_records(spark):
    # Made-up session records for the test.
    rel = "{'subjects': [{'type': 'user', 'id': %s}], 'objects': [%s]}"
    t = "{'type': 'track', 'id': %s, 'playtime': %s, 'playratio': %s}"
    rows = [
        ("c", 1, 10, None, rel % (5, ", ".join([t % (5, 10, 0.5), "{'type': 'album', 'id': 9}", t % (0, 1, 1), t % (6, 10, 0.5)]))),
        ("c", 2, 10, None, rel % (5, t % (5, 10, 0.5))),
        ("c", 3, 10, None, "{'subjects': [], 'objects': [%s, %s]}" % (t % (1, 1, 1), t % (2, 1, 1))),
        ("c", 4, 10, None, rel % (5, ", ".join([t % (1, "'x'", 1), t % (2, 1, 1)]))),
        ("c", 5, None, None, rel % (5, ", ".join([t % (1, 1, 1), t % (2, 1, 1)]))),
        ("c", 6, 10, None, rel % (0, ", ".join([
            "{'type': 'track', 'id': 1}", "{'type': 'track', 'id': 2, 'playratio': None}",
            "{'type': 'track', 'id': 3, 'playratio': 0.25}", "{'type': 'track', 'id': 4, 'playratio': 0.26}"]))),
        ("c", 7, 10, None, "[]"),
        ("c", 8, 10, None, rel % ("'u1'", ", ".join([t % (1, 1, 1), t % (2, 1, 1)]))),
    ]
    parsed = S.parse_sessions(_records_frame(spark, rows))
    sessions = {r.session_id: r for r in parsed.collect()}
    assert sorted(sessions) == ["1", "6"]
    plays = {(r.session_id, r.position): r for r in S.explode_interactions(parsed).collect()}
    assert (plays[("1", 0)].track_id, plays[("1", 1)].track_id) == (5, 6)
    assert [plays[("6", i)].playratio for i in range(4)] == [1.0, None, 0.25, 0.26]
    assert [plays[("6", i)].skipped for i in range(4)] == [False, False, True, False]
    assert sessions["6"].engaged_length == 3 and sessions["6"].user_id == 0


def test_tracks_are_parsed_into_numbers_once(spark):
    # Made-up session records for the test.
    ids = ["'7.0'", "0", "'0.0'", "' 0 '", "'-3'", "'0.5'"]
    objects = ", ".join("{'type': 'track', 'id': %s, 'playtime': %s}" % pair for pair in zip(ids, ["' 4.5 '", 1, 1, 1, "''", 12], strict=True))
    rows = [("c", 1, 10, None, "{'subjects': [{'type': 'user', 'id': 5}], 'objects': [%s]}" % objects)]
    parsed = S.parse_sessions(_records_frame(spark, rows))
    assert [tuple(p) for p in parsed.first().tracks] == [(7, 4.5, 1.0), (-3, 0.0, 1.0), (0, 12.0, 1.0)]


def test_copies_count_once_and_conflicting_ids_are_dropped(spark):
    rel = "{'subjects': [{'type': 'user', 'id': 1}], 'objects': [{'type': 'track', 'id': 1}, {'type': 'track', 'id': 2}]}"
    rows = [("a", 1, 5, None, rel), ("a", 1, 5, None, rel), ("a", 2, 5, None, rel), ("b", 2, 6, None, rel)]
    parsed = S.parse_sessions(_records_frame(spark, rows)).collect()
    assert [r.session_id for r in parsed] == ["1"]


def test_length_filter_bounds(spark):
    df = spark.createDataFrame([(str(n), 1, 1, n, n) for n in (2, 3, 100, 101)],
                               "session_id string, user_id bigint, timestamp bigint, num_tracks bigint, engaged_length bigint")
    kept = sorted(r.engaged_length for r in S.filter_session_length(df, 3, 100).collect())
    assert kept == [3, 100]


def test_default_params_match_manifest_names():
    assert set(DatasetParams().as_dict()) == {
        "min_session_len", "max_session_len", "min_item_support", "min_user_sessions", "skip_threshold",
        "test_fraction", "user_holdout_fraction", "seed"}

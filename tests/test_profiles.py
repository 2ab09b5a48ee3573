"""Profiles and serving inputs against plain-Python computations over the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from encore.plans import feedback as FQ
from encore.plans import sessions as SQ
from test_feedback import reason_of


@pytest.fixture(scope="module")
def expected(sf001):
    records = pq.read_table(f"{sf001}/session_records.parquet").to_pylist()
    out, aux = bf.dataset(records)
    events = pq.read_table(f"{sf001}/feedback_events.parquet").to_pylist()
    accepted = [(e, json.loads(e["body"])) for e in events if reason_of(e["body"]) is None]
    return out, aux, accepted


def test_top_supported_items(spark, sf001, expected):
    _, aux, _ = expected
    keep = {s["session_id"] for s in aux["sessions"] if 3 <= s["engaged_length"] <= 100}
    support = Counter(p[3] for p in aux["plays"] if p[0] in keep and not p[6])
    ranked = sorted(support.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.track_id, r.support) for r in SQ.top_supported_items_at(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]


def test_length_quantiles_within_rank_error(spark, sf001, expected):
    _, aux, _ = expected
    values = sorted(s["num_tracks"] for s in aux["sessions"])
    n = len(values)
    for r in SQ.session_length_quantiles_at(spark, sf001).collect():
        assert r.n == n
        ranks = [i for i, v in enumerate(values, 1) if v == r.value]
        assert ranks and min(abs(i - r.q * n) for i in ranks) <= 0.01 * n + 1


def test_approx_users_within_two_percent(spark, sf001, expected):
    _, _, accepted = expected
    by_day = {}
    for e, v in accepted:
        day = e["received_at"].astimezone().strftime("%Y-%m-%d") if e["received_at"].tzinfo else e["received_at"].strftime("%Y-%m-%d")
        by_day.setdefault(day, []).append(int(v["user_id"]))
    by_day["all"] = [int(v["user_id"]) for _, v in accepted]
    got = {r.day: r for r in FQ.approx_production_users_at(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, users in by_day.items():
        assert got[day].events == len(users)
        exact = len(set(users))
        assert abs(got[day].approx_users - exact) <= 0.02 * exact


def test_prefix_encoding_matches_vocabulary(spark, sf001, expected):
    _, aux, accepted = expected
    items = aux["items"]
    got = {r.arrival_seq: r.prefix_item_idxs for r in FQ.encode_prefix_at(spark, sf001).collect()}
    for e, v in accepted:
        assert got[e["arrival_seq"]] == [items[int(t)] for t in v["prefix_track_ids"] if int(t) in items]


def test_unseen_user_rate(spark, sf001, expected):
    out, aux, accepted = expected
    sessions = {s["session_id"]: s["user_id"] for s in aux["sessions"]}
    train_users = {sessions[sid] for sid, (_, _, _, split) in out.items() if split == "train"}
    prod_users = {int(v["user_id"]) for _, v in accepted}
    row = FQ.unseen_user_rate_at(spark, sf001).collect()[0]
    unseen = len(prod_users - train_users)
    assert (row.prod_users, row.unseen_users) == (len(prod_users), unseen)
    assert abs(row.rate - unseen / len(prod_users)) < 1e-12


def test_monitor_uses_last_ten_full_batches(spark, sf001, expected):
    _, _, accepted = expected
    ordered = sorted(accepted, key=lambda ev: ev[0]["arrival_seq"])
    full = len(ordered) // 100
    window = ordered[max(0, full - 10) * 100: full * 100]
    rows = FQ.monitor_drift_at(spark, sf001).collect()
    if not window:
        assert rows == []
        return
    assert rows[0].prod_total_sessions == len(window)
    assert rows[0].prod_unique_users == len({int(v["user_id"]) for _, v in window})

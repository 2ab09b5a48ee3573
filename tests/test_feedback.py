"""Feedback validation, normalization, serving inputs, streams and drift metrics."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from encore.operators import feedback
from encore.operators.vocab import encode_prefix
from encore.plans import feedback as FQ

_INT = re.compile(r"^[+-]?[0-9]+$")


def _is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -(2**63) <= v < 2**63
    return isinstance(v, str) and bool(_INT.match(v)) and -(2**63) <= int(v) < 2**63


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reason_of(body):
    """The first failing check of a body, written directly from the event schema."""
    try:
        v = json.loads(body)
    except Exception:
        return "malformed"
    if not isinstance(v, dict):
        return "malformed"
    if not isinstance(v.get("session_id"), str):
        return "session_id"
    if not _is_int(v.get("user_id")):
        return "user_id"
    p = v.get("prefix_track_ids")
    if not isinstance(p, list) or not all(_is_int(e) for e in p):
        return "prefix_track_ids"
    r = v.get("playratios")
    if r is not None and (not isinstance(r, list) or not all(_is_num(e) for e in r)):
        return "playratios"
    for key in ("timestamp", "source"):
        if v.get(key) is not None and not isinstance(v.get(key), str):
            return key
    return None


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_validation_matches_schema_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(f"{folder}/feedback_events.parquet").to_pylist()
    expected = {r["arrival_seq"]: reason_of(r["body"]) for r in rows}
    events = spark.read.parquet(f"{folder}/feedback_events.parquet")
    got_rejects = {r.arrival_seq: r.reason for r in feedback.feedback_rejects(events).collect()}
    accepted = {r.arrival_seq: r for r in feedback.read_feedback(events).collect()}
    assert got_rejects == {k: v for k, v in expected.items() if v is not None}
    assert set(accepted) == {k for k, v in expected.items() if v is None}
    for row in rows:
        if row["arrival_seq"] not in accepted:
            continue
        v = json.loads(row["body"])
        got = accepted[row["arrival_seq"]]
        assert got.session_id == v["session_id"]
        assert got.user_id == int(v["user_id"])
        assert got.prefix_track_ids == [int(e) for e in v["prefix_track_ids"]]
        assert got.playratios == (None if v.get("playratios") is None else [float(e) for e in v["playratios"]])
        assert got.source == ("live" if "source" not in v else v["source"])
        assert got.timestamp == v.get("timestamp")


def _events(spark, bodies):
    t0 = datetime(2025, 2, 3, 10, 0, 0, 123456, tzinfo=timezone.utc)
    rows = [(i + 1, t0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "arrival_seq bigint, received_at timestamp, body string")


def test_normalization_repairs_ratios_and_fills_time(spark):
    # Made-up request bodies for the test.
    bodies = [
        json.dumps({"session_id": "a", "user_id": 1, "prefix_track_ids": [1, 2], "playratios": None, "timestamp": ""}),
        json.dumps({"session_id": "b", "user_id": "2", "prefix_track_ids": [1, 2], "playratios": []}),
        json.dumps({"session_id": "c", "user_id": 3, "prefix_track_ids": [1, 2], "playratios": [0.5], "source": None}),
        json.dumps({"session_id": "d", "user_id": 4, "prefix_track_ids": [1, "2"], "playratios": [0.2, 1.1],
                    "timestamp": "2025-01-01T00:00:00+01:00"}),
        json.dumps({"session_id": "e", "user_id": 5, "prefix_track_ids": []}),
    ]
    rows = {r.session_id: r for r in feedback.normalize_feedback(feedback.read_feedback(_events(spark, bodies))).collect()}
    assert rows["a"].playratios == [1.0, 1.0] and rows["b"].playratios == [1.0, 1.0] and rows["c"].playratios == [1.0, 1.0]
    assert rows["d"].playratios == [0.2, 1.1] and rows["d"].timestamp == "2025-01-01T00:00:00+01:00"
    assert rows["a"].timestamp == "2025-02-03T10:00:00.123456+00:00"
    assert rows["a"].ingested_at == "2025-02-03T10:00:00.123456+00:00"
    assert rows["c"].source is None and rows["b"].source == "live"
    assert rows["e"].playratios == [] and rows["e"].session_len == 0


def test_latest_event_is_by_arrival(spark):
    bodies = [
        json.dumps({"session_id": "s", "user_id": 1, "prefix_track_ids": [1], "timestamp": "2025-02-03T12:00:00+00:00"}),
        json.dumps({"session_id": "s", "user_id": 1, "prefix_track_ids": [1, 2], "timestamp": "2025-02-03T11:00:00+00:00"}),
    ]
    prod = feedback.normalize_feedback(feedback.read_feedback(_events(spark, bodies)))
    latest = feedback.latest_session_event(prod).collect()
    assert len(latest) == 1 and latest[0].arrival_seq == 2


def test_prefix_encoding_keeps_order_and_repeats(spark):
    events = spark.createDataFrame([(1, [10, 99, 2, 10]), (2, [99]), (3, [])], "arrival_seq bigint, prefix_track_ids array<bigint>")
    items = spark.createDataFrame([(2, 1), (10, 2), (33, 3)], "track_id bigint, item_idx bigint")
    got = {r.arrival_seq: r.prefix_item_idxs for r in encode_prefix(events, items).collect()}
    assert got == {1: [2, 1, 2], 2: [], 3: []}


def _baseline(spark, avg, users):
    return spark.createDataFrame([("v1", float(avg), users)], "version string, train_avg double, train_users bigint")


def _prod(spark, lengths, users):
    rows = [(i, f"s{i}", users[i % len(users)], [], [], n) for i, n in enumerate(lengths)]
    return spark.createDataFrame(rows, "arrival_seq bigint, session_id string, user_id bigint, prefix_track_ids array<bigint>, "
                                       "playratios array<double>, session_len bigint")


def test_inference_features_answer_every_requested_session(spark, sf001):
    out = FQ.serve_inference_features_at(spark, sf001).collect()
    events = pq.read_table(f"{sf001}/feedback_events.parquet").to_pylist()
    requested = set()
    for e in events:
        try:
            v = json.loads(e["body"])
        except Exception:
            continue
        if isinstance(v, dict) and isinstance(v.get("session_id"), str):
            requested.add(v["session_id"])
    assert {r.session_id for r in out} == requested
    for r in out:
        if r.found:
            assert r.exclude_item_idxs == r.prefix_item_idxs and len(r.item_playratios) == len(r.prefix_item_idxs)
        else:
            assert r.user_id is None and r.top_n == 20 and r.mode == "gru4rec_input_ready"


def test_monitoring_stores_only_its_window(spark, monkeypatch):
    from encore.plans import feedback as plans

    stored = []
    monkeypatch.setattr(plans, "materialize", lambda df: stored.append(df.count()) or df.localCheckpoint())
    window = plans.monitor_window(spark.range(1, 58).withColumnRenamed("id", "arrival_seq"), batch_size=10, batches=2)
    assert sorted(r.arrival_seq for r in window.collect()) == list(range(31, 51))
    assert stored == [20]

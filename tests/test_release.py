"""From log lines to datasets, and from one release to the next, against plain-Python versions."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from encore.operators import feedback
from encore.plans import release, session_logs
from encore.plans import session_dataset as D
from encore.plans.entities import finished_records
from encore.plans.vocabulary import serving_vocabulary
from encore.sources.manifests import read_baseline, stored_manifests
from encore.streaming import drift_monitor
from test_entities import parse_line


def _rows(df):
    return {r.session_id: (r.user_idx, list(r.item_idxs), list(r.playratios), r.split) for r in df.collect()}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_dataset_from_session_logs(spark, request, folder_fixture, tmp_out):
    folder = request.getfixturevalue(folder_fixture)
    lines = spark.read.parquet(f"{folder}/session_lines.parquet")
    parsed = [parse_line(r["line"]) for r in pq.read_table(f"{folder}/session_lines.parquet").to_pylist()
              if "sessions" in r["member"].lower()]
    records = [{"id": r[1], "timestamp": r[2], "properties": json.dumps(r[3], sort_keys=True), "relations": r[4]}
               for r, _ in filter(None, parsed) if r]
    expected, _ = bf.dataset(records)
    # the first run sees only a part of the members; the second adds the others
    some = lines.where(F.col("member") == lines.agg(F.min("member")).first()[0])
    session_logs.dataset_from_session_logs(spark, some, f"{tmp_out}/in", f"{tmp_out}/early")
    manifest = session_logs.dataset_from_session_logs(spark, lines, f"{tmp_out}/in", f"{tmp_out}/out")
    assert finished_records(spark, f"{tmp_out}/in").count() == len(records)
    assert _rows(D.read_sequences(spark, manifest)) == expected


def test_records_of_unfinished_runs_are_not_read(spark, tmp_out):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([("sessions_1.log", 1, bytearray(b"event.session\t5\t7\t{}\t{}"))], "member string, line_no long, line binary")
    session_logs.ingest_entity_logs(spark, lines, tmp_out, keywords=session_logs.SESSION_MEMBERS)
    finished_records(spark, tmp_out).select("member", "line_no", "id").withColumn("entity", F.lit("sessions")).write.partitionBy(
        "entity").parquet(f"{tmp_out}/records/run=failed")
    assert finished_records(spark, tmp_out).count() == 1


def _state(events):
    """The latest accepted event of every session, read directly from the bodies' rules."""
    held = {}
    for e in sorted(events, key=lambda e: e.arrival_seq):
        held[e.session_id] = e
    return held


def test_a_later_build_takes_over_parsed_records(spark, sf001):
    records = spark.read.parquet(f"{sf001}/session_records.parquet")
    parsed = D.parse_records(records).where("num_tracks > 5")
    built = D.build_dataset(records, parsed=parsed)
    assert built.parsed is parsed and built.survivors.agg(F.min("num_tracks")).first()[0] > 5


def test_release_publish_serve_and_monitor(spark, sf001, tmp_out):
    records = spark.read.parquet(f"{sf001}/session_records.parquet")
    events = feedback.read_feedback(spark.read.parquet(f"{sf001}/feedback_events.parquet"))
    production = feedback.normalize_feedback(events, keep_received_at=True)
    state = feedback.latest_session_event(production, release.STATE)
    held = _state(production.collect())
    sessions, plays = [], []
    for sid, e in held.items():
        kept = [(t, r) for t, r in zip(e.prefix_track_ids, e.playratios, strict=True) if t != 0]
        if len(kept) >= 2:
            own = [(f"live:{sid}", e.user_id, i, t, 0.0, r, r is not None and r <= 0.25) for i, (t, r) in enumerate(kept)]
            sessions.append({"session_id": f"live:{sid}", "user_id": e.user_id, "timestamp": int(e.received_at.timestamp() // 1),
                             "num_tracks": len(kept), "engaged_length": sum(not p[6] for p in own)})
            plays += own
    stored = pq.read_table(f"{sf001}/session_records.parquet").to_pylist()
    datasets, serving, prod, history = (f"{tmp_out}/{name}" for name in ("datasets", "serving", "production", "history"))
    production.drop("received_at").coalesce(1).write.parquet(f"{prod}/batch1")

    for number, live in ((1, ((), ())), (2, (sessions, plays))):
        expected, known = bf.dataset(stored, live=live)
        built = D.build_dataset(records) if number == 1 else release.dataset_with_feedback(records, state)
        manifest = release.release(spark, built, number, datasets, serving)
        written = D.read_sequences(spark, manifest)
        assert _rows(written) == expected
        if number == 2:
            assert {r.session_id: r.source for r in written.collect()} == {
                s: held[s.removeprefix("live:")].source if s.startswith("live:") else "history" for s in expected}
        assert {r.track_id: r.item_idx for r in serving_vocabulary(spark, serving).collect()} == known["items"]

        trained = [s for s in known["sessions"] if expected.get(s["session_id"], [None])[-1] == "train"]
        report = release.release_report(spark, state, production, datasets, serving).collect()[0]
        assert report.num_items == len(known["items"])
        assert report.train_users == len({s["user_id"] for s in trained})
        assert report.train_avg_session_length == pytest.approx(sum(s["num_tracks"] for s in trained) / len(trained))
        assert report.prefix_tracks == sum(len(e.prefix_track_ids) for e in held.values())
        assert report.encoded_tracks == sum(t in known["items"] for e in held.values() for t in e.prefix_track_ids)
        users = {e.user_id for e in production.collect()}
        assert report.unseen_user_rate == pytest.approx(len(users - {s["user_id"] for s in trained}) / len(users))

        # each version has its own stream, so both see the one production batch
        drift_monitor.monitor_drift_stream(spark, prod, datasets, history, f"{tmp_out}/checkpoint{number}",
                                           {"availableNow": True}).awaitTermination()
        logged = spark.read.parquet(history)
        assert logged.select("dataset_version").distinct().count() == number
        assert logged.where("metric = 'prod_total_sessions'").agg(F.max("value")).first()[0] == min(1000, production.count() // 100 * 100)
    assert read_baseline(stored_manifests(spark, datasets)).count() == 2


def test_report_without_production_has_no_drift(spark, sf001, tmp_out):
    records = spark.read.parquet(f"{sf001}/session_records.parquet")
    none = feedback.normalize_feedback(feedback.read_feedback(
        spark.createDataFrame([], "arrival_seq long, received_at timestamp, body string")), keep_received_at=True)
    release.release(spark, D.build_dataset(records), 1, f"{tmp_out}/d", f"{tmp_out}/s")
    report = release.release_report(spark, feedback.latest_session_event(none), none, f"{tmp_out}/d", f"{tmp_out}/s").collect()
    assert len(report) == 1 and report[0].prefix_tracks == 0 and report[0].drift_alert is None

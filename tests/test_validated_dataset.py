"""The dataset of accepted users and tracks against a plain-Python version."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

import brute_force as bf
from encore.plans.session_dataset import read_sequences
from encore.plans.validated_dataset import build_validated_dataset


def test_only_accepted_users_and_tracks_are_used(spark, sf001, tmp_out):
    path = f"{sf001}/session_records.parquet"
    sessions, plays = bf.sessions_and_plays(pq.read_table(path).to_pylist())
    users, tracks = sorted({s["user_id"] for s in sessions}), sorted({p[3] for p in plays})
    good_users = {u for i, u in enumerate(users) if i % 7}
    good_tracks = {t for i, t in enumerate(tracks) if i % 9}

    # Log lines made up for the test. Every eleventh track is logged twice, once with a fault.
    def line(kind, key, properties):
        return bytearray(f"{kind}\t{key}\t-1\t{json.dumps(properties)}".encode())

    rows = [("users.log", line("user", u, {"playcount": 3 if u in good_users else 0})) for u in users]
    rows += [("tracks.log", line("track", t, {"name": "a", "playcount": 0 if t in good_tracks else -1})) for t in tracks[:-1]]
    rows += [("tracks.log", line("track", t, {"name": None, "playcount": 1})) for t in tracks[:-1:11]]
    good_tracks.discard(tracks[-1])  # no line names it
    lines = spark.createDataFrame([(m, i, text) for i, (m, text) in enumerate(rows)], "member string, line_no long, line binary")

    plays = [p for p in plays if p[1] in good_users and p[3] in good_tracks]
    engaged = {}
    for p in plays:
        engaged[p[0]] = engaged.get(p[0], 0) + (not p[6])
    left = [s | {"engaged_length": engaged.get(s["session_id"], 0)} for s in sessions if s["user_id"] in good_users]
    expected, _ = bf.dataset([], live=(left, plays))

    manifest = build_validated_dataset(spark, spark.read.parquet(path), lines, f"{tmp_out}/checked", f"{tmp_out}/out")
    found = {r.session_id: (r.user_idx, list(r.item_idxs), list(r.playratios), r.split) for r in read_sequences(spark, manifest).collect()}
    assert expected and found == expected
    rejected = spark.read.parquet(f"{tmp_out}/checked/log_users/run=*/rejected")
    assert {r["id"] for r in rejected.collect()} == set(users) - good_users

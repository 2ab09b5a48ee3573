"""Entity log parsing against a plain-Python reading of the line format."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from encore.operators import entities

_INT = re.compile(r"^[+-]?[0-9]+$")


def _text(v):
    """Expected property text: strings as they are, other values tagged with their JSON value."""
    if v is None or isinstance(v, str):
        return v
    return ("json", v)


def parse_line(raw: bytes):
    """(accepted record or None, reject reason or None), or None for a blank line."""
    text = raw.decode("utf-8", errors="replace").strip(" \t\r\n")
    if text == "":
        return None
    f = text.split("\t")
    if len(f) < 4:
        return None, "fields"
    if not _INT.match(f[1]):
        return None, "id"
    if not _INT.match(f[2]):
        return None, "time"
    try:
        props = json.loads(f[3])
    except Exception:
        return None, "properties"
    if not isinstance(props, dict):
        return None, "properties"
    rel = None
    if len(f) > 4:
        try:
            json.loads(f[4])
            rel = f[4]
        except Exception:
            rel = None
    ts = int(f[2])
    props = {k: _text(v) for k, v in props.items() if k not in ("id", "timestamp", "relations")}
    return (f[0], int(f[1]), None if ts == -1 else ts, props, rel), None


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_parse_matches_line_format(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(f"{folder}/entity_lines.parquet").to_pylist()
    expected_ok, expected_bad = {}, {}
    for r in rows:
        out = parse_line(r["line"])
        if out is None:
            continue
        rec, reason = out
        if rec is not None:
            expected_ok[(r["member"], r["line_no"])] = rec
        else:
            expected_bad[(r["member"], r["line_no"])] = reason
    lines = spark.read.parquet(f"{folder}/entity_lines.parquet")
    got_ok = {(r.member, r.line_no): (r.type, r.id, r.timestamp, r.properties, r.relations)
              for r in entities.parse_entity_lines(lines).collect()}
    got_bad = {(r.member, r.line_no): r.reason for r in entities.entity_line_rejects(lines).collect()}
    assert got_bad == expected_bad
    assert set(got_ok) == set(expected_ok)
    mismatched = [k for k in got_ok if got_ok[k][:3] != expected_ok[k][:3] or got_ok[k][4] != expected_ok[k][4]]
    assert mismatched == []
    # Property values: text kept exactly for strings; numbers compare as numbers.
    for k, (_, _, _, props, _) in got_ok.items():
        exp = expected_ok[k][3]
        assert set(props) == set(exp)
        for key, value in props.items():
            if isinstance(exp[key], tuple):
                assert json.loads(value) == exp[key][1], (k, key)
            else:
                assert value == exp[key], (k, key)


def test_hand_built_lines(spark):
    # Made-up log lines for the test.
    raw = [
        b'track\t7\t-1\t{"name":"a","id":9}',
        b"track\t8\t5",
        b'track\tx\t5\t{"a":1}',
        b"track\t9\t5\t[1]",
        b'track\t10\t5\t{"a":1}\t{bad',
        b"   \t  ",
        b'  user\t11\t1704067200.0\t{"a":1}\r',
        b'user\t12\t1\t{"n":"\xff"}',
    ]
    df = spark.createDataFrame([("m/tracks.log", i + 1, bytearray(b)) for i, b in enumerate(raw)],
                               "member string, line_no bigint, line binary")
    ok = {r.line_no: r for r in entities.parse_entity_lines(df).collect()}
    bad = {r.line_no: r.reason for r in entities.entity_line_rejects(df).collect()}
    assert ok[1].id == 7 and ok[1].timestamp is None and ok[1].properties == {"name": "a"}
    assert ok[5].relations is None
    assert ok[8].properties == {"n": "�"}
    assert bad == {2: "fields", 3: "id", 4: "properties", 7: "time"}


def test_routing_by_first_keyword(spark):
    df = spark.createDataFrame([("d/Playlists.LOG",), ("d/users_tracks.log",), ("d/albums.log",)], "member string")
    got = {r.member: r.entity for r in entities.route_entities(df).collect()}
    assert got == {"d/Playlists.LOG": "playlist", "d/users_tracks.log": "tracks", "d/albums.log": None}


def test_flatten_and_drop_empty_columns(spark):
    recs = spark.createDataFrame([(1, 5, {"a": "x", "b": None}), (2, 6, {"a": None})],
                                 "id bigint, timestamp bigint, properties map<string,string>")
    flat = entities.flatten_properties(recs)
    assert flat.columns == ["id", "timestamp", "a", "b"]
    assert entities.drop_empty_columns(flat).columns == ["id", "timestamp", "a"]

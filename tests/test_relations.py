"""Decoding of relation texts. The texts are made up for the test, some of them broken on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions.relations import decoded_relations, plain_relations
from encore.operators.sessions import parse_sessions

CASES = [
    ("{'subjects': [{'type': 'user', 'id': 5}], 'objects': []}", True, [{"type": "user", "id": "5"}], []),
    ('{"subjects": [{"ok": true, "no": null}]}', True, [{"ok": "true", "no": None}], None),
    ("{'subjects': [{'a': 1e3, 'b': -0.10, 'c': 0.12345678901234567890, 'd': 213.0}]}", True,
     [{"a": "1e3", "b": "-0.10", "c": "0.12345678901234567890", "d": "213.0"}], None),
    ("{'subjects': [{'a': 'A, None, B', 'b': None, 'c': 'x: 7, y'}]}", True, [{"a": "A, None, B", "b": None, "c": "x: 7, y"}], None),
    (r"{'subjects': [{'a': 'caf\xe9', 'b': 'it\'s', 'c': 'a\\xe9', 'd': 'say " + '"hi"' + "'}]}", True,
     [{"a": "café", "b": "it's", "c": r"a\xe9", "d": 'say "hi"'}], None),
    ("{'subjects': [{'a': \"it's 5, None\"}]}", True, [{"a": "it's 5, None"}], None),
    ("{'subjects': 'none', 'objects': [1, 2]}", True, None, None),
    ("{'subjects': []} junk", False, None, None),
    ("{'subjects': [{'a': 'cut", False, None, None),
    ("[]", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = spark.createDataFrame([(i, case[0]) for i, case in enumerate(CASES)], "i int, text string")
    return {r["i"]: r for r in rows.select("i", decoded_relations(F.col("text")).alias("r")).select("i", "r.*").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoded_relations(decoded, i):
    assert (decoded[i]["valid"], decoded[i]["subjects"], decoded[i]["objects"]) == CASES[i][1:]


# Objects of a session, and whether they can be read without rewriting the text.
OBJECTS = [
    ("{'type': 'track', 'id': 3, 'playtime': 47, 'playratio': 0.25}", True),
    ("{'type': 'track', 'id': 3, 'id': 4, 'name': \"it's\"}", True),
    ("{'type': 'track', 'id': 3, 'playtime': 1e400}", True),
    ("{'type': 'track', 'id': 0}", True),
    ("{'type': 'track', 'id': 3, 'playratio': None}", False),
    ("{'type': 'track', 'id': '3', 'playtime': ''}", False),
    ("{'type': 'track', 'id': 3.0, 'playratio': '0.5'}", False),
    ("{'type': 'track', 'id': +3}", False),
    ("{'type': 'track', 'id': 3} x", False),
]
EXPECTED = [[(3, 47.0, 0.25)], [(4, 0.0, 1.0)], None, [], [(3, 0.0, None)], [(3, 0.0, 1.0)], [(3, 0.0, 0.5)], [(3, 0.0, 1.0)], None]


def test_plain_texts_are_read_directly_and_all_others_in_full(spark):
    text = "{'subjects': [{'type': 'user', 'id': 5}], 'objects': [%s, {'type': 'track', 'id': 8}, {'type': 'track', 'id': 9}]}"
    records = spark.createDataFrame([(i, 1, text % o) for i, (o, _) in enumerate(OBJECTS)], "id long, timestamp long, relations string")
    read = {r["id"]: r["plain"] for r in records.select("id", plain_relations(F.col("relations")).isNotNull().alias("plain")).collect()}
    assert [read[i] for i in range(len(OBJECTS))] == [plain for _, plain in OBJECTS]
    rest = [(8, 0.0, 1.0), (9, 0.0, 1.0)]
    found = {int(r["session_id"]): [tuple(t) for t in r["tracks"]] for r in parse_sessions(records).collect()}
    assert found == {i: first + rest for i, first in enumerate(EXPECTED) if first is not None}

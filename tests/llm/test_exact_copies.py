"""Exact copies against a plain grouping of texts, and the perfect hash by its promises."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from made_up_texts import ODD, prose

from encore.llm import copies


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


def _plain(rows):
    """For each row its digest, the smallest id with that text and the number of copies."""
    groups = {}
    for i, text in rows:
        groups.setdefault(_digest(text), []).append(i)
    return sorted((i, d, min(ids), len(ids), i == min(ids)) for d, ids in groups.items() for i in ids)


def _found(df):
    return sorted((r["id"], bytes(r["digest"]), r["keep_id"], r["copies"], r["kept"]) for r in df.collect())


def test_every_digest_has_a_slot_of_its_own():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), np.uint64)
    levels = copies.perfect_hash(words)
    assert sorted(copies.slots(words, levels)) == list(range(5000))
    assert copies.slots(words[:0], levels).size == 0 and copies.perfect_hash(words[:0]) == []


@pytest.mark.parametrize("shard_rows", [1 << 16, 7])
def test_groups_match_plain_grouping(docs_of, monkeypatch, shard_rows):
    monkeypatch.setattr(copies, "SHARD_ROWS", shard_rows)
    base = [prose(i, 12) for i in range(30)]
    texts = base + ODD + ["\n\t" + base[0], base[0].replace(" ", "  \r"), base[1] + "!"] + base[5:9] * 3 + ODD[::-1] + [base[2]] * 60
    docs = docs_of(texts).withColumnRenamed("line_no", "digest").withColumnRenamed("component", "copies")
    assert _found(copies.group_copies(docs)) == _plain(list(enumerate(texts, 1)))


def test_empty_tables_and_rows_without_ids(spark, docs_of):
    assert copies.group_copies(docs_of(["a"]).where("false")).count() == 0
    table = spark.createDataFrame([(None, "a b"), (None, "c"), (4, "a\tb"), (4, "a b")], "doc_id long, text string")
    found = sorted(((r["id"] or 0, r["keep_id"], r["copies"], r["kept"]) for r in copies.group_copies(table).collect()), key=str)
    assert found == [(0, 4, 3, False), (0, None, 1, True), (4, 4, 3, True), (4, 4, 3, True)]


def test_a_later_batch_meets_the_history(docs_of):
    """The document that came first stays, whatever the ids of the batch."""
    history = copies.distinct_texts(copies.digests(docs_of(["x", "y", "x"])))
    batch = copies.digests(docs_of(["new", "y ", "y", "new"]).selectExpr("doc_id - 10 as doc_id", "replace(text, ' ', '') text"))
    grown = copies.add_batch(history, copies.build_index(history), batch)
    assert {(bytes(r["digest"]), r["keep_id"], r["copies"]) for r in grown.collect()} == {
        (_digest("x"), 1, 2), (_digest("y"), 2, 3), (_digest("new"), -9, 2)}

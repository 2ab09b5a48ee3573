"""Repeated keys, empty files, vocabulary listings and counts taken while writing."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.functions.relations import decoded_relations
from encore.operators import entities, pruning
from encore.plans import features, vocabulary
from encore.sources.files import file_provenance


def test_the_last_of_repeated_keys_counts(spark):
    lines = spark.createDataFrame([("tracks.log", 1, b'track\t7\t-1\t{"a":1,"b":2,"a":3}')], "member string, line_no long, line binary")
    assert entities.parse_entity_lines(lines).first()["properties"] == {"a": "3", "b": "2"}
    assert entities.flatten_properties(entities.parse_entity_lines(lines)).first()["a"] == "3"
    text = "{'subjects': [{'type': 'user', 'id': 1, 'id': 2}], 'objects': []}"
    relations = spark.createDataFrame([(text,)], "t string").select(decoded_relations(F.col("t")).alias("r")).first()["r"]
    assert relations["subjects"] == [{"type": "user", "id": "2"}]


def test_empty_files_have_provenance(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "deep" / "no thing.log").write_bytes(b"")
    (tmp_path / "in" / "a.log").write_bytes(b"x")
    rows = {r["path"].rsplit("/", 1)[1]: r for r in file_provenance(spark, str(tmp_path / "in"), "run").collect()}
    assert {name: r["size_bytes"] for name, r in rows.items()} == {"a.log": 1, "no thing.log": 0}
    assert rows["no thing.log"]["sha256"].startswith("e3b0c442") and rows["no thing.log"]["modified"] is not None


def test_vocabulary_listing_has_version_and_key_count(spark, tmp_out):
    items = spark.createDataFrame([(5, 1), (9, 2)], "track_id long, item_idx long")
    vocabulary.publish_vocabulary(spark, items, "v1", tmp_out, "r1").count()
    listed = spark.read.parquet(f"{tmp_out}/vocab_versions").collect()
    assert [(r["version"], r["num_keys"], r["run_id"]) for r in listed] == [("v1", 2, "r1")]


def test_feature_manifest_counts_what_was_written(spark, tmp_out):
    table = spark.createDataFrame([(1, 0.5), (2, None)], "track_id long, tempo double")
    manifest = features.publish_feature_table(spark, table, ["tempo"], "minmax", tmp_out, "v1")
    stored = spark.read.option("header", "true").csv(manifest["paths"]["features"]).orderBy("track_id").collect()
    assert manifest["rows"] == 2 and [(r["track_id"], r["tempo"]) for r in stored] == [("1", "0.5"), ("2", None)]


def test_filters_by_session_and_user(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", 1), ("c", 1), ("d", 2), ("d", 2), ("d", 2)]
    plays = spark.createDataFrame(rows, "session_id string, user_id long")
    assert {r["session_id"] for r in pruning.min_session_length(plays, 3).collect()} == {"a", "d"}
    assert sorted(r["session_id"] for r in pruning.min_user_sessions(plays, 3).collect()) == ["a", "a", "a", "b", "c"]

"""Jobs whose input is empty, missing or unusual."""

from __future__ import annotations

import hashlib
import shutil

from pyspark.sql import functions as F

from encore.functions.jsontext import is_json_object, strict_json
from encore.functions.numbers import parse_double, parse_long
from encore.plans import entities, validation
from encore.sources.files import HASH_BLOCK, file_provenance


def _copy(sf, folder, *tables):
    for table in tables:
        shutil.copy(f"{sf}/{table}.parquet", folder)
    return str(folder)


def test_files_larger_than_a_block_are_hashed_whole(spark, tmp_path):
    contents = {"large file.bin": b"0123456789abcdef" * (HASH_BLOCK // 16) + b"end", "100% small.bin": b"x"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = {r["size_bytes"]: r["sha256"] for r in file_provenance(spark, str(tmp_path), "run-1").collect()}
    assert rows == {len(c): hashlib.sha256(c).hexdigest() for c in contents.values()}


def test_validation_skips_missing_tables(spark, sf001, tmp_path):
    root = _copy(sf001, tmp_path, "entity_lines")
    assert validation.validate_log_users_at(spark, root).count() > 0
    report = validation.validation_run_report_at(spark, root)
    assert {r["dataset"] for r in report.collect()} == {"log_tracks", "log_users", "playlists"}
    (tmp_path / "none").mkdir()
    assert validation.validation_run_report_at(spark, str(tmp_path / "none")).count() == 0


def test_ingest_without_acceptable_lines(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/entity_lines.parquet")
    lines.withColumn("line", F.lit("nothing").cast("binary")).write.parquet(str(tmp_path / "entity_lines.parquet"))
    found = entities.ingest_entity_logs_at(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == entities.ingest_entity_logs_at(spark, sf001).columns
    result = entities.ingest_entity_logs(spark, lines, str(tmp_path / "out"))
    again = entities.ingest_entity_logs(spark, lines, str(tmp_path / "out"))
    assert entities.read_records(spark, result.records_path).count() > 0
    assert entities.read_records(spark, again.records_path).count() == 0


def test_repeated_json_keys_and_trailing_line_breaks(spark):
    row = spark.range(1).select(
        F.try_variant_get(strict_json(F.lit('{"a": 1, "a": 2}')), "$.a", "int").alias("last"),
        is_json_object(F.lit('{"a": 1} junk')).alias("junk"),
        parse_long(F.lit("12\n")).alias("broken"), parse_long(F.lit("12")).alias("whole"),
        parse_double(F.lit("1.5\n"), trim=False).alias("decimal")).first()
    assert tuple(row) == (2, False, None, 12, None)

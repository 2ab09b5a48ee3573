"""CSV, archive, chunk, batch-file and JSON-vocabulary readers on files the tests write."""

from __future__ import annotations

import io
import json
import os
import tarfile
import time
import zipfile

from encore.plans.catalog import CATALOG_SCHEMA, ingest_catalog_csv
from encore.sources import archives, chunks, csv, files, ledger, vocab_json


def _write(path, text: str):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_single_header_csv_keeps_every_record_and_empty_text(spark, tmp_out):
    # Made-up catalog export for the test.
    text = ('track_id,artist_name,track_title,album_title,genre_top,track_duration,track_listens,date_created\n'
            '"1","A ""quoted"" name","",,,,"1,204",\n'
            ',,,,,,,\n'
            '"3"," padded ","multi\nline",,,,"n/a","01/02/2020"\n')
    path = f"{tmp_out}/cat/tracks.csv"
    _write(path, text)
    rows = csv.read_csv_table(spark, path, schema=CATALOG_SCHEMA).collect()
    assert len(rows) == 3
    assert rows[0].artist_name == 'A "quoted" name' and rows[0].track_title == "" and rows[0].album_title is None
    assert rows[0].track_listens == "1,204"
    assert all(v is None for v in rows[1])
    assert rows[2].artist_name == " padded " and rows[2].track_title == "multi\nline"
    result = ingest_catalog_csv(spark, path, f"{tmp_out}/zones", run_id="r1")
    assert spark.read.parquet(result.clean_path).count() == 2
    counts = result.counts.collect()[0]
    assert (counts.raw_rows, counts.clean_rows) == (3, 2)
    prov = result.provenance.collect()[0]
    assert prov.size_bytes == len(text.encode()) and len(prov.sha256) == 64


def test_multiheader_csv_names_and_repeats(spark, tmp_out):
    text = ("track_id,descriptors,descriptors,signal,signal\n"
            ",energy,tempo,energy,energy\n"
            "1,0.5,120,,0.25\n"
            "2,,,1e-3,\n")
    path = f"{tmp_out}/audio/a.csv"
    _write(path, text)
    df = csv.read_multiheader_csv(spark, path)
    assert df.columns == ["track_id", "descriptors_energy", "descriptors_tempo", "signal_energy", "signal_energy.1"]
    rows = sorted(df.collect())
    assert rows[0] == (1, 0.5, 120.0, None, 0.25) and rows[1] == (2, None, None, 0.001, None)


def test_archives_emit_matching_member_lines(spark, tmp_out):
    tar_path = f"{tmp_out}/d.tar.gz"
    with tarfile.open(tar_path, "w:gz") as tf:
        for name, data in [("e/tracks.log", b"a\r\nb\n"), ("e/empty.log", b""), ("e/notes.txt", b"x\n")]:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    zip_path = f"{tmp_out}/c.zip"
    with zipfile.ZipFile(zip_path, "w") as zf:
        zf.writestr("c/tracks.csv", "h\n1")
        zf.writestr("c/notes.txt", "n")
    rows = sorted((os.path.basename(r.archive), r.member, r.line_no, bytes(r.line))
                  for r in archives.expand_archives(spark, [tar_path, zip_path]).collect())
    assert rows == [("c.zip", "c/tracks.csv", 1, b"h"), ("c.zip", "c/tracks.csv", 2, b"1"),
                    ("d.tar.gz", "e/tracks.log", 1, b"a\r"), ("d.tar.gz", "e/tracks.log", 2, b"b")]


def test_chunks_union_by_name_and_widen(spark, tmp_out):
    spark.createDataFrame([(1, 5, "p")], "id bigint, timestamp bigint, properties string").write.parquet(f"{tmp_out}/ch/c0.parquet")
    spark.createDataFrame([(2, 6.5)], "id bigint, timestamp double").write.parquet(f"{tmp_out}/ch/c1.parquet")
    schema = "id bigint, timestamp double, properties string"
    got = sorted(chunks.read_chunks(spark, f"{tmp_out}/ch", schema=schema).collect())
    assert got == [(1, 5.0, "p"), (2, 6.5, None)]
    assert chunks.read_chunks(spark, f"{tmp_out}/missing", schema=schema).count() == 0


def test_recent_batches_skip_unreadable_without_replacement(spark, tmp_out):
    base = f"{tmp_out}/batches"
    for i in range(12):
        spark.createDataFrame([(i,)], "arrival_seq bigint").coalesce(1).write.parquet(f"{tmp_out}/stage{i}")
        part = [p for p in os.listdir(f"{tmp_out}/stage{i}") if p.endswith(".parquet")][0]
        os.makedirs(base, exist_ok=True)
        os.rename(f"{tmp_out}/stage{i}/{part}", f"{base}/sessions_20250201-0000{i:02d}_batch{i:04d}.parquet")
    with open(f"{base}/sessions_20250201-000010_batch0010.parquet", "wb") as fh:
        fh.write(b"not parquet")
    got = sorted(r.arrival_seq for r in files.read_recent_batches(spark, base, 10, schema="arrival_seq bigint").collect())
    assert got == [2, 3, 4, 5, 6, 7, 8, 9, 11]
    assert files.read_recent_batches(spark, f"{tmp_out}/none", 10, schema="arrival_seq bigint").count() == 0


def test_pending_inputs_need_exact_complete_status(spark):
    inputs = spark.createDataFrame([("a",), ("b",), ("c",), ("A",)], "path string")
    book = spark.createDataFrame([("a", "complete", "r", None), ("b", "started", "r", None), ("gone", "complete", "r", None),
                                  ("c", "Complete", "r", None)], ledger.LEDGER_SCHEMA)
    assert sorted(r.path for r in ledger.pending_inputs(inputs, book).collect()) == ["A", "b", "c"]


def test_vocab_json_both_shapes(spark, tmp_out):
    pairs = {"10": 2, "2": 1, "33": 3}
    _write(f"{tmp_out}/v/flat.json", json.dumps(pairs))
    _write(f"{tmp_out}/v/nested.json", json.dumps({"track2idx": pairs}, indent=2))
    got = sorted(tuple(r) for r in vocab_json.read_vocab_json(spark, f"{tmp_out}/v").collect())
    assert got == sorted([("flat", int(k), v) for k, v in pairs.items()] + [("nested", int(k), v) for k, v in pairs.items()])


def test_vocab_json_is_parsed_once_and_not_for_every_key(spark, tmp_out):
    pairs = {str(7 * i): i for i in range(20_000)}
    _write(f"{tmp_out}/v/nested.json", json.dumps({"track2idx": pairs}))
    began = time.monotonic()
    got = vocab_json.read_vocab_json(spark, f"{tmp_out}/v").collect()
    assert {(r.shape, r.track_id, r.idx) for r in got} == {("nested", int(k), v) for k, v in pairs.items()}
    assert len(got) == len(pairs) and time.monotonic() - began < 30  # once a key, it takes minutes


def test_provenance_digest_is_content_based(spark, tmp_out):
    _write(f"{tmp_out}/land/a/x.bin", "same")
    _write(f"{tmp_out}/land/b/y.bin", "same")
    rows = files.file_provenance(spark, f"{tmp_out}/land", "run-7").collect()
    assert len(rows) == 2 and rows[0].sha256 == rows[1].sha256 and {r.run_id for r in rows} == {"run-7"}

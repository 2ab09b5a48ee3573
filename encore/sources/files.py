"""File-level sources: provenance of raw files and recent production batches."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import shuffle_partitions

HASH_BLOCK = 8 << 20


def file_provenance(spark: SparkSession, landing: str, run_id: str) -> DataFrame:
    """One row per regular file under ``landing`` (recursively): path, SHA-256 of its bytes,
    size, modification time and ``run_id``.

    The listing reads no content. Executors then read each file from shared storage in blocks,
    so a file may be larger than a task's memory. Spark lists empty files but gives them no row, so they are added."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    listed = files.select("path", F.col("length").cast("bigint").alias("size_bytes"), F.col("modificationTime").alias("modified"))
    # written as in the column above, which has one slash where a path names no host
    names = spark.createDataFrame([(re.sub(r"^(\w+):///", r"\1:/", unquote(path)),) for path in files.inputFiles()], "path string")
    empty = names.join(listed, "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified"))
    hashed = listed.unionAll(empty).repartition(shuffle_partitions(spark)).mapInArrow(
        _with_digests, "path string, size_bytes bigint, modified timestamp, sha256 string")
    return hashed.select("path", "sha256", "size_bytes", "modified", F.lit(run_id).alias("run_id"))


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        modified = [time or _modified(path) for time, path in zip(batch.column("modified").to_pylist(), paths, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(modified, batch.schema.field("modified").type), pa.array(map(sha256_of, paths), pa.string())],
            [*batch.schema.names, "sha256"])


def _modified(uri: str) -> datetime:
    store, path = fs.FileSystem.from_uri(quote(uri, safe=":/"))
    return store.get_file_info(path).mtime


def sha256_of(uri: str, block: int = HASH_BLOCK) -> str:
    """SHA-256 of a file's bytes in hex, read one block at a time."""
    store, path = fs.FileSystem.from_uri(quote(uri, safe=":/"))  # Spark lists paths unescaped
    digest = hashlib.sha256()
    with store.open_input_stream(path) as stream:
        while data := stream.read(block):
            digest.update(data)
    return digest.hexdigest()


def list_files(spark: SparkSession, prefix: str, glob: str = "*", recursive: bool = False) -> DataFrame:
    """Paths under ``prefix`` matching ``glob``, listed without reading their contents
    (only ``path`` and ``modificationTime`` are selected, so no file bytes are loaded)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(prefix).select("path", "modificationTime")


def read_recent_batches(spark: SparkSession, prefix: str, n: int = 10, glob: str = "*.parquet",
                        schema: str | None = None) -> DataFrame:
    """Rows of the last ``n`` batch files under ``prefix`` in listing (name) order.

    Unreadable files among them are skipped and not replaced by older ones. No file gives an
    empty result.
    """
    try:
        paths = [r["path"] for r in list_files(spark, prefix, glob).orderBy(F.col("path").desc()).limit(n).collect()]
    except Exception as exc:  # a missing prefix has no batches
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            paths = []
        else:
            raise
    reader = spark.read.option("ignoreCorruptFiles", "true")
    if schema:
        reader = reader.schema(schema)
    if not paths:
        if schema:
            return spark.createDataFrame([], schema)
        raise ValueError("no batch files and no schema given")
    return reader.parquet(*paths)

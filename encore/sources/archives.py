"""Lines of members inside zip and tar.gz archives, read as one job over many archives.

Archives are read with the ``binaryFile`` source (one archive per row, so one task per
archive; an archive cannot be split) and unpacked with ``mapInPandas`` into rows of
(archive, member, line_no, line). Output is emitted in batches of at most ``batch_rows``
lines, so a large member never has to fit in one batch.
"""

from __future__ import annotations

import io
import sys
import tarfile
import zipfile
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The unpacking code runs in Python workers; ship it with the task so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_LINES_SCHEMA = "archive string, member string, line_no bigint, line binary"


def _lines(data: bytes) -> list[bytes]:
    """Split on LF only (a CR stays); a final LF adds no line."""
    parts = data.split(b"\n")
    if parts and parts[-1] == b"":
        parts.pop()
    return parts


def _members(archive: str, content: bytes, tar_suffix: str, zip_suffix: str):
    if archive.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir() and info.filename.endswith(zip_suffix):
                    yield info.filename, zf.read(info)
    elif archive.endswith((".tar.gz", ".tgz", ".tar")):
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tf:
            for info in tf:
                if info.isreg() and info.size > 0 and info.name.endswith(tar_suffix):
                    handle = tf.extractfile(info)
                    if handle is not None:
                        yield info.name, handle.read()


def expand_archives(spark: SparkSession, paths: list[str] | str, suffix: str = ".log",
                    zip_suffix: str = ".csv", batch_rows: int = 10_000) -> DataFrame:
    """One row per line of each non-empty regular tar member ending in ``suffix`` and of
    each zip member ending in ``zip_suffix``; ``line_no`` starts at 1."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, content in zip(pdf["path"], pdf["content"]):
                for member, data in _members(archive, bytes(content), suffix, zip_suffix):
                    rows = _lines(data)
                    for start in range(0, len(rows), batch_rows):
                        chunk = rows[start:start + batch_rows]
                        yield pd.DataFrame({
                            "archive": archive,
                            "member": member,
                            "line_no": range(start + 1, start + 1 + len(chunk)),
                            "line": chunk,
                        })

    return files.mapInPandas(unpack, ARCHIVE_LINES_SCHEMA).withColumn("line_no", F.col("line_no").cast("bigint"))

"""Chunked Parquet tables whose files disagree in columns and types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.files import list_files


def union_chunks(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates; absent columns are NULL and numeric types widen."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_chunks(spark: SparkSession, prefix: str, glob: str = "*.parquet", schema: str | None = None,
                optional: bool = True) -> DataFrame:
    """All Parquet chunk files under ``prefix`` as one table.

    Files are grouped by their own schema (one footer read per file) and each group is read
    as one scan, so the number of scans is the number of distinct chunk schemas, not the
    number of chunks. ``schema``, when given, fixes the result's column types; a missing
    prefix gives an empty table of that schema when ``optional``.
    """
    try:
        paths = [r["path"] for r in list_files(spark, prefix, glob, recursive=True).select("path").collect()]
    except Exception as exc:
        if optional and ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
            paths = []
        else:
            raise
    if not paths:
        if schema is None:
            raise ValueError(f"no chunks under {prefix} and no schema given")
        return spark.createDataFrame([], schema)
    groups: dict[str, list[str]] = {}
    for path in sorted(paths):
        key = spark.read.parquet(path).schema.simpleString()
        groups.setdefault(key, []).append(path)
    merged = union_chunks([spark.read.parquet(*group) for group in groups.values()])
    if schema:
        fields = spark.createDataFrame([], schema).schema
        merged = merged.select(*[
            (F.col(f.name) if f.name in merged.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        ])
    return merged

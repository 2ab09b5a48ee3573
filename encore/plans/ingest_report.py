"""Ingest counts of one run: lines per entity type and records of a catalog CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import entities


def ingest_stats(lines: DataFrame, catalog_raw: DataFrame, source: str = "catalog_tracks",
                 key: str = "track_id") -> DataFrame:
    """kind 'entity': per routed entity, non-blank lines, accepted and rejected; kind 'csv':
    the catalog file's records, the kept ones and the dropped empty ones.
    ``input_rows = accepted + rejected`` on every row."""
    checked = entities.checked_lines(lines).withColumn("entity", entities.entity_of(F.col("member")))
    per_entity = checked.where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.count("*").alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).select(F.lit("entity").alias("kind"), F.col("entity").alias("source"), "input_rows", "accepted", "rejected")
    empty = F.lit(True)
    for c in catalog_raw.columns:
        if c != key:
            empty = empty & F.col(c).isNull()
    csv = catalog_raw.agg(
        F.count("*").alias("input_rows"), F.count_if(~empty).alias("accepted"), F.count_if(empty).alias("rejected")
    ).select(F.lit("csv").alias("kind"), F.lit(source).alias("source"), "input_rows", "accepted", "rejected")
    return per_entity.unionByName(csv).select(
        "kind", "source", *[F.col(c).cast("bigint").alias(c) for c in ("input_rows", "accepted", "rejected")]
    )

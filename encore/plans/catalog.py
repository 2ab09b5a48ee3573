"""Catalog CSV ingest and the catalog-table steps (empty rows, numeric coercion, rules)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import parse_double
from encore.operators import quality
from encore.operators.entities import drop_empty_rows
from encore.session import checkpoint_dir, materialize, new_run_id
from encore.sources.csv import read_csv_table
from encore.sources.files import file_provenance
from encore.sources.tables import read_table

CATALOG_SCHEMA = (
    "track_id bigint, artist_name string, track_title string, album_title string, genre_top string, "
    "track_duration string, track_listens string, date_created string"
)


_CATALOG_TEXT = ["artist_name", "track_title", "album_title", "genre_top", "track_duration", "track_listens",
                 "date_created"]
# A listen count as a number: the trimmed text when it is a finite decimal, else NULL.
_LISTENS_SQL = (
    "CASE WHEN regexp_full_match(trim(track_listens, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(track_listens, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END"
)

# DuckDB SQL over the stored tables stating what the catalog steps return.
NON_EMPTY_CATALOG_ROWS_SQL = (
    "SELECT * FROM catalog_tracks WHERE NOT (" + " AND ".join(f"{c} IS NULL" for c in _CATALOG_TEXT) + ")"
)
CATALOG_LISTENS_AS_NUMBERS_SQL = f"SELECT track_id, track_listens, {_LISTENS_SQL} AS listens FROM catalog_tracks"
CATALOG_RULE_REPORT_SQL = f"""
WITH flags AS (
  SELECT track_id IS NULL AS r1, artist_name IS NULL AS r2, coalesce(({_LISTENS_SQL}) < 0, false) AS r3,
         track_title IS NULL AS r4
  FROM catalog_tracks
), totals AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT (r1 OR r2 OR r3 OR r4)) AS accepted,
         count(*) FILTER (WHERE r1) AS c1, count(*) FILTER (WHERE r2) AS c2,
         count(*) FILTER (WHERE r3) AS c3, count(*) FILTER (WHERE r4) AS c4
  FROM flags
), rules AS (
  SELECT 'track_id not null' AS rule, c1 AS rejected, total_rows, accepted FROM totals
  UNION ALL SELECT 'artist_name not null', c2, total_rows, accepted FROM totals
  UNION ALL SELECT 'track_listens >= 0', c3, total_rows, accepted FROM totals
  UNION ALL SELECT 'track_title not null', c4, total_rows, accepted FROM totals
)
SELECT rule, rejected, CASE WHEN total_rows > 0 THEN round(100.0 * rejected / total_rows, 2) END AS pct,
       total_rows, accepted
FROM rules
"""


@dataclass
class CatalogIngest:
    run_id: str
    clean_path: str
    counts: DataFrame
    provenance: DataFrame


def ingest_catalog_csv(spark: SparkSession, csv_path: str, out_root: str, run_id: str | None = None,
                       schema: str = CATALOG_SCHEMA, key: str = "track_id") -> CatalogIngest:
    """Read the exported catalog, drop records whose non-key columns are all empty, write
    the clean table to the processed zone, and record raw and clean counts per file plus
    the raw file's provenance (path, SHA-256, size, run id)."""
    run_id = run_id or new_run_id()
    checkpoint_dir(spark)
    root = out_root.rstrip("/")
    raw = read_csv_table(spark, csv_path, schema=schema).withColumn("_file", F.input_file_name())
    raw = materialize(raw)
    clean = drop_empty_rows(raw.drop("_file"), key)
    clean_path = f"{root}/processed/catalog_tracks/run={run_id}"
    clean.write.mode("errorifexists").parquet(clean_path)
    non_key = [c for c in raw.columns if c not in (key, "_file")]
    empty = F.lit(True)
    for c in non_key:
        empty = empty & F.col(c).isNull()
    counts = raw.groupBy(F.col("_file").alias("source")).agg(
        F.count("*").alias("raw_rows"), F.count_if(~empty).alias("clean_rows")
    ).withColumn("run_id", F.lit(run_id))
    counts.write.mode("append").parquet(f"{root}/processed/_counts")
    provenance = file_provenance(spark, csv_path, run_id)
    provenance.write.mode("append").parquet(f"{root}/raw/_provenance")
    return CatalogIngest(run_id, clean_path, counts, provenance)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_tracks")


def drop_empty_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return drop_empty_rows(_catalog(spark, root), "track_id")


def coerce_numeric(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """Add a DOUBLE version of each text column; failures (including NaN, infinities) are NULL."""
    out = df
    for c in cols:
        out = out.withColumn(c + suffix, parse_double(F.col(c)))
    return out


def coerce_numeric_at(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return cat.select("track_id", "track_listens", parse_double(F.col("track_listens")).alias("listens"))


def apply_rules_at(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return quality.apply_rules(cat, quality.catalog_track_rules(cat))

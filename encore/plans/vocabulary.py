"""Publishing the serving item vocabulary.

The serving vocabulary is a Parquet table that is replaced as a whole: each publish writes
a complete new copy under its own directory and then appends a row to the version listing.
Readers take the row that ``resolve_vocab_version`` chooses, so no id of an older version
survives unless the new version has it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators.vocab import item_vocab
from encore.plans.sessions import build_vocab_at
from encore.session import new_run_id, scratch_path
from encore.sources.manifests import resolve_vocab_version
from encore.sources.tables import read_table

LISTING_SCHEMA = "path string, modified timestamp, date string, run_id string, version string, num_keys bigint"


def publish_vocabulary(spark: SparkSession, items: DataFrame, version: str, serving_root: str,
                       run_id: str | None = None) -> DataFrame:
    """Write ``items`` (track_id, item_idx) as the complete serving vocabulary ``version``.

    Returns the published rows (version, track_id, idx), read back from the written table.
    """
    run_id = run_id or new_run_id()
    root = serving_root.rstrip("/")
    path = f"{root}/vocab/run={run_id}"
    table = items.select(F.lit(version).alias("version"), "track_id", F.col("item_idx").alias("idx"))
    written = Observation()
    table.observe(written, F.count("*").alias("rows")).write.mode("errorifexists").parquet(path)
    now = datetime.now(timezone.utc)
    listed = spark.createDataFrame([(path, now, now.strftime("%Y%m%d"), run_id, version, written.get["rows"])], LISTING_SCHEMA)
    listed.write.mode("append").parquet(f"{root}/vocab_versions")
    return spark.read.schema(table.schema).parquet(path)


def serving_vocabulary(spark: SparkSession, serving_root: str) -> DataFrame:
    """The newest published vocabulary as (track_id, item_idx), for encoding prefixes."""
    listing = spark.read.schema(LISTING_SCHEMA).parquet(f"{serving_root.rstrip('/')}/vocab_versions")
    path = resolve_vocab_version(listing).collect()[0]["path"]
    return spark.read.parquet(path).select("track_id", F.col("idx").alias("item_idx"))


def publish_vocabulary_at(spark: SparkSession, root: str) -> DataFrame:
    chosen = resolve_vocab_version(read_table(spark, root, "vocab_versions")).collect()[0]["path"]
    items = item_vocab(build_vocab_at(spark, root))
    return publish_vocabulary(spark, items, chosen, scratch_path(spark, "serving"))

"""Dataset manifests and vocabulary version listings."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.jsontext import is_json_object

STATS_SCHEMA = (
    "struct<stats: struct<train_sequences: bigint, test_sequences: bigint, num_items: bigint, num_users: bigint, "
    "raw_interactions: bigint, raw_sessions: bigint, train_avg_session_length: double, train_users: bigint>>"
)
BASELINE_COLUMNS = ["train_sequences", "test_sequences", "num_items", "num_users", "raw_interactions",
                    "raw_sessions", "train_avg_session_length", "train_users"]


def read_baseline(manifests: DataFrame) -> DataFrame:
    """Training statistics of every manifest that parses as a JSON object (absent keys NULL)."""
    parsed = manifests.where(is_json_object(F.col("manifest"))).withColumn("_m", F.from_json("manifest", STATS_SCHEMA))
    return parsed.select("version", "created_at", *[F.col(f"_m.stats.{c}").alias(c) for c in BASELINE_COLUMNS])


def stored_manifests(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The current manifest of every dataset version under ``dataset_root``.

    Columns version, created_at and manifest, as ``read_baseline`` takes them. A version that was
    written again has several manifests, of which the newest counts. No versions give no rows.
    """
    try:
        texts = spark.read.text(f"{dataset_root.rstrip('/')}/*/manifests/*.json")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        texts = spark.createDataFrame([], "value string")
    named = texts.select(F.from_json("value", "version string, created_at timestamp").alias("_m"), F.col("value").alias("manifest"))
    return named.groupBy("_m.version").agg(
        F.max("_m.created_at").alias("created_at"), F.max_by("manifest", "_m.created_at").alias("manifest"))


def newest_manifest(manifests: DataFrame) -> dict:
    """The manifest with the latest ``created_at``, read as a document."""
    newest = manifests.orderBy(F.col("created_at").desc(), F.col("version").desc()).limit(1).collect()
    if not newest:
        raise NoVersionError("no dataset has been written")
    return json.loads(newest[0]["manifest"])


class NoVersionError(LookupError):
    """No vocabulary version matches the request."""


def resolve_vocab_version(versions: DataFrame, run_id: str | None = None, date: str | None = None) -> DataFrame:
    """The listing row to serve: newest ``modified`` (ties to the smaller path), or, given a
    run id, the newest row of that date (default today, UTC) and run id. Raises
    ``NoVersionError`` when nothing matches, never returning an empty result."""
    candidates = versions
    if run_id is not None:
        date = date or datetime.now(timezone.utc).strftime("%Y%m%d")
        candidates = versions.where((F.col("date") == F.lit(date)) & (F.col("run_id") == F.lit(run_id)))
    chosen = candidates.orderBy(F.col("modified").desc(), F.col("path").asc()).limit(1)
    rows = chosen.collect()
    if not rows:
        raise NoVersionError(f"no vocabulary version for run_id={run_id!r} date={date!r}")
    return chosen.select("path", "modified", "date", "run_id")

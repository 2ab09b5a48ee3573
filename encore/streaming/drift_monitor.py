"""The drift monitor: compare the newest production batches with the training baseline.

``run_drift_check`` is one run: it computes the drift row of a window of production events and
appends its metrics to the history table.
``monitor_drift_stream`` runs that check from a Structured Streaming query over the production
folder, so a new check happens on each trigger that sees new batch files (hourly by default,
or ``availableNow`` from a scheduler). Each check takes the last ten full batches of events and
the newest dataset that is stored at that moment. An alert is a column value; the run never fails because
of it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators import drift
from encore.session import materialize
from encore.sources.files import list_files
from encore.sources.manifests import newest_manifest, read_baseline, stored_manifests
from encore.streaming.feedback_stream import read_production

PRODUCTION_SCHEMA = ("arrival_seq bigint, session_id string, user_id bigint, prefix_track_ids array<bigint>, "
                     "playratios array<double>, session_len bigint, timestamp string, source string, ingested_at string")


def recent_batch_files(spark: SparkSession, prefix: str, batches: int = 10, glob: str = "*.parquet") -> list[str]:
    """Files of the ``batches`` newest production batches, by batch name.

    A batch is a file directly under ``prefix`` or a folder of files under it (the collector
    writes one folder per micro-batch); its name is the first path component below ``prefix``.
    """
    try:
        listing = list_files(spark, prefix, glob, recursive=True).select("path")
    except Exception as exc:  # no production data yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    base = prefix.rstrip("/").split(":", 1)[-1].lstrip("/")
    rel = F.regexp_extract(F.col("path"), r"^(?:[a-z]+:)?/*" + base.replace(".", r"\.") + r"/([^/]+)", 1)
    named = listing.withColumn("batch", rel)
    newest = [r["batch"] for r in named.select("batch").distinct().orderBy(F.col("batch").desc()).limit(batches).collect()]
    if not newest:
        return []
    return [r["path"] for r in named.where(F.col("batch").isin(newest)).select("path").collect()]


def read_production_window(spark: SparkSession, prefix: str, batches: int = 10) -> DataFrame:
    """Rows of the newest batches; unreadable files are skipped and not replaced."""
    paths = recent_batch_files(spark, prefix, batches)
    if not paths:
        return spark.createDataFrame([], PRODUCTION_SCHEMA)
    return spark.read.option("ignoreCorruptFiles", "true").schema(PRODUCTION_SCHEMA).parquet(*paths)


def append_history(metrics: DataFrame, history: str, run_time: datetime) -> None:
    """Append metric rows with the run time to the drift history table."""
    metrics.withColumn("run_time", F.lit(run_time.isoformat())).write.mode("append").parquet(history)


def run_drift_check(spark: SparkSession, production: DataFrame, baselines: DataFrame, train_users: DataFrame,
                    history: str, run_time: datetime | None = None) -> DataFrame:
    """One monitoring run over ``production`` rows; returns the drift row (none when empty)."""
    run_time = run_time or datetime.now(timezone.utc)
    baseline = drift.newest_baseline(baselines)
    report = materialize(drift.drift_report(production, baseline, train_users, run_time))
    append_history(drift.drift_metrics(report, baseline), history, run_time)
    return report


def monitor_drift_stream(spark: SparkSession, production_prefix: str, dataset_root: str, history: str,
                         checkpoint: str, trigger: dict | None = None, batch_size: int = 100,
                         batches: int = 10) -> StreamingQuery:
    """Run ``run_drift_check`` over the newest full batches whenever new production files arrive."""
    arrivals = spark.readStream.schema(PRODUCTION_SCHEMA).option("recursiveFileLookup", "true").parquet(production_prefix)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        production = read_production(spark, production_prefix)
        window = materialize(drift.last_full_batches(production, production.count(), batch_size, batches))
        manifests = stored_manifests(spark, dataset_root)
        users = spark.read.parquet(newest_manifest(manifests)["paths"]["train_users"])
        run_drift_check(spark, window, read_baseline(manifests), users, history)

    return (arrivals.select("arrival_seq").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(handle).trigger(**(trigger or {"processingTime": "1 hour"})).start())

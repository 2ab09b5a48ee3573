"""Feedback, serving and drift jobs over the stored tables under a root folder."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import drift, feedback
from encore.operators.serving import inference_features
from encore.operators.vocab import encode_prefix, item_vocab
from encore.plans.session_dataset import train_users
from encore.plans.sessions import PARAMS, build_vocab_at
from encore.sources.manifests import read_baseline, resolve_vocab_version
from encore.plans.vocabulary import publish_vocabulary, serving_vocabulary
from encore.session import keep, materialize, new_run_id, scratch_path
from encore.sources.tables import read_table
from encore.streaming.drift_monitor import run_drift_check


# DuckDB SQL over the stored tables stating what the version and baseline readers return.
LATEST_VOCAB_VERSION_SQL = "SELECT path, modified, date, run_id FROM vocab_versions ORDER BY modified DESC, path ASC LIMIT 1"
MANIFEST_BASELINES_SQL = """
SELECT version, created_at,
       CAST(json_extract(manifest, '$.stats.train_sequences') AS BIGINT) AS train_sequences,
       CAST(json_extract(manifest, '$.stats.test_sequences') AS BIGINT) AS test_sequences,
       CAST(json_extract(manifest, '$.stats.num_items') AS BIGINT) AS num_items,
       CAST(json_extract(manifest, '$.stats.num_users') AS BIGINT) AS num_users,
       CAST(json_extract(manifest, '$.stats.raw_interactions') AS BIGINT) AS raw_interactions,
       CAST(json_extract(manifest, '$.stats.raw_sessions') AS BIGINT) AS raw_sessions,
       CAST(json_extract(manifest, '$.stats.train_avg_session_length') AS DOUBLE) AS train_avg_session_length,
       CAST(json_extract(manifest, '$.stats.train_users') AS BIGINT) AS train_users
FROM dataset_manifests
WHERE json_valid(manifest) AND json_type(manifest) = 'OBJECT'
"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_events")


def read_feedback_at(spark: SparkSession, root: str) -> DataFrame:
    return feedback.read_feedback(_events(spark, root))


def feedback_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    return feedback.feedback_rejects(_events(spark, root))


def repair_playratios_at(spark: SparkSession, root: str) -> DataFrame:
    return feedback.repair_playratios(read_feedback_at(spark, root))


def normalize_feedback_at(spark: SparkSession, root: str) -> DataFrame:
    return feedback.normalize_feedback(read_feedback_at(spark, root))


def _production_with_receipt(spark: SparkSession, root: str) -> DataFrame:
    return feedback.normalize_feedback(read_feedback_at(spark, root), keep_received_at=True)


def latest_session_event_at(spark: SparkSession, root: str) -> DataFrame:
    latest = feedback.latest_session_event(normalize_feedback_at(spark, root))
    return latest.select("session_id", "arrival_seq", "user_id", "prefix_track_ids", "playratios", "timestamp")


def encode_prefix_at(spark: SparkSession, root: str) -> DataFrame:
    vocab = build_vocab_at(spark, root)
    return encode_prefix(materialize(normalize_feedback_at(spark, root)), item_vocab(vocab))


def production_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.production_profile(normalize_feedback_at(spark, root))


def read_baseline_at(spark: SparkSession, root: str) -> DataFrame:
    return read_baseline(read_table(spark, root, "dataset_manifests"))


def _newest_baseline(spark: SparkSession, root: str) -> DataFrame:
    return drift.newest_baseline(read_baseline_at(spark, root))


def session_length_drift_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.session_length_drift(production_profile_at(spark, root), _newest_baseline(spark, root))


def new_user_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.new_user_rate(production_profile_at(spark, root), _newest_baseline(spark, root))


def _train_users(spark: SparkSession, root: str) -> DataFrame:
    return train_users(read_table(spark, root, "session_records"), PARAMS)


def unseen_user_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.unseen_user_rate(normalize_feedback_at(spark, root), _train_users(spark, root))


def playratio_stats_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.playratio_stats(normalize_feedback_at(spark, root))


def drift_report_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_report(normalize_feedback_at(spark, root), _newest_baseline(spark, root), _train_users(spark, root))


def monitor_window(production: DataFrame, batch_size: int = 100, batches: int = 10) -> DataFrame:
    """The last ``batches`` full batches of ``batch_size`` production events in arrival order, stored for reuse.

    All events are held while they are counted and the window is taken; only the window is stored.
    """
    production = keep(production)
    window = materialize(drift.last_full_batches(production, production.count(), batch_size, batches))
    production.unpersist()
    return window


def monitor_drift_at(spark: SparkSession, root: str) -> DataFrame:
    """One monitoring run over the last ten full batches; metrics go to a history table."""
    window = monitor_window(normalize_feedback_at(spark, root))
    return run_drift_check(spark, window, read_baseline_at(spark, root), _train_users(spark, root),
                           scratch_path(spark, "drift-history"))


def log_drift_metrics_at(spark: SparkSession, root: str) -> DataFrame:
    """The metric rows appended to the drift history by one monitoring run."""
    history = scratch_path(spark, "drift-history")
    window = monitor_window(normalize_feedback_at(spark, root))
    run_drift_check(spark, window, read_baseline_at(spark, root), _train_users(spark, root), history)
    try:
        return spark.read.parquet(history).drop("run_time")
    except Exception as exc:  # a run without a drift row appends nothing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "metric string, value double, dataset_version string, drift_alert int")
        raise


def approx_production_users_at(spark: SparkSession, root: str) -> DataFrame:
    return drift.approx_distinct_users(_production_with_receipt(spark, root))


def resolve_vocab_version_at(spark: SparkSession, root: str) -> DataFrame:
    return resolve_vocab_version(read_table(spark, root, "vocab_versions"))


def serve_inference_features_at(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs for every requested session, encoded with the vocabulary published for it."""
    serving = scratch_path(spark, "serving")
    publish_vocabulary(spark, item_vocab(build_vocab_at(spark, root)), new_run_id(), serving)
    state = materialize(feedback.latest_session_event(normalize_feedback_at(spark, root)))
    return inference_features(feedback.request_session_ids(_events(spark, root)), state, serving_vocabulary(spark, serving))


"""Releasing datasets: retrain with live sessions, publish, serve and monitor from what is stored.

A release writes a dataset version and replaces the published vocabulary. Serving and monitoring
know nothing of the build: they read the newest manifest, its training users and the newest
published vocabulary, so the next release takes effect without touching them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import drift, feedback
from encore.operators.sessions import DatasetParams
from encore.operators.vocab import encode_prefix
from encore.plans.feedback import monitor_window
from encore.plans.session_dataset import SessionDataset, build_dataset, read_sequences, version_for, write_dataset
from encore.plans.vocabulary import publish_vocabulary, serving_vocabulary
from encore.session import materialize, scratch_path
from encore.sources.manifests import newest_manifest, read_baseline, stored_manifests
from encore.sources.tables import read_table

#: Marks the session ids of live sessions, which are free text.
LIVE = "live:"
STATE = [*feedback.STATE_COLUMNS, "received_at"]


def live_sessions(state: DataFrame, skip_threshold: float) -> DataFrame:
    """Each session's latest feedback event as a parsed session, as the dataset build takes them.

    ``state`` also has the time when the event was received, which becomes the session's time.
    Sessions with fewer than two tracks are left out, and so are tracks with id 0.
    """
    def engaged(track: Column) -> Column:
        return ~F.coalesce(track["playratio"] <= skip_threshold, F.lit(False))

    def play(track: Column) -> Column:
        ratio = track["playratio"].cast("double")
        return F.struct(track["id"].cast("bigint").alias("track_id"), F.lit(0.0).alias("playtime"),
                        F.when(F.abs(ratio) < float("inf"), ratio).alias("playratio"))

    plays = F.filter(F.arrays_zip(F.col("prefix_track_ids").alias("id"), F.col("playratios").alias("playratio")),
                     lambda track: track["id"] != 0)
    tracks = F.transform(plays, play)
    return state.select(
        F.concat(F.lit(LIVE), "session_id").alias("session_id"), "user_id", F.unix_seconds("received_at").alias("timestamp"),
        tracks.alias("tracks")).where(F.size("tracks") >= 2).select(
        "*", F.size("tracks").cast("bigint").alias("num_tracks"),
        F.size(F.filter("tracks", engaged)).cast("bigint").alias("engaged_length"))


def dataset_with_feedback(records: DataFrame, state: DataFrame, params: DatasetParams = DatasetParams(),
                          parsed: DataFrame | None = None) -> SessionDataset:
    """A dataset of session records and live sessions; ``source`` tells where a sequence is from."""
    built = build_dataset(records, params, live_sessions(state, params.skip_threshold), parsed=parsed)
    sources = state.select(F.concat(F.lit(LIVE), "session_id").alias("session_id"), F.col("source").alias("_source"))
    source = F.when(F.startswith("session_id", F.lit(LIVE)), F.col("_source")).otherwise(F.lit("history"))
    columns = [c for c in built.dataset.columns if c != "session_id"]
    tagged = built.dataset.join(sources, "session_id", "left").select("session_id", source.alias("source"), *columns)
    return replace(built, dataset=tagged)


def release(spark: SparkSession, dataset: SessionDataset, run_number: int, dataset_root: str, serving_root: str) -> dict:
    """Write ``dataset`` as a new version, publish its vocabulary and return its manifest."""
    manifest = write_dataset(spark, dataset, dataset_root, version_for(run_number=run_number))
    items = spark.read.parquet(manifest["paths"]["item_vocab"])
    publish_vocabulary(spark, items, manifest["version"], serving_root)
    return manifest


def release_report(spark: SparkSession, state: DataFrame, window: DataFrame, dataset_root: str, serving_root: str) -> DataFrame:
    """One row on how the newest release fits live traffic, from stored data alone.

    ``state`` holds the latest event of every session, whose prefixes are encoded; ``window`` holds
    the production events to compare with the training sessions. Without any, drift is NULL.
    """
    manifests = stored_manifests(spark, dataset_root)
    baseline = drift.newest_baseline(read_baseline(manifests))
    users = spark.read.parquet(newest_manifest(manifests)["paths"]["train_users"])
    items = serving_vocabulary(spark, serving_root)
    encoded = encode_prefix(state, items, key="session_id")
    found = drift.drift_report(window, baseline, users).select(
        "session_length_drift", "new_user_rate", "unseen_user_rate", "drift_alert")
    return (
        items.agg(F.count("*").alias("num_items"))
        .crossJoin(baseline.select("train_users", F.col("train_avg").alias("train_avg_session_length")))
        .crossJoin(state.agg(F.coalesce(F.sum(F.size("prefix_track_ids")), F.lit(0)).cast("bigint").alias("prefix_tracks")))
        .crossJoin(encoded.agg(F.coalesce(F.sum(F.size("prefix_item_idxs")), F.lit(0)).cast("bigint").alias("encoded_tracks")))
        .join(found, F.lit(True), "left"))


def _production(spark: SparkSession, root: str) -> DataFrame:
    events = feedback.read_feedback(read_table(spark, root, "feedback_events"))
    return materialize(feedback.normalize_feedback(events, keep_received_at=True))


def retrain_with_feedback_at(spark: SparkSession, root: str) -> DataFrame:
    """The sequences of a dataset of all stored sessions and the latest feedback of live ones."""
    state = materialize(feedback.latest_session_event(_production(spark, root), STATE))
    dataset = dataset_with_feedback(read_table(spark, root, "session_records"), state)
    return read_sequences(spark, write_dataset(spark, dataset, scratch_path(spark, "datasets")))


def release_cycle_at(spark: SparkSession, root: str) -> DataFrame:
    """Release the stored sessions, then release again with feedback; one report row for each."""
    datasets, serving = scratch_path(spark, "datasets"), scratch_path(spark, "serving")
    records, production = read_table(spark, root, "session_records"), _production(spark, root)
    state = materialize(feedback.latest_session_event(production, STATE))
    window = materialize(monitor_window(production))
    history = build_dataset(records)
    release(spark, history, 1, datasets, serving)
    first = materialize(release_report(spark, state, window, datasets, serving))
    release(spark, dataset_with_feedback(records, state, parsed=history.parsed), 2, datasets, serving)
    second = release_report(spark, state, window, datasets, serving)
    return first.select(F.lit(1).alias("version"), "*").unionByName(second.select(F.lit(2).alias("version"), "*"))

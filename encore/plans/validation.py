"""Validation jobs: check a table against its rule suite, split, quarantine and report.

Each job writes accepted rows to the validated zone, rejected rows with the names of the
rules they fail to a quarantine, and the per-rule report as JSON tagged with the run id. The
run report combines the five suites and omits datasets whose input is missing or empty.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import entities, features, quality
from encore.session import checkpoint_dir, keep, materialize, new_run_id, scratch_path
from encore.sinks.versioned import write_json_document
from encore.sources.tables import read_table

RuleSuite = Callable[[DataFrame], list]

SUITES: dict[str, RuleSuite] = {
    "catalog_tracks": quality.catalog_track_rules,
    "audio_features": quality.audio_feature_rules,
    "log_tracks": quality.log_track_rules,
    "log_users": quality.log_user_rules,
    "playlists": quality.playlist_rules,
}
ACCEPTED_FORMAT = {"audio_features": "csv"}


def validate_table(spark: SparkSession, df: DataFrame, dataset: str, out_root: str, run_id: str) -> DataFrame:
    """Validate ``df`` with the suite of ``dataset``, write its outputs, return the report."""
    checkpoint_dir(spark)
    rules = SUITES[dataset](df)
    flagged = materialize(quality.apply_rules(df, rules))
    root = f"{out_root.rstrip('/')}/{dataset}/run={run_id}"
    accepted = flagged.where(F.col("accepted")).drop("failed_rules", "accepted")
    rejected = flagged.where(~F.col("accepted")).drop("accepted")
    if ACCEPTED_FORMAT.get(dataset) == "csv":
        accepted.write.mode("errorifexists").option("header", "true").csv(f"{root}/accepted")
    else:
        accepted.write.mode("errorifexists").parquet(f"{root}/accepted")
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected")
    report = quality.rule_report(flagged, rules)
    report.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("errorifexists").json(f"{root}/report")
    return report


def log_entity_table(records: DataFrame, entity: str) -> DataFrame:
    """Records of one entity with the properties its rules read as columns."""
    cols = {"tracks": ["name", "playcount"], "users": ["playcount"], "playlist": ["numtracks"]}[entity]
    subset = records.where(F.col("entity") == entity)
    return subset.select("id", "timestamp", *[entities.property_column(subset, c) for c in cols], "relations", "properties")


#: The entity of the logs that each of these datasets checks.
LOG_ENTITIES = {"log_tracks": "tracks", "log_users": "users", "playlists": "playlist"}


def validation_input(spark: SparkSession, root: str, dataset: str, records: DataFrame | None = None) -> DataFrame:
    """The input of one suite, built from the stored table it needs and no other.

    ``records`` are the parsed entity records, if the caller has them already.
    """
    if dataset == "catalog_tracks":
        return read_table(spark, root, dataset)
    if dataset == "audio_features":
        return features.build_named_feature_table(read_table(spark, root, dataset))[0]
    if records is None:
        records = entities.routed_records(read_table(spark, root, "entity_lines"))
    return log_entity_table(records, LOG_ENTITIES[dataset])


def validation_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The inputs of all suites; None where the table is missing. Entity lines are parsed once."""

    def or_none(build: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return build()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    records = or_none(lambda: materialize(entities.routed_records(read_table(spark, root, "entity_lines"))))
    return {dataset: None if dataset in LOG_ENTITIES and records is None
            else or_none(lambda dataset=dataset: validation_input(spark, root, dataset, records)) for dataset in SUITES}


def validation_run(spark: SparkSession, inputs: dict[str, DataFrame | None], out_root: str,
                   run_id: str | None = None) -> DataFrame:
    """Run every suite whose input exists and has rows; write one combined JSON report."""
    run_id = run_id or new_run_id()
    reports = []
    for dataset in SUITES:
        df = inputs.get(dataset)
        if df is None or df.isEmpty():
            continue
        report = validate_table(spark, df, dataset, out_root, run_id).withColumn("dataset", F.lit(dataset))
        reports.append(report.select("dataset", *quality.REPORT_COLUMNS))
    if not reports:
        return spark.createDataFrame([], "dataset string, rule string, rejected bigint, pct double, total_rows bigint, accepted bigint")
    combined = reports[0]
    for r in reports[1:]:
        combined = combined.unionByName(r)
    combined = keep(combined)
    doc = {"run_id": run_id, "run_time": datetime.now(timezone.utc).isoformat(),
           "reports": [r.asDict() for r in combined.collect()]}
    write_json_document(spark, doc, f"{out_root.rstrip('/')}/_runs/{run_id}.json")
    return combined


def _single(dataset: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        df = validation_input(spark, root, dataset)
        return validate_table(spark, df, dataset, scratch_path(spark, "validated"), new_run_id())

    run.__name__ = f"validate_{dataset}_at"
    run.__doc__ = f"Validate the {dataset.replace('_', ' ')} input and return its per-rule report."
    return run


validate_catalog_tracks_at = _single("catalog_tracks")
validate_audio_features_at = _single("audio_features")
validate_log_tracks_at = _single("log_tracks")
validate_log_users_at = _single("log_users")
validate_playlists_at = _single("playlists")


def validation_run_report_at(spark: SparkSession, root: str) -> DataFrame:
    return validation_run(spark, validation_inputs(spark, root), scratch_path(spark, "validated"))

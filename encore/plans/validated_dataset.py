"""A dataset built only from what passed validation.

Sessions refer to users and tracks by id. This job checks the logged users and tracks first, keeps
accepted and rejected rows and a report of each, and then builds a dataset from the sessions of
accepted users and the plays of accepted tracks. Ids that no log line names are not accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import entities
from encore.operators.sessions import DatasetParams
from encore.plans.session_dataset import build_dataset, read_sequences, write_dataset
from encore.plans.validation import LOG_ENTITIES, log_entity_table, validate_table
from encore.session import materialize, new_run_id, scratch_path
from encore.sources.tables import read_table


def build_validated_dataset(spark: SparkSession, records: DataFrame, lines: DataFrame, validated_root: str,
                            dataset_root: str, params: DatasetParams = DatasetParams()) -> dict:
    """Validate the users and tracks of the log ``lines`` and write a dataset of the accepted ones.

    ``records`` are session records; ``lines`` has member, line_no and line. An id is accepted when
    at least one of its rows is. Returns the manifest of the written version.
    """
    logged = materialize(entities.routed_records(lines))
    run_id = new_run_id()

    def accepted(dataset: str, name: str) -> DataFrame:
        validate_table(spark, log_entity_table(logged, LOG_ENTITIES[dataset]), dataset, validated_root, run_id)
        rows = spark.read.schema("id bigint").parquet(f"{validated_root.rstrip('/')}/{dataset}/run={run_id}/accepted")
        return rows.select(F.col("id").alias(name)).distinct()

    dataset = build_dataset(records, params, users=accepted("log_users", "user_id"), tracks=accepted("log_tracks", "track_id"))
    return write_dataset(spark, dataset, dataset_root)


def build_validated_dataset_at(spark: SparkSession, root: str) -> DataFrame:
    """The sequences, with their split, of the dataset built from accepted users and tracks."""
    manifest = build_validated_dataset(spark, read_table(spark, root, "session_records"), read_table(spark, root, "entity_lines"),
                                       scratch_path(spark, "validated"), scratch_path(spark, "datasets"))
    return read_sequences(spark, manifest)

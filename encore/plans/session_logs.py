"""From raw session log files to a versioned dataset of train and test sequences.

Members of a dump that hold sessions are ingested like any other entity log: accepted lines
become Parquet records, rejected ones are kept with a reason, and a rerun parses only members
that no earlier run has finished. The dataset is then built from the records of all finished runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sessions import DatasetParams
from encore.plans.entities import finished_records, ingest_entity_logs
from encore.plans.session_dataset import build_dataset, read_sequences, write_dataset
from encore.session import scratch_path
from encore.sources.tables import read_table

SESSION_MEMBERS = ("sessions",)


def session_records(entities: DataFrame) -> DataFrame:
    """Ingested session entities as the records the dataset build reads.

    Properties become text with their keys in order, so that equal maps are equal texts.
    """
    properties = F.to_json(F.array_sort(F.map_entries("properties")))
    return entities.where(F.col("entity").isin(*SESSION_MEMBERS)).select(
        "id", "timestamp", properties.alias("properties"), "relations")


def dataset_from_session_logs(spark: SparkSession, lines: DataFrame, ingest_root: str, dataset_root: str,
                              params: DatasetParams = DatasetParams()) -> dict:
    """Ingest the new session members of ``lines`` and write a dataset of everything ingested.

    ``lines`` has member, line_no and line. Returns the manifest of the written version.
    """
    ingest_entity_logs(spark, lines, ingest_root, keywords=SESSION_MEMBERS)
    dataset = build_dataset(session_records(finished_records(spark, ingest_root)), params)
    return write_dataset(spark, dataset, dataset_root)


def dataset_from_session_logs_at(spark: SparkSession, root: str) -> DataFrame:
    """The sequences, with their split, of the dataset built from the stored session log lines."""
    manifest = dataset_from_session_logs(spark, read_table(spark, root, "session_lines"),
                                         scratch_path(spark, "session-ingest"), scratch_path(spark, "datasets"))
    return read_sequences(spark, manifest)

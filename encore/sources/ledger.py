"""The ingest ledger: which raw inputs a previous run finished.

The ledger is an append-only Parquet table of (path, status, run_id, finished_at). An input
counts as done only with a row whose status is exactly 'complete'; paths compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "path string, status string, run_id string, finished_at string"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty ledger when nothing was recorded yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as exc:  # the first run has no ledger folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def pending_inputs(inputs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inputs (column ``path``) without a ledger row of status 'complete'."""
    done = ledger.where(F.col("status") == F.lit("complete")).select("path")
    return inputs.select("path").distinct().join(done, "path", "left_anti")

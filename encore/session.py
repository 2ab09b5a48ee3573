"""Spark session defaults and the shared scratch area used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of small join sides,
# skew-join splitting for popular tracks and heavy users, partition coalescing) and UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files are deleted once no table refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "encore", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (or the context's checkpoint directory),
    which must be on shared storage. Only when neither is set, as in local runs, a fresh
    folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    local = tempfile.mkdtemp(prefix="encore-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{new_run_id()}"


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def new_run_id() -> str:
    """A sortable, unique run id: UTC time to the millisecond plus a random suffix."""
    now = datetime.now(timezone.utc)
    return now.strftime("%Y%m%d%H%M%S%f")[:17] + "-" + uuid.uuid4().hex[:8]


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return os.cpu_count() or 8


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    The rows are cached while the checkpoint is written (a reliable checkpoint would otherwise
    compute the plan a second time), and the returned frame reads from the checkpoint files,
    so its lineage is cut and it survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` (memory, spilling to disk) for reuse by several later steps.

    Used where the lineage is short and deterministic, so a lost block is recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)

"""Intermediate tables in the shared checkpoint folder.

A table written here cuts the lineage and survives the loss of any executor. Each path is new
and made by this process; a table is deleted as soon as its job has replaced it, and whatever is
left when the process ends is deleted then, because the frames a job returns still read it.
"""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError, Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_path

#: Has Spark delete a query's shuffle files when the query ends. Nothing reads them once its table is written.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_kept: dict[str, SparkSession] = {}


class Stored:
    """A table written once: ``df`` reads it back, ``drop`` deletes it."""

    def __init__(self, df: DataFrame, name: str):
        spark = df.sparkSession
        self.path = scratch_path(spark, name)
        _kept[self.path] = spark
        with _setting(spark, CLEAN_UP, "true"):
            df.write.parquet(self.path)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        _delete(self.path, _kept.pop(self.path))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a frame that reads it back."""
    return Stored(df, name).df


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting of the session that holds for one block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _delete(path: str, spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _clear() -> None:
    for path, spark in list(_kept.items()):
        try:
            if spark.sparkContext._jsc is not None:
                _delete(path, spark)
        except (Py4JError, Py4JNetworkError, OSError):
            return  # the JVM has already gone

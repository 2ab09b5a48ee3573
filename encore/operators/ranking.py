"""Exact, dense global row numbers without a single-task window.

``row_number()`` over a window with no partition moves every row into one task. Instead the
rows are range-partitioned on the ordering key, sorted inside each partition and tagged with
``monotonically_increasing_id`` (partition id in the upper bits, position in the lower 33
bits). The tagged table is cached while the per-partition counts (one row per partition, a
proven size bound) are taken and each partition's offset becomes part of the query; the numbered
result is then checkpointed and the cache released, so the ranks are fixed on shared storage.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_dir, keep, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order_by: list, rank_col: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..N in ascending order of ``order_by``.

    The ordering columns must identify a row (ties would be numbered in an arbitrary order).
    """
    return numbered(df, order_by, rank_col, num_partitions)[0]


def numbered(df: DataFrame, order_by: list, rank_col: str = "rank",
             num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``global_row_number`` plus the total row count, which comes free with the offsets."""
    spark: SparkSession = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    tagged = keep(
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_tag", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_tag"), 33)
    counts = {row["_part"]: row["count"] for row in tagged.groupBy(part.alias("_part")).count().collect()}
    offsets = list(accumulate((counts.get(p, 0) for p in range(max(counts, default=0) + 1)), initial=0))
    offset = F.get(F.lit(offsets).cast("array<bigint>"), part.cast("int"))
    checkpoint_dir(spark)
    ranked = tagged.withColumn(rank_col, offset + F.col("_tag").bitwiseAND(F.lit(_LOW_BITS)) + 1).drop("_tag").checkpoint(eager=True)
    tagged.unpersist()
    return ranked, offsets[-1]



"""Joins that stay balanced when a few keys hold a large share of the rows.

A popular track or a heavy user may hold a third of all plays. A shuffle join on that key
would send all of its rows to one task. ``split_join`` separates the rows of hot keys first:
keys holding more than ``total / max_hot`` rows are at most ``max_hot`` by construction, so
the table of hot keys (and the matching rows of the small side, which has one row per key)
has a proven size bound and is broadcast. Rows of hot keys are joined map-side against it;
only the remaining rows, whose keys each hold a bounded share, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000


def hot_keys(counts: DataFrame, key: str, count_col: str, total: int | None = None,
             max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys with more than ``total / max_hot`` rows; there are at most ``max_hot`` of them.

    ``total`` defaults to the sum of ``count_col``, computed inside the same query (a one-row
    aggregate cross-joined to the counts), so no separate job is needed.
    """
    if total is not None:
        threshold = F.lit(max(1, total // max_hot))
        return counts.where(F.col(count_col) > threshold).select(key)
    limit = counts.agg(F.greatest(F.floor(F.sum(count_col) / max_hot), F.lit(1)).alias("_threshold"))
    return counts.crossJoin(F.broadcast(limit)).where(F.col(count_col) > F.col("_threshold")).select(key)


def split_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot`` keys joined by broadcast.

    ``small`` must hold at most one row per key (a key set or a vocabulary), so its hot part
    has at most as many rows as ``hot``. Supported ``how``: inner, left, left_semi, left_anti.
    """
    hot_b = F.broadcast(hot.select(key).distinct())
    hot_rows = big.join(hot_b, key, "left_semi")
    cold_rows = big.join(hot_b, key, "left_anti")
    small_hot = F.broadcast(small.join(hot_b, key, "left_semi"))
    joined_hot = hot_rows.join(small_hot, key, how)
    joined_cold = cold_rows.join(small, key, how)
    return joined_hot.unionByName(joined_cold)


def join_by_size(big: DataFrame, small: DataFrame, key: str, how: str) -> DataFrame:
    """``split_join`` with the hot keys counted in ``big``, which should be a stored table."""
    return split_join(big, small, key, how, hot_keys(big.groupBy(key).count(), key, "count"))

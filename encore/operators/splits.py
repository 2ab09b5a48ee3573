"""Train/test split: a seeded user holdout plus a global chronological cut of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import numbered
from encore.operators.skew import join_by_size
from encore.session import materialize


def surviving_sessions(sessions: DataFrame, pruned: DataFrame) -> DataFrame:
    """Sessions that still have pruned interactions; their counts keep pre-pruning values."""
    return sessions.join(pruned.select("session_id").distinct(), "session_id", "left_semi")


def holdout_users(sessions: DataFrame, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """Exactly ``int(U * fraction)`` users: those with the smallest md5 of ``'<seed>:<user_id>'``."""
    users = sessions.select("user_id").distinct()
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    ranked, total = numbered(users.withColumn("_digest", digest), ["_digest"], "_rank")
    k = int(total * fraction)
    return ranked.where(F.col("_rank") <= k).select("user_id")


def partition_by_holdout(sessions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Tag sessions 'holdout' when their user is held out and 'pool' otherwise."""
    flagged = join_by_size(sessions, held_out.select("user_id", F.lit(True).alias("_held")), "user_id", "left")
    return flagged.select(
        "session_id",
        "user_id",
        "timestamp",
        F.when(F.col("_held"), F.lit("holdout")).otherwise(F.lit("pool")).alias("part"),
    )


def chronological_cut(pool: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """The first ``int(n * (1 - test_fraction))`` pool sessions by (timestamp, session_id) train."""
    ranked, n = numbered(pool.select("session_id", "timestamp"), ["timestamp", "session_id"], "_rank")
    n_train = int(n * (1 - test_fraction))
    return ranked.select(
        "session_id",
        "timestamp",
        F.when(F.col("_rank") <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def train_test_split(sessions: DataFrame, fraction: float = 0.15, seed: int = 42,
                     test_fraction: float = 0.2) -> DataFrame:
    """Every session with split and reason ('chronological' or 'holdout'; NULL for train)."""
    parts = materialize(partition_by_holdout(sessions, holdout_users(sessions, fraction, seed)))
    cut = chronological_cut(parts.where(F.col("part") == "pool"), test_fraction)
    pool = parts.where(F.col("part") == "pool").join(cut.select("session_id", "split"), "session_id").select(
        "session_id",
        "user_id",
        "split",
        F.when(F.col("split") == "test", F.lit("chronological")).alias("reason"),
    )
    held = parts.where(F.col("part") == "holdout").select(
        "session_id", "user_id", F.lit("test").alias("split"), F.lit("holdout").alias("reason")
    )
    return pool.unionByName(held)


def assign_sequences(sequences: DataFrame, split: DataFrame) -> DataFrame:
    """Attach each sequence's split by session id."""
    return sequences.join(split.select("session_id", "split"), "session_id", "inner").select(
        "session_id", "user_idx", "item_idxs", "playratios", "split"
    )

"""Support pruning of interactions: items, sessions and users with too little data.

Counts are taken with ``groupBy`` (partial aggregation on the map side, so a popular track or
a heavy user costs one partial row per task) and applied with semi-joins. The semi-joins on
``track_id`` and ``user_id`` meet the popular head of the catalog and the heaviest users, so
they go through ``encore.operators.skew.split_join``: rows of hot keys are joined against a
broadcast of at most ``MAX_HOT_KEYS`` keys, and only the other rows are shuffled. Session and
user filters go through a session-level table, so the big interaction table is only ever
shuffled by track and by session, never by user.

Each round that removes rows is checkpointed to the shared checkpoint folder: every filter reads
its input twice, so without cutting lineage the plan would double with each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.sessions import INTERACTION_COLUMNS
from encore.operators.skew import hot_keys, split_join
from encore.session import keep, materialize


def _filter_by_count(big: DataFrame, counts: DataFrame, key: str, k: int, total: int | None) -> DataFrame:
    """Rows of ``big`` whose ``key`` has ``count >= k`` in ``counts`` (key, count)."""
    enough = counts.where(F.col("count") >= k)
    return split_join(big, enough.select(key), key, "left_semi", hot_keys(enough, key, "count", total))


def min_item_support(inter: DataFrame, k: int = 5, total: int | None = None) -> DataFrame:
    """Keep rows of tracks with at least ``k`` rows (repeats within a session count)."""
    support = inter.groupBy("track_id").count()
    return _filter_by_count(inter, support, "track_id", k, total).select(*inter.columns)


def _session_sizes(inter: DataFrame) -> DataFrame:
    return inter.groupBy("session_id", "user_id").agg(F.count("*").alias("_rows"))


def min_session_length(inter: DataFrame, k: int = 3) -> DataFrame:
    """Keep rows of sessions with at least ``k`` rows."""
    long = _session_sizes(inter).where(F.col("_rows") >= k).select("session_id")
    return inter.join(long, "session_id", "left_semi").select(*inter.columns)


def _sessions_of_active_users(sessions: DataFrame, k: int) -> DataFrame:
    users = sessions.groupBy("user_id").count()
    return _filter_by_count(sessions, users, "user_id", k, None)


def min_user_sessions(inter: DataFrame, k: int = 3) -> DataFrame:
    """Keep rows of users with at least ``k`` distinct sessions."""
    sessions = inter.select("session_id", "user_id").distinct()
    active = _sessions_of_active_users(sessions, k).select("session_id")
    return inter.join(active, "session_id", "left_semi").select(*inter.columns)


def prune_round(inter: DataFrame, item_support: int = 5, session_rows: int = 3,
                user_sessions: int = 3, total: int | None = None) -> DataFrame:
    """One round: item support, then session length, then distinct user sessions; the result is stored.

    A round that removes nothing returns ``inter`` itself: the counts of tracks and sessions show
    it, so no play is filtered or stored for it. What several filters need is held while the round runs.
    """
    support = keep(inter.groupBy("track_id").count())
    held = [support]
    by_item = inter
    if not support.where((F.col("count") < item_support) | F.col("track_id").isNull()).isEmpty():
        by_item = keep(_filter_by_count(inter, support, "track_id", item_support, total).select(*inter.columns))
        held.append(by_item)
    sizes = keep(_session_sizes(by_item))
    active = keep(_sessions_of_active_users(sizes.where(F.col("_rows") >= session_rows), user_sessions).select("session_id"))
    held += [sizes, active]
    if by_item is inter and sizes.join(active, "session_id", "left_anti").isEmpty():
        left = inter
    else:
        left = materialize(by_item.join(active, "session_id", "left_semi").select(*inter.columns))
    for frame in held:
        frame.unpersist()
    return left


def prune_interactions(inter: DataFrame, item_support: int = 5, session_rows: int = 3,
                       user_sessions: int = 3, max_rounds: int | None = 5) -> tuple[DataFrame, int]:
    """Repeat ``prune_round`` until a round removes nothing or ``max_rounds`` have run.

    Returns the remaining rows and the number of rounds run. With ``max_rounds=None`` the loop
    runs to the fixed point: the largest subset meeting all three thresholds.
    """
    start = current = keep(inter.select(*INTERACTION_COLUMNS))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        before, current = current, prune_round(current, item_support, session_rows, user_sessions)
        rounds += 1
        if current is before:
            break
        start.unpersist()
    if current is start:
        current = materialize(start)
    return current, rounds


def prune_to_fixed_point(inter: DataFrame, item_support: int = 5, session_rows: int = 3,
                         user_sessions: int = 3) -> DataFrame:
    """Rows of the fixed point, with ``rounds``: rounds run up to the first that removed nothing."""
    pruned, rounds = prune_interactions(inter, item_support, session_rows, user_sessions, None)
    return pruned.withColumn("rounds", F.lit(rounds).cast("bigint"))

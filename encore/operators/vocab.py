"""Vocabularies (dense 1-based indexes in numeric id order) and id encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import global_row_number, numbered
from encore.operators.skew import join_by_size


def build_index(ids: DataFrame, id_col: str) -> DataFrame:
    """Number the distinct non-null values of ``id_col`` 1..N in ascending numeric order."""
    distinct = ids.select(F.col(id_col).cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    return global_row_number(distinct, ["id"], "idx").select("id", "idx")


def build_vocab(pruned: DataFrame) -> DataFrame:
    """Item and user vocabularies of the pruned interactions: (kind, id, idx).

    Both are numbered in one pass over (kind, id): items sort before users, so an item's
    index is its rank and a user's index is its rank minus the number of items.
    """
    ids = pruned.select(F.explode(F.array(
        F.struct(F.lit("item").alias("kind"), F.col("track_id").cast("bigint").alias("id")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("bigint").alias("id")),
    )).alias("_k")).select("_k.kind", "_k.id").where(F.col("id").isNotNull()).distinct()
    ranked, _ = numbered(ids, ["kind", "id"], "_rank")
    items = ranked.where(F.col("kind") == "item").agg(F.coalesce(F.max("_rank"), F.lit(0)).alias("_items"))
    return ranked.crossJoin(F.broadcast(items)).select(
        "kind", "id",
        F.when(F.col("kind") == "item", F.col("_rank")).otherwise(F.col("_rank") - F.col("_items")).alias("idx"),
    )


def item_vocab(vocab: DataFrame) -> DataFrame:
    return vocab.where(F.col("kind") == "item").select(F.col("id").alias("track_id"), F.col("idx").alias("item_idx"))


def user_vocab(vocab: DataFrame) -> DataFrame:
    return vocab.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))


def encode_interactions(pruned: DataFrame, vocab: DataFrame) -> DataFrame:
    """Track and user ids to indexes: unknown tracks are dropped, unknown users become 0."""
    encoded = join_by_size(join_by_size(pruned, item_vocab(vocab), "track_id", "inner"), user_vocab(vocab), "user_id", "left")
    return encoded.select(
        "session_id",
        "position",
        "item_idx",
        F.coalesce(F.col("user_idx"), F.lit(0)).cast("bigint").alias("user_idx"),
        "playratio",
    )


def encode_prefix(events: DataFrame, items: DataFrame, key: str = "arrival_seq",
                  prefix_col: str = "prefix_track_ids", ratios_col: str | None = None) -> DataFrame:
    """Map each row's track-id array to item indexes, keeping order and repeats.

    ``items`` has columns (track_id, item_idx). Unknown ids are left out; no match gives
    ``[]``. The array is exploded with positions, joined to the vocabulary (an equi-join, so
    the vocabulary never has to fit in memory; popular tracks go through ``split_join``) and
    re-assembled in position order per row.
    Returns ``key``, ``prefix_item_idxs`` and, when ``ratios_col`` is given, the ratios at
    the kept positions as ``item_playratios``.
    """
    cols = [key, F.posexplode(prefix_col).alias("_pos", "_tid")]
    if ratios_col:
        cols.insert(1, ratios_col)
    exploded = events.select(*cols)
    matched = join_by_size(exploded, items.withColumnRenamed("track_id", "_tid"), "_tid", "inner")
    fields = [F.col("_pos"), F.col("item_idx")]
    if ratios_col:
        fields.append(F.get(F.col(ratios_col), F.col("_pos")).alias("_ratio"))
    grouped = matched.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_m"))
    out = [key, F.transform("_m", lambda m: m["item_idx"]).alias("prefix_item_idxs")]
    if ratios_col:
        out.append(F.transform("_m", lambda m: m["_ratio"]).alias("item_playratios"))
    per_row = grouped.select(*out)
    base = events.select(key).join(per_row, key, "left")
    empty_idx = F.array().cast("array<bigint>")
    result = [key, F.coalesce("prefix_item_idxs", empty_idx).alias("prefix_item_idxs")]
    if ratios_col:
        result.append(F.coalesce("item_playratios", F.array().cast("array<double>")).alias("item_playratios"))
    return base.select(*result)

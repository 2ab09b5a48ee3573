"""Session dataset jobs over the stored ``session_records`` table under a root folder.

Each function takes a Spark session and the folder holding the tables, and returns the
result of one step of the dataset build, run over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import pruning, sessions, splits, vocab
from encore.operators.sequences import clean_playratios
from encore.operators.sessions import DatasetParams
from encore.plans.session_dataset import build_dataset, dataset_stats, parse_records, read_sequences, write_dataset
from encore.session import materialize, scratch_path
from encore.sources.tables import read_table

PARAMS = DatasetParams()


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_records")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_records(_records(spark, root), PARAMS)


def _engaged(spark: SparkSession, root: str) -> DataFrame:
    return sessions.engaged_interactions(_parsed(spark, root), PARAMS)


def decode_relations_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.decode_relations(_records(spark, root))


def extract_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.extract_sessions(_parsed(spark, root))


def explode_interactions_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.explode_interactions(_parsed(spark, root), PARAMS.skip_threshold)


def flag_skips_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.flag_skips(explode_interactions_at(spark, root))


def engaged_length_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.engaged_length(_parsed(spark, root))


def filter_session_length_at(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_session_length(engaged_length_at(spark, root), PARAMS.min_session_len, PARAMS.max_session_len)


def min_item_support_at(spark: SparkSession, root: str) -> DataFrame:
    return pruning.min_item_support(_engaged(spark, root), PARAMS.min_item_support)


def min_session_length_at(spark: SparkSession, root: str) -> DataFrame:
    return pruning.min_session_length(_engaged(spark, root), PARAMS.min_session_len)


def min_user_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    return pruning.min_user_sessions(_engaged(spark, root), PARAMS.min_user_sessions)


def prune_interactions_at(spark: SparkSession, root: str) -> DataFrame:
    pruned, _ = pruning.prune_interactions(
        _engaged(spark, root), PARAMS.min_item_support, PARAMS.min_session_len,
        PARAMS.min_user_sessions, PARAMS.max_prune_rounds,
    )
    return pruned


def prune_to_fixed_point_at(spark: SparkSession, root: str) -> DataFrame:
    return pruning.prune_to_fixed_point(
        _engaged(spark, root), PARAMS.min_item_support, PARAMS.min_session_len, PARAMS.min_user_sessions
    )


def _dataset(spark: SparkSession, root: str):
    return build_dataset(_records(spark, root), PARAMS)


def surviving_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root)
    filtered = sessions.filter_session_length(sessions.engaged_length(parsed), PARAMS.min_session_len, PARAMS.max_session_len)
    pruned, _ = pruning.prune_interactions(sessions.engaged_interactions(parsed, PARAMS), PARAMS.min_item_support,
                                           PARAMS.min_session_len, PARAMS.min_user_sessions, PARAMS.max_prune_rounds)
    return splits.surviving_sessions(filtered, pruned)


def build_vocab_at(spark: SparkSession, root: str) -> DataFrame:
    return vocab.build_vocab(prune_interactions_at(spark, root))


def encode_interactions_at(spark: SparkSession, root: str) -> DataFrame:
    pruned = prune_interactions_at(spark, root)
    return vocab.encode_interactions(pruned, vocab.build_vocab(pruned))


def clean_playratios_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_playratios(explode_interactions_at(spark, root))


def build_sequences_at(spark: SparkSession, root: str) -> DataFrame:
    return _dataset(spark, root).sequences


def holdout_users_at(spark: SparkSession, root: str) -> DataFrame:
    return splits.holdout_users(surviving_sessions_at(spark, root), PARAMS.user_holdout_fraction, PARAMS.seed)


def partition_by_holdout_at(spark: SparkSession, root: str) -> DataFrame:
    survivors = materialize(surviving_sessions_at(spark, root))
    held = splits.holdout_users(survivors, PARAMS.user_holdout_fraction, PARAMS.seed)
    return splits.partition_by_holdout(survivors, held)


def chronological_cut_at(spark: SparkSession, root: str) -> DataFrame:
    pool = partition_by_holdout_at(spark, root).where(F.col("part") == "pool")
    return splits.chronological_cut(pool, PARAMS.test_fraction)


def train_test_split_at(spark: SparkSession, root: str) -> DataFrame:
    return _dataset(spark, root).split


def assign_sequences_at(spark: SparkSession, root: str) -> DataFrame:
    ds = _dataset(spark, root)
    return splits.assign_sequences(ds.sequences, ds.split)


def build_session_dataset_at(spark: SparkSession, root: str) -> DataFrame:
    """Build, write a new version under the scratch area, and return its sequences with split."""
    ds = _dataset(spark, root)
    return read_sequences(spark, write_dataset(spark, ds, scratch_path(spark, "datasets")))


def dataset_manifest_stats_at(spark: SparkSession, root: str) -> DataFrame:
    return dataset_stats(_dataset(spark, root))


def session_length_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    from encore.operators.drift import length_quantiles

    return length_quantiles(sessions.extract_sessions(_parsed(spark, root)), "num_tracks")


def top_supported_items_at(spark: SparkSession, root: str) -> DataFrame:
    from encore.operators.drift import top_supported_items

    return top_supported_items(_engaged(spark, root), 100)

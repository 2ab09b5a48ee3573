"""The core job: stored session records to a versioned dataset of train and test sequences.

Stages: de-duplicate and decode records into usable sessions (one aggregation by id, then
row-local work), keep sessions with 3 to 100 engaged plays, prune items, sessions and users
iteratively, number the remaining tracks and users, encode and group plays into sequences,
and split sessions into train and test with a seeded user holdout and a global chronological
cut. Intermediate tables that are read more than once are checkpointed to the shared
checkpoint folder, which also cuts lineage for executor-loss recovery.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import pruning, sessions, splits, vocab
from encore.operators.sequences import build_sequences
from encore.operators.skew import join_by_size
from encore.operators.sessions import DatasetParams
from encore.session import materialize, new_run_id
from encore.sinks.versioned import run_dir, write_manifest, write_tables


@dataclass
class SessionDataset:
    """All tables of one dataset build (lazy DataFrames over checkpointed stages)."""

    records: DataFrame
    parsed: DataFrame
    filtered: DataFrame
    pruned: DataFrame
    rounds: int
    vocab: DataFrame
    survivors: DataFrame
    split: DataFrame
    sequences: DataFrame
    dataset: DataFrame
    params: DatasetParams

    @property
    def items(self) -> DataFrame:
        return vocab.item_vocab(self.vocab)

    @property
    def users(self) -> DataFrame:
        return vocab.user_vocab(self.vocab)

    @property
    def interactions(self) -> DataFrame:
        """Pruned interactions, with skip flags, as stored with the dataset."""
        return self.pruned.withColumn("skipped", F.lit(False))


def parse_records(records: DataFrame, params: DatasetParams = DatasetParams()) -> DataFrame:
    """Usable sessions with their kept tracks, checkpointed for reuse."""
    return materialize(sessions.parse_sessions(records, params.skip_threshold))


def _plays_of(parsed: DataFrame, tracks: DataFrame, params: DatasetParams) -> tuple[DataFrame, DataFrame]:
    """``parsed`` with its engaged length counted over ``tracks`` alone, and the engaged plays of these tracks."""
    plays = materialize(sessions.flag_skips(sessions.explode_interactions(parsed, params.skip_threshold)))
    plays = materialize(join_by_size(plays, tracks, "track_id", "left_semi"))
    lengths = plays.groupBy("session_id").agg(F.count("*").alias("engaged_length"))
    return parsed.drop("engaged_length").join(lengths, "session_id", "left").fillna(0, ["engaged_length"]), plays


def _remaining(parsed: DataFrame, params: DatasetParams,
               tracks: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int, DataFrame, DataFrame]:
    """Sessions of the right length, pruned plays, pruning rounds, sessions left and their split.

    Plays of other tracks than ``tracks``, when given, do not count from the start.
    """
    plays = None
    if tracks is not None:
        parsed, plays = _plays_of(parsed, tracks, params)
    filtered = sessions.filter_session_length(
        sessions.engaged_length(parsed), params.min_session_len, params.max_session_len
    )
    if plays is None:
        engaged = sessions.engaged_interactions(parsed, params)
    else:
        engaged = plays.join(filtered, "session_id", "left_semi").select(*sessions.INTERACTION_COLUMNS)
    pruned, rounds = pruning.prune_interactions(
        engaged, params.min_item_support, params.min_session_len, params.min_user_sessions,
        params.max_prune_rounds,
    )
    survivors = materialize(splits.surviving_sessions(filtered, pruned))
    split = materialize(splits.train_test_split(survivors, params.user_holdout_fraction, params.seed, params.test_fraction))
    return filtered, pruned, rounds, survivors, split


def train_users(records: DataFrame, params: DatasetParams = DatasetParams()) -> DataFrame:
    """The distinct users of the sessions that a dataset of ``records`` would train on."""
    split = _remaining(parse_records(records, params), params)[-1]
    return _train_users(split)


def _train_users(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select("user_id").distinct()


def build_dataset(records: DataFrame, params: DatasetParams = DatasetParams(),
                  live: DataFrame | None = None, users: DataFrame | None = None,
                  tracks: DataFrame | None = None, parsed: DataFrame | None = None) -> SessionDataset:
    """Build a dataset from session records and, when given, ``live`` sessions.

    ``live`` has the columns of ``parse_sessions``, with session ids that no record has. ``users``
    (``user_id``) and ``tracks`` (``track_id``), each id once, limit the dataset to sessions of
    these users and plays of these tracks. ``parsed`` is what an earlier build has parsed of the
    same records, which are then not parsed again.
    """
    if parsed is None:
        parsed = parse_records(records, params)
    usable = parsed if live is None else parsed.unionByName(live)
    if users is not None:
        usable = materialize(join_by_size(usable, users, "user_id", "left_semi"))
    filtered, pruned, rounds, survivors, split = _remaining(usable, params, tracks)
    vocabulary = materialize(vocab.build_vocab(pruned))
    # Items are encoded per play; the user index is attached per session, so the heavy user
    # is joined once per session instead of once per play.
    plays = join_by_size(pruned, vocab.item_vocab(vocabulary), "track_id", "inner").select(
        "session_id", "position", "item_idx", F.lit(0).cast("bigint").alias("user_idx"), "playratio"
    )
    seqs = build_sequences(plays).drop("user_idx")
    session_users = join_by_size(survivors.select("session_id", "user_id"), vocab.user_vocab(vocabulary), "user_id", "left")
    seqs = seqs.join(session_users.select("session_id", F.coalesce("user_idx", F.lit(0)).cast("bigint").alias("user_idx")),
                     "session_id", "inner").select("session_id", "user_idx", "item_idxs", "playratios")
    dataset = splits.assign_sequences(seqs, split)
    return SessionDataset(records, parsed, filtered, pruned, rounds, vocabulary, survivors, split, seqs, dataset, params)


def dataset_stats(ds: SessionDataset) -> DataFrame:
    """One row of build statistics, computed as Spark aggregates (nothing passes the driver)."""
    ids = ds.records.agg(F.count_distinct("id").alias("_ids"))
    usable = ds.parsed.agg(F.count("*").alias("_usable"))
    sess = ds.survivors.agg(F.count("*").alias("raw_sessions"))
    inter = ds.pruned.agg(F.count("*").alias("raw_interactions"))
    voc = ds.vocab.agg(
        F.count_if(F.col("kind") == "item").alias("num_items"),
        F.count_if(F.col("kind") == "user").alias("num_users"),
    )
    seq = ds.dataset.agg(
        F.count_if(F.col("split") == "train").alias("train_sequences"),
        F.count_if(F.col("split") == "test").alias("test_sequences"),
    )
    held = ds.split.agg(F.count_distinct(F.when(F.col("reason") == "holdout", F.col("user_id"))).alias("holdout_users"))
    train = ds.survivors.join(ds.split.where(F.col("split") == "train").select("session_id"), "session_id", "left_semi").agg(
        F.avg(F.col("num_tracks").cast("double")).alias("train_avg_session_length"),
        F.count_distinct("user_id").alias("train_users"),
    )
    row = ids.crossJoin(usable).crossJoin(sess).crossJoin(inter).crossJoin(voc).crossJoin(seq).crossJoin(held).crossJoin(train)
    return row.select(
        (F.col("_ids") - F.col("_usable")).cast("bigint").alias("unusable_records"),
        F.col("raw_sessions").cast("bigint"),
        F.col("raw_interactions").cast("bigint"),
        F.col("num_items").cast("bigint"),
        F.col("num_users").cast("bigint"),
        F.col("train_sequences").cast("bigint"),
        F.col("test_sequences").cast("bigint"),
        F.col("holdout_users").cast("bigint"),
        F.col("train_avg_session_length").cast("double"),
        F.col("train_users").cast("bigint"),
    )


def version_for(day: datetime | None = None, run_number: int = 1) -> str:
    day = day or datetime.now(timezone.utc)
    return f"v{day.strftime('%Y%m%d')}-{run_number:03d}"


def write_dataset(spark: SparkSession, ds: SessionDataset, root: str, version: str | None = None,
                  run_id: str | None = None) -> dict:
    """Write every table of the build under a new run directory, then the manifest.

    The sequences are computed once, for both splits, and the statistics are taken from what was
    written. Returns the manifest document: version, created_at, params, stats and paths.
    """
    version = version or version_for()
    run_id = run_id or new_run_id()
    sequences = f"{run_dir(root, version, run_id)}/sequences.parquet"
    ds.dataset.write.mode("errorifexists").partitionBy("split").parquet(sequences)
    paths = {"sequences": sequences} | write_tables(
        {
            "train_users": _train_users(ds.split),
            "item_vocab": ds.items,
            "user_vocab": ds.users,
            "interactions": ds.interactions,
            "sessions": ds.survivors,
        },
        root, version, run_id,
    )
    written = replace(ds, dataset=spark.read.schema(ds.dataset.schema).parquet(sequences))
    stats_row = dataset_stats(written).collect()[0].asDict()
    doc = {
        "version": version,
        "run_id": run_id,
        "created_at": datetime.now(timezone.utc).isoformat(),
        "params": ds.params.as_dict(),
        "stats": stats_row,
        "paths": paths,
        "sequence_schema": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ds.dataset.schema),
    }
    write_manifest(spark, doc, root, version, run_id)
    return doc


def read_sequences(spark: SparkSession, manifest: dict) -> DataFrame:
    """The train and test sequences of a written dataset, with the columns they were built with."""
    return spark.read.schema(manifest["sequence_schema"]).parquet(manifest["paths"]["sequences"])

"""Tracks that sound alike, for recommending tracks that nobody has played yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import features
from encore.operators.neighbours import nearest_neighbours
from encore.sources.tables import read_table

#: Similar tracks listed for each track.
MOST = 20


def sound_of_tracks(table: DataFrame, names: list[str], key: str = "track_id") -> DataFrame:
    """One row per track: its features as ``vector``.

    A track whose rows differ is left out, as it is unclear which of them describes it. A missing feature counts as its mean
    over the other tracks, or as 0 if no track has it.
    """
    row = F.struct(*names)
    once = (table.groupBy(key).agg(F.min(row).alias("row"), F.max(row).alias("last"))
            .where(F.col("row").eqNullSafe(F.col("last"))).select(key, "row.*"))
    means = once.agg(*[F.avg(name).alias(f"mean_{name}") for name in names])
    filled = [F.coalesce(name, f"mean_{name}", F.lit(0.0)) for name in names]
    return once.crossJoin(F.broadcast(means)).select(key, F.array(*filled).alias("vector"))


def similar_tracks(audio: DataFrame, most: int = MOST) -> DataFrame:
    """For every track with enough audio features the ``most`` tracks closest to it in sound."""
    table, names = features.build_named_feature_table(audio)
    return nearest_neighbours(sound_of_tracks(table, names), most, "track_id")


def similar_tracks_by_audio_at(spark: SparkSession, root: str) -> DataFrame:
    return similar_tracks(read_table(spark, root, "audio_features"))

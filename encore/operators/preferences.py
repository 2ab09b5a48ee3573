"""Who likes what: factors of users and tracks, learned from what was played.

The factors come from Spark's alternating least squares for implicit feedback. The product of a
user's and a track's factors is higher the more likely the user is to play the track.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

FACTORS = 8
PASSES = 12
#: How much more certain a preference gets with each play, and how strongly factors are held back.
CERTAINTY, HOLD_BACK = 1.0, 1.0


def count_plays(sequences: DataFrame) -> DataFrame:
    """How often each user played each track: ``user_idx``, ``item_idx`` and ``plays``."""
    plays = sequences.select("user_idx", F.explode("item_idxs").alias("item_idx"))
    return plays.groupBy("user_idx", "item_idx").agg(F.count("*").alias("plays"))


def train_preferences(sequences: DataFrame, items: DataFrame, factors: int = FACTORS) -> DataFrame:
    """Factors of every user with a sequence and of every track in ``items``: ``kind``, ``idx`` and ``factors``.

    ``sequences`` has ``user_idx`` and ``item_idxs``, ``items`` has ``item_idx``. The indexes are those of the vocabularies,
    which count from 1 and have to fit into 32 bits. A track that no sequence holds has zeros, so every user scores it 0.
    """
    spark = sequences.sparkSession
    known = items.select(F.lit("item").alias("kind"), F.col("item_idx").alias("idx"))
    if sequences.isEmpty():
        return known.withColumn("factors", F.array_repeat(F.lit(0.0), factors))
    checkpoint_dir(spark)  # the training cuts its lineage there
    plays = count_plays(sequences).select(F.col("user_idx").cast("int"), F.col("item_idx").cast("int"), F.col("plays").cast("float"))
    model = ALS(rank=factors, maxIter=PASSES, regParam=HOLD_BACK, implicitPrefs=True, alpha=CERTAINTY, seed=42,
                userCol="user_idx", itemCol="item_idx", ratingCol="plays").fit(plays)
    learned = [side.select(F.col("id").cast("long").alias("idx"), F.col("features").cast("array<double>").alias("factors"))
               for side in (model.userFactors, model.itemFactors)]
    tracks = known.join(learned[1], "idx", "left").select(
        "kind", "idx", F.coalesce("factors", F.array_repeat(F.lit(0.0), factors)).alias("factors"))
    return learned[0].select(F.lit("user").alias("kind"), "idx", "factors").unionAll(tracks)

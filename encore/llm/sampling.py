"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import store

SHARES = 128


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: int) -> DataFrame:
    """Up to ``most`` texts of each label: columns ``text``, ``label`` and ``stands_for``.

    ``labels`` has ``id_col`` and ``label``; rows without a label or a text do not count. The
    sample depends on the ids alone. ``stands_for`` is the number of labelled rows that each row
    of the sample represents. Labels are drawn in shares, so a label that most rows have does not
    meet in one task.
    """
    known = labels.where(F.col("label").isNotNull()).select(id_col, "label")
    order = F.xxhash64(F.lit("sample"), F.col(id_col))
    share = Window.partitionBy("label", "share").orderBy("order", id_col)
    drawn = (known.withColumns({"order": order, "share": F.pmod(order, F.lit(SHARES))})
             .withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= -(-most // SHARES)))
    drawn = store(drawn.select(id_col, "label"), "sample")
    sizes = known.groupBy("label").agg(F.count("*").alias("all")).join(
        drawn.groupBy("label").agg(F.count("*").alias("sampled")), "label")
    chosen = drawn.join(sizes, "label").select(id_col, "label", (F.col("all") / F.col("sampled")).alias("stands_for"))
    # bounded by ``most`` for each label
    return store(docs.where(F.col(text_col).isNotNull()).select(id_col, text_col).join(F.broadcast(chosen), id_col)
                 .select(F.col(text_col).alias("text"), "label", "stands_for"), "sample-texts")

"""The corpus operators applied to the tables of one folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    alignment, copies, embeddings, language, lines, mixing, packing, quality, rules, simhash, toxicity, whitening,
)
from encore.llm.storage import store


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Rows set aside for measuring a classifier, chosen by their number."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _classified(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity, learned from four fifths of the labels."""
    docs = _read(spark, root, "documents")
    return _classified(toxicity.score(docs, toxicity.learn(docs, _labels(spark, root, "toxic"))), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality, learned from four fifths of the labels."""
    docs = _read(spark, root, "documents")
    return _classified(quality.score(docs, quality.learn(docs, _labels(spark, root, "quality"))), 0.3)


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    return _read(spark, root, "labels").where(~_held_out(5, 0)).select("doc_id", F.col(label).alias("label"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its predicted language, learned from three quarters of them."""
    docs = _read(spark, root, "documents")
    labels = docs.where(~_held_out(4, 2)).select("doc_id", F.col("lang").alias("label"))
    return language.identify(docs, language.learn(docs, labels)).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return embeddings.link_vectors(_read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with only the first of every set of similar lines left in the corpus."""
    return lines.drop_repeated_lines(_read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack(_read(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    found = simhash.group_documents(_read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its probability in the balanced mixture and whether it is drawn."""
    return mixing.mix(_read(spark, root, "documents"))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures and the verdict of the quality rules."""
    return rules.judge(_read(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    found = copies.group_copies(_read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding, on a grid of 1,024 steps to the unit.

    Components on the grid are whole numbers, so ``deviation`` (the squared distance from the mean, times
    the squared number of vectors) is exact; it is null where a long cannot hold it. Vectors with
    components beyond 2 ** 40 are left out, like those that are not finite.
    """
    near = F.forall("embedding", lambda c: F.abs(c) < 2.0 ** 40)
    vectors = whitening.of_common_length(_read(spark, root, "embeddings").select("vec_id", "embedding")).where(near)
    grid = store(vectors.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).cast("array<long>").alias("x")), "grid")
    model = whitening.fit(grid, "x")
    whitened = store(whitening.whiten(grid, model, "x"), "whitened")
    squares = F.transform(F.zip_with("x", F.lit(model.sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s)),
                          lambda d: F.try_multiply(d, d))
    shares = F.lit((model.values / (model.variance or 1.0)).tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(whitened)).alias("identity_error"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how its tokens in two vocabularies line up."""
    return alignment.align(_read(spark, root, "documents"), os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")

"""Vocabularies stored as JSON objects: flat ``{"<id>": idx}`` or nested under a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.binding import let

NESTED_KEY = "track2idx"


def read_vocab_json(spark: SparkSession, path: str, nested_key: str = NESTED_KEY) -> DataFrame:
    """One row per key of each JSON file: shape ('flat' or 'nested'), track_id, idx.

    A file whose top-level object holds ``nested_key`` with an object value is nested;
    otherwise its own keys are the ids. Each file is one document (``wholetext``).
    """
    docs = spark.read.text(path, wholetext=True)
    top = F.from_json(F.col("value"), "map<string,string>")
    nested = F.from_json(F.try_element_at(top, F.lit(nested_key)), "map<string,bigint>")
    flat = F.from_json(F.col("value"), "map<string,bigint>")

    def entries(shape: str, pairs: Column) -> Column:
        return F.transform(F.map_entries(pairs), lambda e: F.struct(
            F.lit(shape).alias("shape"), e["key"].cast("bigint").alias("track_id"), e["value"].alias("idx")))

    # the shape is part of each entry: as a column beside them, the document would be parsed again for every key
    return docs.select(F.inline(let(nested, lambda found: F.when(found.isNotNull(), entries("nested", found))
                                    .otherwise(entries("flat", flat)))))

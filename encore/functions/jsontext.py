"""Strict JSON parsing: the whole text must be one JSON value.

Spark's JSON functions stop after the first complete value and ignore what follows, so
``{"a": 1} junk`` would pass. The text is therefore parsed inside an array followed by an
end marker; it is one complete value exactly when the array has two elements and the second
is the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.functions.binding import let

_END_MARKER = "end-of-text-marker-5d41402a"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value winning; Spark rejects them by default.

    Spark reads this setting when it analyzes an expression, so it stays set for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else NULL."""
    accept_repeated_keys(SparkSession.active())
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END_MARKER}"]')))

    def whole(items: Column) -> Column:
        ends = F.try_variant_get(F.get(items, 1), "$", "string") == F.lit(_END_MARKER)
        return F.when((F.size(items) == 2) & F.coalesce(ends, F.lit(False)), F.get(items, 0))

    return let(F.try_variant_get(wrapped, "$", "array<variant>"), whole)


def last_values(parsed: Column) -> Column:
    """A map read from JSON text in which each key has only its last value, as when a key is repeated."""

    def rebuilt(keys: Column) -> Column:
        entries = F.map_entries(parsed)
        values = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"])
        return F.map_from_arrays(keys, values)

    keys = F.map_keys(parsed)
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), parsed).otherwise(rebuilt(F.array_distinct(keys)))


def is_json(text: Column) -> Column:
    return strict_json(text).isNotNull()


def is_json_object(text: Column) -> Column:
    return F.coalesce(F.schema_of_variant(strict_json(text)).startswith("OBJECT"), F.lit(False))


def is_object_variant(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

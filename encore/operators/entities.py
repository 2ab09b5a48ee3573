"""Entity log lines (``type TAB id TAB time TAB properties [TAB relations]``) to records.

Each line is decoded, stripped, split and checked with JVM expressions; accepted and rejected
lines come from the same checked frame, so every non-blank line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.functions.jsontext import is_json, is_json_object, last_values
from encore.functions.numbers import INTEGER_PATTERN

# Entity types fed by the ingest, in matching order: the first one contained in the
# lower-cased member path wins.
ENTITY_KEYWORDS = ("tracks", "users", "playlist")
# Property keys that the line's own fields override, removed from the property map.
RESERVED_KEYS = ("id", "timestamp", "relations")

_STRICT_JSON = {"allowSingleQuotes": "false"}


def decoded_line(raw: Column) -> Column:
    """Bytes as UTF-8 (invalid bytes become U+FFFD), stripped of space, tab, CR and LF."""
    text = F.make_valid_utf8(raw.cast("string"))
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def _checked_line(text: Column) -> Column:
    """struct(reason, fields, props) of a decoded, stripped line; each part evaluated once."""

    def with_fields(f: Column) -> Column:
        def with_props(props: Column) -> Column:
            reason = (
                F.when(F.size(f) < 4, F.lit("fields"))
                .when(~_is_integer(F.get(f, 1)), F.lit("id"))
                .when(~_is_integer(F.get(f, 2)), F.lit("time"))
                .when(props.isNull(), F.lit("properties"))
            )
            return F.struct(reason.alias("reason"), f.alias("fields"), props.alias("props"))

        raw = F.get(f, 3)
        props = F.when(is_json_object(raw), let(F.from_json(raw, "map<string,string>", _STRICT_JSON), last_values))
        return let(props, with_props)

    return let(F.split(text, "\t", -1), with_fields)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their text, fields, properties and the first failing check
    (``reason``, NULL when accepted)."""
    row = F.struct("member", "line_no", decoded_line(F.col("line")).alias("text"))
    checked = let(row, lambda r: F.struct(r["member"], r["line_no"], r["text"],
                                          _checked_line(r["text"]).alias("c")))
    nonblank = F.filter(F.array(checked), lambda r: r["text"] != F.lit(""))
    return lines.select(F.inline(nonblank)).select(
        "member", "line_no", "text", F.col("c.reason").alias("reason"), F.col("c.fields").alias("_f"),
        F.col("c.props").alias("_props"))


def parse_entity_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines: member, line_no, type, id, timestamp (NULL for -1), properties, relations."""
    return accepted_records(checked_lines(lines))


def accepted_records(checked: DataFrame) -> DataFrame:
    """The accepted rows of ``checked_lines`` as typed records."""
    ok = checked.where(F.col("reason").isNull())
    f = F.col("_f")
    ts = F.get(f, 2).try_cast("bigint")
    rel = F.get(f, 4)
    return ok.select(
        "member",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.get(f, 0).alias("type"),
        F.get(f, 1).try_cast("bigint").alias("id"),
        F.when(ts != -1, ts).alias("timestamp"),
        F.map_filter("_props", lambda k, v: ~k.isin(*RESERVED_KEYS)).alias("properties"),
        F.when(is_json(rel), rel).alias("relations"),
    )


def entity_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first failing check and the decoded, stripped text."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(
        "member", F.col("line_no").cast("bigint").alias("line_no"), "reason", F.col("text").alias("line")
    )


def entity_of(member: Column, keywords: tuple[str, ...] = ENTITY_KEYWORDS) -> Column:
    """The entity type a member feeds: the first keyword in its lower-cased path, else NULL."""
    lowered = F.lower(member)
    out = F.lit(None).cast("string")
    for keyword in reversed(keywords):
        out = F.when(lowered.contains(keyword), F.lit(keyword)).otherwise(out)
    return out


def route_entities(lines: DataFrame) -> DataFrame:
    """One row per distinct member with the entity type it feeds (NULL when none)."""
    return lines.select("member").distinct().select("member", entity_of(F.col("member")).alias("entity"))


def routed_records(lines: DataFrame) -> DataFrame:
    """Accepted records of routed members, tagged with their entity type."""
    parsed = parse_entity_lines(lines).withColumn("entity", entity_of(F.col("member")))
    return parsed.where(F.col("entity").isNotNull()).select(
        "entity", "member", "line_no", "id", "timestamp", "properties", "relations"
    )


def property_keys(records: DataFrame) -> list[str]:
    """Distinct property keys of the records, ascending.

    This is the output schema of ``flatten_properties``; it is an aggregate over the keys
    only (one row per distinct key), never over the records.
    """
    keys = records.select(F.explode(F.map_keys("properties")).alias("k")).distinct().collect()
    return sorted(r["k"] for r in keys)


def flatten_properties(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """id, timestamp and one text column per property key; absent keys and JSON null are NULL."""
    keys = keys if keys is not None else property_keys(records)
    return records.select(
        "id", "timestamp", *[F.try_element_at("properties", F.lit(k)).alias(k) for k in keys]
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are NULL in every row; the decision is one aggregate over the table."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).collect()[0]
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_empty_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose columns other than ``key`` are all NULL (empty text is a value)."""
    others = [c for c in df.columns if c != key]
    return df.dropna(how="all", subset=others)


def property_column(records: DataFrame, key: str, name: str | None = None) -> Column:
    return F.try_element_at(F.col("properties"), F.lit(key)).alias(name or key)

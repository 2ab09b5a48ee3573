"""Live session feedback: validation of posted bodies, normalization and latest state.

Bodies are parsed once (strictly, see ``encore.functions.jsontext``) into a VARIANT, which keeps each JSON value's
type, so the schema checks (a string session id, an integer user id, an array of integers,
an array of numbers) run as JVM expressions without a Python UDF. The same functions serve
the batch jobs and the streaming collector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.functions.jsontext import is_object_variant, strict_json
from encore.functions.numbers import INTEGER_PATTERN
from encore.functions.ratios import repair_ratios
from encore.functions.timefmt import iso_utc_micros

EVENT_COLUMNS = ["arrival_seq", "received_at", "session_id", "user_id", "prefix_track_ids", "playratios",
                 "timestamp", "source"]
PRODUCTION_COLUMNS = ["arrival_seq", "session_id", "user_id", "prefix_track_ids", "playratios", "session_len",
                      "timestamp", "source", "ingested_at"]

# Checks in the order they are applied; the first failing one names the rejection.
REJECT_REASONS = ["malformed", "session_id", "user_id", "prefix_track_ids", "playratios", "timestamp", "source"]

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _field(v: Column, name: str) -> Column:
    """The value under ``name`` as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    """A JSON integer, or a JSON string of an optional sign and digits that fits in BIGINT."""
    as_text = F.try_variant_get(v, "$", "string")
    text_ok = (_type(v) == "STRING") & as_text.rlike(INTEGER_PATTERN) & as_text.try_cast("bigint").isNotNull()
    return F.coalesce(_type(v).isin(*_INTEGER_TYPES) | text_ok, F.lit(False))


def _is_number(v: Column) -> Column:
    t = _type(v)
    return F.coalesce(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def _present(v: Column) -> Column:
    """Key present with a non-null value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def _event_row(v: Column) -> Column:
    """The checked event of a parsed body: the first failing check (NULL when accepted) and
    the typed fields. Every field is read once from the bound VARIANT."""
    fields = F.struct(*[_field(v, k).alias(k) for k in
                        ("session_id", "user_id", "prefix_track_ids", "playratios", "timestamp", "source")],
                      F.try_variant_get(v, "$.prefix_track_ids", "array<variant>").alias("prefix_items"),
                      F.try_variant_get(v, "$.playratios", "array<variant>").alias("ratio_items"),
                      is_object_variant(v).alias("is_object"))

    def build(f: Column) -> Column:
        failures = [
            ~f["is_object"],
            ~F.coalesce(_type(f["session_id"]) == "STRING", F.lit(False)),
            ~_is_integer(f["user_id"]),
            f["prefix_items"].isNull() | ~F.forall(f["prefix_items"], _is_integer),
            _present(f["playratios"]) & (f["ratio_items"].isNull() | ~F.forall(f["ratio_items"], _is_number)),
            _present(f["timestamp"]) & ~F.coalesce(_type(f["timestamp"]) == "STRING", F.lit(False)),
            _present(f["source"]) & ~F.coalesce(_type(f["source"]) == "STRING", F.lit(False)),
        ]
        reason = F.lit(None).cast("string")
        for name, failed in reversed(list(zip(REJECT_REASONS, failures))):
            reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
        return F.struct(
            reason.alias("reason"),
            F.try_variant_get(f["session_id"], "$", "string").alias("session_id"),
            _as_long(f["user_id"]).alias("user_id"),
            F.transform(f["prefix_items"], _as_long).alias("prefix_track_ids"),
            F.try_variant_get(f["playratios"], "$", "array<double>").alias("playratios"),
            F.try_variant_get(f["timestamp"], "$", "string").alias("timestamp"),
            F.when(f["source"].isNull(), F.lit("live")).otherwise(F.try_variant_get(f["source"], "$", "string"))
            .alias("source"),
        )

    return let(fields, build)


def check_events(events: DataFrame, keep: str = "all", extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``events`` (arrival_seq, received_at, body) with their checked event ``e``.

    ``keep`` is 'all', 'accepted' or 'rejected'; ``extra`` names more columns to hand on. The body is parsed once per row; selecting
    rows through a generator keeps the optimizer from copying the parse into a filter.
    """
    row = F.struct(F.col("arrival_seq").cast("bigint").alias("arrival_seq"), F.col("received_at"), F.col("body"),
                   let(strict_json(F.col("body")), _event_row).alias("e"), *extra)
    if keep == "accepted":
        rows = F.filter(F.array(row), lambda r: r["e"]["reason"].isNull())
    elif keep == "rejected":
        rows = F.filter(F.array(row), lambda r: r["e"]["reason"].isNotNull())
    else:
        rows = F.array(row)
    return events.select(F.inline(rows))


_EVENT_FIELDS = ("session_id", "user_id", "prefix_track_ids", "playratios", "timestamp", "source")


def accepted_events(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows of ``check_events`` as typed events."""
    return checked.where(F.col("e.reason").isNull()).select(
        "arrival_seq", "received_at", *[F.col(f"e.{c}").alias(c) for c in _EVENT_FIELDS], *extra)


def rejected_bodies(checked: DataFrame) -> DataFrame:
    """Rejected rows of ``check_events``: arrival_seq, body and reason."""
    return checked.where(F.col("e.reason").isNotNull()).select("arrival_seq", "body", F.col("e.reason").alias("reason"))


def read_feedback(events: DataFrame) -> DataFrame:
    """Accepted bodies as typed events: arrival_seq, received_at, session_id, user_id,
    prefix_track_ids, playratios, timestamp, source ('live' only when the key is absent)."""
    return accepted_events(check_events(events, "accepted"))


def feedback_rejects(events: DataFrame) -> DataFrame:
    """Bodies that cannot be coerced to the event schema, with the first failing check."""
    return rejected_bodies(check_events(events, "rejected"))


def request_session_ids(events: DataFrame) -> DataFrame:
    """Distinct session_id strings of every body that is a JSON object, accepted or not."""

    def sid_of(v: Column) -> Column:
        return let(_field(v, "session_id"), lambda sid: F.when(
            is_object_variant(v) & F.coalesce(_type(sid) == "STRING", F.lit(False)),
            F.try_variant_get(sid, "$", "string")))

    return (
        events.select(let(strict_json(F.col("body")), sid_of).alias("session_id"))
        .where(F.col("session_id").isNotNull())
        .distinct()
    )


def repair_playratios(events: DataFrame) -> DataFrame:
    return events.select("arrival_seq", repair_ratios(F.col("playratios"), F.col("prefix_track_ids")).alias("playratios"))


def normalize_feedback(events: DataFrame, keep_received_at: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Production session rows: repaired ratios, prefix length, event time filled with the
    receive time when missing or empty, and the receive time as ingestion time."""
    received = iso_utc_micros(F.col("received_at"))
    ts = F.col("timestamp")
    kept = ["received_at"] if keep_received_at else []
    return events.select(
        "arrival_seq",
        "session_id",
        "user_id",
        "prefix_track_ids",
        repair_ratios(F.col("playratios"), F.col("prefix_track_ids")).alias("playratios"),
        F.size("prefix_track_ids").cast("bigint").alias("session_len"),
        F.when(ts.isNotNull() & (ts != F.lit("")), ts).otherwise(received).alias("timestamp"),
        "source",
        received.alias("ingested_at"),
        *kept,
        *extra,
    )


STATE_COLUMNS = ["session_id", "arrival_seq", "user_id", "prefix_track_ids", "playratios", "session_len",
                 "timestamp", "source"]


def latest_session_event(production: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each session's event with the largest arrival_seq (arrival order, not event time)."""
    columns = columns or STATE_COLUMNS
    values = [c for c in columns if c != "session_id"]
    latest = production.groupBy("session_id").agg(F.max_by(F.struct(*values), F.col("arrival_seq")).alias("_e"))
    return latest.select("session_id", *[F.col(f"_e.{c}").alias(c) for c in values])

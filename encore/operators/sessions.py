"""Listening sessions and their track plays, parsed from stored session records.

All steps after the de-duplication are row-local: each session record is decoded once into
an array of kept tracks and their numbers, and sessions, plays, skips and engaged lengths are
read off that array, so no join is needed between sessions and plays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.functions.numbers import number_to_long, parse_double, parse_long
from encore.functions.relations import decoded_relations, plain_relations

SESSION_COLUMNS = ["session_id", "user_id", "timestamp", "num_tracks"]
INTERACTION_COLUMNS = ["session_id", "user_id", "position", "track_id", "playtime", "playratio"]


@dataclass(frozen=True)
class DatasetParams:
    """Thresholds of the session dataset build; names match the manifest's ``params``."""

    min_session_len: int = 3
    max_session_len: int = 100
    min_item_support: int = 5
    min_user_sessions: int = 3
    skip_threshold: float = 0.25
    test_fraction: float = 0.2
    user_holdout_fraction: float = 0.15
    seed: int = 42
    max_prune_rounds: int = 5

    def as_dict(self) -> dict:
        return {
            "min_session_len": self.min_session_len,
            "max_session_len": self.max_session_len,
            "min_item_support": self.min_item_support,
            "min_user_sessions": self.min_user_sessions,
            "skip_threshold": self.skip_threshold,
            "test_fraction": self.test_fraction,
            "user_holdout_fraction": self.user_holdout_fraction,
            "seed": self.seed,
        }


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def decode_relations(records: DataFrame) -> DataFrame:
    """One row per record: id, whether relations is a mapping, and its subject/object lists."""
    return records.select(F.col("id").cast("bigint").alias("id"), decoded_relations(F.col("relations")).alias("_r")).select(
        "id", F.col("_r.valid").alias("valid"), F.col("_r.subjects").alias("subjects"), F.col("_r.objects").alias("objects"))


def unique_records(records: DataFrame) -> DataFrame:
    """Collapse repeated copies of a session record; drop ids whose copies differ.

    Copies are equal when all their columns are. They are compared by digest, so each task hands
    on the text of one copy of an id, however many it has read.
    """
    digest = F.md5(F.to_json(F.struct(*[c for c in records.columns if c != "id"])))
    copies = records.select(F.col("id").cast("bigint").alias("id"), F.col("timestamp").cast("bigint").alias("timestamp"),
                            F.col("relations").cast("string").alias("relations"), digest.alias("digest"))
    grouped = copies.groupBy("id").agg(F.min("digest").alias("lo"), F.max("digest").alias("hi"),
                                       F.first(F.struct("timestamp", "relations")).alias("copy"))
    return grouped.where(F.col("lo") == F.col("hi")).select("id", "copy.timestamp", "copy.relations")


def _is_kept_track(o: Column) -> Column:
    tid = _get(o, "id")
    # nearly all ids are whole numbers, which are the cheapest to read
    return F.coalesce(_get(o, "type") == F.lit("track"), F.lit(False)) & tid.isNotNull() & (tid != F.lit("")) & F.coalesce(
        parse_long(tid) != 0, parse_double(tid) != 0, F.lit(True))


def _playtime(o: Column) -> Column:
    raw = _get(o, "playtime")
    return F.when(raw.isNull() | (raw == F.lit("")), F.lit(0.0)).otherwise(
        F.coalesce(parse_long(raw).cast("double"), parse_double(raw)))


def _playratio(o: Column) -> Column:
    return F.when(~F.map_contains_key(o, "playratio"), F.lit(1.0)).otherwise(parse_double(_get(o, "playratio")))


def _is_skip(ratio: Column, threshold: float) -> Column:
    return F.coalesce(ratio <= F.lit(threshold), F.lit(False))


def _play(o: Column) -> Column:
    """The values of a kept track object; a track id or play time that is no number is NULL."""
    return F.struct(number_to_long(_get(o, "id")).alias("track_id"), _playtime(o).alias("playtime"),
                    _playratio(o).alias("playratio"))


def _first_user(subjects: Column) -> Column:
    return F.get(F.filter(subjects, lambda s: F.coalesce(s["type"] == "user", F.lit(False))), 0)


def _listed(valid: Column, rel: Column, user_id: Column, tracks: Column) -> Column:
    return F.struct((valid & (F.size(rel["subjects"]) > 0) & (F.size(rel["objects"]) > 0)).alias("listed"),
                    user_id.alias("user_id"), tracks.alias("tracks"))


def _of_texts(rel: Column) -> Column:
    """What a session needs of ``decoded_relations``, whose values are texts."""
    return _listed(rel["valid"], rel, parse_long(_get(_first_user(rel["subjects"]), "id")),
                   F.transform(F.filter(rel["objects"], _is_kept_track), _play))


def _of_numbers(rel: Column) -> Column:
    """The same of ``plain_relations``, whose values are numbers."""

    def finite(number: Column, missing: float) -> Column:
        return F.when(number.isNull(), F.lit(missing)).when(F.abs(number) < F.lit(float("inf")), number)

    kept = F.filter(rel["objects"], lambda o: F.coalesce((o["type"] == "track") & (o["id"] != 0), F.lit(False)))
    return _listed(F.lit(True), rel, _first_user(rel["subjects"])["id"], F.transform(kept, lambda o: F.struct(
        o["id"].alias("track_id"), finite(o["playtime"], 0.0).alias("playtime"), finite(o["playratio"], 1.0).alias("playratio"))))


def _session_row(rec: Column, skip_threshold: float) -> Column:
    """Derived values of one de-duplicated record (id, timestamp, relations), with ``usable``."""

    def finish(x: Column) -> Column:
        tracks = x["tracks"]
        usable = (
            x["listed"]
            & x["user_id"].isNotNull()
            & rec["timestamp"].isNotNull()
            & ~F.exists(tracks, lambda p: p["track_id"].isNull() | p["playtime"].isNull())
            & (F.size(tracks) >= 2)
        )
        return F.struct(
            rec["id"].cast("string").alias("session_id"),
            x["user_id"].alias("user_id"),
            rec["timestamp"].cast("bigint").alias("timestamp"),
            tracks.alias("tracks"),
            F.size(tracks).cast("bigint").alias("num_tracks"),
            F.size(F.filter(tracks, lambda p: ~_is_skip(p["playratio"], skip_threshold))).cast("bigint").alias("engaged_length"),
            F.coalesce(usable, F.lit(False)).alias("usable"),
        )

    text = rec["relations"]
    values = let(plain_relations(text), lambda rel: F.when(rel.isNotNull(), _of_numbers(rel)).otherwise(
        let(decoded_relations(text), _of_texts)))
    return let(values, finish)


def parse_sessions(records: DataFrame, skip_threshold: float = 0.25) -> DataFrame:
    """One row per usable session with its kept tracks, in play order.

    Columns: session_id, user_id, timestamp, tracks (array of track_id, playtime and playratio),
    num_tracks, engaged_length. A session is usable when its relations are a mapping with non-empty
    subject and object lists, its first user subject has an integer id, its time is known,
    every kept track has a numeric id and play time, and it keeps at least two tracks.

    Each text is read by ``plain_relations``, or decoded in full where that cannot read it. The
    derived values are built as one struct bound to a lambda variable, and unusable records are
    dropped by a generator over that struct, so the optimizer cannot copy the decoding into a
    pushed-down filter.
    """
    uniq = unique_records(records)
    row = let(F.struct("id", "timestamp", "relations"), lambda r: _session_row(r, skip_threshold))
    kept = F.filter(F.array(row), lambda x: x["usable"])
    return uniq.select(F.inline(kept)).drop("usable")


def extract_sessions(parsed: DataFrame) -> DataFrame:
    """Session table of ``parse_sessions``: session_id, user_id, timestamp, num_tracks."""
    return parsed.select(*SESSION_COLUMNS)


def engaged_length(parsed: DataFrame) -> DataFrame:
    """Sessions with the number of their plays that are not skips (0 when all are)."""
    return parsed.select(*SESSION_COLUMNS, "engaged_length")


def filter_session_length(sessions: DataFrame, lo: int = 3, hi: int = 100) -> DataFrame:
    """Keep sessions whose engaged length is in [lo, hi]; longer sessions are dropped whole."""
    return sessions.where(F.col("engaged_length").between(lo, hi))


def explode_interactions(parsed: DataFrame, skip_threshold: float = 0.25) -> DataFrame:
    """One row per kept track play, with 0-based position among kept tracks and skip flag."""
    exploded = parsed.select("session_id", "user_id", F.posexplode("tracks").alias("_pos", "_p"))
    return exploded.select(
        "session_id", "user_id", F.col("_pos").cast("bigint").alias("position"), "_p.track_id", "_p.playtime", "_p.playratio",
        _is_skip(F.col("_p.playratio"), skip_threshold).alias("skipped"))


def flag_skips(interactions: DataFrame) -> DataFrame:
    """Keep engaged plays (not skips); positions keep their original values."""
    return interactions.where(~F.col("skipped")).select(*INTERACTION_COLUMNS)


def engaged_interactions(parsed: DataFrame, params: DatasetParams = DatasetParams()) -> DataFrame:
    """Engaged plays of the sessions whose engaged length is in range: the pruning input."""
    kept = filter_session_length(parsed, params.min_session_len, params.max_session_len)
    return flag_skips(explode_interactions(kept, params.skip_threshold))

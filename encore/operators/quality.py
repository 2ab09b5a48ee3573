"""Named data rules: a rule fires on a **bad** row; a row is rejected when any rule fires.

A comparison with a missing value never fires (each predicate is wrapped in
``coalesce(..., false)``). The report is a single aggregate over the input, so every rule's
count, the accepted count and the total come from one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import parse_double

REPORT_COLUMNS = ["rule", "rejected", "pct", "total_rows", "accepted"]


@dataclass(frozen=True)
class Rule:
    name: str
    bad: Column


def _fires(rule: Rule) -> Column:
    return F.coalesce(rule.bad, F.lit(False))


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row with ``failed_rules`` (names in rule order, ``[]`` when none) and ``accepted``."""
    names = F.array(*[F.when(_fires(r), F.lit(r.name)) for r in rules]) if rules else F.array().cast("array<string>")
    failed = F.filter(names, lambda n: n.isNotNull())
    return df.withColumn("failed_rules", failed).withColumn("accepted", F.size("failed_rules") == 0)


def rule_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rows it fires on, their percentage of all rows (2 decimals, halves to
    even, NULL when empty), and the total and accepted row counts."""
    any_fires = F.lit(False)
    for r in rules:
        any_fires = any_fires | _fires(r)
    agg = df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(~any_fires).alias("accepted"),
        *[F.count_if(_fires(r)).alias(f"r{i}") for i, r in enumerate(rules)],
    )
    per_rule = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"r{i}").alias("rejected"))
                                   for i, r in enumerate(rules)]))
    long = agg.select("total_rows", "accepted", per_rule.alias("_r"))
    exact = (F.col("_r.rejected") * 100).cast("decimal(38,0)") / F.col("total_rows").cast("decimal(38,0)")
    pct = F.when(F.col("total_rows") > 0, F.bround(exact, 2).cast("double"))
    return long.select(
        F.col("_r.rule").alias("rule"),
        F.col("_r.rejected").cast("bigint").alias("rejected"),
        pct.alias("pct"),
        F.col("total_rows").cast("bigint"),
        F.col("accepted").cast("bigint"),
    )


def _number(c: str) -> Column:
    return parse_double(F.col(c))


def _has(df: DataFrame, c: str) -> bool:
    return c in df.columns


# The five rule suites. Rule names are part of the report format.

def catalog_track_rules(df: DataFrame) -> list[Rule]:
    return [
        Rule("track_id not null", F.col("track_id").isNull()),
        Rule("artist_name not null", F.col("artist_name").isNull()),
        Rule("track_listens >= 0", _number("track_listens") < 0),
        Rule("track_title not null", F.col("track_title").isNull()),
    ]


NAMED_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness", "tempo",
                  "valence"]


def audio_feature_rules(df: DataFrame) -> list[Rule]:
    feats = [c for c in NAMED_FEATURES if _has(df, c)]
    values = F.array(*[F.col(c).cast("double") for c in feats])
    unit = [c for c in feats if c != "tempo"]
    out_of_range = F.lit(False)
    for c in unit:
        out_of_range = out_of_range | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    rules = [
        Rule("no all-null rows", F.forall(values, lambda x: x.isNull())),
        Rule("no all-zero feature vectors", F.forall(values, lambda x: F.coalesce(x == 0, F.lit(False)))),
        Rule("features in valid range", out_of_range),
    ]
    if _has(df, "tempo"):
        rules.append(Rule("tempo in valid range", (F.col("tempo") < 0) | (F.col("tempo") > 1)))
    return rules


def log_track_rules(df: DataFrame) -> list[Rule]:
    return [
        Rule("id not null", F.col("id").isNull()),
        Rule("name not null", F.col("name").isNull() if _has(df, "name") else F.lit(False)),
        Rule("playcount >= 0", _number("playcount") < 0 if _has(df, "playcount") else F.lit(False)),
    ]


def log_user_rules(df: DataFrame) -> list[Rule]:
    return [
        Rule("id not null", F.col("id").isNull()),
        Rule("playcount > 0", _number("playcount") <= 0 if _has(df, "playcount") else F.lit(False)),
    ]


def playlist_rules(df: DataFrame) -> list[Rule]:
    return [
        Rule("id not null", F.col("id").isNull()),
        Rule("numtracks > 0", _number("numtracks") <= 0 if _has(df, "numtracks") else F.lit(False)),
        Rule("relations not null", F.col("relations").isNull() if _has(df, "relations") else F.lit(False)),
    ]

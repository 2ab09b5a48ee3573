"""Audio feature tables: column selection, sparse-row filtering and min-max scaling.

Scaling needs each column's minimum and maximum over the whole table: one aggregate with
partial combining produces a single row, which is cross-joined back (a broadcast of one row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import nan_to_null

# Keywords that mark audio descriptor columns (matched in lower-cased column names).
FEATURE_KEYWORDS = ("tempo", "loudness", "key", "mode", "energy", "danceability", "chroma", "mfcc", "spectral")
# The eight named audio features, in their positional order.
NAMED_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness", "tempo",
                  "valence"]


def select_feature_columns(columns: list[str], keywords=FEATURE_KEYWORDS, limit: int = 20,
                           key: str = "track_id") -> list[str]:
    picked = [c for c in columns if c != key and any(k in c.lower() for k in keywords)]
    return picked[:limit]


def select_features(df: DataFrame, keywords=FEATURE_KEYWORDS, limit: int = 20, key: str = "track_id") -> DataFrame:
    """The key and the first ``limit`` columns whose names contain a keyword, in table order."""
    return df.select(key, *select_feature_columns(df.columns, keywords, limit, key))


def named_audio_features(df: DataFrame, group: str = "audio_features", key: str = "track_id",
                         names: list[str] = NAMED_FEATURES) -> DataFrame:
    """Rename a grouped header's positional columns ``group``, ``group.1``, ... to feature names."""
    positional = [group] + [f"{group}.{i}" for i in range(1, len(names))]
    return df.select(key, *[F.col(f"`{p}`").alias(n) for p, n in zip(positional, names)])


def nans_to_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_sparse_rows(df: DataFrame, cols: list[str], min_present: int) -> DataFrame:
    """Keep rows with at least ``min_present`` non-missing values in ``cols`` (NaN is missing)."""
    clean = nans_to_nulls(df, cols)
    present = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols)
    return clean.where(present >= min_present)


def _bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.agg(*[F.min(c).alias(f"_min_{i}") for i, c in enumerate(cols)],
                  *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(cols)])


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column; a constant or all-NULL column is 0.0 in every row."""
    clean = nans_to_nulls(df, cols)
    joined = clean.crossJoin(F.broadcast(_bounds(clean, cols)))
    out = []
    for c in df.columns:
        if c in cols:
            i = cols.index(c)
            lo, hi = F.col(f"_min_{i}"), F.col(f"_max_{i}")
            out.append(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def scale_tempo(df: DataFrame, col: str = "tempo") -> DataFrame:
    """Scale only ``col``; when it is constant or all NULL it is NULL in every row."""
    clean = nans_to_nulls(df, [col])
    joined = clean.crossJoin(F.broadcast(_bounds(clean, [col])))
    lo, hi = F.col("_min_0"), F.col("_max_0")
    scaled = F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).alias(col)
    return joined.select(*[scaled if c == col else F.col(c) for c in df.columns])


def build_feature_table(df: DataFrame, key: str = "track_id", limit: int = 20) -> tuple[DataFrame, list[str]]:
    """First variant: keyword-selected descriptors, rows with at least half present, all scaled."""
    cols = select_feature_columns(df.columns, FEATURE_KEYWORDS, limit, key)
    kept = drop_sparse_rows(df.select(key, *cols), cols, max(1, len(cols) // 2))
    return minmax_scale(kept, cols), cols


def build_named_feature_table(df: DataFrame, key: str = "track_id", min_present: int = 6) -> tuple[DataFrame, list[str]]:
    """Second variant: the eight named features, rows with at least six present, tempo scaled."""
    kept = drop_sparse_rows(df.select(key, *NAMED_FEATURES), NAMED_FEATURES, min_present)
    return scale_tempo(kept, "tempo"), list(NAMED_FEATURES)

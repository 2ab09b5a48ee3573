"""Audio feature jobs: two variants of a versioned, scaled feature table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators import features
from encore.session import new_run_id, scratch_path
from encore.sinks.versioned import write_manifest, write_tables
from encore.sources.tables import read_table


_KEYWORD_COLUMNS = ["danceability", "energy", "tempo", "loudness", "key", "mode"] + [
    f"chroma_mean_{i:02d}" for i in range(1, 7)] + [f"mfcc_mean_{i:02d}" for i in range(1, 9)]
_NAMED = features.NAMED_FEATURES
_SCALED = ["loudness", "key", "mode", "spectral_centroid"]


def _no_nan(c: str) -> str:
    # NaN is tested through its text form: DuckDB folds isnan() away using Parquet column
    # statistics, which leave NaN out.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


# DuckDB SQL over the stored tables stating what the feature steps return.
KEYWORD_AUDIO_FEATURES_SQL = "SELECT track_id, " + ", ".join(f'"{c}"' for c in _KEYWORD_COLUMNS) + " FROM audio_features"
DENSE_NAMED_FEATURE_ROWS_SQL = (
    "SELECT track_id, " + ", ".join(f"{_no_nan(c)} AS {c}" for c in _NAMED) + " FROM audio_features WHERE "
    + " + ".join(f"CASE WHEN {_no_nan(c)} IS NULL THEN 0 ELSE 1 END" for c in _NAMED) + " >= 6"
)
MINMAX_SCALED_DESCRIPTORS_SQL = (
    "WITH a AS (SELECT track_id, " + ", ".join(f'{_no_nan(chr(34) + c + chr(34))} AS "{c}"' for c in _SCALED)
    + " FROM audio_features), b AS (SELECT " + ", ".join(f'min("{c}") AS lo_{i}, max("{c}") AS hi_{i}' for i, c in enumerate(_SCALED))
    + " FROM a) SELECT track_id, " + ", ".join(
        f'CASE WHEN hi_{i} > lo_{i} THEN ("{c}" - lo_{i}) / (hi_{i} - lo_{i}) ELSE 0.0 END AS "{c}"' for i, c in enumerate(_SCALED))
    + " FROM a CROSS JOIN b"
)
SCALED_TEMPO_SQL = (
    f"WITH a AS (SELECT track_id, {_no_nan('tempo')} AS tempo FROM audio_features), "
    "b AS (SELECT min(tempo) AS lo, max(tempo) AS hi FROM a) "
    "SELECT track_id, tempo AS tempo_raw, CASE WHEN hi > lo THEN (tempo - lo) / (hi - lo) END AS tempo FROM a CROSS JOIN b"
)


def feature_version(day: datetime | None = None) -> str:
    return "v" + (day or datetime.now(timezone.utc)).strftime("%Y%m%d")


def publish_feature_table(spark: SparkSession, table: DataFrame, names: list[str], normalization: str,
                          root: str, version: str, run_id: str | None = None) -> dict:
    """Write the keyed feature table as CSV with header under ``version``, then its manifest
    (row count, feature names, normalization). The rows are counted while they are written."""
    run_id = run_id or new_run_id()
    written = Observation()
    counted = table.observe(written, F.count("*").alias("rows"))
    paths = write_tables({"features": counted}, root, version, run_id, fmt="csv")
    doc = {"version": version, "run_id": run_id, "rows": written.get["rows"], "features": names,
           "normalization": normalization, "paths": paths}
    write_manifest(spark, doc, root, version, run_id)
    return doc


def _audio(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audio_features")


def build_audio_features(spark: SparkSession, audio: DataFrame, out_root: str, version: str | None = None) -> tuple[DataFrame, dict]:
    table, names = features.build_feature_table(audio)
    doc = publish_feature_table(spark, table, names, "minmax", out_root, version or feature_version())
    return table, doc


def build_named_audio_features(spark: SparkSession, audio: DataFrame, out_root: str, version: str) -> tuple[DataFrame, dict]:
    table, names = features.build_named_feature_table(audio)
    doc = publish_feature_table(spark, table, names, "minmax_tempo_only", out_root, version)
    return table, doc


def build_audio_features_at(spark: SparkSession, root: str) -> DataFrame:
    table, _ = build_audio_features(spark, _audio(spark, root), scratch_path(spark, "features"))
    return table


def build_named_audio_features_at(spark: SparkSession, root: str) -> DataFrame:
    table, _ = build_named_audio_features(spark, _audio(spark, root), scratch_path(spark, "features"),
                                          feature_version() + "-named")
    return table


def select_features_at(spark: SparkSession, root: str) -> DataFrame:
    return features.select_features(_audio(spark, root))


def drop_sparse_rows_at(spark: SparkSession, root: str) -> DataFrame:
    audio = _audio(spark, root)
    return features.drop_sparse_rows(audio.select("track_id", *features.NAMED_FEATURES), features.NAMED_FEATURES, 6)


def minmax_scale_at(spark: SparkSession, root: str) -> DataFrame:
    cols = ["loudness", "key", "mode", "spectral_centroid"]
    return features.minmax_scale(_audio(spark, root).select("track_id", *cols), cols)


def scale_tempo_at(spark: SparkSession, root: str) -> DataFrame:
    audio = features.nans_to_nulls(_audio(spark, root).select("track_id", "tempo"), ["tempo"])
    scaled = features.scale_tempo(audio.withColumn("tempo_raw", F.col("tempo")), "tempo")
    return scaled.select("track_id", "tempo_raw", "tempo")

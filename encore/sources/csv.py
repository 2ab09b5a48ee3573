"""CSV catalogs: single-header tables and tables whose header spans several rows.

Files are read with RFC 4180 quoting (a doubled quote inside a quoted field) and multi-line
records, so each file is read by one task; the result is repartitioned by the caller when
more parallelism is needed downstream. A quoted empty field is the empty string, an unquoted
empty field is NULL, and values are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quoted empty field is read as this marker and then turned into the empty string, so that
# it stays distinct from an unquoted empty field (NULL).
_EMPTY_MARKER = "\u0000empty\u0000"

_CSV_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None, key: str | None = None,
                   key_type: str = "bigint") -> DataFrame:
    """Read a single-header CSV; every record is kept.

    With ``schema`` the columns are read with those types. Otherwise every column is text,
    except ``key`` (the first column when given as ``True``-like), cast to ``key_type``.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("header", "true").option("inferSchema", "false")
    if schema:
        fields = spark.createDataFrame([], schema).schema.fields
        text = reader.schema(", ".join(f"`{f.name}` string" for f in fields)).csv(path)
        return text.select(*[_restore_empty(F.col(f"`{f.name}`")).try_cast(f.dataType).alias(f.name) for f in fields])
    df = reader.csv(path)
    df = df.select(*[_restore_empty(F.col(f"`{c}`")).alias(c) for c in df.columns])
    if key:
        df = df.withColumn(key, F.col(f"`{key}`").try_cast(key_type))
    return df


def _restore_empty(c):
    return F.when(c == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(c)


def unique_names(names: list[str]) -> list[str]:
    """Make repeated names unique by suffixing '.1', '.2', ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out


def joined_header(rows: list[list[str | None]]) -> list[str]:
    """Column names from header rows: non-empty levels joined with '_'."""
    width = max(len(r) for r in rows)
    names = []
    for i in range(width):
        parts = [r[i] for r in rows if i < len(r) and r[i] not in (None, "")]
        names.append("_".join(parts))
    return unique_names(names)


def read_multiheader_csv(spark: SparkSession, path: str, header_rows: int = 2, key_type: str = "bigint",
                         value_type: str = "double") -> DataFrame:
    """Read CSV files whose header spans ``header_rows`` rows.

    The header rows of the first file give the column names (levels joined with '_', repeats
    made unique); records equal to a header row are header repeats and are dropped. The first
    column is the key, cast to ``key_type``; the others are cast to ``value_type``.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("header", "false").csv(path)
    raw = raw.select(*[_restore_empty(F.col(c)).alias(c) for c in raw.columns])
    header = [list(r) for r in raw.limit(header_rows).collect()]
    names = joined_header(header)
    data = raw.toDF(*[f"_c{i}" for i in range(len(raw.columns))])
    for row in header:
        same = None
        for i, value in enumerate(row):
            cond = F.col(f"_c{i}").eqNullSafe(F.lit(value))
            same = cond if same is None else same & cond
        data = data.where(~same)
    cols = [F.col("_c0").try_cast(key_type).alias(names[0])]
    cols += [F.col(f"_c{i}").try_cast(value_type).alias(names[i]) for i in range(1, len(names))]
    return data.select(*cols)

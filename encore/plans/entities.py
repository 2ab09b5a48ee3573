"""Entity log ingest: raw lines to typed records per entity, with quarantine and a ledger.

The ingest job reads only members not yet recorded as complete in the ledger, writes
accepted records as Parquet partitioned by entity in files of at most ``rows_per_file``
rows, writes rejected lines with their reason, and then appends one ledger row per member
it finished. A rerun after a failure redoes only the members without a ledger row. Each run
writes under its own run directory, and ``finished_records`` reads only the runs that the
ledger names, so partial output of a failed run is never mixed in.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import entities
from encore.session import checkpoint_dir, materialize, new_run_id, scratch_path
from encore.sources.ledger import pending_inputs, read_ledger
from encore.sources.tables import read_table

ROWS_PER_FILE = 100_000
RECORDS_SCHEMA = ("member string, line_no bigint, id bigint, timestamp bigint, properties map<string,string>, "
                  "relations string, entity string")

# DuckDB SQL: the entity type of each member, by the first keyword in its lower-cased path.
MEMBER_ENTITY_TYPES_SQL = """
SELECT DISTINCT member,
       CASE WHEN contains(lower(member), 'tracks') THEN 'tracks'
            WHEN contains(lower(member), 'users') THEN 'users'
            WHEN contains(lower(member), 'playlist') THEN 'playlist' END AS entity
FROM entity_lines
"""


@dataclass
class IngestResult:
    run_id: str
    records_path: str
    rejects_path: str
    stats: DataFrame
    members: int


def ingest_entity_logs(spark: SparkSession, lines: DataFrame, out_root: str, run_id: str | None = None,
                       rows_per_file: int = ROWS_PER_FILE,
                       keywords: tuple[str, ...] = entities.ENTITY_KEYWORDS) -> IngestResult:
    """Run one incremental ingest of ``lines`` (member, line_no, line) into ``out_root``.

    ``keywords`` are the entity types to take in; members that feed none of them are ignored.
    """
    entity = entities.entity_of(F.col("member"), keywords)
    run_id = run_id or new_run_id()
    checkpoint_dir(spark)
    root = out_root.rstrip("/")
    ledger_path = f"{root}/ledger"
    # Every member is an input; members that feed no entity type are finished by ignoring them.
    members = lines.select(F.col("member").alias("path")).distinct()
    todo = materialize(pending_inputs(members, read_ledger(spark, ledger_path)))
    work = lines.join(todo.withColumnRenamed("path", "member"), "member", "left_semi")
    work = work.where(entity.isNotNull())  # before parsing
    checked = materialize(entities.checked_lines(work).withColumn("entity", entity))

    records = entities.accepted_records(checked).withColumn("entity", entity).select(
        "entity", "member", "line_no", "id", "timestamp", "properties", "relations")
    records_path = f"{root}/records/run={run_id}"
    records.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).partitionBy("entity").parquet(records_path)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "entity", "member", F.col("line_no").cast("bigint"), "reason", F.col("text").alias("line"))
    rejects_path = f"{root}/rejects/run={run_id}"
    rejects.write.mode("errorifexists").parquet(rejects_path)
    stats = checked.groupBy("entity").agg(
        F.count("*").alias("input_rows"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).withColumn("run_id", F.lit(run_id))
    stats.write.mode("append").parquet(f"{root}/stats")
    finished = todo.select(
        "path", F.lit("complete").alias("status"), F.lit(run_id).alias("run_id"),
        F.lit(datetime.now(timezone.utc).isoformat()).alias("finished_at"),
    )
    finished.write.mode("append").parquet(ledger_path)
    return IngestResult(run_id, records_path, rejects_path, stats, todo.count())


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entity_lines")


def parse_entity_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return entities.parse_entity_lines(_lines(spark, root))


def entity_line_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    return entities.entity_line_rejects(_lines(spark, root))


def route_entities_at(spark: SparkSession, root: str) -> DataFrame:
    return entities.route_entities(_lines(spark, root))


def ingest_entity_logs_at(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into a fresh output area and return the accepted records of the run."""
    out = scratch_path(spark, "entity-ingest")
    result = ingest_entity_logs(spark, _lines(spark, root), out)
    return read_records(spark, result.records_path)


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The accepted records of a run; a run that accepted none has an empty table."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(records_path).select(
        "entity", "member", "line_no", "id", "timestamp", "properties", "relations")


def finished_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The accepted records of all finished runs under ``out_root``."""
    root = out_root.rstrip("/")
    runs = read_ledger(spark, f"{root}/ledger").select(F.col("run_id").alias("run")).distinct()
    records = spark.read.schema(f"{RECORDS_SCHEMA}, run string").parquet(f"{root}/records")
    return records.join(runs, "run", "left_semi").drop("run")


def entity_records(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return entities.routed_records(_lines(spark, root)).where(F.col("entity") == entity)


def flatten_properties_at(spark: SparkSession, root: str) -> DataFrame:
    return entities.flatten_properties(entity_records(spark, root, "users"))


def drop_empty_columns_at(spark: SparkSession, root: str) -> DataFrame:
    return entities.drop_empty_columns(entities.flatten_properties(entity_records(spark, root, "tracks")))


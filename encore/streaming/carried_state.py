"""Feedback streams that carry rows from one micro-batch to the next.

Active sessions are keyed state of the stream itself. An incomplete batch of events is stored as a
snapshot named by its epoch. The next micro-batch starts from the snapshot before it, also after a
restart, and a repeated one starts from the same snapshot again, so nothing is lost, doubled or moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from encore.functions.timefmt import utc_wall_clock
from encore.functions.jsontext import accept_repeated_keys
from encore.operators import feedback
from encore.operators.ranking import numbered
from encore.session import delete_path, materialize
from encore.sources.tables import read_or_empty
from encore.streaming.feedback_stream import BATCH_SIZE, PRODUCTION_SCHEMA, FeedbackPaths, start_stream

TIME_OUT = timedelta(days=7)
#: What the state holds of a session's latest event.
HELD_SCHEMA = ("arrival_seq bigint, received_micros bigint, user_id bigint, prefix_track_ids array<bigint>, "
               "playratios array<double>, session_len bigint, timestamp string, source string")
HELD = [part.split(" ")[0] for part in HELD_SCHEMA.split(", ")]
#: Keyed state with timers needs this state store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WAITING_SCHEMA = PRODUCTION_SCHEMA + ", received_at timestamp, landing_file string, position bigint"
BATCH_SCHEMA = PRODUCTION_SCHEMA + ", landing_file string, batch bigint"


@dataclass
class Snapshots:
    """The stored rows of each epoch; one older than a repeated micro-batch can need is deleted."""

    root: str
    schema: str
    _written: set[int] = field(default_factory=set)

    def before(self, spark: SparkSession, epoch: int) -> DataFrame:
        if epoch == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/epoch={epoch - 1}")

    def save(self, rows: DataFrame, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")
        self._written.add(epoch)
        if epoch - 2 in self._written:
            self._written.remove(epoch - 2)
            delete_path(rows.sparkSession, f"{self.root}/epoch={epoch - 2}")

    def newest(self, spark: SparkSession) -> DataFrame:
        stored = read_or_empty(spark, self.root, self.schema + ", epoch bigint")
        last = stored.agg(F.max("epoch").alias("last"))
        return stored.join(F.broadcast(last), F.col("epoch") == F.col("last")).drop("epoch", "last")


class _LatestEvent(StatefulProcessor):
    """Holds the event that arrived last in a session, until it is older than the time-out."""

    def __init__(self, time_out: timedelta):
        self.milliseconds = time_out // timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.held = handle, handle.getValueState("held", HELD_SCHEMA)

    def _expires_after(self, event: tuple) -> int:
        return event[1] // 1000 + self.milliseconds

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        before = self.held.get() if self.held.exists() else None
        latest = max((tuple(row[name] for name in HELD) for row in rows), key=lambda event: event[0])
        if before is None:
            self.handle.registerTimer(self._expires_after(latest) + 1)
        if before is None or latest[0] > before[0]:
            self.held.update(latest)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        """A session has one timer, which is set anew if the session has posted since."""
        expires = self._expires_after(self.held.get())
        if expires < timerValues.getCurrentWatermarkInMs():
            self.held.clear()
        else:
            self.handle.registerTimer(expires + 1)
        return iter(())


def track_active_sessions(events: DataFrame, checkpoint: str, time_out: timedelta = TIME_OUT,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest accepted event of every session that posted within ``time_out``.

    The events are Spark's own keyed state, stored with the ``checkpoint``. The clock is the latest ``received_at`` of any
    row read, rejected bodies included. Sessions behind it by more than the time-out, to the millisecond, leave the state.
    """
    spark = events.sparkSession
    accept_repeated_keys(spark)
    # a copy of the time moves the clock: the events themselves carry no watermark, so none is turned away as late
    clocked = events.withColumn("clock", F.col("received_at")).withWatermark("clock", "0 seconds")
    accepted = feedback.normalize_feedback(feedback.accepted_events(feedback.check_events(clocked)), keep_received_at=True)
    rows = accepted.select("session_id", "arrival_seq", F.unix_micros("received_at").alias("received_micros"), *HELD[2:])
    states = rows.groupBy("session_id").transformWithState(_LatestEvent(time_out), "session_id string", "Update", "EventTime")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # the stream runs in a copy of the session, made when it starts
    try:
        return (states.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def read_active_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that the last finished micro-batch left in the state."""
    held = spark.read.format("statestore").option("stateVarName", "held").load(checkpoint)
    return held.select("key.session_id", "value.arrival_seq", F.timestamp_micros("value.received_micros").alias("received_at"),
                       *[f"value.{name}" for name in HELD[2:]])


def collect_full_batches(events: DataFrame, paths: FeedbackPaths, waiting: str, size: int = BATCH_SIZE,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write accepted events in batches of exactly ``size``, which run on across files and restarts.

    ``events`` also has ``landing_file``; events are taken by file, then by ``arrival_seq``. Each
    full batch becomes one Parquet file in a folder named by its latest receive time and its number.
    An incomplete batch waits under ``waiting``, and rejected bodies go to the quarantine.
    """
    snapshots = Snapshots(waiting, WAITING_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = feedback.check_events(batch, extra=("landing_file",)).persist()
        accepted = feedback.normalize_feedback(feedback.accepted_events(checked, ("landing_file",)), True, ("landing_file",))
        arrived, count = numbered(accepted, ["landing_file", "arrival_seq"], "position")
        before = snapshots.before(batch.sparkSession, epoch)
        # a row without an event holds the number of events so far
        start = before.agg(F.max("position")).first()[0] or 0
        total = start + count
        rows = materialize(before.where(F.col("arrival_seq").isNotNull())
                           .unionByName(arrived.withColumn("position", F.col("position") + start))
                           .withColumn("batch", F.floor((F.col("position") - 1) / size)))
        latest = F.max(utc_wall_clock(F.col("received_at"))).over(Window.partitionBy("batch"))
        name = F.format_string("sessions_%s_batch%06d", F.date_format(latest, "yyyyMMdd-HHmmss"), "batch")
        (rows.where(F.col("batch") < total // size).withColumn("file", name).drop("received_at", "position")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(paths.production))
        feedback.rejected_bodies(checked).write.mode("overwrite").parquet(f"{paths.quarantine}/epoch={epoch:06d}")
        counted = batch.sparkSession.range(1).select(F.lit(total).cast("bigint").alias("position"))
        snapshots.save(rows.where(F.col("batch") >= total // size).drop("batch")
                       .unionByName(counted, allowMissingColumns=True), epoch)
        checked.unpersist()

    return start_stream(events, paths.checkpoint, handle, trigger or {"processingTime": "10 seconds"})


def read_full_batches(spark: SparkSession, production: str, waiting: str) -> DataFrame:
    """All accepted events with ``landing_file`` and ``batch``, which is NULL for those still waiting."""
    full = read_or_empty(spark, production, BATCH_SCHEMA)
    rest = Snapshots(waiting, WAITING_SCHEMA).newest(spark).where(F.col("arrival_seq").isNotNull())
    columns = [c for c in rest.columns if c not in ("received_at", "position")]
    return full.select(*columns, "batch").unionByName(rest.select(*columns, F.lit(None).cast("bigint").alias("batch")))

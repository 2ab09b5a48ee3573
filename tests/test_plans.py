"""Physical plans: no single-task window over table-sized data, no Python UDFs on the JSON
paths, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

from encore.operators import feedback, sessions
from encore.plans import session_dataset as D


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window" in line and "partitionBy" not in line
            and re.search(r"Window \[.*\], \[\]", line)]


def _single_partition_exchanges_not_over_partial_aggregates(plan: str) -> list[str]:
    """Exchanges into one partition that carry rows rather than one partial aggregate per task."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate" in below and "partial_" in below):
                bad.append(line.strip())
    return bad


def test_dataset_plans_have_no_single_task_window(spark, sf001):
    ds = D.build_dataset(spark.read.parquet(f"{sf001}/session_records.parquet"))
    for df in (ds.dataset, ds.split, ds.vocab, ds.sequences):
        plan = _plan(df)
        assert _unpartitioned_windows(plan) == []
        assert _single_partition_exchanges_not_over_partial_aggregates(plan) == []


def test_json_paths_run_without_python(spark, sf001):
    records = spark.read.parquet(f"{sf001}/session_records.parquet")
    events = spark.read.parquet(f"{sf001}/feedback_events.parquet")
    for df in (sessions.parse_sessions(records), sessions.decode_relations(records),
               feedback.read_feedback(events), feedback.feedback_rejects(events)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    from pyspark.sql import functions as F

    events = spark.read.parquet(f"{sf001}/feedback_events.parquet")
    df = feedback.read_feedback(events.where(F.col("arrival_seq") > 10)).select("session_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(arrival_seq), GreaterThan(arrival_seq,10)]" in plan
    audio = spark.read.parquet(f"{sf001}/audio_features.parquet").select("track_id", "tempo")
    assert "ReadSchema: struct<track_id:bigint,tempo:double>" in _plan(audio)

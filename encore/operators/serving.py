"""Model inputs for live sessions: each requested session's latest prefix, encoded."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.vocab import encode_prefix

TOP_N = 20
# The input format the recommendation model expects, echoed with every answer.
SERVING_MODE = "gru4rec_input_ready"


def inference_features(requests: DataFrame, state: DataFrame, items: DataFrame,
                       run_time: datetime | None = None, top_n: int = TOP_N) -> DataFrame:
    """Model inputs for every requested session id.

    ``state`` holds each session's latest production event; ``items`` is the serving item
    vocabulary (track_id, item_idx). Unknown sessions get ``found = false`` and NULL values.
    """
    run_time = run_time or datetime.now(timezone.utc)
    encoded = encode_prefix(state, items, key="session_id", ratios_col="playratios")
    found = state.join(encoded, "session_id", "left").withColumn("_found", F.lit(True))
    rows = requests.select("session_id").join(found, "session_id", "left")
    is_found = F.coalesce(F.col("_found"), F.lit(False))
    return rows.select(
        "session_id",
        is_found.alias("found"),
        "user_id",
        "prefix_track_ids",
        "prefix_item_idxs",
        "playratios",
        "item_playratios",
        F.col("prefix_item_idxs").alias("exclude_item_idxs"),
        F.lit(top_n).cast("int").alias("top_n"),
        F.lit(SERVING_MODE).alias("mode"),
        F.when(is_found, F.lit(run_time.isoformat())).alias("computed_at"),
    )

"""Reconcile the ticks that machines spooled locally with the heartbeats that were delivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import bucket_index
from pulsekeep.model import SEND_INTERVAL_MS
from pulsekeep.operators.beats import select_machine_times
from pulsekeep.primitives.joins import prefilter_by_keys
from pulsekeep.workspace import checkpoint

ADDED = "added"
DELIVERED = "delivered"
OUT_OF_RANGE = "out_of_range"

# Ticks come in bursts, so a small set of coarse time chunks is enough to prefilter heartbeats.
_CELLS_PER_CHUNK = 8


def classify_ticks(
    spool: DataFrame, heartbeats: DataFrame, tolerance_ms: int = SEND_INTERVAL_MS // 2
) -> DataFrame:
    """Assign each distinct tick an `action`: outside the history's range, delivered, or to be added.

    A tick was delivered if its machine has a heartbeat within `tolerance_ms`. Time is split
    into buckets (`cell`) as wide as the tolerance window, so each window spans the end of one
    bucket and the start of the next. Only a bucket's first and last heartbeat need checking,
    so each tick joins to at most two rows regardless of the machine's heartbeat volume.
    """
    at_ms = F.col("at_ms")
    bucket_ms = max(2 * tolerance_ms, 1)
    join_keys = ["machine_name", "cell"]
    buckets = F.array(
        bucket_index(at_ms - tolerance_ms, bucket_ms),
        bucket_index(at_ms + tolerance_ms, bucket_ms),
    )
    ticks = checkpoint(
        select_machine_times(spool, "machine_time").drop("minute_ms").distinct()
    )
    bucketed_ticks = ticks.withColumn("cell", F.explode(buckets))
    candidate_heartbeats = prefilter_by_keys(
        select_machine_times(heartbeats).withColumn(
            "cell", bucket_index(at_ms, bucket_ms)
        ),
        bucketed_ticks,
        ["machine_name", bucket_index(F.col("cell"), _CELLS_PER_CHUNK)],
    )
    heartbeat_bounds = candidate_heartbeats.groupBy(*join_keys).agg(
        F.min(at_ms).alias("first_ms"), F.max(at_ms).alias("last_ms")
    )
    distance_ms = F.least(
        F.abs(F.col("first_ms") - at_ms), F.abs(F.col("last_ms") - at_ms)
    )
    event_ms = F.unix_millis("event_time")
    history_start_ms, history_end_ms = heartbeats.agg(
        F.min(event_ms), F.max(event_ms)
    ).first()
    action = F.when(
        at_ms.between(F.lit(history_start_ms), F.lit(history_end_ms)),
        F.when(F.min(distance_ms) <= tolerance_ms, DELIVERED).otherwise(ADDED),
    ).otherwise(OUT_OF_RANGE)
    return (
        bucketed_ticks.join(heartbeat_bounds, join_keys, "left")
        .groupBy("machine_name", at_ms)
        .agg(F.timestamp_millis(at_ms).alias("event_time"), action.alias("action"))
        .drop("at_ms")
    )

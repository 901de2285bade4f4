"""Stateful streaming operator that applies the liveness rules to heartbeats."""

from collections.abc import Iterator
from functools import partial
from typing import Literal, get_args

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsekeep.model import (
    DEFAULT_RULES,
    HEALTHY,
    INITIALIZING,
    UNHEALTHY,
    LivenessRules,
)
from pulsekeep.session import get_shuffle_partitions
from pulsekeep.streaming.combine import combine_in_task

# The reference time for deadlines, and the clock used to timestamp status changes.
DeadlineAnchor = Literal["watermark", "last_seen"]
TimestampMode = Literal["emission", "watermark"]

# A signal is a control event, not a heartbeat. It either seeds a tracked machine's initial
# status or is a CLOCK_SIGNAL, which only advances event time.
SIGNAL_SCHEMA = "machine_name string, event_time timestamp, signal string"
CLOCK_SIGNAL = "clock"

_STATE_SCHEMA = (
    "names array<string>, statuses array<string>, last_seen_ms array<bigint>, "
    "deadlines_ms array<bigint>"
)
_STATE_GROUPS_PER_PARTITION = 4
_CHANGE_SCHEMA = (
    "machine_name string, status string, last_seen_ms bigint, watermark_ms bigint"
)
_NEVER_SEEN = 0


def track_liveness(
    heartbeats: DataFrame,
    rules: LivenessRules = DEFAULT_RULES,
    stamp: TimestampMode = "emission",
    anchor: DeadlineAnchor = "watermark",
    signals: DataFrame | None = None,
    state_groups: int | None = None,
) -> DataFrame:
    """Convert a stream of `machine_name` and `event_time` into a stream of status changes.

    The result is meant for update mode and has the three status columns plus `last_seen`, with
    at most one row per machine per batch. With `anchor="last_seen"` the grace period starts at
    the machine's latest heartbeat, so the full watermark delay elapses before it is reported.

    Machines are hashed into `state_groups` state rows, each updated with vectorized
    operations. The group count must not change for the lifetime of a checkpoint.
    """
    if stamp not in get_args(TimestampMode) or anchor not in get_args(DeadlineAnchor):
        raise ValueError(f"unknown stamp or anchor: {stamp!r}, {anchor!r}")

    # A machine counts as present if its latest row is not late, so only that row is needed.
    events_df = combine_in_task(heartbeats, ["machine_name"], {"event_time": "max"})
    events_df = events_df.withColumn("signal", F.lit(None).cast("string"))
    if signals is not None:
        events_df = events_df.unionByName(signals)
    machine_name = F.col("machine_name")
    event_ms = F.unix_millis("event_time")
    num_groups = state_groups or get_default_state_groups(
        get_shuffle_partitions(heartbeats.sparkSession)
    )
    changes_df = (
        # Watermarks have millisecond precision, so truncate event times to match.
        events_df.withColumn("event_time", F.timestamp_millis(event_ms))
        .withColumn("event_ms", F.coalesce(event_ms, F.lit(_NEVER_SEEN)))
        .withColumn("key", F.pmod(F.xxhash64(machine_name), F.lit(num_groups)))
        .withWatermark("event_time", f"{rules.delay_ms} milliseconds")
        .groupBy("key")
        .applyInPandasWithState(
            partial(
                _update_liveness_state,
                grace_ms=rules.grace_ms,
                from_last_seen=anchor == "last_seen",
            ),
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    change_time = (
        F.current_timestamp()
        if stamp == "emission"
        else F.timestamp_millis("watermark_ms")
    )
    last_seen = F.timestamp_millis(F.nullif("last_seen_ms", F.lit(_NEVER_SEEN)))
    return changes_df.select(
        machine_name,
        change_time.alias("last_status_change_time"),
        "status",
        last_seen.alias("last_seen"),
    )


def get_default_state_groups(state_partitions: int) -> int:
    """Return enough groups to use all partitions while keeping the number of Python calls low."""
    return _STATE_GROUPS_PER_PARTITION * state_partitions


def read_latest_deadline_ms(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the latest deadline in a query's committed state, or None if no machine is tracked."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.agg(F.max(F.array_max("value.groupState.deadlines_ms"))).first()[0]


def _update_liveness_state(
    _key: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    grace_ms: int,
    from_last_seen: bool,
) -> Iterator[pd.DataFrame]:
    """Apply one micro-batch to the machines in a state group and yield their status changes."""
    watermark_ms = state.getCurrentWatermarkMs()
    tracked_names, *tracked_fields = state.get if state.exists else ([], [], [], [])
    columns = [(frame.machine_name, frame.event_ms, frame.signal) for frame in frames]
    senders, event_ms, signals = (np.concatenate(chunks) for chunks in zip(*columns))
    is_heartbeat = pd.isna(signals) & pd.notna(event_ms)
    is_seed = pd.notna(signals) & (signals != CLOCK_SIGNAL)

    # Encode names as zero-based indices. A null name gets -1, which indexes the appended None.
    codes, names = pd.factorize(
        np.concatenate([np.array(tracked_names, object), senders])
    )
    names = np.append(names, None)
    tracked_idx, sender_idx = np.split(codes, [len(tracked_names)])
    old_status = np.full(len(names), UNHEALTHY, object)
    last_seen_ms = np.full(len(names), _NEVER_SEEN)
    deadline_ms = np.full(len(names), watermark_ms + grace_ms)
    old_status[sender_idx[is_seed]] = signals[is_seed]
    old_status[tracked_idx], last_seen_ms[tracked_idx], deadline_ms[tracked_idx] = (
        tracked_fields
    )

    heartbeat_idx = sender_idx[is_heartbeat]
    np.maximum.at(last_seen_ms, heartbeat_idx, event_ms[is_heartbeat].astype(np.int64))
    anchor_ms = last_seen_ms[heartbeat_idx] if from_last_seen else watermark_ms
    deadline_ms[heartbeat_idx] = np.maximum(anchor_ms + grace_ms, watermark_ms)
    new_status = np.where(deadline_ms < watermark_ms, UNHEALTHY, old_status)
    new_status[heartbeat_idx] = np.where(
        old_status[heartbeat_idx] == UNHEALTHY, INITIALIZING, HEALTHY
    )

    if (is_alive := new_status != UNHEALTHY).any():
        state.update(
            tuple(
                field[is_alive].tolist()
                for field in (names, new_status, last_seen_ms, deadline_ms)
            )
        )
        state.setTimeoutTimestamp(int(deadline_ms[is_alive].min()))
    else:
        state.remove()
    if (has_changed := new_status != old_status).any():
        yield pd.DataFrame(
            {
                "machine_name": names[has_changed],
                "status": new_status[has_changed],
                "last_seen_ms": last_seen_ms[has_changed],
                "watermark_ms": watermark_ms,
            }
        )

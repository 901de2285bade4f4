"""Batch replay of the liveness rules over stored heartbeats, without per-machine state.

A deadline depends only on the last batch in which a machine was present, so the expiry batch
is computed once per batch, on the batch clock. A machine's status changes are then derived
from its *presence intervals*, the runs of consecutive batches in which it is present.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS, bucket_index
from pulsekeep.model import (
    DEFAULT_RULES,
    DELAY_MS,
    HEALTHY,
    INITIALIZING,
    SEND_INTERVAL_MS,
    STATUSES,
    UNHEALTHY,
    LivenessRules,
)
from pulsekeep.operators.watermarks import (
    build_batch_clock,
    build_recorded_clock,
    summarize_machine_batches,
    with_expiry,
)
from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.runs import find_consecutive_runs


def replay_history(
    heartbeats: DataFrame,
    slot_ms: int = SEND_INTERVAL_MS,
    rules: LivenessRules = DEFAULT_RULES,
    closing_batch: bool = True,
) -> DataFrame:
    """Return the changes a stream would publish if each non-empty time slot were one batch."""
    batched = _assign_slot_batches(heartbeats, slot_ms)
    clock = build_batch_clock(batched, rules.delay_ms, closing_batch)
    return _add_change_timestamps(
        _derive_status_changes(
            _build_presence_intervals(
                batched, _compute_deadlines(clock, rules.grace_ms)
            )
        ),
        clock,
    )


def replay_log(envelopes: DataFrame, rules: LivenessRules = DEFAULT_RULES) -> DataFrame:
    """Reproduce a stream's changes from a log with recorded batches, accounting for late rows."""
    clock = build_recorded_clock(envelopes, rules.delay_ms)
    return _add_change_timestamps(
        _derive_status_changes(
            _build_recorded_presence_intervals(envelopes, clock, rules)
        ),
        clock,
    )


def rebuild_liveness_state(
    envelopes: DataFrame, rules: LivenessRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the streaming state as of the last recorded batch of a log."""
    intervals = _build_recorded_presence_intervals(
        envelopes, build_recorded_clock(envelopes, rules.delay_ms), rules
    )
    machine_states = intervals.groupBy("machine_name").agg(
        F.max(F.when(F.col("opens"), F.col("first"))).alias("since_batch_id"),
        F.max("last").alias("last_batch_id"),
        F.max("deadline_ms").alias("deadline_ms"),
        F.max_by("expires", "last").alias("expired"),
    )
    is_initializing = F.col("since_batch_id") == F.col("last_batch_id")
    return machine_states.filter(~F.col("expired")).select(
        "machine_name",
        F.when(is_initializing, INITIALIZING).otherwise(HEALTHY).alias("status"),
        "since_batch_id",
        "last_batch_id",
        F.timestamp_millis("deadline_ms").alias("deadline"),
    )


def compute_detection_latency(
    heartbeats: DataFrame,
    slot_ms: int = SEND_INTERVAL_MS,
    rules: LivenessRules = DEFAULT_RULES,
    false_alarm_ms: int = 5 * SECOND_MS,
) -> DataFrame:
    """Return the latency and surrounding heartbeats of each Unhealthy change in `replay_history`.

    A detection is a false alarm if the gap between those heartbeats is at most `false_alarm_ms`.
    """
    batched = _assign_slot_batches(heartbeats, slot_ms)
    intervals = _build_presence_intervals(
        batched,
        _compute_deadlines(build_batch_clock(batched, rules.delay_ms), rules.grace_ms),
    )
    gap_boundaries = intervals.filter("expires").select(
        "machine_name",
        F.explode(F.array("last", "next_first")).alias("batch_id"),
        ((F.col("expiry_batch_id") + 1) * slot_ms).alias("detected_ms"),
    )
    event_ms = F.col("event_ms")
    detected_ms = F.col("detected_ms")
    last_ms = F.max(F.when(event_ms < detected_ms, event_ms))
    next_ms = F.min(F.when(event_ms >= detected_ms, event_ms))
    return (
        lookup(batched, gap_boundaries, ["machine_name", "batch_id"])
        .groupBy("machine_name", "detected_ms")
        .agg(
            F.timestamp_millis(detected_ms).alias("detected_at"),
            F.timestamp_millis(last_ms).alias("last_seen"),
            (detected_ms - last_ms).alias("latency_ms"),
            F.timestamp_millis(next_ms).alias("next_seen"),
            F.coalesce(next_ms - last_ms <= false_alarm_ms, F.lit(False)).alias(
                "false_alarm"
            ),
        )
        .drop("detected_ms")
    )


def sweep_liveness_settings(
    heartbeats: DataFrame,
    slot_widths_ms: Sequence[int],
    grace_periods_ms: Sequence[int],
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Count the changes that `replay_history` produces for each slot width and grace period."""
    setting_cols = ["slot_ms", "grace_ms"]
    exploded_slot_ms = F.explode(F.lit(sorted(set(slot_widths_ms))))
    exploded_grace_ms = F.explode(F.lit(sorted(set(grace_periods_ms))))
    batched = _assign_slot_batches(
        heartbeats.withColumn("slot_ms", exploded_slot_ms), F.col("slot_ms")
    )
    clock = build_batch_clock(batched, delay_ms, keys=["slot_ms"]).withColumn(
        "grace_ms", exploded_grace_ms
    )
    deadlines = _compute_deadlines(clock, F.col("grace_ms"), setting_cols)
    count_cols = [status.lower() for status in STATUSES]
    per_machine = (
        _derive_status_changes(
            _build_presence_intervals(batched, deadlines, setting_cols)
        )
        .groupBy(*setting_cols, "machine_name")
        .agg(
            *[
                F.count_if(F.col("status") == status).alias(status.lower())
                for status in STATUSES
            ]
        )
    )
    settings_grid = (
        heartbeats.sparkSession.range(1)
        .select(exploded_slot_ms.alias("slot_ms"))
        .select(
            "slot_ms",
            exploded_grace_ms.alias("grace_ms"),
            *[F.lit(0).alias(c) for c in count_cols],
        )
    )
    return (
        per_machine.unionByName(settings_grid, allowMissingColumns=True)
        .groupBy(*setting_cols)
        .agg(
            *[F.sum(c).alias(c) for c in count_cols],
            F.count_if(F.col("unhealthy") > 0).alias("machines_failed"),
        )
    )


def _assign_slot_batches(heartbeats: DataFrame, slot_ms: int | Column) -> DataFrame:
    event_ms = F.unix_millis("event_time")
    return heartbeats.withColumns(
        {"event_ms": event_ms, "batch_id": bucket_index(event_ms, slot_ms)}
    )


def _compute_deadlines(
    clock: DataFrame, grace_ms: int | Column, setting_cols: Sequence[str] = ()
) -> DataFrame:
    """For each batch (`last`), compute the deadline and expiry batch of a machine last seen in it."""
    deadlines = with_expiry(
        clock.withColumn("deadline_ms", F.col("watermark_ms") + grace_ms), setting_cols
    )
    last_batch = F.col("batch_id").alias("last")
    return deadlines.select(*setting_cols, last_batch, "deadline_ms", "expiry_batch_id")


def _build_recorded_presence_intervals(
    envelopes: DataFrame, clock: DataFrame, rules: LivenessRules
) -> DataFrame:
    presence = summarize_machine_batches(envelopes, clock).filter(~F.col("all_late"))
    return _build_presence_intervals(
        presence, _compute_deadlines(clock, rules.grace_ms)
    )


def _build_presence_intervals(
    presence: DataFrame, deadlines: DataFrame, setting_cols: Sequence[str] = ()
) -> DataFrame:
    """Build each machine's presence intervals, from batch `first` through `last`.

    `expires` is true if the deadline passes before the next interval starts, and `opens` is
    true if the machine is untracked when the interval starts. A machine has at most one
    interval per two batches regardless of message volume, so the window has no hot keys.
    """
    batching_cols = [c for c in setting_cols if c in presence.columns]
    intervals = find_consecutive_runs(
        presence, [*batching_cols, "machine_name"], "batch_id"
    )
    machine_window = Window.partitionBy(*setting_cols, "machine_name").orderBy("first")
    expiry_batch = F.col("expiry_batch_id")
    return (
        lookup(intervals, deadlines, [*batching_cols, "last"], costly_rows=True)
        .withColumn("next_first", F.lead("first").over(machine_window))
        .withColumn(
            "expires",
            F.coalesce(expiry_batch < F.col("next_first"), expiry_batch.isNotNull()),
        )
        .withColumn("opens", F.lag("expires", default=True).over(machine_window))
    )


def _derive_status_changes(intervals: DataFrame) -> DataFrame:
    """Expand presence intervals into one row per status change, adding `batch_id` and `status`."""
    first_batch = F.col("first")
    opens = F.col("opens")
    expires = F.col("expires")
    second_batch = F.when(first_batch < F.col("last"), first_batch + 1).when(
        ~expires, F.col("next_first")
    )
    batch_by_status = {
        INITIALIZING: F.when(opens, first_batch),
        HEALTHY: F.when(opens, second_batch),
        UNHEALTHY: F.when(expires, F.col("expiry_batch_id")),
    }
    changes = [
        F.struct(batch.alias("batch_id"), F.lit(status).alias("status"))
        for status, batch in batch_by_status.items()
    ]
    intervals_with_changes = intervals.filter(opens | expires)
    return intervals_with_changes.select("*", F.inline(F.array(*changes))).dropna(
        subset=["batch_id"]
    )


def _add_change_timestamps(changes: DataFrame, clock: DataFrame) -> DataFrame:
    change_time = F.timestamp_millis("watermark_ms").alias("last_status_change_time")
    return lookup(
        changes.select("machine_name", "batch_id", "status"),
        clock.select("batch_id", "batch_no", change_time),
        ["batch_id"],
        costly_rows=True,
    ).select(
        "machine_name", "batch_id", "batch_no", "last_status_change_time", "status"
    )

"""Compute per-batch event-time watermarks for stored logs and find heartbeats dropped as late."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import HOUR_MS, SECOND_MS
from pulsekeep.model import DELAY_MS, POSITION_COLUMNS
from pulsekeep.operators.messages import to_heartbeats
from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.ordered import MergeableAggregate, add_running_aggregates
from pulsekeep.workspace import checkpoint

_BATCHES_PER_CHUNK = 1 << 16


def build_batch_clock(
    events: DataFrame,
    delay_ms: int = DELAY_MS,
    closing_batch: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch with its watermark. `events` needs `batch_id` and `event_ms`.

    `batch_no` is the zero-based batch index, `newest_ms` and `earlier_ms` are the maximum event
    times in and before the batch, and `watermark_ms` is the watermark in effect during it.
    `closing_batch` appends the final empty batch of a bounded stream. Watermarks are computed
    independently for each group of `keys`.
    """
    batches = checkpoint(
        events.groupBy(*keys, "batch_id").agg(
            F.count("*").alias("input_rows"), F.max("event_ms").alias("newest_ms")
        )
    )
    if closing_batch:
        final_batch = (
            batches.groupBy(*keys)
            .agg((F.max("batch_id") + 1).alias("batch_id"))
            .dropna()
        )
        batches = batches.unionByName(final_batch, allowMissingColumns=True)
    clock = add_running_aggregates(
        batches,
        keys,
        ["batch_id"],
        _BATCHES_PER_CHUNK,
        before={
            "batch_no": MergeableAggregate(F.sum, F.lit(1)),
            "earlier_ms": MergeableAggregate(F.max, "newest_ms"),
        },
    )
    watermark_ms = F.greatest(F.col("earlier_ms") - delay_ms, F.lit(0))
    return clock.fillna(0, ["batch_no"]).withColumn("watermark_ms", watermark_ms)


def with_cutoff(clock: DataFrame) -> DataFrame:
    """Add `cutoff_ms`, the previous batch's watermark. Rows at or before it are late."""
    cutoff_agg = {"cutoff_ms": MergeableAggregate(F.max, "watermark_ms")}
    return add_running_aggregates(
        clock, [], ["batch_id"], _BATCHES_PER_CHUNK, cutoff_agg
    ).fillna(0, ["cutoff_ms"])


def with_expiry(clock: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `expiry_batch_id`: the first batch whose watermark exceeds the row's `deadline_ms`.

    Watermarks and deadlines are unioned and scanned in time order to avoid a range join.
    """
    watermarks = clock.select(
        *keys,
        F.col("watermark_ms").alias("at_ms"),
        F.lit(False).alias("is_deadline"),
        F.col("batch_id").alias("expiry_batch_id"),
    )
    deadlines = clock.withColumns(
        {"at_ms": F.col("deadline_ms"), "is_deadline": F.lit(True)}
    )
    merged = add_running_aggregates(
        deadlines.unionByName(watermarks, allowMissingColumns=True),
        keys,
        ["at_ms", "is_deadline"],
        HOUR_MS,
        after={"expiry_batch_id": MergeableAggregate(F.min, "expiry_batch_id")},
    )
    return merged.filter("is_deadline").drop("at_ms", "is_deadline")


def build_recorded_clock(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Compute watermarks and cutoffs for a log's recorded batches without reading message bodies."""
    events = envelopes.select(
        "batch_id", F.unix_millis("enqueued_time").alias("event_ms")
    )
    return with_cutoff(build_batch_clock(events, delay_ms))


def summarize_machine_batches(envelopes: DataFrame, clock: DataFrame) -> DataFrame:
    """Return `any_late` and `all_late` flags for each machine and batch that has messages."""
    event_ms = F.unix_millis("event_time")
    time_ranges = (
        to_heartbeats(envelopes)
        .groupBy("machine_name", "batch_id")
        .agg(F.min(event_ms).alias("oldest_ms"), F.max(event_ms).alias("newest_ms"))
    )
    cutoffs = clock.select("batch_id", "cutoff_ms")
    return lookup(time_ranges, cutoffs, ["batch_id"], costly_rows=True).select(
        "machine_name",
        "batch_id",
        (F.col("oldest_ms") <= F.col("cutoff_ms")).alias("any_late"),
        (F.col("newest_ms") <= F.col("cutoff_ms")).alias("all_late"),
    )


def watermark_progress(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Return each batch's input row count, maximum event time, watermark and late row count."""
    clock = build_recorded_clock(envelopes, delay_ms).select(
        "batch_id",
        "input_rows",
        F.timestamp_millis("newest_ms").alias("newest_time"),
        F.timestamp_millis("watermark_ms").alias("watermark"),
        "cutoff_ms",
    )
    is_late = F.unix_millis("enqueued_time") <= F.col("cutoff_ms")
    return (
        lookup(envelopes, clock, ["batch_id"])
        .groupBy("batch_id", "input_rows", "newest_time", "watermark")
        .agg(F.count_if(is_late).alias("late_rows"))
    )


def find_late_heartbeats(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Return the heartbeats dropped as late.

    `hid_machine` is true when all of the machine's heartbeats in that batch were late.
    """
    clock = build_recorded_clock(envelopes, delay_ms).select("batch_id", "cutoff_ms")
    event_ms = F.unix_millis("enqueued_time")
    late_envelopes = lookup(envelopes, clock, ["batch_id"]).filter(
        event_ms <= F.col("cutoff_ms")
    )
    late_heartbeats = to_heartbeats(late_envelopes.distinct()).select(
        *POSITION_COLUMNS,
        "batch_id",
        "machine_name",
        F.timestamp_millis(event_ms).alias("event_time"),
        (F.col("cutoff_ms") - event_ms).alias("late_by_ms"),
        "body",
    )
    affected_machines = (
        summarize_machine_batches(envelopes, clock)
        .filter("any_late")
        .select("machine_name", "batch_id", F.col("all_late").alias("hid_machine"))
    )
    return lookup(
        late_heartbeats,
        affected_machines,
        ["machine_name", "batch_id"],
        costly_rows=True,
    )


def sweep_watermark_delays(envelopes: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """Count the late rows and affected machines for each candidate watermark delay.

    `lost_sightings` counts the (machine, batch) pairs in which every heartbeat is late.
    All candidates are evaluated in a single pass over the log.
    """
    clock = build_recorded_clock(envelopes, delay_ms=0).select("batch_id", "cutoff_ms")
    event_ms = F.unix_millis("event_time")
    batch_aggs = [F.count("*").alias("rows")]
    machine_aggs = []
    total_aggs = []
    for delay_s in dict.fromkeys(delays_s):
        late_col = f"late_{delay_s}"
        lost_col = f"lost_{delay_s}"
        cutoff_ms = F.greatest(F.col("cutoff_ms") - delay_s * SECOND_MS, F.lit(0))
        batch_aggs.append(F.count_if(event_ms <= cutoff_ms).alias(late_col))
        machine_aggs.append(F.sum(late_col).alias(late_col))
        machine_aggs.append(
            F.count_if(F.col(late_col) == F.col("rows")).alias(lost_col)
        )
        total_aggs.append(
            F.struct(
                F.lit(delay_s).alias("delay_s"),
                F.coalesce(F.sum(late_col), F.lit(0)).alias("late_rows"),
                F.count_if(F.col(late_col) > 0).alias("machines_hit"),
                F.coalesce(F.sum(lost_col), F.lit(0)).alias("lost_sightings"),
            )
        )
    heartbeats = to_heartbeats(envelopes).select(
        "machine_name", "event_time", "batch_id"
    )
    return (
        lookup(heartbeats, clock, ["batch_id"], costly_rows=True)
        .groupBy("machine_name", "batch_id")
        .agg(*batch_aggs)
        .groupBy("machine_name")
        .agg(*machine_aggs)
        .agg(F.array(*total_aggs).alias("totals"))
        .select(F.inline("totals"))
    )

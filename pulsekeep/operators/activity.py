"""Heartbeat activity and regularity metrics, computed from `event_time` and `machine_name`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    ceil_to_multiple,
    floor_to_multiple,
    bucket_index,
)
from pulsekeep.model import GRACE_MS, SEND_INTERVAL_MS
from pulsekeep.operators.beats import (
    compute_heartbeat_gaps,
    collect_times_by_minute,
    select_machine_times,
)
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    explode_range,
    add_running_aggregates,
)
from pulsekeep.primitives.ranks import histogram_percentile, add_cumulative_counts
from pulsekeep.primitives.runs import find_consecutive_runs
from pulsekeep.workspace import checkpoint

SILENCE_THRESHOLD_MS = 2 * SECOND_MS
GAP_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99, "p999_ms": 0.999}

_SECONDS_PER_CHUNK = 86_400


def get_latest_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Return the latest `event_time` for each machine. Also supports streaming in update mode."""
    return heartbeats.groupBy("machine_name").agg(
        F.max("event_time").alias("event_time")
    )


def sessionize_heartbeats(
    heartbeats: DataFrame, max_gap_ms: int = GRACE_MS
) -> DataFrame:
    """Group each machine's heartbeats into sessions, splitting at gaps above `max_gap_ms`.

    Partial sessions are built within each minute first, so the per-machine window only has to
    sort and merge about one row per minute, even for a hot key.
    """
    times, boundaries = F.col("times"), F.col("cuts")

    def is_boundary(index: Column) -> Column:
        gap_ms = F.get(times, index) - F.get(times, index - 1)
        return F.coalesce(gap_ms > max_gap_ms, F.lit(True))

    def build_partial_session(start: Column, boundary_idx: Column) -> Column:
        end = boundaries[boundary_idx + 1]
        return F.struct(
            times[start].alias("start_ms"),
            times[end - 1].alias("end_ms"),
            (end - start).alias("beats"),
        )

    partial_sessions = (
        collect_times_by_minute(heartbeats)
        .withColumn("cuts", F.filter(F.sequence(F.lit(0), F.size(times)), is_boundary))
        .select(
            "machine_name",
            F.inline(
                F.transform(
                    F.slice(boundaries, 1, F.size(boundaries) - 1),
                    build_partial_session,
                )
            ),
        )
    )
    machine_window = Window.partitionBy("machine_name").orderBy("start_ms")
    pause_ms = F.col("start_ms") - F.lag("end_ms").over(machine_window)
    return (
        partial_sessions.withColumns(
            {"pause_ms": pause_ms, "next_ms": F.lead("start_ms").over(machine_window)}
        )
        .withColumn(
            "session", F.count_if(F.col("pause_ms") > max_gap_ms).over(machine_window)
        )
        .groupBy("machine_name", "session")
        .agg(
            F.timestamp_millis(F.min("start_ms")).alias("session_start"),
            F.timestamp_millis(F.max("end_ms")).alias("session_end"),
            F.sum("beats").alias("beats"),
            (F.max_by("next_ms", "end_ms") - F.max("end_ms")).alias("silence_after_ms"),
        )
        .drop("session")
    )


def compute_gap_stats(heartbeats: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Compute exact gap statistics per machine, including the number of gaps above `grace_ms`.

    Percentiles come from a histogram of gap lengths. A machine's gaps sum to at most the time
    span, so even a year of data has only about 250,000 distinct lengths at most.
    """
    gap_ms, count = F.col("gap_ms"), F.col("count")
    grouped_gaps = compute_heartbeat_gaps(heartbeats).groupBy("machine_name", gap_ms)
    histogram = grouped_gaps.agg(F.count(gap_ms).alias("count"))
    gap_count = F.sum(count)
    span_ms = F.sum(gap_ms * count)
    squared_error = count * F.pow(gap_ms - F.col("mean_ms"), 2)
    mean_ms = F.try_divide(span_ms.over(Window.partitionBy("machine_name")), "total")
    return (
        add_cumulative_counts(histogram, ["machine_name"], "gap_ms")
        .withColumn("mean_ms", mean_ms)
        .groupBy("machine_name")
        .agg(
            gap_count.alias("gaps"),
            F.max("mean_ms").alias("mean_gap_ms"),
            F.sqrt(F.try_divide(F.sum(squared_error), gap_count)).alias(
                "stddev_gap_ms"
            ),
            histogram_percentile("gap_ms", 50).alias("p50_gap_ms"),
            histogram_percentile("gap_ms", 99).alias("p99_gap_ms"),
            F.max(gap_ms).alias("max_gap_ms"),
            F.sum(F.when(gap_ms > grace_ms, count).otherwise(0)).alias("over_grace"),
        )
    )


def compute_gap_quantiles(heartbeats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate fleet-wide gap percentiles per minute, with a rank error of about 1 / `accuracy`."""
    minute_start = F.timestamp_millis(floor_to_multiple(F.col("to_ms"), MINUTE_MS))
    estimates = F.percentile_approx("gap_ms", list(GAP_QUANTILES.values()), accuracy)
    return (
        compute_heartbeat_gaps(heartbeats)
        .dropna(subset=["gap_ms"])
        .groupBy(minute_start.alias("minute_start"))
        .agg(
            F.count("*").alias("gaps"),
            *[estimates[index].alias(name) for index, name in enumerate(GAP_QUANTILES)],
        )
    )


def compute_heartbeat_coverage(
    heartbeats: DataFrame, fill_minutes: int = 5
) -> DataFrame:
    """Compute the ratio of received to expected heartbeats per machine and minute.

    Each series is zero-filled for up to `fill_minutes` minutes without heartbeats, so that
    dashboards show a short outage as zeros rather than as missing data.
    """
    max_minute_ms = select_machine_times(heartbeats).agg(F.max("minute_ms")).scalar()
    minute_ms = F.col("minute_ms")
    output_minute_ms = F.col("shown_ms")
    fill_range = F.sequence(
        minute_ms, minute_ms + fill_minutes * MINUTE_MS, F.lit(MINUTE_MS)
    )
    beat_count = F.sum(
        F.when(output_minute_ms == minute_ms, F.col("count")).otherwise(0)
    )
    return (
        collect_times_by_minute(heartbeats)
        .withColumns({"count": F.size("times"), "last_ms": F.element_at("times", -1)})
        .withColumn("shown_ms", F.explode(fill_range))
        .filter(output_minute_ms <= max_minute_ms)
        .groupBy(
            "machine_name", F.timestamp_millis(output_minute_ms).alias("minute_start")
        )
        .agg(
            beat_count.alias("beats"),
            F.least(beat_count / (MINUTE_MS // SEND_INTERVAL_MS), F.lit(1.0)).alias(
                "coverage"
            ),
            F.timestamp_millis(F.max("last_ms")).alias("last_seen"),
        )
    )


def count_live_machines(heartbeats: DataFrame, lookback_s: int = 5) -> DataFrame:
    """Count, per second, the machines seen in the last `lookback_s` seconds and their churn.

    Heartbeats are collapsed into runs of consecutive seconds, so hot keys produce the fewest
    rows. Only the seconds in which a machine becomes live or expires are aggregated; the live
    count is the running sum of those deltas.
    """
    heartbeat_seconds = select_machine_times(heartbeats).withColumn(
        "second", bucket_index(ceil_to_multiple(F.col("at_ms"), SECOND_MS), SECOND_MS)
    )
    machine_window = Window.partitionBy("machine_name").orderBy("first")
    start = F.col("first")
    end = F.col("last") + lookback_s
    runs = find_consecutive_runs(heartbeat_seconds, ["machine_name"], "second").select(
        F.when(F.lag(end).over(machine_window) >= start, None)
        .otherwise(start)
        .alias("appears"),
        F.when(F.lead(start).over(machine_window) <= end, None)
        .otherwise(end)
        .alias("vanishes"),
    )
    delta = F.col("step")
    delta_events = F.stack(F.lit(2), "appears", F.lit(1), "vanishes", F.lit(-1))
    churn = (
        runs.select(delta_events.alias("second", "step"))
        .dropna()
        .groupBy("second")
        .agg(
            F.count_if(delta > 0).alias("appeared"),
            F.count_if(delta < 0).alias("vanished"),
        )
    )
    net_change = F.col("appeared") - F.col("vanished")
    live_counts = add_running_aggregates(
        churn,
        [],
        ["second"],
        _SECONDS_PER_CHUNK,
        before={"was_live": MergeableAggregate(F.sum, net_change)},
        after={"next_second": MergeableAggregate(F.min, "second")},
    ).withColumn("live", F.coalesce("was_live", F.lit(0)) + net_change)
    second = F.col("second")
    fill_until = F.when(F.col("live") > 0, F.col("next_second") - 1).otherwise(second)
    return explode_range(live_counts, "at", second, fill_until).select(
        F.timestamp_seconds("at").alias("at_time"),
        "live",
        *[
            F.when(F.col("at") == second, F.col(name)).otherwise(0).alias(name)
            for name in ("appeared", "vanished")
        ],
    )


def find_shared_machine_names(
    heartbeats: DataFrame, min_seconds: int = 3, min_percent: int = 10
) -> DataFrame:
    """Find machine names that often have more heartbeats per second than one sender can produce.

    Heartbeats from the same second are adjacent in the sorted per-minute array and are counted
    within it, so each task holds aggregation state per name rather than per second.
    """
    seconds = F.col("seconds")
    boundaries = F.col("cuts")
    boundary_idx = F.col("number")
    beat_count = F.col("beats")
    over_rate_seconds = F.col("crowded_seconds")

    def is_boundary(index: Column) -> Column:
        return ~F.get(seconds, index).eqNullSafe(F.get(seconds, index - 1))

    return (
        collect_times_by_minute(heartbeats)
        .withColumn(
            "seconds",
            F.transform("times", lambda at_ms: floor_to_multiple(at_ms, SECOND_MS)),
        )
        .withColumn(
            "cuts", F.filter(F.sequence(F.lit(0), F.size(seconds)), is_boundary)
        )
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.size(boundaries) - 1)))
        .select(
            "machine_name",
            (boundaries[boundary_idx] - boundaries[boundary_idx - 1])
            .cast("bigint")
            .alias("beats"),
        )
        .groupBy("machine_name")
        .agg(
            F.count("*").alias("active_seconds"),
            F.count_if(beat_count > SECOND_MS // SEND_INTERVAL_MS).alias(
                "crowded_seconds"
            ),
            F.max(beat_count).alias("peak_beats"),
        )
        .filter(
            (over_rate_seconds >= min_seconds)
            & (over_rate_seconds * 100 >= F.col("active_seconds") * min_percent)
        )
    )


def classify_silence_causes(
    heartbeats: DataFrame, spool: DataFrame, silence_ms: int = SILENCE_THRESHOLD_MS
) -> DataFrame:
    """Classify each gap above `silence_ms` by the number of ticks the machine spooled during it.

    If it spooled at least half the expected ticks, it was running, so the cause is the network.
    """
    silences = (
        compute_heartbeat_gaps(heartbeats)
        .filter(F.col("gap_ms") > silence_ms)
        .select("machine_name", F.col("from_ms").alias("at_ms"), "from_ms", "to_ms")
    )
    ticks = select_machine_times(spool, "machine_time").drop("minute_ms").distinct()
    # Ticks have a null `to_ms`, so they sort before a silence that starts in the same millisecond.
    timeline = add_running_aggregates(
        checkpoint(silences.unionByName(ticks, allowMissingColumns=True)),
        ["machine_name"],
        ["at_ms", "to_ms"],
        MINUTE_MS,
        before={
            "open_from_ms": MergeableAggregate(F.max, "from_ms"),
            "open_to_ms": MergeableAggregate(F.max, "to_ms"),
        },
    )
    start_ms = F.col("start_ms")
    end_ms = F.col("end_ms")
    tick_count = F.count_if(F.col("to_ms").isNull())
    was_running = tick_count * 2 * SEND_INTERVAL_MS >= end_ms - start_ms
    return (
        timeline.withColumn("start_ms", F.coalesce("from_ms", "open_from_ms"))
        .withColumn("end_ms", F.coalesce("to_ms", "open_to_ms"))
        .filter(F.col("at_ms") < end_ms)
        .groupBy("machine_name", start_ms, end_ms)
        .agg(
            F.timestamp_millis(start_ms).alias("silence_start"),
            F.timestamp_millis(end_ms).alias("silence_end"),
            (end_ms - start_ms).alias("silence_ms"),
            tick_count.alias("ticks"),
            F.when(was_running, "network").otherwise("unexplained").alias("cause"),
        )
        .drop("start_ms", "end_ms")
    )

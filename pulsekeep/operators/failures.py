"""Failure pattern detection: flapping machines, mass outages and correlated failures.

All functions take a DataFrame with the three status columns. A *failure* is a distinct
millisecond in which a named machine became Unhealthy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import MINUTE_MS, SECOND_MS, bucket_index, utc_date
from pulsekeep.model import UNHEALTHY
from pulsekeep.operators.beats import select_machine_times
from pulsekeep.operators.changes import TIMELINE_CHUNK_MS
from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.ordered import MergeableAggregate, add_running_aggregates
from pulsekeep.primitives.similarity import (
    SimilarityConfig,
    find_similar_groups,
    find_similar_pairs,
)
from pulsekeep.workspace import checkpoint

_SLOTS_PER_CHUNK = 1 << 16


def get_failure_times(statuses: DataFrame) -> DataFrame:
    """Return the `machine_name` and `at_ms` of each distinct failure."""
    unhealthy = statuses.filter(F.col("status") == UNHEALTHY)
    return (
        select_machine_times(unhealthy, "last_status_change_time")
        .drop("minute_ms")
        .distinct()
    )


def detect_flapping_periods(
    statuses: DataFrame, window_ms: int = 10 * MINUTE_MS, min_failures: int = 5
) -> DataFrame:
    """Find each machine's runs of consecutive failures whose `load` is at least `min_failures`.

    `load` is the failure count in the trailing `window_ms`. Each failure emits a +1 delta and,
    one window later, a -1 delta, so the count is a running sum whose cost does not depend on
    the number of failures per window.
    """
    at_ms, load = F.col("at_ms"), F.col("load")
    deltas = F.stack(F.lit(2), at_ms, F.lit(1), at_ms + window_ms, F.lit(-1))
    running_counts = add_running_aggregates(
        get_failure_times(statuses).select(
            "machine_name", deltas.alias("at_ms", "step")
        ),
        ["machine_name"],
        ["at_ms", "step"],
        TIMELINE_CHUNK_MS,
        before={"load": MergeableAggregate(F.sum, "step")},
    )
    failures = running_counts.filter(F.col("step") > 0).select(
        "machine_name", at_ms, (F.coalesce(load, F.lit(0)) + 1).alias("load")
    )
    last_below_threshold = {
        "calm_ms": MergeableAggregate(F.max, F.when(load < min_failures, at_ms))
    }
    return (
        add_running_aggregates(
            checkpoint(failures),
            ["machine_name"],
            ["at_ms"],
            TIMELINE_CHUNK_MS,
            last_below_threshold,
        )
        .filter(load >= min_failures)
        .groupBy("machine_name", "calm_ms")
        .agg(
            F.timestamp_millis(F.min(at_ms)).alias("period_start"),
            F.timestamp_millis(F.max(at_ms)).alias("period_end"),
            F.count("*").alias("failures"),
            F.max(load).alias("peak_load"),
        )
        .drop("calm_ms")
    )


def detect_mass_outages(
    statuses: DataFrame,
    slot_ms: int = 5 * MINUTE_MS,
    min_machines: int = 3,
    min_percent: int = 5,
) -> DataFrame:
    """Find runs of consecutive time slots whose failed machine count meets both thresholds."""
    fleet_size = statuses.select("machine_name").dropna().distinct().count()
    slot, failed_count = F.col("slot"), F.col("count")
    per_machine = checkpoint(
        get_failure_times(statuses)
        .groupBy(bucket_index(F.col("at_ms"), slot_ms).alias("slot"), "machine_name")
        .agg(F.count("*").alias("failures"))
    )
    outage_slots = (
        per_machine.groupBy(slot)
        .count()
        .filter(
            (failed_count >= min_machines)
            & (failed_count * 100 >= fleet_size * min_percent)
        )
    )
    # Gaps and islands: slot minus rank is constant within a run of consecutive slots.
    rank = {"rank": MergeableAggregate(F.sum, F.lit(1))}
    ranked = add_running_aggregates(
        outage_slots, [], ["slot"], _SLOTS_PER_CHUNK, before=rank
    )
    incidents = ranked.select(
        slot, (slot - F.coalesce("rank", F.lit(0))).alias("incident")
    )
    machine_count = F.count_distinct("machine_name")
    return (
        lookup(per_machine, incidents, ["slot"])
        .groupBy("incident")
        .agg(
            F.timestamp_millis(F.min(slot) * slot_ms).alias("incident_start"),
            F.timestamp_millis((F.max(slot) + 1) * slot_ms).alias("incident_end"),
            F.sum("failures").alias("failures"),
            machine_count.alias("machines"),
            F.try_divide(machine_count, F.lit(fleet_size)).alias("fleet_share"),
        )
        .drop("incident")
    )


def rank_machines_by_weekly_failures(
    statuses: DataFrame, places: int = 10
) -> DataFrame:
    """Return each week's top machines by failure count, with their previous week's count."""
    week_start = F.trunc(utc_date(F.col("at_ms")), "week").alias("week_start")
    weekly_counts = checkpoint(
        get_failure_times(statuses)
        .groupBy(week_start, "machine_name")
        .agg(F.count("*").alias("failures"))
    )
    # Spark applies the rank limit within each task, before shuffling by week.
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("failures"), "machine_name"
    )
    top_machines = weekly_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    totals = weekly_counts.groupBy("week_start").agg(F.sum("failures").alias("total"))
    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "machine_name",
        F.col("failures").alias("previous"),
    )
    return (
        top_machines.join(totals, "week_start")
        .join(previous_week, ["week_start", "machine_name"], "left")
        .select(
            "week_start",
            "place",
            "machine_name",
            "failures",
            (F.col("failures") / F.col("total")).alias("week_share"),
            F.coalesce("previous", F.lit(0)).alias("previous_failures"),
        )
    )


def find_co_failing_pairs(
    statuses: DataFrame, min_shared: int = 3, min_percent: int = 10
) -> DataFrame:
    """Find pairs of machines that repeatedly fail in the same clock second.

    A pair must share at least `min_shared` failure seconds, and the Jaccard similarity of
    their failure seconds must be at least `min_percent` percent.
    """
    return find_similar_pairs(
        _get_failure_seconds(statuses), SimilarityConfig(min_shared, min_percent)
    ).select(
        F.col("owner_a").alias("machine_a"),
        F.col("owner_b").alias("machine_b"),
        F.col("shared").alias("shared_seconds"),
        (F.col("shared") / F.col("either")).alias("overlap"),
    )


def find_failure_groups(
    statuses: DataFrame, min_shared: int = 3, min_percent: int = 10
) -> DataFrame:
    """Assign each failing machine to its connected component in the graph of co-failing pairs."""
    components = find_similar_groups(
        _get_failure_seconds(statuses), SimilarityConfig(min_shared, min_percent)
    )
    members = checkpoint(
        get_failure_times(statuses)
        .select("machine_name")
        .distinct()
        .join(
            components.withColumnRenamed("node", "machine_name"), "machine_name", "left"
        )
        .select("machine_name", F.coalesce("root", "machine_name").alias("group_name"))
    )
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_name"])


def _get_failure_seconds(statuses: DataFrame) -> DataFrame:
    second = bucket_index(F.col("at_ms"), SECOND_MS)
    return (
        get_failure_times(statuses)
        .select("machine_name", second)
        .toDF("owner", "token")
        .distinct()
    )

"""Per-machine status timelines derived from the status changelog.

Parameters named `changes` expect the output of `get_valid_changes`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import (
    change_ordinal,
    ordinal_to_epoch_ms,
    ordinal_to_status,
)
from pulsekeep.functions.times import (
    DAY_MS,
    HOUR_MS,
    ceil_to_multiple,
    bucket_index,
    utc_date,
)
from pulsekeep.model import HEALTHY, INITIALIZING, STATUSES, UNHEALTHY
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    explode_range,
    add_running_aggregates,
)
from pulsekeep.workspace import checkpoint

UNTRACKED = "none"
LEGAL_TRANSITIONS = (
    (UNTRACKED, INITIALIZING),
    (INITIALIZING, HEALTHY),
    (INITIALIZING, UNHEALTHY),
    (HEALTHY, UNHEALTHY),
    (UNHEALTHY, INITIALIZING),
)

# Changes are deduplicated, so even a flapping machine has at most 10.8 million rows per hour.
TIMELINE_CHUNK_MS = HOUR_MS
_HOURS_PER_CHUNK = 24 * 365


def get_valid_changes(statuses: DataFrame, *aggregates: Column) -> DataFrame:
    """Return deduplicated changes with a non-null name and time and an exact match in `STATUSES`.

    The output columns are `machine_name`, `ordinal`, `change_ms` and `status`, plus any
    `aggregates`, which are computed over each change's duplicates.
    """
    change_time = F.col("last_status_change_time")
    status = F.col("status")
    ordinal = F.col("ordinal")
    is_valid = (
        F.isnotnull("machine_name") & change_time.isNotNull() & status.isin(*STATUSES)
    )
    return (
        statuses.filter(is_valid)
        .withColumn("ordinal", change_ordinal(change_time, status))
        .groupBy("machine_name", ordinal)
        .agg(
            ordinal_to_epoch_ms(ordinal).alias("change_ms"),
            ordinal_to_status(ordinal).alias("status"),
            *aggregates,
        )
    )


def add_timeline_aggregates(
    changes: DataFrame,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over each machine's preceding or following changes."""
    order_cols = ["change_ms", "ordinal"]
    return add_running_aggregates(
        changes, ["machine_name"], order_cols, TIMELINE_CHUNK_MS, before, after
    )


def get_observation_end(changes: DataFrame) -> Column:
    """Return the latest change time across all machines, used as the end of open intervals."""
    return changes.agg(ordinal_to_epoch_ms(F.max("ordinal"))).scalar()


def get_latest_changes(statuses: DataFrame) -> DataFrame:
    """Return each machine's latest valid change as its `ordinal` and the three status columns."""
    max_ordinal = F.max(
        change_ordinal(F.col("last_status_change_time"), F.col("status"))
    )
    latest_changes = statuses.groupBy("machine_name").agg(
        max_ordinal.alias("ordinal"),
        F.timestamp_millis(ordinal_to_epoch_ms(max_ordinal)).alias(
            "last_status_change_time"
        ),
        ordinal_to_status(max_ordinal).alias("status"),
    )
    return latest_changes.dropna()


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Build versioned validity intervals (SCD Type 2), merging consecutive identical statuses."""
    is_new_status = ~F.col("status").eqNullSafe(ordinal_to_status(F.col("previous")))
    interval_starts = add_timeline_aggregates(
        changes, before={"previous": MergeableAggregate(F.max, "ordinal")}
    ).filter(is_new_status)
    intervals = add_timeline_aggregates(
        checkpoint(interval_starts.drop("previous")),
        before={"earlier": MergeableAggregate(F.sum, F.lit(1))},
        after={"end_ms": MergeableAggregate(F.min, "change_ms")},
    )
    return intervals.select(
        "machine_name",
        (F.coalesce("earlier", F.lit(0)) + 1).alias("version"),
        "status",
        F.timestamp_millis("change_ms").alias("valid_from"),
        F.timestamp_millis("end_ms").alias("valid_to"),
        (F.col("end_ms") - F.col("change_ms")).alias("duration_ms"),
    )


def daily_availability(changes: DataFrame) -> DataFrame:
    """Compute the time spent in each status and the Healthy fraction per machine and UTC day."""
    start_ms = F.col("change_ms")
    end_ms = F.col("end_ms")
    intervals = (
        add_timeline_aggregates(
            changes, after={"end_ms": MergeableAggregate(F.min, "change_ms")}
        )
        .withColumn("end_ms", F.coalesce(end_ms, get_observation_end(changes)))
        .filter(start_ms < end_ms)
    )
    daily_intervals = explode_range(
        intervals,
        "day",
        bucket_index(start_ms, DAY_MS),
        bucket_index(end_ms - 1, DAY_MS),
    )
    day_start_ms = F.col("day") * DAY_MS
    overlap_ms = F.least(end_ms, day_start_ms + DAY_MS) - F.greatest(
        start_ms, day_start_ms
    )
    duration_by_status = {
        status: F.sum(F.when(F.col("status") == status, overlap_ms).otherwise(0))
        for status in (HEALTHY, INITIALIZING, UNHEALTHY)
    }
    return daily_intervals.groupBy(
        "machine_name", utc_date(day_start_ms).alias("status_date")
    ).agg(
        *[
            total.alias(f"{status.lower()}_ms")
            for status, total in duration_by_status.items()
        ],
        (duration_by_status[HEALTHY] / F.sum(overlap_ms)).alias("availability"),
    )


def audit_transitions(changes: DataFrame) -> DataFrame:
    """Count status transitions per day. Illegal ones indicate lost or duplicate changes."""
    from_status = F.coalesce(ordinal_to_status(F.col("previous")), F.lit(UNTRACKED))
    is_legal = F.concat_ws(">", "from_status", "to_status").isin(
        *map(">".join, LEGAL_TRANSITIONS)
    )
    return (
        add_timeline_aggregates(
            changes, before={"previous": MergeableAggregate(F.max, "ordinal")}
        )
        .groupBy(
            utc_date(F.col("change_ms")).alias("change_date"),
            from_status.alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("machine_name").alias("machines"),
        )
        .withColumn("legal", is_legal)
    )


def count_statuses_by_hour(changes: DataFrame) -> DataFrame:
    """Count the machines in each status at every hour boundary, including hours with no changes.

    Only a machine's last change before each boundary matters, so even a flapping machine has at
    most one row per hour. That change decrements the previous status and increments the new
    one, and the counts are the running sum of these deltas.
    """
    hour = F.col("hour")
    last_changes = changes.groupBy(
        "machine_name",
        bucket_index(ceil_to_multiple(F.col("change_ms"), HOUR_MS), HOUR_MS).alias(
            "hour"
        ),
    ).agg(ordinal_to_status(F.max("ordinal")).alias("status"))
    previous_status = F.lag("status").over(
        Window.partitionBy("machine_name").orderBy(hour)
    )

    def net_change(status: str) -> Column:
        entered_count = F.count_if(F.col("status") == status)
        return (entered_count - F.count_if(F.col("previous") == status)).alias(
            status.lower()
        )

    status_cols = [status.lower() for status in STATUSES]
    hourly_deltas = add_running_aggregates(
        last_changes.withColumn("previous", previous_status)
        .groupBy(hour)
        .agg(*map(net_change, STATUSES)),
        [],
        ["hour"],
        _HOURS_PER_CHUNK,
        before={
            f"earlier_{name}": MergeableAggregate(F.sum, name) for name in status_cols
        },
        after={"next_hour": MergeableAggregate(F.min, hour)},
    )
    return explode_range(
        hourly_deltas, "at", hour, F.coalesce(F.col("next_hour") - 1, hour)
    ).select(
        F.timestamp_millis(F.col("at") * HOUR_MS).alias("at_time"),
        *[
            (F.coalesce(f"earlier_{name}", F.lit(0)) + F.col(name)).alias(name)
            for name in status_cols
        ],
    )

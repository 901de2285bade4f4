"""Throttle failure alerts to one per machine per cooldown period.

Whether a failure triggers an alert depends on the previous alert, so the rule is sequential.
To avoid processing a machine's whole history in one task, each failure points to the failure that
would alert next. A failure preceded by a full cooldown with no failures always alerts and is a
chain head. Chains are traversed from their heads by pointer jumping, so a chain of n alerts takes
about log n joins, and machines that rarely fail are filtered out immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import HOUR_MS
from pulsekeep.operators.failures import get_failure_times
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    RowCountChunking,
    add_running_aggregates,
)
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

_FAILURE_KEY_COLUMNS = ["machine_name", "at_ms"]


def throttle_alerts(
    statuses: DataFrame,
    cooldown_ms: int = HOUR_MS,
    chunking: RowCountChunking = RowCountChunking(),
) -> DataFrame:
    """Return the failures that occur at least `cooldown_ms` after the machine's previous alert.

    `silenced` counts the failures suppressed between an alert and the next. `chunking` limits
    how many rows of one machine are sorted together and does not affect the result.
    """
    failures = checkpoint(
        _build_next_alert_pointers(get_failure_times(statuses), cooldown_ms, chunking)
    )
    reachable = failures.join(
        _find_reachable_failures(failures), _FAILURE_KEY_COLUMNS, "semi"
    )
    alerts = failures.filter("notified").union(reachable)
    return alerts.select(
        "machine_name", F.timestamp_millis("at_ms").alias("notified_at"), "silenced"
    )


def _build_next_alert_pointers(
    failures: DataFrame, cooldown_ms: int, chunking: RowCountChunking
) -> DataFrame:
    """Compute `notified` (is a chain head), `silenced` (how many failures its alert would suppress)
    and `next_ms` (the first failure after its cooldown, null if that is a chain head) per failure.

    These are derived by sorting a marker row for the end of each cooldown in with the failures.
    """
    at_ms = F.col("at_ms")
    is_failure = F.col("is_failure")
    events = F.stack(F.lit(2), at_ms, F.lit(True), at_ms + cooldown_ms, F.lit(False))
    failure_ms = F.when(is_failure, at_ms)
    timeline = add_running_aggregates(
        failures.select(*_FAILURE_KEY_COLUMNS, events.alias("moment_ms", "is_failure")),
        ["machine_name"],
        ["moment_ms", "is_failure"],
        chunking,
        before={
            "rank": MergeableAggregate(F.sum, is_failure.cast("bigint")),
            "last_ms": MergeableAggregate(F.max, failure_ms),
        },
        after={"coming_ms": MergeableAggregate(F.min, failure_ms)},
    )
    rank = F.coalesce("rank", F.lit(0))
    cooldown_elapsed = (
        F.coalesce(failure_ms, "coming_ms") - F.col("last_ms") >= cooldown_ms
    )
    return timeline.groupBy(*_FAILURE_KEY_COLUMNS).agg(
        F.some(is_failure & F.coalesce(cooldown_elapsed, F.lit(True))).alias(
            "notified"
        ),
        (F.sum(F.when(is_failure, -rank).otherwise(rank)) - 1).alias("silenced"),
        F.max(F.when(~is_failure & ~cooldown_elapsed, F.col("coming_ms"))).alias(
            "next_ms"
        ),
    )


def _find_reachable_failures(failures: DataFrame) -> DataFrame:
    """Find the failures reachable from a chain head by following `next_ms` pointers."""
    pointers = failures.filter(F.isnotnull("next_ms")).drop("silenced")
    reachable = pointers.select(*_FAILURE_KEY_COLUMNS).limit(0)
    while True:
        pointers, metrics = checkpoint_and_measure(
            pointers, chains=F.count_if("notified")
        )
        if not metrics["chains"]:
            return reachable
        newly_reached = pointers.filter("notified").select(
            "machine_name", F.col("next_ms").alias("at_ms")
        )
        reachable = reachable.union(newly_reached)
        next_hops = pointers.select(*_FAILURE_KEY_COLUMNS, "next_ms").toDF(
            "machine_name", "next_ms", "beyond_ms"
        )
        pointers = (
            pointers.join(
                newly_reached.withColumn("reached", F.lit(True)),
                _FAILURE_KEY_COLUMNS,
                "left",
            )
            .join(next_hops, ["machine_name", "next_ms"])
            .select(
                *_FAILURE_KEY_COLUMNS,
                F.coalesce("reached", "notified").alias("notified"),
                F.col("beyond_ms").alias("next_ms"),
            )
        )

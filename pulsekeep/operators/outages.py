"""Outage and uptime episodes, derived from the output of `get_valid_changes`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS, ceil_to_multiple, bucket_index
from pulsekeep.model import HEALTHY, INITIALIZING, UNHEALTHY
from pulsekeep.operators.changes import add_timeline_aggregates, get_observation_end
from pulsekeep.primitives.ordered import MergeableAggregate, add_running_aggregates
from pulsekeep.workspace import checkpoint

_DURATIONS_PER_CHUNK = 86_400


def build_episodes(changes: DataFrame, start_status: str, end_status: str) -> DataFrame:
    """Build episodes from a machine's first `start_status` change to its next `end_status` change.

    Returns `machine_name`, `start_ms`, `end_ms` (null while the episode is open) and
    `start_attempts`, the number of Initializing changes in between.
    """
    status = F.col("status")
    is_attempt = (status == INITIALIZING).cast("bigint")
    sessionized = add_timeline_aggregates(
        changes,
        before={
            "closed_ms": MergeableAggregate(
                F.max, F.when(status == end_status, F.col("change_ms"))
            ),
            "earlier_attempts": MergeableAggregate(F.sum, is_attempt),
        },
    )
    # Rows after one `end_status` change, up to and including the next, contain at most one episode.
    cumulative_attempts = F.coalesce("earlier_attempts", F.lit(0)) + is_attempt
    return (
        sessionized.groupBy("machine_name", "closed_ms")
        .agg(
            F.min(F.when(status == start_status, F.col("change_ms"))).alias("start_ms"),
            F.min(F.when(status == end_status, F.col("change_ms"))).alias("end_ms"),
            (
                F.max(cumulative_attempts)
                - F.min(F.when(status == start_status, cumulative_attempts))
            ).alias("start_attempts"),
        )
        .dropna(subset=["start_ms"])
        .drop("closed_ms")
    )


def compute_episode_durations(
    changes: DataFrame, start_status: str, end_status: str
) -> DataFrame:
    """Return `machine_name`, `length_ms` and `ended`; open episodes run to the end of observation."""
    boundary_changes = changes.filter(F.col("status").isin(start_status, end_status))
    return build_episodes(boundary_changes, start_status, end_status).select(
        "machine_name",
        (F.coalesce("end_ms", get_observation_end(changes)) - F.col("start_ms")).alias(
            "length_ms"
        ),
        F.col("end_ms").isNotNull().alias("ended"),
    )


def outage_episodes(changes: DataFrame) -> DataFrame:
    """Return each outage, from the failure to the next Healthy change, with its start attempts."""
    return build_episodes(changes, UNHEALTHY, HEALTHY).select(
        "machine_name",
        F.timestamp_millis("start_ms").alias("outage_start"),
        F.timestamp_millis("end_ms").alias("outage_end"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        "start_attempts",
    )


def compute_reliability_metrics(changes: DataFrame) -> DataFrame:
    """Compute mean time between failures and to recovery, observed from each machine's first change."""
    changes = checkpoint(changes)
    observation_periods = (
        changes.groupBy("machine_name")
        .agg(F.min("change_ms").alias("first_ms"))
        .select(
            "machine_name",
            (get_observation_end(changes) - F.col("first_ms")).alias("observed_ms"),
        )
    )
    outage_count = F.count("length_ms")
    downtime_ms = F.coalesce(F.sum("length_ms"), F.lit(0))
    uptime_ms = F.max("observed_ms") - downtime_ms
    return (
        compute_episode_durations(changes, UNHEALTHY, HEALTHY)
        .unionByName(observation_periods, allowMissingColumns=True)
        .groupBy("machine_name")
        .agg(
            outage_count.alias("outages"),
            downtime_ms.alias("downtime_ms"),
            uptime_ms.alias("uptime_ms"),
            F.try_divide(uptime_ms, outage_count).alias("mtbf_ms"),
            F.avg(F.when(F.col("ended"), F.col("length_ms"))).alias("mttr_ms"),
        )
    )


def estimate_recovery_curve(changes: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability that an outage outlasts each duration in seconds.

    Open outages are right-censored: they count as at risk for as long as they were observed.
    """
    duration_s = bucket_index(
        ceil_to_multiple(F.col("length_ms"), SECOND_MS), SECOND_MS
    )
    duration_counts = (
        compute_episode_durations(changes, UNHEALTHY, HEALTHY)
        .groupBy(duration_s.alias("duration_s"))
        .agg(F.count("*").alias("outages"), F.count_if("ended").alias("recovered"))
    )
    longer_outages = {"longer": MergeableAggregate(F.sum, "outages")}
    at_risk = F.coalesce("longer", F.lit(0)) + F.col("outages")
    risk_table = (
        add_running_aggregates(
            duration_counts,
            [],
            ["duration_s"],
            _DURATIONS_PER_CHUNK,
            after=longer_outages,
        )
        .filter(F.col("recovered") > 0)
        .select("duration_s", at_risk.alias("at_risk"), "recovered")
    )
    conditional_survival = 1 - F.col("recovered") / F.col("at_risk")
    cumulative_survival = {
        "still_down": MergeableAggregate(F.product, conditional_survival)
    }
    curve = add_running_aggregates(
        risk_table, [], ["duration_s"], _DURATIONS_PER_CHUNK, before=cumulative_survival
    )
    return curve.withColumn(
        "still_down", F.coalesce("still_down", F.lit(1.0)) * conditional_survival
    )

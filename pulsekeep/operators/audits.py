"""Reconciliation of the stored current-status table against its source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.model import DELAY_MS, STATUSES, UNHEALTHY
from pulsekeep.operators.activity import get_latest_heartbeats
from pulsekeep.operators.changes import get_latest_changes


def audit_against_heartbeats(
    stored: DataFrame, heartbeats: DataFrame, live_within_ms: int = DELAY_MS
) -> DataFrame:
    """Flag machines that are stored as alive but not sending, or as failed but still sending.

    A machine is live if it was last seen within `live_within_ms` of the fleet's latest heartbeat.
    """
    latest_heartbeats = get_latest_heartbeats(heartbeats).withColumnRenamed(
        "event_time", "last_seen"
    )
    max_event_us = heartbeats.agg(F.unix_micros(F.max("event_time"))).scalar()
    is_live = (
        max_event_us - F.unix_micros("last_seen") <= live_within_ms * 1_000
    ).eqNullSafe(True)
    status = F.col("stored_status")
    finding = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(status.isNull() | ~status.isin(*STATUSES), "bad_status")
        .when((status != UNHEALTHY) & ~is_live, "silent")
        .when((status == UNHEALTHY) & is_live, "revived")
        .otherwise("ok")
    )
    stored_statuses = stored.select(
        "machine_name",
        F.col("status").alias("stored_status"),
        F.lit(True).alias("listed"),
    )
    return stored_statuses.join(
        latest_heartbeats.dropna(subset=["machine_name"]), "machine_name", "full"
    ).select("machine_name", status, "last_seen", finding.alias("finding"))


def reconcile_with_changes(stored: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compare each stored row with the machine's latest change to find lost or incorrect upserts."""
    stored_time = F.col("stored_time")
    feed_time = F.col("feed_time")
    stored_statuses = stored.select(
        "machine_name",
        F.timestamp_millis(F.unix_millis("last_status_change_time")).alias(
            "stored_time"
        ),
        F.col("status").alias("stored_status"),
        F.lit(True).alias("listed"),
    )
    latest_changes = get_latest_changes(statuses).select(
        "machine_name",
        F.col("last_status_change_time").alias("feed_time"),
        F.col("status").alias("feed_status"),
    )
    verdict = (
        F.when(F.col("listed").isNull(), "missing")
        .when(feed_time.isNull(), "orphan")
        .when(stored_time.isNull() | (stored_time < feed_time), "stale")
        .when(stored_time > feed_time, "ahead")
        .when(F.col("stored_status") == F.col("feed_status"), "equal")
        .otherwise("conflict")
    )
    return (
        stored_statuses.join(latest_changes, "machine_name", "full")
        .withColumn("verdict", verdict)
        .drop("listed")
    )

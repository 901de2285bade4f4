"""Plans that incrementally maintain tables by running streaming jobs on the stored logs.

Each job is stopped after half of the batches and resumed from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.sources.recording import playback
from pulsekeep.sources.tables import read_table
from pulsekeep.streaming.base import FollowerJob
from pulsekeep.streaming.heartbeat_tables import (
    HeartbeatRateTable,
    HeavyHitterTracker,
    LastSeenTable,
    HeartbeatDeduplicator,
)
from pulsekeep.streaming.status_tables import (
    CurrentStatusTable,
    StatusIntervalTable,
    SustainedOutageAlerts,
)
from pulsekeep.streaming.subscribers import FleetStatusCounts, StatusReport
from pulsekeep.workspace import create_scratch_path


def status_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the status feed and write a coloured report line for each message."""
    job = StatusReport(spark, *_create_job_paths(spark, "report"))
    return _run_follower_job(job, read_table(spark, data_dir, "status_log"))


def status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the status table, reporting each row's outcome in `action`."""
    stored_statuses = read_table(spark, data_dir, "machine_status")
    job = CurrentStatusTable(spark, *_create_job_paths(spark, "statuses"))
    job.seed(stored_statuses)
    updated = _run_follower_job(job, read_table(spark, data_dir, "status_log"))
    status_struct = F.struct("last_status_change_time", "status")
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == status_struct, "unchanged")
        .otherwise("updated")
    )
    before = stored_statuses.select("machine_name", status_struct.alias("before"))
    return (
        updated.join(before, "machine_name", "left")
        .withColumn("action", action)
        .drop("before")
    )


def status_intervals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain validity intervals from the feed, correcting them for late-arriving changes."""
    job = StatusIntervalTable(spark, *_create_job_paths(spark, "intervals"))
    return _run_follower_job(job, read_table(spark, data_dir, "status_log"))


def fleet_status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines in each status after every batch of the feed."""
    job = FleetStatusCounts(spark, *_create_job_paths(spark, "counts"))
    return _run_follower_job(job, read_table(spark, data_dir, "status_log"))


def sustained_outage_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for failures on the feed that are not resolved within five minutes."""
    job = SustainedOutageAlerts(spark, *_create_job_paths(spark, "alerts"))
    return _run_follower_job(job, read_table(spark, data_dir, "status_log"))


def latest_heartbeats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a last-seen table from the raw heartbeat stream."""
    job = LastSeenTable(spark, *_create_job_paths(spark, "last-seen"))
    return _run_follower_job(job, read_table(spark, data_dir, "heartbeat_log"))


def heartbeat_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's heartbeats in 30 s windows that slide every 10 s."""
    job = HeartbeatRateTable(spark, *_create_job_paths(spark, "rates"))
    return _run_follower_job(job, read_table(spark, data_dir, "heartbeat_log"))


def heartbeat_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the heartbeat stream, removing resends and redeliveries."""
    job = HeartbeatDeduplicator(spark, *_create_job_paths(spark, "unique"))
    return _run_follower_job(job, read_table(spark, data_dir, "heartbeat_log"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine names with at least 0.5% of all heartbeats, using a fixed-size sketch."""
    job = HeavyHitterTracker(spark, *_create_job_paths(spark, "heavy-senders"))
    return _run_follower_job(job, read_table(spark, data_dir, "heartbeat_log"))


def _create_job_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    scratch_dir = create_scratch_path(spark, label)
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def _run_follower_job(job: FollowerJob, log: DataFrame) -> DataFrame:
    with playback(log) as source:
        job.catch_up(source.first(len(source.batch_ids) // 2))
        job.catch_up(source)
    return job.read()

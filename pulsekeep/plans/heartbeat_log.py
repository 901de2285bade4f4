"""Queries on raw heartbeat messages: payloads, delivery timing and machine clocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.wire import HEARTBEAT_FIELDS, parse_json_fields
from pulsekeep.jobs.archives import HeartbeatArchive
from pulsekeep.jobs.exports import export_late_heartbeats
from pulsekeep.jobs.publishing import publish_heartbeats
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators import clocks, delivery, messages, positions, watermarks
from pulsekeep.sources.logs import JsonLinesSink
from pulsekeep.sources.tables import read_table
from pulsekeep.workspace import create_scratch_path

CANDIDATE_DELAYS_S = (0, 5, 10, 30, 60, 120)


def parse_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every heartbeat message into typed columns; malformed bodies yield nulls."""
    parsed = messages.parse_heartbeats(_log(spark, data_dir))
    return parsed.select(*POSITION_COLUMNS, "event_time", *HEARTBEAT_FIELDS)


def heartbeat_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spooled heartbeats as messages and read the messages back."""
    scratch_dir = create_scratch_path(spark, "backfill")
    sink = JsonLinesSink(spark, f"{scratch_dir}/messages")
    publish_heartbeats(
        read_table(spark, data_dir, "heartbeat_spool"),
        sink,
        f"{scratch_dir}/quarantine",
    )
    published = sink.read().withColumn(
        "sent", parse_json_fields(F.col("body"), HEARTBEAT_FIELDS)
    )
    machine_time = F.col("sent.machine_time").cast("timestamp").alias("machine_time")
    return published.select("sent.machine_name", machine_time, "body")


def heartbeat_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into a copy of the archive and summarize the archive by date and machine."""
    archive = HeartbeatArchive(spark, create_scratch_path(spark, "archive"))
    archive.seed(read_table(spark, data_dir, "heartbeat_history"))
    archive.load(_log(spark, data_dir), load_id="heartbeat_log")
    return archive.summary(load_id="heartbeat_log")


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by partition and payload error type."""
    return messages.payload_quality(_log(spark, data_dir))


def heartbeat_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each machine resends a heartbeat and the delay since the original."""
    return delivery.compute_resend_stats(_log(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost messages as sequence number gaps in the heartbeat log and the status feed."""
    heartbeats, statuses = (
        read_table(spark, data_dir, name).withColumn("log_name", F.lit(name))
        for name in ("heartbeat_log", "status_log")
    )
    return positions.sequence_gaps(
        heartbeats.union(statuses), ["log_name", "partition_id"]
    )


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag of each partition after each batch."""
    return positions.compute_partition_lag(_log(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's event-time watermark and the number of rows dropped as late."""
    return watermarks.watermark_progress(_log(spark, data_dir))


def late_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late heartbeats, flagging those whose machine had no on-time heartbeat in the batch."""
    return export_late_heartbeats(
        _log(spark, data_dir), create_scratch_path(spark, "late")
    ).drop("body")


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the heartbeats and whole (machine, batch) pairs that each candidate delay would drop."""
    return watermarks.sweep_watermark_delays(_log(spark, data_dir), CANDIDATE_DELAYS_S)


def clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's clock skew relative to broker time."""
    return clocks.compute_clock_skew(
        clocks.extract_clock_readings(_log(spark, data_dir))
    )


def clock_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a machine's clock jumped forward or backward."""
    return clocks.detect_clock_jumps(
        clocks.extract_clock_readings(_log(spark, data_dir))
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's clock offset and drift, which can be used to correct its timestamps."""
    return clocks.estimate_clock_drift(
        clocks.extract_clock_readings(_log(spark, data_dir))
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heartbeat_log")

"""Queries on the raw status feed and on the table that it is upserted into."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.functions.wire import STATUS_FIELDS
from pulsekeep.jobs.archives import StatusChangelog
from pulsekeep.jobs.exports import export_current_status
from pulsekeep.jobs.publishing import publish_statuses
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators import audits, delivery, feed, messages, positions
from pulsekeep.sources.logs import JsonLinesSink
from pulsekeep.sources.tables import read_table
from pulsekeep.workspace import create_scratch_path


def decode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed messages into typed changes, skipping JSON nulls and flagging corrupt bodies."""
    return _read_decoded_statuses(spark, data_dir).select(
        *POSITION_COLUMNS, *STATUS_FIELDS, "corrupt"
    )


def encode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored status table as feed messages, and read the messages back."""
    sink = JsonLinesSink(spark, create_scratch_path(spark, "feed"))
    publish_statuses(read_table(spark, data_dir, "machine_status"), sink)
    return messages.decode_statuses(sink.read()).select("machine_name", "body")


def feed_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sequence number and the actual message count of each feed partition."""
    return positions.feed_heads(_log(spark, data_dir))


def feed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's lag behind the head of its partition."""
    return positions.feed_positions(_log(spark, data_dir).select(*POSITION_COLUMNS))


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report lines that a subscriber would print on reading the whole stored feed now."""
    log_with_lag = positions.feed_positions(_log(spark, data_dir))
    return feed.status_lines(messages.decode_statuses(log_with_lag))


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to each machine's last message in feed order."""
    return export_current_status(
        _log(spark, data_dir), create_scratch_path(spark, "current-status")
    )


def feed_reordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order messages, which would revert a naive subscriber to an older status."""
    return feed.find_out_of_order_messages(_read_decoded_statuses(spark, data_dir))


def feed_publishing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between a status change and its publication to the feed, per day."""
    return delivery.compute_publishing_delays(_log(spark, data_dir))


def status_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status archive and the overlapping feed into one deduplicated changelog."""
    changelog = StatusChangelog(spark, create_scratch_path(spark, "changelog"))
    changelog.merge(
        read_table(spark, data_dir, "status_history"), _log(spark, data_dir)
    )
    return changelog.read()


def status_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored status table with each machine's latest change in the archive or feed."""
    feed_changes = _read_decoded_statuses(spark, data_dir).select(*STATUS_FIELDS)
    changes = read_table(spark, data_dir, "status_history").unionByName(feed_changes)
    return audits.reconcile_with_changes(
        read_table(spark, data_dir, "machine_status"), changes
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_log")


def _read_decoded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_statuses(_log(spark, data_dir))

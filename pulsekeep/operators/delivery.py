"""Message delivery metrics: publishing latency and resend counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import change_validation_error
from pulsekeep.functions.times import MINUTE_MS, utc_date
from pulsekeep.functions.wire import HEARTBEAT_FIELDS, STATUS_FIELDS
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators.messages import parse_heartbeats, parse_statuses
from pulsekeep.primitives.ranks import histogram_percentile, add_cumulative_counts


def compute_publishing_delays(envelopes: DataFrame) -> DataFrame:
    """Summarize the latency from a valid status change to its first enqueue, per UTC arrival day.

    This measures how stale a subscriber's view can be even with no consumer lag. Resent changes
    carry no new information, so only the first message for each change is counted.
    """
    arrived_ms = F.col("arrived_ms")
    change_ms = F.unix_millis("last_status_change_time")
    histogram = (
        parse_statuses(envelopes)
        .filter(change_validation_error().isNull())
        .groupBy(*STATUS_FIELDS)
        .agg(F.unix_millis(F.min("enqueued_time")).alias("arrived_ms"))
        .withColumns(
            {"feed_date": utc_date(arrived_ms), "delay_ms": arrived_ms - change_ms}
        )
        .groupBy("feed_date", "delay_ms")
        .count()
    )
    return (
        add_cumulative_counts(histogram, ["feed_date"], "delay_ms", chunk=MINUTE_MS)
        .groupBy("feed_date")
        .agg(
            F.sum("count").alias("changes"),
            histogram_percentile("delay_ms", 50).alias("p50_delay_ms"),
            histogram_percentile("delay_ms", 99).alias("p99_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def compute_resend_stats(envelopes: DataFrame) -> DataFrame:
    """Compute each machine's distinct heartbeats, resends and maximum time spread of duplicates.

    A resend counts toward liveness when it arrives, so a late resend can make a failed machine
    appear alive. Duplicate rows with the same log position are not counted as resends.
    """
    event_ms = F.unix_millis("event_time")
    return (
        parse_heartbeats(envelopes)
        .dropna(subset=HEARTBEAT_FIELDS)
        .groupBy(*HEARTBEAT_FIELDS)
        .agg(
            F.count_distinct(*POSITION_COLUMNS).alias("positions"),
            (F.max(event_ms) - F.min(event_ms)).alias("spread_ms"),
        )
        .groupBy("machine_name")
        .agg(
            F.count("*").alias("heartbeats"),
            F.sum(F.col("positions") - 1).alias("resends"),
            F.max("spread_ms").alias("max_spread_ms"),
        )
    )

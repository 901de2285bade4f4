"""Views of the decoded status feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import status_color
from pulsekeep.functions.times import format_iso_timestamp_millis
from pulsekeep.functions.wire import STATUS_FIELDS
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    RowCountChunking,
    add_running_aggregates,
)

FEED_ORDER = ("enqueued_time", *POSITION_COLUMNS)

# Report line fields: sequence number, partition head, machine name, status and change time.
LINE_FORMAT = "[%d/%d] Machine %s is %s at %s"


def status_lines(statuses: DataFrame) -> DataFrame:
    """Build a report row with color, lag and text per decoded message. Requires a `head` column."""
    text_fields = (
        "machine_name",
        "status",
        format_iso_timestamp_millis(F.col("last_status_change_time")),
    )
    line = F.format_string(
        LINE_FORMAT,
        "sequence_number",
        "head",
        *[F.coalesce(field, F.lit("")) for field in text_fields],
    )
    return statuses.select(
        *POSITION_COLUMNS,
        *STATUS_FIELDS,
        "corrupt",
        status_color(F.col("status")).alias("color"),
        "head",
        (F.col("head") - F.col("sequence_number")).alias("lag"),
        line.alias("line"),
    )


def get_current_status(
    statuses: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return each machine's latest readable message by feed `order`, and its `messages` count.

    This matches the state of a subscriber that upserts messages in arrival order. Change
    times are not used for ordering because they can tie.
    """
    message = F.struct(*order, "status", "last_status_change_time")
    return (
        statuses.filter(~F.col("corrupt") & F.col("status").isNotNull())
        .groupBy("machine_name")
        .agg(F.max(message).alias("last"), F.count("*").alias("messages"))
        .select("machine_name", "last.*", "messages")
    )


def find_out_of_order_messages(statuses: DataFrame) -> DataFrame:
    """Find messages enqueued after a newer change for the same machine, and how far they lag it."""
    messages = (
        statuses.select(
            *POSITION_COLUMNS,
            "machine_name",
            F.unix_micros("enqueued_time").alias("enqueued_us"),
            F.unix_millis("last_status_change_time").alias("change_ms"),
        )
        .dropna()
        .distinct()
    )
    # Break enqueue time ties by change time, so tied messages never flag each other as out of order.
    with_running_max = add_running_aggregates(
        messages,
        ["machine_name"],
        ["enqueued_us", "change_ms"],
        RowCountChunking(),
        before={"newest_ms": MergeableAggregate(F.max, "change_ms")},
    )
    behind_ms = F.col("newest_ms") - F.col("change_ms")
    return with_running_max.filter(behind_ms > 0).select(
        *POSITION_COLUMNS,
        "machine_name",
        F.timestamp_millis("change_ms").alias("last_status_change_time"),
        behind_ms.alias("behind_ms"),
    )

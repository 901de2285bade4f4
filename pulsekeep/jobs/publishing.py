"""Publish table rows as messages.

File sinks are idempotent per `batch_no`, so a failed job can safely be retried. Use a higher batch
number for each new table published to the same directory; reusing one for other data is an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.operators.messages import encode_heartbeats, encode_statuses
from pulsekeep.sources.logs import Sink, IdempotentSink
from pulsekeep.sources.stores import BatchPartitionedTable


def publish_heartbeats(
    ticks_df: DataFrame,
    sink: Sink,
    quarantine_path: str,
    name: str = "machine_name",
    time: str = "machine_time",
    batch_no: int = 0,
) -> None:
    """Publish one heartbeat per row of `ticks_df`, quarantining rows with a null name or time."""
    is_complete = F.col(name).isNotNull() & F.col(time).isNotNull()
    quarantine_table = BatchPartitionedTable(
        ticks_df.sparkSession, quarantine_path, ticks_df.schema.toDDL()
    )
    messages_df = encode_heartbeats(ticks_df.filter(is_complete), name, time)
    _check_batch_conflict(sink, messages_df, batch_no)
    if batch_no in quarantine_table.batches():
        _require_same_content(
            quarantine_table.read([batch_no]), ticks_df.filter(~is_complete), batch_no
        )
    quarantine_table.append(ticks_df.filter(~is_complete), batch_no)
    sink.publish(messages_df, batch_no)


def publish_statuses(statuses_df: DataFrame, sink: Sink, batch_no: int = 0) -> None:
    """Publish each row of a status table as a feed message, e.g. to bootstrap a new subscriber."""
    messages_df = encode_statuses(statuses_df)
    _check_batch_conflict(sink, messages_df, batch_no)
    sink.publish(messages_df, batch_no)


def _check_batch_conflict(sink: Sink, messages_df: DataFrame, batch_no: int) -> None:
    if (
        isinstance(sink, IdempotentSink)
        and (stored_df := sink.stored_bodies(batch_no)) is not None
    ):
        _require_same_content(stored_df, messages_df.select("body"), batch_no)


def _require_same_content(
    stored_df: DataFrame, incoming_df: DataFrame, batch_no: int
) -> None:
    """Raise ValueError if the row counts or order-independent content checksums differ."""
    row_hash = F.xxhash64(F.to_json(F.struct(*incoming_df.columns))).cast(
        "decimal(20, 0)"
    )
    stored_stats, incoming_stats = (
        df.agg(F.count("*"), F.sum(row_hash)).first() for df in (stored_df, incoming_df)
    )
    if stored_stats != incoming_stats:
        raise ValueError(
            f"batch {batch_no} already holds {stored_stats[0]} rows of another table; "
            "publish this one under a higher batch number"
        )

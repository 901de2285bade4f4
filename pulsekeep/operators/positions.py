"""Log position metrics: partition heads, sequence gaps and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators.watermarks import build_batch_clock
from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    explode_range,
    add_running_aggregates,
)
from pulsekeep.primitives.runs import (
    find_consecutive_runs,
    pack_into_bitmaps,
    count_set_bits,
)
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

_POSITIONS_PER_CHUNK = 1 << 20
_BATCHES_PER_CHUNK = 1 << 16


def feed_heads(envelopes: DataFrame) -> DataFrame:
    """Return each partition's highest sequence number (`head`) and distinct `messages` count.

    Sequence numbers can start at any value and have gaps, so the head is not a message count.
    """
    bitmaps = pack_into_bitmaps(
        envelopes,
        ["partition_id"],
        "sequence_number",
        F.max("sequence_number").alias("head"),
    )
    return bitmaps.groupBy("partition_id").agg(
        F.max("head").alias("head"), count_set_bits().alias("messages")
    )


def get_partition_heads(envelopes: DataFrame) -> DataFrame:
    """Return the highest sequence number (`head`) of each partition."""
    return envelopes.groupBy("partition_id").agg(F.max("sequence_number").alias("head"))


def feed_positions(envelopes: DataFrame) -> DataFrame:
    """Add the `head` of each message's partition, and the message's `lag` behind it."""
    with_head = lookup(envelopes, get_partition_heads(envelopes), ["partition_id"])
    return with_head.withColumn("lag", F.col("head") - F.col("sequence_number"))


def sequence_gaps(
    envelopes: DataFrame, keys: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Find sequence number gaps per partition, with the enqueue times before and after each gap."""
    runs = add_running_aggregates(
        find_consecutive_runs(envelopes, keys, "sequence_number"),
        keys,
        ["first"],
        _POSITIONS_PER_CHUNK,
        before={"lower": MergeableAggregate(F.max, "last")},
    )
    lower = F.col("lower")
    upper = F.col("first")
    sequence_number = F.col("sequence_number")
    gap_boundaries = runs.filter(lower + 1 < upper).select(
        *keys,
        F.explode(F.array(lower, upper)).alias("sequence_number"),
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing"),
    )
    enqueued_time = F.col("enqueued_time")
    return (
        lookup(envelopes, gap_boundaries, [*keys, "sequence_number"])
        .groupBy(*keys, "first_missing", "last_missing", "missing")
        .agg(
            F.min(
                F.when(sequence_number < F.col("first_missing"), enqueued_time)
            ).alias("time_before"),
            F.min(F.when(sequence_number > F.col("last_missing"), enqueued_time)).alias(
                "time_after"
            ),
        )
    )


def compute_partition_lag(envelopes: DataFrame) -> DataFrame:
    """Compute the fetched count, unread backlog and consumer lag for each batch and partition.

    A batch's current time (`now_ms`) is the latest enqueue time seen so far on any partition.
    """
    messages = envelopes.select(
        *POSITION_COLUMNS, "batch_id", F.unix_millis("enqueued_time").alias("event_ms")
    )
    clock, metrics = checkpoint_and_measure(
        build_batch_clock(messages).withColumn(
            "now_ms", F.greatest("newest_ms", "earlier_ms")
        ),
        batches=F.count("*"),
    )
    progress = add_running_aggregates(
        checkpoint(_build_batch_partition_grid(messages, clock, metrics["batches"])),
        ["partition_id"],
        ["batch_no"],
        _BATCHES_PER_CHUNK,
        before={
            "earlier_head": MergeableAggregate(F.max, "head"),
            "earlier_backlog": MergeableAggregate(F.sum, "step"),
        },
        after={"oldest_unread_ms": MergeableAggregate(F.min, "oldest_ms")},
    ).fillna(0, ["fetched", "step", "earlier_backlog"])
    return lookup(
        progress, clock.select("batch_no", "batch_id", "now_ms"), ["batch_no"]
    ).select(
        "batch_id",
        "partition_id",
        "fetched",
        F.greatest("head", "earlier_head").alias("read_to"),
        (F.col("earlier_backlog") + F.col("step")).alias("backlog"),
        F.greatest(F.col("now_ms") - F.col("oldest_unread_ms"), F.lit(0)).alias(
            "lag_ms"
        ),
    )


def _build_batch_partition_grid(
    messages: DataFrame, clock: DataFrame, num_batches: int
) -> DataFrame:
    """Aggregate fetches and backlog deltas for every partition and batch, including idle ones."""
    bitmaps = pack_into_bitmaps(
        messages,
        ["partition_id", "batch_id"],
        "sequence_number",
        F.max("sequence_number").alias("head"),
        F.min("event_ms").alias("oldest_ms"),
    )
    min_max_aggs = [F.max("head").alias("head"), F.min("oldest_ms").alias("oldest_ms")]
    fetches = bitmaps.groupBy("partition_id", "batch_id").agg(
        count_set_bits().alias("fetched"), *min_max_aggs
    )
    partitions = messages.select("partition_id").distinct()
    dense_grid = explode_range(partitions, "batch_no", F.lit(0), F.lit(num_batches - 1))
    return (
        lookup(fetches, clock.select("batch_id", "batch_no"), ["batch_id"])
        .unionByName(_compute_backlog_deltas(messages, clock), allowMissingColumns=True)
        .unionByName(dense_grid, allowMissingColumns=True)
        .groupBy("partition_id", "batch_no")
        .agg(
            F.sum("fetched").alias("fetched"),
            F.sum("step").alias("step"),
            *min_max_aggs,
        )
    )


def _compute_backlog_deltas(messages: DataFrame, clock: DataFrame) -> DataFrame:
    """Compute the backlog deltas (`step`) for each partition and batch.

    A delayed message enters the backlog in the first batch whose `now_ms` is at or after its
    enqueue time, and leaves it in the batch that fetches it.
    """
    delayed_messages = (
        lookup(
            messages, clock.select("batch_id", "batch_no", "earlier_ms"), ["batch_id"]
        )
        .filter(F.col("event_ms") <= F.col("earlier_ms"))
        .groupBy("partition_id", "batch_no", "event_ms")
        .agg(F.count_distinct("sequence_number").alias("messages"))
        .withColumn("is_now", F.lit(False))
    )
    batch_times = clock.select(
        "batch_no", F.col("now_ms").alias("event_ms"), F.lit(True).alias("is_now")
    )
    with_entry_batch = add_running_aggregates(
        delayed_messages.unionByName(batch_times, allowMissingColumns=True),
        [],
        ["event_ms", "is_now"],
        SECOND_MS,
        after={
            "joins_at": MergeableAggregate(
                F.min, F.when(F.col("is_now"), F.col("batch_no"))
            )
        },
    )
    deltas = F.stack(F.lit(2), "joins_at", "messages", "batch_no", -F.col("messages"))
    return with_entry_batch.filter(~F.col("is_now")).select(
        "partition_id", deltas.alias("batch_no", "step")
    )

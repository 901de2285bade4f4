"""Tables maintained from the raw heartbeat stream."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS
from pulsekeep.functions.wire import HEARTBEAT_FIELDS
from pulsekeep.model import DELAY_MS, POSITION_COLUMNS
from pulsekeep.operators.activity import get_latest_heartbeats
from pulsekeep.operators.messages import parse_heartbeats, to_heartbeats
from pulsekeep.primitives.joins import prefilter_by_keys
from pulsekeep.sources.stores import (
    BatchPartitionedTable,
    SlotPartitionedTable,
    UpsertTable,
)
from pulsekeep.streaming.base import FollowerJob, cached

# Hash `machine_time` by minute, with enough slots to limit collisions over two years of data.
_MINUTE_PREFIX_LENGTH = len("2025-03-09T23:58")
_MINUTE_SLOTS = 1 << 20
# A minute gets its own partition if it is among a batch's busiest or meets the row threshold.
_MAX_BUSY_MINUTES = 8
_BUSY_MINUTE_MIN_ROWS = 2_000
_SPARSE_SLOT = -1
# A batch too large to broadcast still spans only a few ten-second periods per machine.
_LARGE_BATCH_ROWS = 1_000_000
_PERIOD_PREFIX_LENGTH = len("2025-03-09T23:58:0")


class LastSeenTable(FollowerJob):
    """Maintains each machine's latest heartbeat time; late rows are never dropped."""

    name = "last_seen_table"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        schema = "machine_name string, event_time timestamp"
        self._table = UpsertTable(spark, output, schema, ["machine_name"])

    def transform(self, envelopes: DataFrame) -> DataFrame:
        return get_latest_heartbeats(to_heartbeats(envelopes))

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._table.upsert(batch, batch_no)

    def read(self) -> DataFrame:
        return self._table.read()


class HeartbeatRateTable(FollowerJob):
    """Maintains each machine's heartbeat count over sliding windows.

    Once the watermark passes a window's end, its state is evicted and late rows are dropped.
    """

    name = "heartbeat_rates"
    # A no-data batch at shutdown would close windows earlier than an uninterrupted run does.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        window_ms: int = 30 * SECOND_MS,
        slide_ms: int = 10 * SECOND_MS,
        delay_ms: int = DELAY_MS,
    ) -> None:
        super().__init__(checkpoint)
        self._length, self._slide, self._delay = (
            f"{ms} milliseconds" for ms in (window_ms, slide_ms, delay_ms)
        )
        self._table = UpsertTable(
            spark,
            output,
            "machine_name string, window_start timestamp, window_end timestamp, heartbeats bigint",
            ["machine_name", "window_start"],
        )

    def transform(self, envelopes: DataFrame) -> DataFrame:
        return (
            to_heartbeats(envelopes)
            .withWatermark("event_time", self._delay)
            .groupBy("machine_name", F.window("event_time", self._length, self._slide))
            .agg(F.count("*").alias("heartbeats"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._table.upsert(batch, batch_no)

    def read(self) -> DataFrame:
        return self._table.read()


class HeartbeatDeduplicator(FollowerJob):
    """Appends each heartbeat once, with its earliest event time in the first batch containing it.

    Duplicates share `machine_name` and `machine_time` and may arrive arbitrarily far apart. The
    job uses no streaming state. Instead, the output is partitioned by the minute prefix of
    `machine_time`, which duplicates share, and each batch is anti-joined against only the
    minutes it contains. Messages missing either field cannot be deduplicated and are quarantined.

    Every skewed clock adds its own minutes, with a few rows each. These sparse minutes share one
    partition, which every batch reads, so that a large fleet does not create a file per clock.
    """

    name = "unique_heartbeats"
    settings = {
        # Most of a batch falls in one or two minutes, so spread their files across many tasks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        # Names and times rarely repeat within a cached block, so compression only adds overhead.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self._heartbeats = SlotPartitionedTable(
            spark,
            f"{output}/heartbeats",
            "machine_name string, machine_time string, batch_id bigint, event_time timestamp",
        )
        self.quarantine = BatchPartitionedTable(
            spark,
            f"{output}/quarantine",
            "partition_id string, sequence_number bigint, event_time timestamp, body binary",
        )

    def transform(self, envelopes: DataFrame) -> DataFrame:
        is_invalid = F.col("machine_name").isNull() | F.col("machine_time").isNull()
        minute_hash = F.xxhash64(F.substring("machine_time", 1, _MINUTE_PREFIX_LENGTH))
        quarantine_cols = [
            F.when(is_invalid, F.col(c)).alias(c) for c in (*POSITION_COLUMNS, "body")
        ]
        slot = F.when(~is_invalid, F.pmod(minute_hash, F.lit(_MINUTE_SLOTS))).alias(
            "slot"
        )
        parsed_df = parse_heartbeats(envelopes)
        return parsed_df.select(
            *HEARTBEAT_FIELDS, "batch_id", "event_time", slot, *quarantine_cols
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            slot_counts = self._quarantine_and_count(batch, batch_no)
            valid_df = batch.filter(F.isnotnull("slot"))
            # Lead the join key with a hash so the join's sort rarely has to compare strings.
            join_key = ["key_hash", *HEARTBEAT_FIELDS]
            key_hash = F.hash(*HEARTBEAT_FIELDS)
            grouped = valid_df.withColumn("key_hash", key_hash).groupBy(*join_key)
            deduplicated_df = grouped.agg(
                F.coalesce(F.min("batch_id"), F.lit(batch_no)).alias("batch_id"),
                F.min("event_time").alias("event_time"),
                F.min("slot").alias("slot"),
            )
            existing_df = self._possible_copies(valid_df, slot_counts).withColumn(
                "key_hash", key_hash
            )
            new_df = deduplicated_df.join(existing_df, join_key, "anti")
            self._heartbeats.append(
                new_df.withColumn("slot", _get_storage_slot(slot_counts))
            )

    def read(self) -> DataFrame:
        """Return the unique heartbeats; a missing `batch_id` defaults to the micro-batch number."""
        return self._heartbeats.read().drop("slot")

    def _quarantine_and_count(self, batch: DataFrame, batch_no: int) -> Counter[int]:
        """Quarantine each invalid message once and count valid rows per slot in the same pass.

        Only invalid messages carry a position and a body, so valid rows form one group per slot.
        """
        slot, observation = F.col("slot"), Observation()
        event_time = F.when(slot.isNull(), F.col("event_time")).alias("event_time")
        counts_df = batch.groupBy(slot, *POSITION_COLUMNS, event_time, "body").count()
        slot_counts = F.collect_list(F.when(slot.isNotNull(), F.struct(slot, "count")))
        observed_df = counts_df.observe(observation, slot_counts.alias("minutes"))
        self.quarantine.append(observed_df.filter(slot.isNull()), batch_no)
        return Counter(dict(observation.get.get("minutes", [])))

    def _possible_copies(
        self, batch: DataFrame, slot_counts: Counter[int]
    ) -> DataFrame:
        """Return a superset of the stored heartbeats that have duplicates in `batch`."""
        candidate_slots = {*slot_counts, _SPARSE_SLOT}
        existing_df = self._heartbeats.read(
            candidate_slots.intersection(self._heartbeats.slots())
        )
        if slot_counts.total() < _LARGE_BATCH_ROWS:
            return prefilter_by_keys(
                existing_df, batch, HEARTBEAT_FIELDS, slot_counts.total()
            )
        period = F.substring("machine_time", 1, _PERIOD_PREFIX_LENGTH)
        return prefilter_by_keys(existing_df, batch, ["machine_name", period])


def _get_storage_slot(slot_counts: Counter[int]) -> Column:
    """Return the row's `slot` if its minute is busy in this batch, else the shared sparse slot."""
    busy_slots = {slot for slot, _ in slot_counts.most_common(_MAX_BUSY_MINUTES)}
    busy_slots |= {
        slot for slot, count in slot_counts.items() if count >= _BUSY_MINUTE_MIN_ROWS
    }
    return F.when(F.col("slot").isin(sorted(busy_slots)), F.col("slot")).otherwise(
        _SPARSE_SLOT
    )


class HeavyHitterTracker(FollowerJob):
    """Finds the most frequent machine names in the stream using a fixed number of counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., PODS 2012): add a batch's
    counts to the counters, keep the largest, and decrement them all by the largest evicted
    count. Estimates never overcount, and undercount by at most 1 / `counters` of all rows.
    The summary is stored after each batch, and a restart resumes from the preceding batch's.
    """

    name = "heavy_senders"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        min_share: float = 0.005,
        counters: int = 2_000,
    ) -> None:
        if min_share * counters <= 1:
            raise ValueError(
                f"{counters} counters cannot resolve a share of {min_share}"
            )
        super().__init__(checkpoint)
        self._min_share = min_share
        self._counters = counters
        schema = "is_total boolean, machine_name string, count bigint"
        self.summaries = BatchPartitionedTable(spark, output, schema)

    def transform(self, envelopes: DataFrame) -> DataFrame:
        # Count each row once for its sender and once for the total, which is stored as a counter.
        is_total = F.col("is_total")
        return (
            to_heartbeats(envelopes)
            .withColumn("is_total", F.explode(F.lit([False, True])))
            .withColumn("machine_name", F.when(~is_total, F.col("machine_name")))
            .select(is_total, "machine_name", F.lit(1).alias("count"))
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        count = F.col("count")
        sort_order = [F.desc("is_total"), F.desc("count")]
        eviction_rank = 1 + self._counters + 1
        full_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = F.when(
            ~F.col("is_total"), F.nth_value(count, eviction_rank).over(full_window)
        )
        summary_df = (
            batch.unionByName(self.summaries.read_latest(before=batch_no))
            .groupBy("is_total", "machine_name")
            .agg(F.sum(count).alias("count"))
            .orderBy(*sort_order)
            .limit(eviction_rank)
            .withColumn("count", count - F.coalesce(decrement, F.lit(0)))
            .filter(count > 0)
        )
        self.summaries.append(summary_df, batch_no)
        self.summaries.forget_before(batch_no - 1)

    def read(self) -> DataFrame:
        """Return all senders with at least `min_share` of the rows, and possibly some just below."""
        summary_df = self.summaries.read_latest()
        total = summary_df.filter("is_total").select("count").scalar()
        estimates_df = summary_df.filter(~F.col("is_total")).select(
            "machine_name",
            F.col("count").alias("estimated_rows"),
            total.alias("total_rows"),
        )
        share_threshold = self._min_share - 1 / self._counters
        return estimates_df.filter(
            F.col("estimated_rows") >= F.col("total_rows") * share_threshold
        )

"""Tables maintained from the status feed whose contents are independent of arrival order.

A change may arrive days late, so there is no watermark and history is stored in the tables
rather than in streaming state. Each batch recomputes and writes only the rows it can affect.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import ordinal_to_epoch_ms, ordinal_to_status
from pulsekeep.functions.times import MINUTE_MS
from pulsekeep.functions.wire import STATUS_FIELDS
from pulsekeep.model import HEALTHY, INITIALIZING, STATUS_SCHEMA, STATUSES, UNHEALTHY
from pulsekeep.operators.changes import get_latest_changes
from pulsekeep.operators.messages import validate_statuses
from pulsekeep.sources.stores import BatchPartitionedTable, UpsertTable
from pulsekeep.streaming.base import FollowerJob, cached
from pulsekeep.streaming.timeline import TimelineStore


class StatusChangeFollower(FollowerJob):
    """Base job that quarantines invalid messages and applies valid status changes."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        schema = (
            "partition_id string, sequence_number bigint, reason string, body binary"
        )
        self.quarantine = BatchPartitionedTable(spark, f"{output}/quarantine", schema)

    @abstractmethod
    def apply(self, changes: DataFrame, batch_no: int) -> None:
        """Merge a batch of valid changes, which may contain duplicates, into the stored result."""

    def transform(self, envelopes: DataFrame) -> DataFrame:
        return validate_statuses(envelopes)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        is_valid = F.col("reason").isNull()
        with cached(batch):
            self.quarantine.append(batch.filter(~is_valid), batch_no)
            self.apply(batch.filter(is_valid).select(*STATUS_FIELDS), batch_no)


class CurrentStatusTable(StatusChangeFollower):
    """Upserts each machine's latest change, so late or redelivered changes cannot revert it."""

    name = "current_status_table"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        self._table = UpsertTable(
            spark,
            f"{output}/statuses",
            f"{STATUS_SCHEMA}, ordinal bigint",
            ["machine_name"],
            precedence=["last_status_change_time", "ordinal"],
        )

    def seed(self, statuses: DataFrame) -> None:
        """Initialize from a status snapshot. Changes at the same time or later overwrite its rows."""
        self._table.seed(statuses.withColumn("ordinal", F.lit(None).cast("bigint")))

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        self._table.upsert(get_latest_changes(changes), batch_no)

    def read(self) -> DataFrame:
        return self._table.read().drop("ordinal")


class StatusIntervalTable(StatusChangeFollower):
    """Maintains validity intervals per machine and corrects them when a change arrives late.

    Consecutive changes with the same status are all stored, because a late change between two
    of them makes the second one the start of a new interval.
    """

    name = "status_interval_table"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(spark, output, checkpoint)
        other_statuses = {status: set(STATUSES) - {status} for status in STATUSES}
        self.timeline = TimelineStore(
            spark, f"{output}/intervals", ended_by=other_statuses
        )

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        self.timeline.merge(changes, batch_no)

    def read(self) -> DataFrame:
        """Collapse changes with the same end into one interval that starts at the earliest."""
        start = F.min("ordinal")
        intervals = self.timeline.read().groupBy("machine_name", "end")
        return intervals.agg(
            F.timestamp_millis(ordinal_to_epoch_ms(start)).alias("valid_from"),
            ordinal_to_status(start).alias("status"),
            F.timestamp_millis(ordinal_to_epoch_ms(F.col("end"))).alias("valid_to"),
            F.col("end").isNull().alias("is_current"),
        ).drop("end")


class SustainedOutageAlerts(StatusChangeFollower):
    """Alerts on failures that are not followed by a Healthy change within `patience_ms`."""

    name = "sustained_outage_alerts"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        patience_ms: int = 5 * MINUTE_MS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self._patience_ms = patience_ms
        recovery_statuses = {UNHEALTHY: {HEALTHY}, INITIALIZING: set(), HEALTHY: set()}
        self.timeline = TimelineStore(
            spark, f"{output}/failures", ended_by=recovery_statuses
        )

    def apply(self, changes: DataFrame, batch_no: int) -> None:
        self.timeline.merge(changes, batch_no)

    def failures(self) -> DataFrame:
        """Return every stored failure with its `state` as of the latest batch.

        A failure is `pending` until the feed's latest change passes its due time, then `raised`,
        and `resolved` after a later recovery. A recovery at or before the due time permanently
        marks it `withdrawn`, no matter how late that message arrives.
        """
        failed_ms = ordinal_to_epoch_ms(F.col("ordinal"))
        healthy_ms = ordinal_to_epoch_ms(F.col("end"))
        due_ms = failed_ms + self._patience_ms
        state = (
            F.when(healthy_ms <= due_ms, "withdrawn")
            .when(healthy_ms.isNotNull(), "resolved")
            .when(due_ms < F.lit(self.timeline.newest_ms()), "raised")
            .otherwise("pending")
        )
        failures = self.timeline.read().filter(
            ordinal_to_status(F.col("ordinal")) == UNHEALTHY
        )
        return failures.select(
            "machine_name",
            F.timestamp_millis(failed_ms).alias("failed_at"),
            F.timestamp_millis(due_ms).alias("due_at"),
            F.timestamp_millis(healthy_ms).alias("resolved_at"),
            state.alias("state"),
        )

    def read(self) -> DataFrame:
        """Return the raised and resolved alerts."""
        return (
            self.failures()
            .filter(F.col("state").isin("raised", "resolved"))
            .drop("state")
        )

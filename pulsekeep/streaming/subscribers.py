"""Status feed subscribers that produce a report, a status board and fleet-wide counts."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import change_ordinal, ordinal_to_status, status_color
from pulsekeep.model import STATUS_SCHEMA, STATUSES
from pulsekeep.operators.feed import get_current_status, status_lines
from pulsekeep.operators.messages import decode_statuses, parse_statuses
from pulsekeep.operators.positions import get_partition_heads
from pulsekeep.sources.stores import BatchPartitionedTable, UpsertTable
from pulsekeep.streaming.base import FollowerJob
from pulsekeep.streaming.combine import combine_in_task


class StatusReport(FollowerJob):
    """Writes a color-coded line per message, with its offset and its partition's head offset."""

    name = "status_report"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self._lines = BatchPartitionedTable(
            spark,
            output,
            f"partition_id string, sequence_number bigint, {STATUS_SCHEMA}, corrupt boolean, "
            "color string, head bigint, lag bigint, line string",
            keep_empty=True,
        )

    def transform(self, envelopes: DataFrame) -> DataFrame:
        return envelopes

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        """Append the report lines and store each partition's head offset as batch metadata.

        Heads are computed from offsets alone, so JSON nulls advance the head but produce no line.
        """
        heads = self._lines.latest_note(before=batch_no) or {}
        for partition, head in get_partition_heads(batch).collect():
            heads[partition] = max(head, heads.get(partition, head))
        heads_by_partition = F.from_json(
            F.lit(json.dumps(heads)), "map<string, bigint>"
        )
        statuses = decode_statuses(batch).withColumn(
            "head", heads_by_partition[F.col("partition_id")]
        )
        self._lines.append(status_lines(statuses), batch_no, note=lambda _: heads)

    def read(self) -> DataFrame:
        return self._lines.read().drop("batch_no")


class StatusBoard(FollowerJob):
    """Maintains one color-coded row per machine with its latest message and change count.

    Messages are ordered by sequence number, not timestamp, so the feed must be keyed by machine.
    """

    name = "status_board"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        schema = (
            "machine_name string, status string, last_status_change_time timestamp, "
            "color string, changes bigint"
        )
        self._board = UpsertTable(spark, output, schema, ["machine_name"])

    def transform(self, envelopes: DataFrame) -> DataFrame:
        return get_current_status(
            decode_statuses(envelopes), ["sequence_number"]
        ).withColumns(
            {"color": status_color(F.col("status")), "changes": F.col("messages")}
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._board.upsert(batch, batch_no)

    def read(self) -> DataFrame:
        return self._board.read()


class FleetStatusCounts(FollowerJob):
    """Appends machine counts by latest status after every batch.

    A table in the checkpoint directory stores each machine's latest change. A single aggregation
    merges each batch into the previous snapshot, which is retained in case the batch is retried.
    """

    name = "fleet_status_counts"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        schema = (
            "batch_id bigint, initializing bigint, healthy bigint, unhealthy bigint"
        )
        self._counts = BatchPartitionedTable(spark, output, schema)
        self._newest = BatchPartitionedTable(
            spark,
            f"{checkpoint}/newest",
            "machine_name string, ordinal bigint, batch_id bigint",
            keep_empty=True,
        )

    def transform(self, envelopes: DataFrame) -> DataFrame:
        """Pre-aggregate by machine. Invalid messages share a null key to retain their `batch_id`."""
        machine_name = F.col("machine_name")
        ordinal = change_ordinal(F.col("last_status_change_time"), F.col("status"))
        messages = (
            parse_statuses(envelopes)
            .withColumn("ordinal", F.when(machine_name.isNotNull(), ordinal))
            .withColumn("machine_name", F.when(F.isnotnull("ordinal"), machine_name))
        )
        return combine_in_task(
            messages, ["machine_name"], {"ordinal": "max", "batch_id": "max"}
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        # Read by batch number so a missing snapshot raises instead of looking like an empty fleet.
        previous = self._newest.read([batch_no - 1] if batch_no else []).drop(
            "batch_no"
        )
        batch_id = F.max("batch_id").alias("batch_id")
        by_machine = batch.unionByName(previous).groupBy("machine_name")
        self._newest.append(
            by_machine.agg(F.max("ordinal").alias("ordinal"), batch_id), batch_no
        )

        latest_status = ordinal_to_status(F.col("ordinal"))
        counts = [
            F.count_if(latest_status == status).alias(status.lower())
            for status in STATUSES
        ]
        self._counts.append(self._newest.read_latest().agg(batch_id, *counts), batch_no)
        self._newest.forget_before(batch_no - 1)

    def read(self) -> DataFrame:
        """Return one row per batch, using the batch number when no `batch_id` was recorded."""
        counts = self._counts.read()
        return counts.withColumn("batch_id", F.coalesce("batch_id", "batch_no")).drop(
            "batch_no"
        )

"""Message log sources and sinks for the streaming jobs."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Literal, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsekeep.model import ENVELOPE_SCHEMA
from pulsekeep.session import get_shuffle_partitions
from pulsekeep.sources.stores import BatchPartitionedTable

EARLIEST = "earliest"
LATEST = "latest"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ENVELOPE_COLUMNS = ("partition_id", "sequence_number", "enqueued_time", "body")

# Starting position for a new job: either end of the log, or a timezone-aware enqueue time.
StartPosition = Literal["earliest", "latest"] | datetime


def parse_start(text: str) -> StartPosition:
    """Parse `earliest`, `latest` or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    if text in (EARLIEST, LATEST):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class Source(Protocol):
    """A log that can be read as a stream of envelopes."""

    spark: SparkSession

    def pin(self, start: StartPosition) -> StartPosition:
        """Resolve `start` to a position that is stable across restarts."""

    def follow(self, start: StartPosition = EARLIEST) -> DataFrame:
        """Stream the messages of all partitions, beginning at `start`."""


class Sink(Protocol):
    """A destination for published messages."""

    def publish(self, messages_df: DataFrame, batch_no: int) -> None:
        """Publish one batch of rows with the string columns `key` and `body`.

        Messages with the same key stay in order; those with a null key are spread across partitions.
        """


@runtime_checkable
class IdempotentSink(Sink, Protocol):
    """A sink that commits each batch number at most once and can read committed batches back."""

    def stored_bodies(self, batch_no: int) -> DataFrame | None:
        """Return the `body` of each message in a batch, or None if the batch is not committed."""


class JsonLinesSink:
    """A sink that writes one UTF-8 message per line, each batch exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = BatchPartitionedTable(
            spark, path, "body string", file_format="text"
        )

    def publish(self, messages_df: DataFrame, batch_no: int) -> None:
        self._folder.append(messages_df, batch_no)

    def stored_bodies(self, batch_no: int) -> DataFrame | None:
        return _read_batch_bodies(self._folder, batch_no)

    def read(self) -> DataFrame:
        """Return the `body` and `batch_no` of every message."""
        return self._folder.read()


class ParquetLog:
    """A source and sink that stores a log as Parquet files of envelopes.

    `files_per_batch` limits the number of files read per micro-batch. The first write to the log
    sets the partition count from `partitions`, which defaults to the session's shuffle partitions.
    A single task assigns each partition's sequence numbers, so size it for the largest expected batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self._folder = BatchPartitionedTable(spark, path, ENVELOPE_SCHEMA)
        self._files_per_batch = files_per_batch
        self._partitions = partitions or get_shuffle_partitions(spark)

    def read(self) -> DataFrame:
        """Return all envelopes as a batch DataFrame."""
        self._folder.root.make_folder()
        reader = self.spark.read.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self._folder.root))

    def pin(self, start: StartPosition) -> StartPosition:
        if start != LATEST:
            return start
        max_enqueued_us = (
            self.read().agg(F.max(F.unix_micros("enqueued_time"))).first()[0]
        )
        return (
            EARLIEST
            if max_enqueued_us is None
            else EPOCH + timedelta(microseconds=max_enqueued_us + 1)
        )

    def follow(self, start: StartPosition = EARLIEST) -> DataFrame:
        self._folder.root.make_folder()
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self._files_per_batch:
            # Disable the file listing cache, which would produce an undersized batch when exhausted.
            reader = reader.options(
                maxFilesPerTrigger=self._files_per_batch, maxCachedFiles=0
            )
        return filter_enqueued_since(
            reader.parquet(str(self._folder.root)), self.pin(start)
        )

    def publish(self, messages_df: DataFrame, batch_no: int) -> None:
        """Append the batch, assigning each message a partition and that partition's next sequence number."""
        next_offsets = (
            self._folder.latest_note(before=batch_no) or [0] * self._partitions
        )
        null_key_hash = F.hash("body", F.spark_partition_id())
        partition_hash = F.when(F.isnull("key"), null_key_hash).otherwise(F.hash("key"))
        partitioned_df = messages_df.withColumn(
            "partition", F.pmod(partition_hash, F.lit(len(next_offsets)))
        )
        partition = F.col("partition")
        row_number = F.row_number().over(
            Window.partitionBy(partition).orderBy("key", "body")
        )
        base_offset = F.get(
            F.from_json(F.lit(str(next_offsets)), "array<bigint>"), partition
        )
        envelopes_df = partitioned_df.select(
            partition.cast("string").alias("partition_id"),
            (base_offset + row_number - 1).alias("sequence_number"),
            F.current_timestamp().alias("enqueued_time"),
            F.col("body").cast("binary"),
            F.lit(batch_no).cast("bigint").alias("batch_id"),
        )

        def compute_next_offsets(written_df: DataFrame) -> list[int]:
            counts = dict(written_df.groupBy("partition_id").count().collect())
            return [
                offset + counts.get(str(i), 0) for i, offset in enumerate(next_offsets)
            ]

        self._folder.append(envelopes_df, batch_no, note=compute_next_offsets)

    def stored_bodies(self, batch_no: int) -> DataFrame | None:
        return _read_batch_bodies(self._folder, batch_no)


class ConnectorLog:
    """A source and sink backed by any Spark connector.

    `columns` are the connector's columns, or SQL expressions, for a message's partition,
    sequence number, enqueue time and body; file formats also need a `schema`. Messages are written
    as the columns `key` and `body`. Delivery is at-least-once: a retried batch is published again,
    which is harmless for subscribers that upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options: Mapping[str, str],
        columns: Sequence[str] = ENVELOPE_COLUMNS,
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self._connector = connector
        self._options = options
        self._columns = columns
        self._schema = schema

    def pin(self, start: StartPosition) -> StartPosition:
        return datetime.now(UTC) if start == LATEST else start

    def follow(self, start: StartPosition = EARLIEST) -> DataFrame:
        reader = self.spark.readStream.format(self._connector)
        records_df = reader.options(**self.reader_options(start)).load(
            schema=self._schema
        )
        return filter_enqueued_since(self.to_envelopes(records_df), self.pin(start))

    def publish(self, messages_df: DataFrame, batch_no: int) -> None:
        writer = (
            self.to_records(messages_df).write.format(self._connector).mode("append")
        )
        writer.options(**self._options).save()

    def reader_options(self, start: StartPosition) -> Mapping[str, str]:
        """Return the reader options. Override for connectors that can seek, to skip the backlog."""
        return self._options

    def to_envelopes(self, records_df: DataFrame) -> DataFrame:
        envelope_schema = StructType.fromDDL(ENVELOPE_SCHEMA)
        column_mapping = zip((*self._columns, "NULL"), envelope_schema, strict=True)
        return records_df.select(
            *[F.expr(expr).cast(f.dataType).alias(f.name) for expr, f in column_mapping]
        )

    def to_records(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select("key", "body")


class KafkaLog(ConnectorLog):
    """A topic on any Kafka-compatible broker.

    Requires the spark-sql-kafka package. The topic should use `LogAppendTime`, so that event
    time comes from the broker rather than the producer.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        super().__init__(
            spark, "kafka", options, ("`partition`", "`offset`", "timestamp", "value")
        )
        self._topic = topic

    def pin(self, start: StartPosition) -> StartPosition:
        """Return `start` unchanged, since the connector checkpoints its own initial offsets."""
        return start

    def reader_options(self, start: StartPosition) -> Mapping[str, str]:
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str((start - EPOCH) // timedelta(milliseconds=1)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        else:
            start_options = {"startingOffsets": start}
        return {**self._options, "subscribe": self._topic, **start_options}

    def to_records(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(F.lit(self._topic), "key", "body").toDF(
            "topic", "key", "value"
        )


def _read_batch_bodies(table: BatchPartitionedTable, batch_no: int) -> DataFrame | None:
    if batch_no not in table.batches():
        return None
    return table.read([batch_no]).select(F.col("body").cast("string"))


def filter_enqueued_since(envelopes_df: DataFrame, start: StartPosition) -> DataFrame:
    """Keep the messages enqueued at or after `start`, which must already be resolved by `pin`."""
    if isinstance(start, datetime):
        return envelopes_df.filter(F.col("enqueued_time") >= start)
    return envelopes_df

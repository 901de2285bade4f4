"""Shared base class and helpers for streaming jobs."""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.session import overriding
from pulsekeep.sources.logs import Source
from pulsekeep.sources.paths import SharedPath

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_RENAMING_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    name: str,
    checkpoint: str,
    bounded: bool,
    output_mode: str = "update",
    settings: Mapping[str, str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a named query that resumes from `checkpoint`.

    The query runs micro-batches back to back indefinitely or, if `bounded`, stops after
    processing the data available at startup. `settings` apply to this query only.
    `state_partitions` takes effect on the first start only and defaults to the session's
    shuffle partition count.
    """
    spark = stream_df.sparkSession
    trigger = {"availableNow": True} if bounded else {"processingTime": "0 seconds"}
    settings = dict(settings or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A plain rename is atomic on a local filesystem; the default manager spawns a process per file.
    if SharedPath(spark, checkpoint).is_local() and not spark.conf.get(
        _FILE_MANAGER_SETTING, None
    ):
        settings[_FILE_MANAGER_SETTING] = _RENAMING_FILE_MANAGER
    with overriding(spark, settings):
        return (
            stream_df.writeStream.queryName(
                f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
            )
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until an unbounded query has processed all currently available data."""
    # Wait twice: the first wait may be ended by a source poll that began before this call.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context so that reusing it does not reread the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class FollowerJob(ABC):
    """Base class for jobs that consume a log from the beginning and maintain a stored result."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "update"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, checkpoint: str) -> None:
        self._checkpoint = checkpoint

    @abstractmethod
    def transform(self, envelopes: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result stored so far."""

    def start(
        self, source: Source, bounded: bool = False, state_partitions: int | None = None
    ) -> StreamingQuery:
        return start_query(
            self.transform(source.follow()),
            self.write_batch,
            self.name,
            f"{self._checkpoint}/query",
            bounded,
            self.output_mode,
            self.settings,
            state_partitions,
        )

    def catch_up(self, source: Source) -> None:
        """Process the data that has arrived since the last run, then return."""
        self.start(source, bounded=True).awaitTermination()

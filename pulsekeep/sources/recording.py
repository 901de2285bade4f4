"""Replay a stored log as a stream, preserving its original batch boundaries.

The liveness rules depend on batch boundaries, so an accurate replay needs exactly one
micro-batch per recorded `batch_id`. Spark's file source reads a fixed number of files per
batch, oldest first. The log is therefore copied into one directory per batch, in parallel and
without a shuffle, and every directory is padded with empty files to the same file count.
That count scales with the size of the cluster, not the size of the log.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS
from pulsekeep.sources.logs import EARLIEST, ParquetLog, StartPosition
from pulsekeep.sources.paths import SharedPath
from pulsekeep.workspace import create_scratch_path

_MIN_FILE_ROWS = 20_000
_FILES_PER_CORE = 5


@dataclass(frozen=True)
class ReplaySource:
    """A streaming source that replays the batches in `batch_ids` from a stored log."""

    messages: DataFrame
    folder: SharedPath
    batch_ids: tuple[int, ...]
    files_per_batch: int
    created_s: int = field(default_factory=lambda: int(time.time()))

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def landing(self) -> ParquetLog:
        """The log containing the batches delivered so far."""
        return ParquetLog(
            self.spark, str(self.folder / "landing"), self.files_per_batch
        )

    def first(self, count: int) -> ReplaySource:
        """Return a copy of this source limited to the first `count` batches."""
        return replace(self, batch_ids=self.batch_ids[:count])

    def pin(self, start: StartPosition) -> StartPosition:
        return self.landing.pin(start)

    def follow(self, start: StartPosition = EARLIEST) -> DataFrame:
        start = self.pin(start)
        self.deliver(since=None if start == EARLIEST else start)
        return self.landing.follow(start)

    def deliver(self, since: datetime | None = None) -> None:
        """Move pending batches into the landing directory, in order.

        Batches that end before `since` are skipped, like a broker seeking to a timestamp.
        """
        pending_dir = self.folder / "waiting"
        landing_dir = self.folder / "landing"
        landing_dir.make_folder()
        pending_ids = set(pending_dir.numbers())
        if since is not None:
            recent_df = self.messages.filter(F.col("enqueued_time") >= since).select(
                "batch_id"
            )
            pending_ids &= {row.batch_id for row in recent_df.distinct().collect()}
        for modified_s, batch_id in enumerate(self.batch_ids, start=self.created_s):
            if batch_id not in pending_ids:
                continue
            batch_dir = pending_dir / f"fetch={batch_id}"
            finalize_batch_folder(batch_dir, self.files_per_batch, modified_s)
            batch_dir.move_to(landing_dir / f"fetch={batch_id}")


def finalize_batch_folder(
    batch_dir: SharedPath, files_per_batch: int, modified_s: int
) -> None:
    """Pad a directory to `files_per_batch` files and set the mtime that determines read order."""
    data_files = batch_dir.names()
    padding_files = [
        f"filler-{index}" for index in range(len(data_files), files_per_batch)
    ]
    for name in data_files + padding_files:
        (batch_dir / name).touch(modified_s * SECOND_MS)


@contextmanager
def playback(messages: DataFrame) -> Iterator[ReplaySource]:
    """Yield a `ReplaySource` for a table of envelopes, deleting its temporary copy on exit."""
    spark = messages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores * _FILES_PER_CORE
    rows_per_file = max(messages.count() // num_partitions, _MIN_FILE_ROWS)
    scratch_dir = SharedPath(spark, create_scratch_path(spark, "playback"))
    pending_dir = scratch_dir / "waiting"
    try:
        (
            messages.withColumn("fetch", F.col("batch_id"))
            .coalesce(num_partitions)
            .write.partitionBy("fetch")
            .option("maxRecordsPerFile", rows_per_file)
            .option("parquet.enable.dictionary", False)
            .parquet(str(pending_dir))
        )
        batch_ids = tuple(pending_dir.numbers())
        max_files = max(
            (len((pending_dir / f"fetch={b}").names()) for b in batch_ids), default=1
        )
        yield ReplaySource(messages, scratch_dir, batch_ids, max_files)
    finally:
        scratch_dir.remove()

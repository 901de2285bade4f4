"""Process the backlog of a file-based log in micro-batches with a bounded message count.

Spark's file source batches by file, so a backlog stored in a few large files would form a single
batch and each machine in it would be observed only once. A broker instead serves the next offset
range of each partition. To emulate that, the backlog is staged once, with one directory per batch.
"""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import bucket_index
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators.positions import feed_heads, get_partition_heads
from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.runs import add_dense_rank
from pulsekeep.session import get_shuffle_partitions
from pulsekeep.sources.logs import (
    EARLIEST,
    ParquetLog,
    StartPosition,
    filter_enqueued_since,
)
from pulsekeep.sources.paths import SharedPath
from pulsekeep.sources.recording import finalize_batch_folder
from pulsekeep.workspace import checkpoint_and_measure


class BacklogSource:
    """A source that streams the contents of `log` in batches of about `batch_size` messages.

    Each batch takes the next messages from every partition, in proportion to the partition's share
    of the backlog and rounded up. Duplicate messages are delivered once. Keep `staging_dir` with
    the reader's checkpoint: it stores the batches and each partition's high-water mark, so a
    restart sees the same batches and a later run stages only newly arrived messages.
    """

    def __init__(self, log: ParquetLog, batch_size: int, staging_dir: str) -> None:
        if batch_size < 1:
            raise ValueError(f"batch_size must be positive, got {batch_size}")
        self.spark = log.spark
        self._log, self._batch_size = log, batch_size
        self._folder = SharedPath(log.spark, staging_dir)

    def pin(self, start: StartPosition) -> StartPosition:
        return self._log.pin(start)

    def follow(self, start: StartPosition = EARLIEST) -> DataFrame:
        backlog_df = filter_enqueued_since(self._log.read(), self.pin(start))
        layout = {
            "files_per_batch": get_shuffle_partitions(self.spark),
            "next_turn": int(time.time()),
        }
        if num_increments := len(self._folder.numbers()):
            previous_dir = self._folder / f"cut={num_increments - 1}"
            layout = (previous_dir / "_layout.json").read_json()
            heads_df = self.spark.read.parquet(str(previous_dir / "_reached/heads"))
        else:
            heads_df = get_partition_heads(backlog_df.limit(0))
        joined_df = lookup(backlog_df, heads_df, ["partition_id"], "left")
        new_df = joined_df.filter(
            F.isnull("head") | (F.col("sequence_number") > F.col("head"))
        )
        partition_stats_df, metrics = checkpoint_and_measure(
            feed_heads(new_df), messages=F.sum("messages")
        )
        if metrics["messages"]:
            messages_df = self._with_turns(
                new_df.drop("head", "batch_id"), partition_stats_df, metrics["messages"]
            )
            write_fn = partial(self._write, messages_df, heads_df, layout)
            (self._folder / f"cut={num_increments}").create_once(write_fn)
        return ParquetLog(
            self.spark, str(self._folder), layout["files_per_batch"]
        ).follow()

    def _with_turns(
        self, messages_df: DataFrame, partition_stats_df: DataFrame, total_count: int
    ) -> DataFrame:
        """Add `turn`, the index of the batch that each message is assigned to."""
        scaled_count = F.col("messages").cast("decimal(19, 0)") * self._batch_size
        quotas_df = partition_stats_df.select(
            "partition_id",
            bucket_index(scaled_count + total_count - 1, total_count).alias("quota"),
        )
        ranked_df = add_dense_rank(messages_df, ["partition_id"], "sequence_number")
        batch_index = bucket_index(F.col("rank"), F.col("quota")).alias("turn")
        return lookup(ranked_df, quotas_df, ["partition_id"]).select(
            *messages_df.columns, batch_index
        )

    def _write(
        self,
        messages_df: DataFrame,
        heads_df: DataFrame,
        layout: dict,
        output_dir: SharedPath,
    ) -> None:
        files_per_batch = layout["files_per_batch"]
        batch_offset = layout["next_turn"]
        bucketed_df = messages_df.withColumn(
            "file", F.pmod(F.hash(*POSITION_COLUMNS), F.lit(files_per_batch))
        )
        deduplicated_df = (
            bucketed_df.repartition("turn", "file").distinct().drop("file")
        )
        deduplicated_df.write.partitionBy("turn").option(
            "maxRecordsPerFile", 0
        ).parquet(str(output_dir))
        written_df = self.spark.read.parquet(str(output_dir)).select(*POSITION_COLUMNS)
        get_partition_heads(written_df.union(heads_df)).write.parquet(
            str(output_dir / "_reached/heads")
        )
        batch_indices = output_dir.numbers()
        for batch_index in batch_indices:
            finalize_batch_folder(
                output_dir / f"turn={batch_index}",
                files_per_batch,
                batch_offset + batch_index,
            )
        (output_dir / "_layout.json").write_json(
            {**layout, "next_turn": batch_offset + len(batch_indices)}
        )

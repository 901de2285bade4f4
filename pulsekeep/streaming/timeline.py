"""Incrementally updated status history, where a batch's cost scales with the data it affects.

Each change is stored with the later change that closes it. Open changes are few, about one per
machine, and are stored separately. Closed changes are partitioned by end date. A new change can
only shorten intervals that extend past it, so a batch reads the open changes and the partitions
from its earliest change onward. An on-time batch never scans historical partitions.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import (
    change_ordinal,
    ordinal_to_epoch_ms,
    ordinal_to_status,
)
from pulsekeep.functions.times import DAY_MS, bucket_index
from pulsekeep.operators.changes import add_timeline_aggregates
from pulsekeep.primitives.joins import lookup, estimate_memory_bytes
from pulsekeep.primitives.ordered import MergeableAggregate
from pulsekeep.sources.stores import BatchPartitionedTable, SlotPartitionedTable
from pulsekeep.streaming.base import cached

_TIMELINE_SCHEMA = "machine_name string, ordinal bigint, end bigint"


class TimelineStore:
    """Stores each change's `machine_name`, `ordinal` and `end` ordinal (null while open).

    `ended_by` maps each status to the statuses that close it; with an empty collection, a change
    is its own end. Ends only move earlier and reads take the minimum, so writes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, ended_by: Mapping[str, Collection[str]]
    ) -> None:
        self._open = BatchPartitionedTable(
            spark, f"{path}/open", _TIMELINE_SCHEMA, keep_empty=True
        )
        self._ended = SlotPartitionedTable(spark, f"{path}/ended", _TIMELINE_SCHEMA)
        self._ended_by = ended_by

    def read(self) -> DataFrame:
        versions = self._open.read_latest().union(self._ended.read().drop("slot"))
        return versions.groupBy("machine_name", "ordinal").agg(
            F.min("end").alias("end")
        )

    def newest_ms(self) -> int | None:
        """Return the time of the latest change across all machines, in epoch milliseconds."""
        return self._open.latest_note()

    def merge(self, statuses: DataFrame, batch_no: int) -> None:
        """Merge a batch of valid changes, which may include duplicates and arbitrarily late data."""
        ordinal = change_ordinal(F.col("last_status_change_time"), F.col("status"))
        incoming = statuses.select("machine_name", ordinal.alias("ordinal"))
        bounds = incoming.groupBy("machine_name").agg(
            F.min("ordinal").alias("earliest"), F.max("ordinal").alias("latest")
        )
        with cached(bounds):
            first_ms, last_ms, size_bytes = bounds.agg(
                ordinal_to_epoch_ms(F.min("earliest")),
                ordinal_to_epoch_ms(F.max("latest")),
                estimate_memory_bytes(bounds),
            ).first()
            if first_ms is None:
                return
            previously_open = self._open.read_latest(before=batch_no)
            stored = previously_open.union(self._ended_since(first_ms))
            affected = lookup(
                stored, bounds, ["machine_name"], table_bytes=size_bytes
            ).filter(F.col("end").isNull() | (F.col("end") >= F.col("earliest")))
            unaffected = lookup(
                previously_open, bounds, ["machine_name"], "anti", size_bytes
            )
            combined = incoming.unionByName(
                affected.select(stored.columns), allowMissingColumns=True
            )
            self._store(self._with_ends(combined), unaffected, last_ms, batch_no)

    def _ended_since(self, first_ms: int) -> DataFrame:
        days = [day for day in self._ended.slots() if day >= first_ms // DAY_MS]
        return self._ended.read(days).drop("slot")

    def _with_ends(self, combined: DataFrame) -> DataFrame:
        """Deduplicate changes and return each with its `stored_end` and recomputed `end`."""
        ordinal = F.col("ordinal")
        status = F.col("status")
        changes = combined.groupBy("machine_name", "ordinal").agg(
            F.min("end").alias("stored_end"),
            ordinal_to_epoch_ms(ordinal).alias("change_ms"),
            ordinal_to_status(ordinal).alias("status"),
        )
        next_by_status = {
            name: MergeableAggregate(F.min, F.when(status == name, ordinal))
            for name in self._ended_by
        }
        end_exprs = [
            F.when(
                status == name,
                (
                    F.array_min(F.array(*sorted(closing_statuses)))
                    if closing_statuses
                    else ordinal
                ),
            )
            for name, closing_statuses in self._ended_by.items()
        ]
        timeline = add_timeline_aggregates(changes, after=next_by_status).withColumn(
            "end", F.coalesce(*end_exprs)
        )
        return timeline.select("machine_name", ordinal, "stored_end", "end")

    def _store(
        self, recomputed: DataFrame, unaffected: DataFrame, last_ms: int, batch_no: int
    ) -> None:
        end = F.col("end")
        latest_ms = max(
            ms for ms in (last_ms, self._open.latest_note(batch_no)) if ms is not None
        )
        previous_batch_no = self._open.latest(before=batch_no) or 0
        with cached(recomputed):
            shortened = recomputed.filter(end < F.coalesce("stored_end", end + 1))
            self._ended.append(
                shortened.withColumn(
                    "slot", bucket_index(ordinal_to_epoch_ms(end), DAY_MS)
                )
            )
            still_open = (
                recomputed.filter(end.isNull())
                .drop("stored_end")
                .unionByName(unaffected)
            )
            self._open.append(still_open, batch_no, note=lambda _: latest_ms)
        self._open.forget_before(previous_batch_no)

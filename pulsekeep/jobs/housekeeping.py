"""Compaction and retention jobs that limit the growth of the stored feed and status tables.

Both jobs write a complete new table version and commit it with a single rename, so an interrupted
run leaves the previous version active and can safely be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import change_ordinal
from pulsekeep.functions.times import DAY_MS
from pulsekeep.functions.wire import STATUS_FIELDS
from pulsekeep.model import POSITION_COLUMNS, STATUS_SCHEMA
from pulsekeep.operators.messages import parse_statuses
from pulsekeep.operators.positions import get_partition_heads
from pulsekeep.primitives.joins import lookup, estimate_memory_bytes, union_all
from pulsekeep.sources.stores import BatchPartitionedTable, VersionedTable
from pulsekeep.workspace import checkpoint_and_measure

RETENTION_MS = DAY_MS
IDLE_LIMIT_MS = 7 * DAY_MS


def with_retention_reasons(
    envelopes_df: DataFrame, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Add `kept_as`, the first matching reason to retain a feed message, or null if none applies.

    `recent` messages are within the retention period of the newest message. Each machine's
    `latest` change is retained so new subscribers can read its status, and each partition's
    `head` is retained to preserve the log position.
    """
    ordinal = change_ordinal(F.col("last_status_change_time"), F.col("status"))
    latest_df = (
        parse_statuses(envelopes_df)
        .filter(F.col("machine_name").isNotNull() & ordinal.isNotNull())
        .groupBy("machine_name")
        .agg(F.max(F.struct(ordinal, "enqueued_time", *POSITION_COLUMNS)).alias("last"))
        .select(
            *[f"last.{name}" for name in POSITION_COLUMNS],
            F.lit(True).alias("is_latest"),
        )
    )
    enqueued_us = F.unix_micros("enqueued_time")
    cutoff_us = envelopes_df.agg(F.max(enqueued_us) - retention_ms * 1_000).scalar()
    reason = (
        F.when(enqueued_us >= cutoff_us, "recent")
        .when(F.col("is_latest"), "latest")
        .when(F.col("sequence_number") == F.col("head"), "head")
    )
    joined_df = lookup(
        envelopes_df, get_partition_heads(envelopes_df), ["partition_id"]
    )
    joined_df = lookup(joined_df, latest_df, POSITION_COLUMNS, "left")
    return joined_df.select(*envelopes_df.columns, reason.alias("kept_as"))


def compact_feed(feed: VersionedTable, retention_ms: int = RETENTION_MS) -> None:
    """Delete stored messages that have no retention reason, leaving the rest unchanged."""
    tagged_df = with_retention_reasons(feed.read(), retention_ms)
    if not tagged_df.filter(F.isnull("kept_as")).isEmpty():
        feed.replace(tagged_df.filter(F.isnotnull("kept_as")))


class IdleMachineArchiver:
    """Moves the rows of retired machines from stored status tables to an archive.

    The keys of `tables` are the names under which each table's rows are archived.
    """

    def __init__(self, tables: dict[str, VersionedTable], archive_path: str) -> None:
        self._tables, self._archive = tables, archive_path

    def last_signs(
        self,
        feed_df: DataFrame,
        heartbeats_df: DataFrame,
        idle_limit_ms: int = IDLE_LIMIT_MS,
    ) -> DataFrame:
        """Return each stored machine with its last activity time (`last_sign`) and `retired` flag.

        Machines never deregister, so a machine is considered retired when the tables, raw feed and
        heartbeats show no activity for it within `idle_limit_ms` before the latest heartbeat.
        """

        def select_activity(df: DataFrame, time_col: str, is_stored: bool) -> DataFrame:
            activity_df = df.select(
                "machine_name", F.unix_millis(time_col), F.lit(is_stored)
            )
            return activity_df.toDF("machine_name", "at_ms", "is_stored")

        change_time_col = "last_status_change_time"
        activity_dfs = [
            select_activity(table.read(), change_time_col, True)
            for table in self._tables.values()
        ]
        activity_dfs.append(
            select_activity(parse_statuses(feed_df), change_time_col, False)
        )
        activity_dfs.append(select_activity(heartbeats_df, "event_time", False))
        idle_ms = heartbeats_df.agg(
            F.unix_millis(F.max("event_time"))
        ).scalar() - F.col("last_ms")
        return (
            union_all(activity_dfs)
            .groupBy("machine_name")
            .agg(
                F.max("at_ms").alias("last_ms"), F.some("is_stored").alias("is_stored")
            )
            .filter(F.col("is_stored") & F.col("machine_name").isNotNull())
            .select(
                "machine_name",
                F.timestamp_millis("last_ms").alias("last_sign"),
                F.coalesce(idle_ms > idle_limit_ms, F.lit(False)).alias("retired"),
            )
        )

    def purge(
        self,
        feed_df: DataFrame,
        heartbeats_df: DataFrame,
        idle_limit_ms: int = IDLE_LIMIT_MS,
    ) -> DataFrame:
        """Archive and then delete all rows of retired machines, and return the `last_signs` result.

        Rows are archived under their source table's version, and the keys to delete are read back
        from the archive. If a previous run was interrupted between the two steps, its delete is
        therefore completed first, using the same keys.
        """
        last_seen_df = self.last_signs(feed_df, heartbeats_df, idle_limit_ms)
        last_seen_df, metrics = checkpoint_and_measure(
            last_seen_df, bytes=estimate_memory_bytes(last_seen_df)
        )
        retired_df = last_seen_df.filter("retired").select("machine_name")
        for name, table in self._tables.items():
            archive_table = self._moved_from(name)
            _delete_archived_rows(table, archive_table)
            to_archive_df = lookup(
                table.read(), retired_df, ["machine_name"], "semi", metrics["bytes"]
            )
            archive_table.append(to_archive_df, table.version)
            _delete_archived_rows(table, archive_table)
        return last_seen_df

    def archived(self) -> DataFrame:
        """Return all archived rows, tagged with their `source_table`."""
        archived_dfs = [
            self._moved_from(name)
            .read()
            .select(*STATUS_FIELDS, F.lit(name).alias("source_table"))
            for name in self._tables
        ]
        return union_all(archived_dfs)

    def _moved_from(self, table_name: str) -> BatchPartitionedTable:
        spark = self._tables[table_name].spark
        return BatchPartitionedTable(
            spark, f"{self._archive}/source_table={table_name}", STATUS_SCHEMA
        )


def _delete_archived_rows(
    table: VersionedTable, archive_table: BatchPartitionedTable
) -> None:
    if table.version in archive_table.batches():
        archived_keys_df = (
            archive_table.read([table.version]).select("machine_name").distinct()
        )
        table.replace(lookup(table.read(), archived_keys_df, ["machine_name"], "anti"))

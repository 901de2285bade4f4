"""Plans that run the retention and purge jobs on copies of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.jobs.housekeeping import (
    IdleMachineArchiver,
    compact_feed,
    with_retention_reasons,
)
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.operators.messages import parse_statuses
from pulsekeep.sources.stores import VersionedTable
from pulsekeep.sources.tables import TABLE_SCHEMAS, read_table
from pulsekeep.workspace import create_scratch_path


def status_feed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old, superseded messages from a feed copy; return the rest with retention reasons."""
    feed = VersionedTable(
        spark, create_scratch_path(spark, "feed"), TABLE_SCHEMAS["status_log"]
    )
    feed.replace(read_table(spark, data_dir, "status_log").distinct())
    compact_feed(feed)
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    return parse_statuses(with_retention_reasons(feed.read())).select(
        *POSITION_COLUMNS,
        "enqueued_time",
        "machine_name",
        body_bytes.alias("body_bytes"),
        "kept_as",
    )


def retired_machine_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move machines idle for over a week from copies of the status tables to an archive."""
    scratch_dir = create_scratch_path(spark, "purge")
    tables = {
        name: VersionedTable(spark, f"{scratch_dir}/{name}", TABLE_SCHEMAS[name])
        for name in ("machine_status", "status_history")
    }
    for name, table in tables.items():
        table.replace(read_table(spark, data_dir, name))
    archiver = IdleMachineArchiver(tables, f"{scratch_dir}/archive")
    machines = archiver.purge(
        read_table(spark, data_dir, "status_log"),
        read_table(spark, data_dir, "heartbeat_history"),
    )
    dfs_to_count = {
        "status_rows": tables["machine_status"].read(),
        "history_rows": tables["status_history"].read(),
        "archived_rows": archiver.archived(),
    }
    for count_col, df in dfs_to_count.items():
        counts = df.groupBy("machine_name").agg(F.count("*").alias(count_col))
        machines = machines.join(counts, "machine_name", "left")
    return machines.fillna(0, list(dfs_to_count))

"""Long-term heartbeat and status archives: append-only Parquet tables partitioned by date.

Loads are idempotent: each appends only missing rows, so it can safely be rerun or resumed. A load
reads only the date partitions that its input touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.statuses import change_validation_error
from pulsekeep.functions.times import utc_date
from pulsekeep.functions.wire import HEARTBEAT_FIELDS, STATUS_FIELDS
from pulsekeep.model import HEARTBEAT_SCHEMA, POSITION_COLUMNS, STATUS_SCHEMA
from pulsekeep.operators.messages import to_heartbeats, validate_statuses
from pulsekeep.operators.spool import ADDED, OUT_OF_RANGE, classify_ticks
from pulsekeep.sources.paths import SharedPath
from pulsekeep.sources.stores import append_missing, append_missing_by_date
from pulsekeep.workspace import checkpoint


class HeartbeatArchive:
    """Parsed heartbeats partitioned by `event_date`. `load_id` records which load added a row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = f"{path}/heartbeats"
        self.rejected_messages = f"{path}/quarantine/messages"
        self.rejected_ticks = f"{path}/quarantine/ticks"

    def seed(self, heartbeats_df: DataFrame) -> None:
        """Initialize the archive with an exact copy of `heartbeats_df` if it does not exist."""
        table_path = SharedPath(self._spark, self._table)
        if not table_path.exists():
            writer = self._as_stored(heartbeats_df, None).write.partitionBy(
                "event_date"
            )
            table_path.create_once(
                lambda staging_path: writer.parquet(str(staging_path))
            )

    def load(self, envelopes_df: DataFrame, load_id: str) -> None:
        """Append heartbeats parsed from raw messages, quarantining those with no machine name."""
        is_invalid = F.col("machine_name").isNull()
        quarantine_cols = [
            F.when(is_invalid, F.col(name)).alias(name)
            for name in (*POSITION_COLUMNS, "body")
        ]
        parsed_df = checkpoint(
            to_heartbeats(envelopes_df)
            .select("event_time", "machine_name", *quarantine_cols)
            .distinct()
        )
        rejected_df = parsed_df.filter(is_invalid).drop("machine_name")
        append_missing(rejected_df, self.rejected_messages, POSITION_COLUMNS)
        self._add(parsed_df.filter(~is_invalid), load_id)

    def backfill(
        self, spool_df: DataFrame, delivered_df: DataFrame, load_id: str
    ) -> DataFrame:
        """Append the spooled ticks that are missing from the heartbeats in `delivered_df`.

        Returns every distinct tick with its action. Incomplete ticks and ticks outside the
        time range of `delivered_df` are quarantined.
        """
        ticks_df = checkpoint(classify_ticks(spool_df, delivered_df))
        action = F.col("action")
        incomplete_df = spool_df.filter(
            F.col("machine_name").isNull() | F.col("machine_time").isNull()
        )
        rejected_df = incomplete_df.select(
            *HEARTBEAT_FIELDS, F.lit("incomplete").alias("reason")
        )
        rejected_df = rejected_df.distinct().union(
            ticks_df.filter(action == OUT_OF_RANGE)
        )
        append_missing(rejected_df, self.rejected_ticks, HEARTBEAT_FIELDS)
        self._add(ticks_df.filter(action == ADDED), load_id)
        return ticks_df

    def read(self) -> DataFrame:
        schema = f"{HEARTBEAT_SCHEMA}, load_id string, event_date date"
        return self._spark.read.schema(schema).parquet(self._table)

    def summary(self, load_id: str) -> DataFrame:
        """Return total rows, rows added by `load_id` and the time range per date and machine."""
        return (
            self.read()
            .groupBy("event_date", "machine_name")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_if(F.col("load_id") == load_id).alias("added_rows"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )

    def _add(self, heartbeats_df: DataFrame, load_id: str) -> None:
        archive_df = self._as_stored(heartbeats_df, load_id)
        append_missing_by_date(
            archive_df, self._table, ["machine_name"], "event_time", "event_date"
        )

    @staticmethod
    def _as_stored(heartbeats_df: DataFrame, load_id: str | None) -> DataFrame:
        return heartbeats_df.select(
            "event_time",
            "machine_name",
            F.lit(load_id).cast("string").alias("load_id"),
            utc_date(F.unix_millis("event_time")).alias("event_date"),
        )


class StatusChangelog:
    """Deduplicated, valid status changes partitioned by `change_date`.

    Each change is stored once per source, so its `origin` (`history`, `feed` or `both`) does
    not depend on how the inputs were split across merges.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = f"{path}/changes"
        self.rejected_rows = f"{path}/quarantine/history"
        self.rejected_messages = f"{path}/quarantine/feed"

    def merge(self, history_df: DataFrame, envelopes_df: DataFrame) -> None:
        """Append the changes from decoded history and raw feed messages, which may overlap."""
        reason = F.col("reason")
        time_col = "last_status_change_time"
        is_invalid = reason.isNotNull()
        validated_history_df = history_df.select(
            *STATUS_FIELDS, change_validation_error().alias("reason")
        )
        append_missing(
            validated_history_df.filter(is_invalid).distinct(),
            self.rejected_rows,
            STATUS_FIELDS,
        )

        messages_df = checkpoint(validate_statuses(envelopes_df))
        rejected_df = messages_df.filter(is_invalid).select(
            *POSITION_COLUMNS, reason, "body"
        )
        append_missing(rejected_df.distinct(), self.rejected_messages, POSITION_COLUMNS)

        # Only rows from the feed have a log position.
        source = (
            F.when(F.isnull("partition_id"), "history")
            .otherwise("feed")
            .alias("source")
        )
        changes_df = (
            validated_history_df.unionByName(messages_df, allowMissingColumns=True)
            .filter(~is_invalid)
            .withColumn(time_col, F.timestamp_millis(F.unix_millis(time_col)))
            .select(
                *STATUS_FIELDS,
                source,
                utc_date(F.unix_millis(time_col)).alias("change_date"),
            )
            .distinct()
        )
        key_cols = ["machine_name", "status", "source"]
        append_missing_by_date(
            changes_df, self._table, key_cols, time_col, "change_date"
        )

    def read(self) -> DataFrame:
        schema = f"{STATUS_SCHEMA}, source string, change_date date"
        is_from_feed = F.col("source") == "feed"
        origin = F.when(F.every(is_from_feed), "feed").when(
            F.some(is_from_feed), "both"
        )
        stored_df = self._spark.read.schema(schema).parquet(self._table)
        grouped_changes = stored_df.groupBy(*STATUS_FIELDS, "change_date")
        return grouped_changes.agg(origin.otherwise("history").alias("origin"))

"""Read the tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.model import (
    ENVELOPE_SCHEMA,
    HEARTBEAT_SCHEMA,
    STATUS_SCHEMA,
    TICK_SCHEMA,
)

TABLE_SCHEMAS = {
    "heartbeat_log": ENVELOPE_SCHEMA,
    "heartbeat_history": HEARTBEAT_SCHEMA,
    "heartbeat_spool": TICK_SCHEMA,
    "status_log": ENVELOPE_SCHEMA,
    "status_history": STATUS_SCHEMA,
    "machine_status": STATUS_SCHEMA,
    "blackout_log": f"{ENVELOPE_SCHEMA}, fetched_time timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

"""Export results to new Parquet tables. Each job reads its output back and returns it.

Jobs fail if the output directory already exists, so nothing is ever overwritten.
"""

from pyspark.sql import DataFrame

from pulsekeep.model import (
    DEFAULT_RULES,
    DELAY_MS,
    POSITION_COLUMNS,
    SEND_INTERVAL_MS,
    LivenessRules,
)
from pulsekeep.operators.feed import get_current_status
from pulsekeep.operators.messages import decode_statuses
from pulsekeep.operators.positions import get_partition_heads
from pulsekeep.operators.replay import replay_history, rebuild_liveness_state
from pulsekeep.operators.watermarks import find_late_heartbeats


def export_replayed_changelog(
    heartbeats_df: DataFrame,
    output_path: str,
    slot_ms: int = SEND_INTERVAL_MS,
    rules: LivenessRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the status changes the liveness job would have published for stored heartbeats."""
    return _write_and_reload(
        replay_history(heartbeats_df, slot_ms, rules).drop("batch_id"), output_path
    )


def export_liveness_state(
    envelopes_df: DataFrame, output_path: str, rules: LivenessRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the state of a lost checkpoint as the `machines` and log `positions` tables.

    Returns the `machines` table, which can be passed to a new liveness job as its initial statuses.
    """
    _write_and_reload(get_partition_heads(envelopes_df), f"{output_path}/positions")
    return _write_and_reload(
        rebuild_liveness_state(envelopes_df, rules), f"{output_path}/machines"
    )


def export_late_heartbeats(
    envelopes_df: DataFrame, output_path: str, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Export the messages that the liveness job drops as late, including their raw bodies."""
    return _write_and_reload(find_late_heartbeats(envelopes_df, delay_ms), output_path)


def export_current_status(envelopes_df: DataFrame, output_path: str) -> DataFrame:
    """Export the latest status feed message for each machine."""
    latest_df = get_current_status(decode_statuses(envelopes_df))
    columns = ["machine_name", "status", "last_status_change_time", *POSITION_COLUMNS]
    return _write_and_reload(latest_df.select(*columns), output_path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Deduplicated heartbeat times and the gaps between them, used by all activity analyses.

Heartbeats are deduplicated by machine and millisecond, then grouped by machine and minute. This
bounds each group at 60,000 values regardless of how many senders share a name. Per-machine
windows sort at most one summary row per minute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import MINUTE_MS, floor_to_multiple, bucket_index


def select_machine_times(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Select `machine_name`, `at_ms` and `minute_ms` from rows with a non-null name and time."""
    at_ms = F.unix_millis(time_col)
    return df.filter(
        F.col("machine_name").isNotNull() & F.col(time_col).isNotNull()
    ).select(
        "machine_name",
        at_ms.alias("at_ms"),
        floor_to_multiple(at_ms, MINUTE_MS).alias("minute_ms"),
    )


def collect_times_by_minute(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Collect distinct epoch milliseconds into a sorted `times` array per machine and minute.

    The aggregation sorts all rows in a task, and a file split holds tens of millions of these
    narrow rows, so they are first rebalanced to the session's advisory partition size.
    """
    minute = bucket_index(F.col("at_ms"), MINUTE_MS).alias("minute")
    rebalanced = select_machine_times(df, time_col).select(
        "machine_name", "at_ms", minute
    )
    rebalanced = rebalanced.hint("rebalance", "machine_name", "minute")
    # Grouping by the exact rebalance keys would stop Spark from splitting a hot key's minute.
    grouped = rebalanced.groupBy(
        "machine_name", (F.col("minute") * MINUTE_MS).alias("minute_ms")
    )
    return grouped.agg(F.sort_array(F.collect_set("at_ms")).alias("times"))


def get_heartbeat_time_range(heartbeats: DataFrame) -> tuple[int, int]:
    """Return the earliest and latest heartbeat times in epoch milliseconds, or (0, 0) if none."""
    first_ms, last_ms = (
        select_machine_times(heartbeats).agg(F.min("at_ms"), F.max("at_ms")).first()
    )
    return first_ms or 0, last_ms or 0


def compute_heartbeat_gaps(heartbeats: DataFrame) -> DataFrame:
    """Return each machine's consecutive heartbeats as `from_ms` and `to_ms`, with their `gap_ms`.

    Each machine also gets two boundary rows: a null `from_ms` before its first heartbeat and a
    null `to_ms` after its last. Every distinct time therefore appears once in each column.
    """
    pair_count = F.size("times") - 1
    adjacent_pairs = F.arrays_zip(
        F.slice("times", 1, pair_count), F.slice("times", 2, pair_count)
    )
    # Both union branches read the same arrays, so Spark scans and shuffles the heartbeats only once.
    times_by_minute = collect_times_by_minute(heartbeats)
    intra_minute_gaps = times_by_minute.select(
        "machine_name", F.inline(adjacent_pairs).alias("from_ms", "to_ms")
    )

    machine_window = Window.partitionBy("machine_name").orderBy("minute_ms")
    bound_cols = {"first_ms": F.array_min("times"), "last_ms": F.array_max("times")}
    minute_bounds = times_by_minute.withColumns(bound_cols).withColumns(
        {
            "previous_ms": F.lag("last_ms").over(machine_window),
            "next_ms": F.lead("first_ms").over(machine_window),
        }
    )
    leading_gap = F.struct(
        F.col("previous_ms").alias("from_ms"), F.col("first_ms").alias("to_ms")
    )
    trailing_gap = F.struct(
        F.col("last_ms").alias("from_ms"), F.col("next_ms").alias("to_ms")
    )
    is_last = F.col("next_ms").isNull()
    boundary_gaps = F.when(is_last, F.array(leading_gap, trailing_gap)).otherwise(
        F.array(leading_gap)
    )
    inter_minute_gaps = minute_bounds.select("machine_name", F.inline(boundary_gaps))

    gaps = intra_minute_gaps.unionByName(inter_minute_gaps)
    return gaps.withColumn("gap_ms", F.col("to_ms") - F.col("from_ms"))

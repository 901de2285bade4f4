"""Per-machine heartbeat timeouts learned from each machine's gap distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.model import GRACE_MS
from pulsekeep.operators.beats import compute_heartbeat_gaps, get_heartbeat_time_range
from pulsekeep.primitives.ranks import histogram_percentile, add_cumulative_counts


def evaluate_adaptive_grace(
    heartbeats: DataFrame,
    percentile: int = 99,
    min_gaps: int = 100,
    fixed_ms: int = GRACE_MS,
) -> DataFrame:
    """Learn a grace period on the first half of the time range and evaluate it on the second.

    The learned value is the given percentile of the machine's gaps, with `fixed_ms` as a lower
    bound. Machines with fewer than `min_gaps` training gaps fall back to `fixed_ms`.
    The alarm columns count the test gaps that exceed the fixed and learned values, respectively.
    """
    first_ms, last_ms = get_heartbeat_time_range(heartbeats)
    gap_ms = F.col("gap_ms")
    is_train = F.col("to_ms") * 2 <= first_ms + last_ms
    histogram = (
        compute_heartbeat_gaps(heartbeats)
        .groupBy("machine_name", gap_ms)
        .agg(
            F.count(F.when(is_train, gap_ms)).alias("count"),
            F.count(F.when(~is_train, gap_ms)).alias("tests"),
        )
    )
    train_gaps = F.col("total")
    exceeds_fixed = gap_ms > fixed_ms
    # A gap exceeds the percentile iff the share of shorter training gaps is at least `percentile`%.
    exceeds_percentile = (train_gaps < min_gaps) | (
        F.col("below") * 100 >= train_gaps * percentile
    )
    learned_ms = F.when(
        F.sum("count") >= min_gaps, histogram_percentile("gap_ms", percentile)
    )

    def count_alarms(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("tests")).otherwise(0))

    return (
        add_cumulative_counts(histogram, ["machine_name"], "gap_ms")
        .groupBy("machine_name")
        .agg(
            F.sum("count").alias("train_gaps"),
            F.sum("tests").alias("test_gaps"),
            F.greatest(learned_ms, F.lit(fixed_ms)).alias("grace_ms"),
            count_alarms(exceeds_fixed).alias("fixed_alarms"),
            count_alarms(exceeds_fixed & exceeds_percentile).alias("learned_alarms"),
        )
    )

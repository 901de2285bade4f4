"""Approximate distinct counts of active machines per period, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to_multiple
from pulsekeep.operators.beats import select_machine_times

GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# 2^14 registers: at most 16 KB per sketch, for a standard error below one percent.
_HLL_LG_CONFIG_K = 14


class ActiveMachineSketches:
    """A table with one HyperLogLog sketch of machine names per minute and load.

    Merging sketches never double-counts a name, so loads can safely overlap or be rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def add(self, heartbeats_df: DataFrame) -> None:
        # Hash the name first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("machine_name"), _HLL_LG_CONFIG_K)
        sketches_df = (
            select_machine_times(heartbeats_df)
            .groupBy("minute_ms")
            .agg(sketch.alias("sketch"))
        )
        sketches_df.write.mode("append").parquet(self._path)

    def estimates(self) -> DataFrame:
        """Estimate distinct `machines` per minute, hour and day using only the stored sketches."""
        periods = [
            F.struct(
                F.lit(grain).alias("grain"),
                F.timestamp_millis(
                    floor_to_multiple(F.col("minute_ms"), width_ms)
                ).alias("period_start"),
            )
            for grain, width_ms in GRAINS_MS.items()
        ]
        return (
            self._spark.read.schema("minute_ms bigint, sketch binary")
            .parquet(self._path)
            .select("sketch", F.inline(F.array(*periods)))
            .groupBy("grain", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("machines"))
        )

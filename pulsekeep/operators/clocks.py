"""Skew, jumps and drift of machine clocks relative to the broker clock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import MINUTE_MS, SECOND_MS
from pulsekeep.functions.wire import MACHINE_TIME_PATTERN, parse_timestamp
from pulsekeep.operators.messages import parse_heartbeats
from pulsekeep.primitives.ordered import (
    MergeableAggregate,
    RowCountChunking,
    add_running_aggregates,
)
from pulsekeep.primitives.ranks import histogram_percentile, add_cumulative_counts


def extract_clock_readings(envelopes: DataFrame) -> DataFrame:
    """Return each distinct timestamp a machine reported, with its earliest enqueue time.

    This deduplicates resends. `skew_ms` is `machine_ms` minus `enqueued_ms`.
    """
    machine_ms = F.unix_millis(
        parse_timestamp(F.col("machine_time"), MACHINE_TIME_PATTERN)
    )
    return (
        parse_heartbeats(envelopes)
        .filter(F.col("machine_name").isNotNull())
        .groupBy("machine_name", machine_ms.alias("machine_ms"))
        .agg(F.min(F.unix_millis("enqueued_time")).alias("enqueued_ms"))
        .withColumn("skew_ms", F.col("machine_ms") - F.col("enqueued_ms"))
        .dropna(subset=["skew_ms"])
    )


def compute_clock_skew(readings: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum clock skew per machine."""
    histogram = readings.groupBy("machine_name", "skew_ms").count()
    return (
        add_cumulative_counts(histogram, ["machine_name"], "skew_ms", chunk=MINUTE_MS)
        .groupBy("machine_name")
        .agg(
            F.sum("count").alias("readings"),
            F.min("skew_ms").alias("min_skew_ms"),
            histogram_percentile("skew_ms", 50).alias("median_skew_ms"),
            F.max("skew_ms").alias("max_skew_ms"),
        )
    )


def detect_clock_jumps(readings: DataFrame, tolerance_ms: int = SECOND_MS) -> DataFrame:
    """Return readings whose skew differs from the previous one's by more than `tolerance_ms`."""
    order_cols = ["enqueued_ms", "machine_ms"]
    previous_reading = {"previous": MergeableAggregate(F.max, F.struct(*order_cols))}
    jump_ms = F.col("skew_ms") - (
        F.col("previous.machine_ms") - F.col("previous.enqueued_ms")
    )
    return (
        add_running_aggregates(
            readings, ["machine_name"], order_cols, RowCountChunking(), previous_reading
        )
        .filter(F.abs(jump_ms) > tolerance_ms)
        .select(
            "machine_name",
            F.timestamp_millis("machine_ms").alias("machine_time"),
            F.timestamp_millis("enqueued_ms").alias("enqueued_time"),
            jump_ms.alias("jump_ms"),
        )
    )


def estimate_clock_drift(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares regression of skew on broker time for each machine.

    `offset_ms` is the fitted value at the first reading. Sums are accumulated as exact decimals
    and shifted to a per-machine origin before casting to double, so a single pass is enough
    and no precision is lost even if a clock is off by years.
    """
    x = F.col("enqueued_ms").cast("decimal(18,0)")
    y = F.col("skew_ms").cast("decimal(18,0)")
    sums = readings.groupBy("machine_name").agg(
        F.count("*").alias("readings"),
        F.min(x).alias("origin_x"),
        F.min(y).alias("origin_y"),
        F.max(x).alias("last_x"),
        *[
            F.sum(term).alias(name)
            for name, term in {
                "x": x,
                "y": y,
                "xx": x * x,
                "xy": x * y,
                "yy": y * y,
            }.items()
        ],
    )
    n = F.col("readings")

    def shifted_sum(a: str) -> Column:
        return F.col(a) - n * F.col(f"origin_{a}")

    def shifted_mean(a: str) -> Column:
        return shifted_sum(a).cast("double") / n

    def covariance(a: str, b: str) -> Column:
        origin_a = F.col(f"origin_{a}")
        origin_b = F.col(f"origin_{b}")
        product_sum = F.col(a + b) - origin_a * F.col(b) - origin_b * shifted_sum(a)
        return product_sum.cast("double") / n - shifted_mean(a) * shifted_mean(b)

    slope = covariance("x", "y") / covariance("x", "x")
    residual_variance = F.greatest(
        covariance("y", "y") - slope * covariance("x", "y"), F.lit(0.0)
    )
    return sums.filter(
        (n >= min_readings) & (F.col("last_x") > F.col("origin_x"))
    ).select(
        "machine_name",
        n,
        (
            F.col("origin_y").cast("double")
            + (shifted_mean("y") - slope * shifted_mean("x"))
        ).alias("offset_ms"),
        (slope * 1e6).alias("drift_ppm"),
        F.sqrt(residual_variance).alias("rmse_ms"),
    )

"""Week-ahead forecast of hourly failure counts across the fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import HOUR_MS, bucket_index
from pulsekeep.operators.failures import get_failure_times
from pulsekeep.workspace import checkpoint_and_measure

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def forecast_failures(statuses_df: DataFrame) -> DataFrame:
    """Hold out the last seven days and forecast their hourly failures from the preceding days.

    The forecast is the day-of-week level multiplied by an hour-of-day seasonal factor. Both are
    medians, so a past fleet-wide incident does not skew the forecast. The window functions sort
    only one row per hour of history, regardless of fleet size.
    """
    hour, failures = F.col("hour"), F.col("failures")
    hourly_counts_df, day_range = checkpoint_and_measure(
        get_failure_times(statuses_df)
        .groupBy(bucket_index(F.col("at_ms"), HOUR_MS).alias("hour"))
        .agg(F.count("*").alias("failures")),
        first_day=F.coalesce(bucket_index(F.min(hour), _HOURS_PER_DAY), F.lit(0)),
        end_day=bucket_index(F.max(hour), _HOURS_PER_DAY) + 1,
    )
    first_day = day_range["first_day"]
    end_day = first_day if day_range["end_day"] is None else day_range["end_day"]
    test_start_day = (
        first_day if day_range["end_day"] is None else end_day - _DAYS_PER_WEEK
    )
    hour_spine_df = statuses_df.sparkSession.range(
        min(first_day, test_start_day) * _HOURS_PER_DAY, end_day * _HOURS_PER_DAY
    )

    day = bucket_index(hour, _HOURS_PER_DAY)
    weekday_window = Window.partitionBy(F.pmod(day, F.lit(_DAYS_PER_WEEK)))
    hour_window = Window.partitionBy(F.pmod(hour, F.lit(_HOURS_PER_DAY)))
    train_failures = F.when(day < test_start_day, failures)
    # Fall back to the overall level for weekdays missing from the training data.
    level = F.coalesce(
        F.median("day_mean").over(weekday_window),
        F.median("day_mean").over(hour_window),
        F.lit(0.0),
    )
    seasonal_factor = F.coalesce(
        F.median(F.try_divide(train_failures, F.col("level"))).over(hour_window),
        F.lit(0.0),
    )
    return (
        hour_spine_df.toDF("hour")
        .join(hourly_counts_df, "hour", "left")
        .fillna(0, ["failures"])
        .withColumn("day_mean", F.avg(train_failures).over(Window.partitionBy(day)))
        .withColumn("level", level)
        .withColumn("forecast", F.col("level") * seasonal_factor)
        .filter(day >= test_start_day)
        .select(
            F.timestamp_millis(hour * HOUR_MS).alias("hour_start"), failures, "forecast"
        )
    )

"""Exact order statistics per key, computed from histograms instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.primitives.ordered import MergeableAggregate, add_running_aggregates


def add_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    chunk: int | None = None,
) -> DataFrame:
    """Add `below` (the count of smaller values) and `total` (the count per key) to a histogram.

    `histogram_df` has one row per key and distinct `value_col`, with its `count`. Set `chunk` to
    the width of each chunk's value range unless every key is known to have few distinct values.
    """
    if chunk:
        count_sum = MergeableAggregate(F.sum, "count")
        cumulative_df = add_running_aggregates(
            histogram_df,
            keys,
            [value_col],
            chunk,
            {"below": count_sum},
            {"above": count_sum},
        )
        total = F.col("below") + F.col("count") + F.col("above")
        return (
            cumulative_df.fillna(0, ["below", "above"])
            .withColumn("total", total)
            .drop("above")
        )
    key_window = Window.partitionBy(*keys)
    count_below = F.sum("count").over(key_window.orderBy(value_col)) - F.col("count")
    return histogram_df.withColumns(
        {"below": count_below, "total": F.sum("count").over(key_window)}
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `add_cumulative_counts` output to the value at rank ceil(total * percent / 100)."""
    reaches_percentile = (F.col("below") + F.col("count")) * 100 >= F.col(
        "total"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))

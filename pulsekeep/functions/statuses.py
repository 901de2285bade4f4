"""Column expressions for statuses and status changes.

A change's *ordinal* is a bigint sort key that encodes its epoch milliseconds and its status.
Ordinals sort a machine's changes chronologically, so finding the previous or latest
change is a plain `max`, which Spark can partially aggregate before a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekeep.functions.times import bucket_index
from pulsekeep.model import HEALTHY, INITIALIZING, STATUS_COLORS, STATUSES, UNHEALTHY

# Changes in the same millisecond are ordered as a failure followed by a restart.
TIE_BREAK_ORDER = (UNHEALTHY, INITIALIZING, HEALTHY)


def status_color(status: Column) -> Column:
    """Return the display color for a status, or null if there is no exact match."""
    return F.coalesce(
        *[F.when(status == name, color) for name, color in STATUS_COLORS.items()]
    )


def change_ordinal(change_time: Column, status: Column) -> Column:
    """Encode a change as an ordinal, or return null if the time is null or the status unknown."""
    rank = F.coalesce(
        *[F.when(status == name, rank) for rank, name in enumerate(TIE_BREAK_ORDER)]
    )
    return F.unix_millis(change_time) * len(TIE_BREAK_ORDER) + rank


def ordinal_to_epoch_ms(ordinal: Column) -> Column:
    return bucket_index(ordinal, len(TIE_BREAK_ORDER))


def ordinal_to_status(ordinal: Column) -> Column:
    return F.get(
        F.lit(list(TIE_BREAK_ORDER)),
        F.pmod(ordinal, F.lit(len(TIE_BREAK_ORDER))).cast("int"),
    )


def change_validation_error() -> Column:
    """Validate the three status columns and return an error code, or null if the row is valid."""
    return (
        F.when(F.col("machine_name").isNull(), "no_name")
        .when(F.col("last_status_change_time").isNull(), "no_time")
        .when(F.col("status").isNull(), "no_status")
        .when(~F.col("status").isin(*STATUSES), "unknown_status")
    )

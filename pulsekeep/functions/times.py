"""Time bucketing on epoch milliseconds and ISO 8601 formatting in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to_multiple(value: Column, width: int | Column) -> Column:
    """Round `value` down to a multiple of `width`."""
    return value - F.pmod(value, F.lit(width))


def ceil_to_multiple(value: Column, width: int | Column) -> Column:
    """Round `value` up to a multiple of `width`."""
    return value + F.pmod(-value, F.lit(width))


def bucket_index(value: Column, width: int | Column) -> Column:
    """Return the index of the bucket of size `width` containing `value`; exact for any bigint."""
    return F.call_function("div", floor_to_multiple(value, width), F.lit(width))


def utc_date(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(bucket_index(epoch_ms, DAY_MS).cast("int"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as `2025-03-09T23:50:07.12034Z`, omitting trailing zeros and any empty fraction."""
    return F.concat(_format_naive_datetime(F.unix_micros(timestamp)), F.lit("Z"))


def format_iso_timestamp_millis(timestamp: Column) -> Column:
    """Format as `2025-03-03T04:05:06.070Z`, truncated to exactly three fractional digits."""
    whole_seconds = _format_naive_datetime(
        floor_to_multiple(F.unix_micros(timestamp), 1_000_000)
    )
    fraction = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(SECOND_MS)).cast("string"), 3, "0"
    )
    return F.concat(whole_seconds, F.lit("."), fraction, F.lit("Z"))


def _format_naive_datetime(epoch_us: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = F.timestamp_add("microsecond", epoch_us, epoch)
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))

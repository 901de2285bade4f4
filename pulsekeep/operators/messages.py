"""Convert between raw messages and typed rows. Parsing and encoding support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions import wire
from pulsekeep.functions.statuses import change_validation_error
from pulsekeep.model import POSITION_COLUMNS
from pulsekeep.primitives.runs import pack_into_bitmaps, count_set_bits


def parse_heartbeats(envelopes: DataFrame) -> DataFrame:
    """Add `event_time`, `machine_name`, `machine_time` and `is_object` to heartbeat messages.

    Event time is the broker's enqueue time, so machine clock skew does not affect liveness.
    No rows are dropped: a malformed body yields null fields. Bodies in the standard sender
    format take a fast path; only the rest go through the JSON parser.
    """
    fast_path_values = F.col("_plain_values")
    body = F.col("body")
    is_fast_path = fast_path_values != ""
    fast_path_fields = {
        "machine_name": F.substring_index(fast_path_values, '"', 1),
        "machine_time": F.substring_index(fast_path_values, '"', -1),
        "is_object": F.lit(True),
    }
    fields = {
        name: F.when(is_fast_path, fast_path_fields[name]).otherwise(F.col(name))
        for name in fast_path_fields
    }
    with_fast_path = envelopes.withColumn(
        "_plain_values", _add_pushdown_barrier(wire.extract_heartbeat_values_fast(body))
    )
    return (
        _extract_json_fields(
            with_fast_path, F.when(~is_fast_path, body), wire.HEARTBEAT_FIELDS
        )
        .withColumns({**fields, "event_time": F.col("enqueued_time")})
        .drop("_plain_values")
    )


def to_heartbeats(envelopes: DataFrame) -> DataFrame:
    """Add only `event_time` and `machine_name`, as a cheaper alternative to `parse_heartbeats`.

    Nearly all bodies are in the standard sender format and take a fast path; only the rest
    go through the JSON parser.
    """
    fast_path_name = F.col("_plain_name")
    body = F.col("body")
    is_fast_path = fast_path_name != ""
    with_fast_path = envelopes.withColumn(
        "_plain_name", _add_pushdown_barrier(wire.extract_machine_name_fast(body))
    )
    machine_name = F.when(is_fast_path, fast_path_name).otherwise(F.col("machine_name"))
    return (
        _extract_json_fields(
            with_fast_path, F.when(~is_fast_path, body), ["machine_name"]
        )
        .withColumns(
            {"event_time": F.col("enqueued_time"), "machine_name": machine_name}
        )
        .drop("_plain_name", "is_object")
    )


def encode_heartbeats(
    ticks: DataFrame, name_col: str = "machine_name", time_col: str = "machine_time"
) -> DataFrame:
    """Serialize each tick as a heartbeat message with a `body` and a null `key`."""
    body = wire.serialize_heartbeat(
        F.col(name_col).cast("string"), F.col(time_col).cast("timestamp")
    )
    return ticks.select(F.lit(None).cast("string").alias("key"), body.alias("body"))


def parse_statuses(envelopes: DataFrame) -> DataFrame:
    """Add the three status columns and `corrupt` to status messages.

    Missing fields are null. A message is corrupt if it is not a JSON object or its timestamp
    cannot be parsed.
    """
    raw_time = F.col("last_status_change_time")
    change_ms = F.col("_change_ms")
    parsed_time = wire.parse_timestamp(raw_time, wire.CHANGE_TIME_PATTERN)
    return (
        _extract_json_fields(envelopes, F.col("body"), wire.STATUS_FIELDS)
        .withColumn("_change_ms", _add_pushdown_barrier(F.unix_millis(parsed_time)))
        .withColumn(
            "corrupt", ~F.col("is_object") | (raw_time.isNotNull() & change_ms.isNull())
        )
        .withColumn("last_status_change_time", F.timestamp_millis(change_ms))
        .drop("is_object", "_change_ms")
    )


def validate_statuses(envelopes: DataFrame) -> DataFrame:
    """Return position and status columns, with `reason` and `body` set only for invalid messages."""
    body = F.col("body")
    reason = (
        F.when(~F.col("corrupt"), change_validation_error())
        .when(wire.is_json_null(body), "null_message")
        .otherwise("corrupt")
    )
    return (
        parse_statuses(envelopes)
        .select(*POSITION_COLUMNS, *wire.STATUS_FIELDS, reason.alias("reason"), body)
        .withColumn("body", F.when(F.isnotnull("reason"), body))
    )


def drop_null_statuses(envelopes: DataFrame) -> DataFrame:
    """Drop messages that are the JSON literal `null`; they carry no data and are not errors."""
    return envelopes.filter(~wire.is_json_null(F.col("body")))


def decode_statuses(envelopes: DataFrame) -> DataFrame:
    """Parse status messages as a subscriber would, skipping JSON nulls."""
    return parse_statuses(drop_null_statuses(envelopes))


def encode_statuses(changes: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Serialize each status change as a feed message with a `key` and `body`."""
    key = F.coalesce("machine_name", F.lit(""))
    return changes.select(
        key.alias("key"), wire.serialize_status(extra_fields).alias("body")
    )


def payload_quality(envelopes: DataFrame) -> DataFrame:
    """Count heartbeat messages per partition by the first validation check they fail, if any."""
    body_text = F.col("body").cast("string")
    is_non_object_json = (
        ~body_text.rlike(r"\A\s*\{") & F.try_parse_json(body_text).isNotNull()
    )
    parsed_time = wire.parse_timestamp(F.col("machine_time"), wire.MACHINE_TIME_PATTERN)
    body_size = F.coalesce(F.octet_length("body"), F.lit(0))
    validation_result = (
        F.when(body_size == 0, "no_body")
        .when(
            ~F.col("is_object"),
            F.when(is_non_object_json, "not_object").otherwise("not_json"),
        )
        .when(F.col("machine_name").isNull(), "no_name")
        .when(F.col("machine_name") == "", "empty_name")
        .when(parsed_time.isNull(), "bad_time")
        .otherwise("ok")
    )
    classified = parse_heartbeats(envelopes).select(
        *POSITION_COLUMNS,
        validation_result.alias("verdict"),
        body_size.cast("bigint").alias("size")
    )
    bitmaps = pack_into_bitmaps(
        classified,
        ["partition_id", "verdict", "size"],
        "sequence_number",
        F.min("sequence_number").alias("least"),
    )
    return bitmaps.groupBy("partition_id", "verdict").agg(
        count_set_bits().alias("messages"),
        F.sum(F.bit_count("bits") * F.col("size")).alias("body_bytes"),
        F.min("least").alias("first_sequence_number"),
    )


def _extract_json_fields(
    envelopes: DataFrame, body: Column, field_names: Sequence[str]
) -> DataFrame:
    payload = F.col("_payload")
    is_object = wire.is_json_object(payload)
    fields = {name: F.when(is_object, payload[name]) for name in field_names}
    return (
        envelopes.withColumn(
            "_payload", _add_pushdown_barrier(wire.parse_json_fields(body, field_names))
        )
        .withColumns({**fields, "is_object": is_object})
        .drop("_payload")
    )


def _add_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator to block filter pushdown, which would recompute it per filter."""
    return F.explode(F.array(value))

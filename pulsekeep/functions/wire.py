"""JSON parsing and serialization for heartbeat and status message bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekeep.functions.times import format_iso_timestamp

# Fields of each message type, in serialization order.
HEARTBEAT_FIELDS = ("machine_name", "machine_time")
STATUS_FIELDS = ("machine_name", "last_status_change_time", "status")

# Machines send at most 7 fractional digits; the status feed allows any ISO time with a UTC offset.
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
MACHINE_TIME_PATTERN = _DATETIME_PATTERN + r"(\.\d{1,7})?(Z|[+-]\d\d:\d\d)\z"
CHANGE_TIME_PATTERN = _DATETIME_PATTERN + r"(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
CHANGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_JSON_WHITESPACE = " \t\r\n"
_CORRUPT_RECORD_FIELD = "unparsed"
_UNESCAPED_STRING_PATTERN = r'[^"\\\x00-\x1f]*+'
_FAST_PATH_NAME_PATTERN = rf'\A\{{"machine_name":"({_UNESCAPED_STRING_PATTERN})","machine_time":"{_UNESCAPED_STRING_PATTERN}"\}}\z'
_FAST_PATH_VALUES_PATTERN = rf'\A\{{"machine_name":"({_UNESCAPED_STRING_PATTERN}","machine_time":"{_UNESCAPED_STRING_PATTERN})"\}}\z'


def parse_json_fields(body: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields of a UTF-8 JSON body into a struct of strings.

    The field values are only valid where `is_json_object` is true for the struct.
    """
    schema = ", ".join(
        f"{name} string" for name in (*field_names, _CORRUPT_RECORD_FIELD)
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(body.cast("string"), schema, options)


def is_json_object(parsed: Column) -> Column:
    """Check whether a `parse_json_fields` struct came from a well-formed JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_FIELD].isNull()


def extract_machine_name_fast(body: Column) -> Column:
    """Extract the machine name from a canonical heartbeat with no escapes, else an empty string."""
    return F.regexp_extract(body.cast("string"), _FAST_PATH_NAME_PATTERN, 1)


def extract_heartbeat_values_fast(body: Column) -> Column:
    """Like `extract_machine_name_fast`, but return the substring from the name through the time.

    Neither value contains a quote, so the name ends at the first quote and the time starts
    after the last one.
    """
    return F.regexp_extract(body.cast("string"), _FAST_PATH_VALUES_PATTERN, 1)


def is_json_null(body: Column) -> Column:
    return F.btrim(body.cast("string"), F.lit(_JSON_WHITESPACE)).eqNullSafe("null")


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse `text` as a timestamp, or return null if it is invalid or does not match `pattern`."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def serialize_heartbeat(machine_name: Column, machine_time: Column) -> Column:
    """Serialize a heartbeat to JSON, with the timestamp from the machine's own clock."""
    values = (machine_name, format_iso_timestamp(machine_time))
    return F.to_json(
        F.struct(
            *[value.alias(field) for value, field in zip(values, HEARTBEAT_FIELDS)]
        )
    )


def serialize_status(extra_fields: Sequence[str] = ()) -> Column:
    """Serialize the status columns and any `extra_fields` to JSON, omitting null fields."""
    options = {
        "timestampFormat": CHANGE_TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*STATUS_FIELDS, *extra_fields), options)

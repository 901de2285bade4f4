"""Tests for encoding and decoding the wire formats. The malformed message bodies are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from pulsekeep.model import ENVELOPE_SCHEMA, TICK_SCHEMA
from pulsekeep.operators import messages
from pulsekeep.operators.feed import status_lines
from pulsekeep.operators.positions import feed_positions
from pulsekeep.session import overriding
from tests.builders import (
    timestamp_at,
    make_envelopes,
    make_df,
    sort_rows,
    collect_sorted_rows,
    statuses,
)

HEARTBEAT_BODIES = {
    b'{"machine_name":"a","machine_time":"x"}': ("a", "x"),
    b' {\n"machine_time" : "x", "x":{"machine_name":"b"}, "machine_name":" a"} ': (
        " a",
        "x",
    ),
    b'{"machine_name":"\\u00e9\\t\\\\"}': ("é\t\\", None),
    b'{"machine_name":"a\xff"}': ("a�", None),
    b'{"machine_name":"\xe2\x82","machine_time":"\xff"}': ("�", "�"),
    b'{"machine_name":"a\\"","machine_time":"x"}': ('a"', "x"),
    b'{"machine_name":"a","machine_time":"\t"}': (None, None),
    b'{"machine_name":"","machine_time":""}': ("", ""),
    b'{"machine_name":7,"machine_time":[1, {"a": true}]}': ("7", '[1,{"a":true}]'),
    b'{"machine_name":null,"machine_time":"x"}': (None, "x"),
    b'{"machine_name":"a","unparsed":"x","_corrupt_record":"x"}': ("a", None),
    b'{"Machine_Name":"a"}': (None, None),
    b'[{"machine_name":"a"}]': (None, None),
    b'{"machine_name":"a",': (None, None),
    b'{"machine_name":"a","machine_time":"20': (None, None),
    b'{"machine_name":"a","machine_time":"\\q}': (None, None),
    b'{"machine_name":"a","x":NaN}': (None, None),
    b'{"machine_name":"a\nb"}': (None, None),
    b"not json": (None, None),
    b"null": (None, None),
    b"": (None, None),
    None: (None, None),
}

STATUS_BODIES = {
    b'{"status":"x","last_status_change_time":"2024-01-01T02:00:00.1239999+02:00"}': (
        (None, timestamp_at(123), "x", False)
    ),
    b'{"machine_name":"a","last_status_change_time":null}': ("a", None, None, False),
    b'{"machine_name":"a","last_status_change_time":"x"}': ("a", None, None, True),
    b'{"last_status_change_time":"2024-02-30T00:00:00Z"}': (None, None, None, True),
    b'{"last_status_change_time":""}': (None, None, None, True),
    b"{}": (None, None, None, False),
    b"[]": (None, None, None, True),
    b'"null"': (None, None, None, True),
    b"oops": (None, None, None, True),
    b" ": (None, None, None, True),
    None: (None, None, None, True),
}

EXPECTED_QUALITY_BY_BODY = {
    None: "no_body",
    b"": "no_body",
    b" ": "not_json",
    b"[1,": "not_json",
    b"null": "not_object",
    b"[]": "not_object",
    b"{}": "no_name",
    b'{"machine_name":""}': "empty_name",
    b'{"machine_name":"a","machine_time":"2024-01-01T00:00:00"}': "bad_time",
    b'{"machine_name":"a","machine_time":"2024-01-01T24:00:00Z"}': "bad_time",
    b'{"machine_name":"a","machine_time":"2024-01-01T00:00:00Z\\n"}': "bad_time",
    b'{"machine_name":"a","machine_time":"2024-01-01T00:00:00.12345678Z"}': "bad_time",
    b'{"machine_name":"a","machine_time":"2024-02-29T00:00:00.1234567-05:00"}': "ok",
}


def make_log_from_bodies(spark, bodies):
    return make_envelopes(spark, [[(0, body) for body in bodies]])


def collect_by_position(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "sequence_number", *columns)]


def test_parses_heartbeat_bodies(spark):
    log = make_log_from_bodies(spark, HEARTBEAT_BODIES)
    parsed_rows = collect_by_position(
        messages.parse_heartbeats(log), "machine_name", "machine_time"
    )
    assert dict(zip(HEARTBEAT_BODIES, parsed_rows, strict=True)) == HEARTBEAT_BODIES
    names = sort_rows(row[:1] for row in parsed_rows)
    assert collect_sorted_rows(messages.to_heartbeats(log), "machine_name") == names


def test_parsing_fuzzed_bodies_matches_stdlib_json(spark):
    rng, expected = random.Random(7), {}
    for _ in range(5_000):
        body = bytearray('{"machine_name":"büro-1","machine_time":"12:00"}'.encode())
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body))
            body[offset : offset + rng.randint(0, 2)] = rng.sample(
                b'\\"{}[]:, \t\0nu7\xc3\xf0', 1
            )
        try:
            value = json.loads(body.decode(errors="replace"))
        except json.JSONDecodeError as error:
            if error.msg == "Extra data":
                continue
            value = None
        expected[bytes(body)] = (
            value.get("machine_name") if isinstance(value, dict) else None
        )
    for parse in (
        messages.parse_heartbeats,
        messages.to_heartbeats,
        messages.decode_statuses,
    ):
        names = [
            name
            for (name,) in collect_by_position(
                parse(make_log_from_bodies(spark, expected)), "machine_name"
            )
        ]
        assert dict(zip(expected, names, strict=True)) == expected


def test_decodes_status_bodies(spark):
    decoded_df = messages.decode_statuses(
        make_log_from_bodies(spark, [b"null", *STATUS_BODIES, b" null\r\n"])
    )
    rows = collect_by_position(
        decoded_df, "machine_name", "last_status_change_time", "status", "corrupt"
    )
    assert dict(zip(STATUS_BODIES, rows, strict=True)) == STATUS_BODIES


def test_payload_quality_classifies_bodies_and_ignores_duplicates(spark):
    rows = [
        (str(index), index, timestamp_at(0), body, 0)
        for index, body in enumerate(EXPECTED_QUALITY_BY_BODY)
    ]
    quality_df = messages.payload_quality(make_df(spark, rows * 2, ENVELOPE_SCHEMA))
    verdict_counts = collect_sorted_rows(
        quality_df, "first_sequence_number", "verdict", "messages"
    )
    assert verdict_counts == [
        (index, verdict, 1)
        for index, verdict in enumerate(EXPECTED_QUALITY_BY_BODY.values())
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_heartbeat_times_are_utc_without_trailing_zeros(spark, zone):
    # This wall-clock time does not exist in New York because it falls in the DST gap.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 10, tzinfo=UTC)
    ticks = [
        ("a", dst_gap_time),
        ('b"\t\\é', dst_gap_time.replace(microsecond=120_340)),
    ]
    with overriding(spark, {"spark.sql.session.timeZone": zone}):
        bodies = collect_sorted_rows(
            messages.encode_heartbeats(make_df(spark, ticks, TICK_SCHEMA)), "body"
        )
    assert bodies == [
        ('{"machine_name":"a","machine_time":"2025-03-09T02:30:10Z"}',),
        (r'{"machine_name":"b\"\t\\é","machine_time":"2025-03-09T02:30:10.12034Z"}',),
    ]


def test_statuses_round_trip_with_millisecond_precision(spark):
    rows = [
        ("a\n\U0001f5a5", 70.999, "Healthy"),
        ("", None, "odd "),
        (None, -0.001, None),
    ]
    decoded_df = messages.decode_statuses(
        messages.encode_statuses(statuses(spark, rows))
    )
    assert collect_sorted_rows(
        decoded_df, "machine_name", "last_status_change_time", "status", "corrupt"
    ) == [
        (None, timestamp_at(-1), None, False),
        ("", None, "odd ", False),
        ("a\n\U0001f5a5", timestamp_at(70), "Healthy", False),
    ]


def test_formats_status_lines(spark):
    bodies = [
        b'{"machine_name":"%s","last_status_change_time":"2024-01-01T00:00:00.07Z",'
        b'"status":"Healthy"}',
        b'{"status":"healthy"}',
        b"null",
    ]
    lines_df = status_lines(
        messages.decode_statuses(feed_positions(make_log_from_bodies(spark, bodies)))
    )
    assert collect_by_position(lines_df, "color", "line") == [
        ("green", "[0/2] Machine %s is Healthy at 2024-01-01T00:00:00.070Z"),
        (None, "[1/2] Machine  is healthy at "),
    ]

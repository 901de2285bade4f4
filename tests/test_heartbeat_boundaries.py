"""Boundary tests for the heartbeat reports, using small inputs with hand-computed results."""

import pytest

from pulsekeep.functions.times import DAY_MS, MINUTE_MS
from pulsekeep.learning.grace import evaluate_adaptive_grace
from pulsekeep.model import (
    ENVELOPE_SCHEMA,
    HEALTHY,
    INITIALIZING,
    TICK_SCHEMA,
    UNHEALTHY,
)
from pulsekeep.operators import (
    activity,
    audits,
    clocks,
    delivery,
    positions,
    replay,
    watermarks,
)
from tests.builders import (
    timestamp_at,
    make_envelopes,
    make_df,
    make_heartbeat_body,
    heartbeat_log,
    heartbeats,
    collect_sorted_rows,
    statuses,
)

FAR_PAST_OFFSET_MS = -3_000 * DAY_MS


@pytest.fixture
def beats(spark):
    """Return a factory that builds heartbeats from lists of times keyed by machine name."""
    return lambda **times: heartbeats(
        spark, [(name, ms) for name in times for ms in times[name]]
    )


@pytest.fixture
def readings(spark):
    """Return a factory for one machine's clock readings from (enqueue time, clock skew) pairs."""

    def make_readings(*pairs):
        log = make_envelopes(
            spark,
            [[(ms, make_heartbeat_body("a", ms + skew_ms)) for ms, skew_ms in pairs]],
        )
        return clocks.extract_clock_readings(log)

    return make_readings


def test_gap_equal_to_grace_period_does_not_split_session(beats):
    assert collect_sorted_rows(
        activity.sessionize_heartbeats(beats(a=[-500, 500, 500.9, 1_500, 2_501]))
    ) == [
        ("a", timestamp_at(-500), timestamp_at(1_500), 3, 1_001),
        ("a", timestamp_at(2_501), timestamp_at(2_501), 1, None),
    ]


def test_gap_stats_compute_quantiles_and_count_only_gaps_above_grace_period(beats):
    assert collect_sorted_rows(
        activity.compute_gap_stats(beats(a=[-500, 500, 500, 1_501], b=[0]))
    ) == [
        ("a", 2, 1_000.5, 0.5, 1_000, 1_001, 1_001, 1),
        ("b", 0, None, None, None, None, None, 0),
    ]


def test_coverage_is_capped_and_gap_fills_up_to_five_minutes(beats):
    assert collect_sorted_rows(
        activity.compute_heartbeat_coverage(
            beats(a=range(59_879, 60_000), b=[7 * MINUTE_MS])
        )
    ) == [
        ("a", timestamp_at(0), 121, 1.0, timestamp_at(59_999)),
        *(
            ("a", timestamp_at(minute * MINUTE_MS), 0, 0.0, timestamp_at(59_999))
            for minute in range(1, 6)
        ),
        ("b", timestamp_at(7 * MINUTE_MS), 1, 1 / 120, timestamp_at(7 * MINUTE_MS)),
    ]


def test_machine_is_live_for_less_than_five_seconds_after_heartbeat(beats):
    assert collect_sorted_rows(activity.count_live_machines(beats(a=[0], b=[1]))) == [
        (timestamp_at(0), 1, 1, 0),
        (timestamp_at(1_000), 2, 1, 0),
        *((timestamp_at(ms), 2, 0, 0) for ms in (2_000, 3_000, 4_000)),
        (timestamp_at(5_000), 1, 0, 1),
        (timestamp_at(6_000), 0, 0, 1),
    ]


def test_shared_name_requires_excess_heartbeats_in_three_seconds_and_ten_percent_of_seconds(
    beats,
):
    def make_times(excess_seconds, total_seconds):
        return [
            1_000 * s + ms
            for s in range(total_seconds)
            for ms in (0, 999, 5)[: 2 + (s < excess_seconds)]
        ]

    shared_names_df = activity.find_shared_machine_names(
        beats(a=make_times(3, 30), b=make_times(3, 31), c=make_times(2, 2))
    )
    assert collect_sorted_rows(shared_names_df) == [("a", 30, 3, 3)]


def test_network_cause_counts_only_ticks_strictly_inside_gap(spark, beats):
    tick_times = {"a": [1, 2, 2_999], "b": [0, 1, 2, 2.5, 3_000], "c": [1, 2]}
    ticks_df = make_df(
        spark,
        [(name, timestamp_at(ms)) for name in tick_times for ms in tick_times[name]],
        TICK_SCHEMA,
    )
    heartbeats_df = beats(a=[0, 3_000], b=[0, 3_000], c=[0, 2_000])
    assert collect_sorted_rows(
        activity.classify_silence_causes(heartbeats_df, ticks_df)
    ) == [
        ("a", timestamp_at(0), timestamp_at(3_000), 3_000, 3, "network"),
        ("b", timestamp_at(0), timestamp_at(3_000), 3_000, 2, "unexplained"),
    ]


def test_machine_last_seen_exactly_thirty_seconds_ago_is_live(spark):
    status_rows = [
        ("a", 0, HEALTHY),
        ("b", 0, INITIALIZING),
        ("c", 0, UNHEALTHY),
        ("d", 0, "healthy"),
    ]
    heartbeats_df = heartbeats(
        spark, [("a", 0), ("b", -0.001), ("c", 0), ("e", 0), (None, 30_000)]
    )
    audit_df = audits.audit_against_heartbeats(
        statuses(spark, [*status_rows, ("f", 0, UNHEALTHY)]), heartbeats_df
    )
    findings = [finding for *_, finding in collect_sorted_rows(audit_df)]
    assert findings == ["ok", "silent", "revived", "bad_status", "unlisted", "ok"]


def test_clock_skew_uses_lower_median_and_ignores_resends(readings):
    skew_df = clocks.compute_clock_skew(
        readings((0, 7), (900, 7 - 900), (1, FAR_PAST_OFFSET_MS), (2, 9), (3, 20))
    )
    assert collect_sorted_rows(skew_df) == [("a", 4, FAR_PAST_OFFSET_MS, 7, 20)]


def test_clock_jumps_exceed_one_second_and_break_ties_by_machine_time(readings):
    jumps_df = clocks.detect_clock_jumps(
        readings((0, 5_000), (10, 6_000), (20, 4_999), (30, 9), (30, 5_000))
    )
    assert collect_sorted_rows(
        jumps_df, "enqueued_time", "machine_time", "jump_ms"
    ) == [
        (timestamp_at(20), timestamp_at(5_019), -1_001),
        (timestamp_at(30), timestamp_at(39), -4_990),
        (timestamp_at(30), timestamp_at(5_030), 4_991),
    ]


def test_clock_drift_handles_large_offset_and_requires_ten_readings(readings):
    pairs = [(step * 10_000, FAR_PAST_OFFSET_MS + step) for step in range(10)]
    ((name, count, *fit),) = collect_sorted_rows(
        clocks.estimate_clock_drift(readings(*pairs))
    )
    assert (name, count) == ("a", 10) and fit == pytest.approx(
        [FAR_PAST_OFFSET_MS, 100, 0], abs=1e-4
    )
    assert collect_sorted_rows(clocks.estimate_clock_drift(readings(*pairs[1:]))) == []


def test_duplicate_row_is_not_counted_as_resend(spark):
    first_body = make_heartbeat_body("a", 0)
    second_body = make_heartbeat_body("a", 500)
    log = make_envelopes(
        spark, [[(0, first_body), (500, second_body), (700, first_body)]]
    )
    assert collect_sorted_rows(delivery.compute_resend_stats(log.union(log))) == [
        ("a", 2, 1, 700)
    ]


def test_partition_lag_includes_messages_enqueued_at_or_before_batch_time(spark):
    rows = [
        ("p", 1, timestamp_at(100), None, 0),
        ("q", 5, timestamp_at(40), None, 1),
        ("q", 6, timestamp_at(100), None, 1),
    ]
    log = make_df(
        spark, [*rows, rows[1], ("q", 7, timestamp_at(101), None, 1)], ENVELOPE_SCHEMA
    )
    assert collect_sorted_rows(positions.compute_partition_lag(log)) == [
        (0, "p", 1, 1, 0, 0),
        (0, "q", 0, None, 2, 60),
        (1, "p", 0, 1, 0, 0),
        (1, "q", 3, 7, 0, 0),
    ]


def test_recovery_at_exactly_five_seconds_is_false_alarm(beats):
    heartbeats_df = beats(
        steady=range(0, 6_000, 500), a=[0, 500, 5_500], b=[0, 500, 5_501], c=[0, 500]
    )
    assert collect_sorted_rows(replay.compute_detection_latency(heartbeats_df)) == [
        ("a", timestamp_at(2_500), timestamp_at(500), 2_000, timestamp_at(5_500), True),
        (
            "b",
            timestamp_at(2_500),
            timestamp_at(500),
            2_000,
            timestamp_at(5_501),
            False,
        ),
        ("c", timestamp_at(2_500), timestamp_at(500), 2_000, None, False),
    ]


def test_machine_does_not_time_out_until_grace_period_is_exceeded(beats):
    heartbeats_df = beats(steady=range(0, 2_500, 500), gone=[0, 500])
    assert collect_sorted_rows(
        replay.sweep_liveness_settings(heartbeats_df, [500, 5_000], [1_499, 1_500])
    ) == [
        (500, 1_499, 2, 2, 1, 1),
        (500, 1_500, 2, 2, 0, 0),
        (5_000, 1_499, 2, 0, 0, 0),
        (5_000, 1_500, 2, 0, 0, 0),
    ]


def test_row_exactly_at_watermark_is_late(spark):
    log = heartbeat_log(
        spark, [[("a", 10_000)], [("a", 0)], [("a", 5_000), ("a", 5_001), (None, 1)]]
    )
    assert collect_sorted_rows(watermarks.sweep_watermark_delays(log, [0, 5, 10])) == [
        (0, 3, 2, 2),
        (5, 2, 2, 1),
        (10, 0, 0, 0),
    ]


def test_adaptive_grace_requires_100_training_gaps_up_to_midpoint(beats):
    holdout_times = [151_500, 153_001, 300_000]
    heartbeats_df = beats(
        a=[*range(0, 150_001, 1_500), *holdout_times],
        b=[*range(1_500, 150_001, 1_500), *holdout_times],
    )
    assert collect_sorted_rows(evaluate_adaptive_grace(heartbeats_df)) == [
        ("a", 100, 3, 1_500, 3, 2),
        ("b", 99, 3, 1_000, 3, 3),
    ]

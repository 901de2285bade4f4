"""Boundary tests for status change reports, using small inputs and hand-computed results.

Time 0 is a Monday at midnight.
"""

from datetime import date

import pytest

from pulsekeep.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from pulsekeep.model import HEALTHY, INITIALIZING, UNHEALTHY
from pulsekeep.operators import audits, changes, delivery, failures, feed, outages
from pulsekeep.operators.messages import decode_statuses
from tests.builders import (
    timestamp_at,
    make_envelopes,
    collect_sorted_rows,
    make_status_body,
    statuses,
)

SUNDAY = date(2023, 12, 31)
MONDAY = date(2024, 1, 1)

# Machine a fails and recovers within one millisecond, and later takes two start attempts to
# recover. Machine b never recovers.
OUTAGE_STATUS_CHANGES = [
    ("a", 0, HEALTHY),
    ("a", 0, UNHEALTHY),
    ("a", 1_000, UNHEALTHY),
    ("a", 1_100, INITIALIZING),
]
OUTAGE_STATUS_CHANGES += [
    ("a", 1_200, UNHEALTHY),
    ("a", 3_000, HEALTHY),
    ("a", 3_000, INITIALIZING),
]
OUTAGE_STATUS_CHANGES += [("b", 3_999, UNHEALTHY), ("c", 5_000, HEALTHY)]


@pytest.fixture
def valid(spark):
    return lambda rows: changes.get_valid_changes(statuses(spark, rows))


@pytest.fixture
def failing(spark):
    """Return a factory that builds UNHEALTHY status changes from failure times per machine."""
    return lambda **failure_times: statuses(
        spark,
        [(name, ms, UNHEALTHY) for name in failure_times for ms in failure_times[name]],
    )


def create_status_envelopes(spark, *messages):
    return make_envelopes(
        spark,
        [
            [
                (enqueued_ms, make_status_body(*change))
                for enqueued_ms, *change in messages
            ]
        ],
    )


def test_publishing_delays_ignore_duplicate_and_invalid_messages(spark):
    valid_messages = [
        (-1, "a", -101, HEALTHY),
        (0, "a", -101, UNHEALTHY),
        (9, "b", 0, HEALTHY),
    ]
    ignored_messages = [
        (HOUR_MS, "a", -101, HEALTHY),
        (HOUR_MS, None, 0, HEALTHY),
        (HOUR_MS, "c", 0, "odd"),
    ]
    for log_df in (
        create_status_envelopes(spark, *valid_messages),
        create_status_envelopes(spark, *ignored_messages, *valid_messages),
    ):
        assert collect_sorted_rows(delivery.compute_publishing_delays(log_df)) == [
            (SUNDAY, 1, 100, 100, 100),
            (MONDAY, 2, 9, 101, 101),
        ]


def test_out_of_order_requires_strictly_newer_event_enqueued_strictly_earlier(spark):
    log_df = create_status_envelopes(
        spark,
        *[
            (enqueued_ms, "a", event_ms, None)
            for enqueued_ms, event_ms in [(0, 9), (0, 1), (1, 9), (0.001, 8)]
        ],
    )
    assert collect_sorted_rows(
        feed.find_out_of_order_messages(decode_statuses(log_df))
    ) == [("0", 3, "a", timestamp_at(8), 1)]


def test_reconciliation_compares_milliseconds_and_breaks_ties_by_status(spark):
    stored_rows = [
        ("a", 5.9, HEALTHY),
        ("b", 5, None),
        ("c", 4.9, HEALTHY),
        ("d", 6, HEALTHY),
    ]
    stored_rows += [("e", None, HEALTHY), ("g", 5, HEALTHY)]
    change_rows = [
        (name, 5, status) for name in "abcdef" for status in (HEALTHY, UNHEALTHY)
    ]
    result_df = audits.reconcile_with_changes(
        statuses(spark, stored_rows), statuses(spark, change_rows)
    )
    verdicts = [verdict for *_, verdict in collect_sorted_rows(result_df)]
    assert verdicts == [
        "equal",
        "conflict",
        "stale",
        "ahead",
        "stale",
        "missing",
        "orphan",
    ]


def test_statuses_with_same_timestamp_are_ordered_as_failure_then_restart(valid):
    tied_rows = [("a", 0, status) for status in (HEALTHY, INITIALIZING, UNHEALTHY)]
    changes_df = valid([("a", -1, HEALTHY), *tied_rows, ("a", 7, HEALTHY)])
    assert collect_sorted_rows(
        changes.build_status_intervals(changes_df), "version", "status", "duration_ms"
    ) == [
        (1, HEALTHY, 1),
        (2, UNHEALTHY, 0),
        (3, INITIALIZING, 0),
        (4, HEALTHY, None),
    ]
    assert collect_sorted_rows(
        changes.audit_transitions(changes_df).drop("transitions", "machines")
    ) == [
        (SUNDAY, "none", HEALTHY, False),
        (MONDAY, HEALTHY, HEALTHY, False),
        (MONDAY, HEALTHY, UNHEALTHY, True),
        (MONDAY, INITIALIZING, HEALTHY, True),
        (MONDAY, UNHEALTHY, INITIALIZING, True),
    ]


def test_availability_is_split_at_midnight_and_ends_at_latest_change(valid):
    changes_df = valid(
        [("a", -1, HEALTHY), ("a", 6 * HOUR_MS, UNHEALTHY), ("b", DAY_MS, HEALTHY)]
    )
    assert collect_sorted_rows(changes.daily_availability(changes_df)) == [
        ("a", SUNDAY, 1, 0, 0, 1.0),
        ("a", MONDAY, 6 * HOUR_MS, 0, 18 * HOUR_MS, 0.25),
    ]


def test_change_on_hour_boundary_is_counted_in_that_hour(valid):
    changes_df = valid(
        [("a", 0, HEALTHY), ("a", 1, UNHEALTHY), ("b", 3 * HOUR_MS, INITIALIZING)]
    )
    counts = [(0, 1, 0), (0, 0, 1), (0, 0, 1), (1, 0, 1)]
    expected = [(timestamp_at(hour * HOUR_MS), *row) for hour, row in enumerate(counts)]
    assert collect_sorted_rows(changes.count_statuses_by_hour(changes_df)) == expected


def test_outage_episodes_handle_zero_duration_multiple_restarts_and_open_outages(valid):
    assert collect_sorted_rows(
        outages.outage_episodes(valid(OUTAGE_STATUS_CHANGES))
    ) == [
        ("a", timestamp_at(0), timestamp_at(0), 0, 0),
        ("a", timestamp_at(1_000), timestamp_at(3_000), 2_000, 2),
        ("b", timestamp_at(3_999), None, None, 0),
    ]


def test_open_outage_counts_as_downtime_but_not_as_recovery(valid):
    assert collect_sorted_rows(
        outages.compute_reliability_metrics(valid(OUTAGE_STATUS_CHANGES))
    ) == [
        ("a", 2, 2_000, 3_000, 1_500.0, 1_000.0),
        ("b", 1, 1_001, 0, 0.0, None),
        ("c", 0, 0, 0, None, None),
    ]
    curve = collect_sorted_rows(
        outages.estimate_recovery_curve(valid(OUTAGE_STATUS_CHANGES))
    )
    assert curve == [(0, 3, 1, pytest.approx(2 / 3)), (2, 2, 1, pytest.approx(1 / 3))]


def test_flapping_window_excludes_failure_exactly_ten_minutes_earlier(failing):
    end_ms = 10 * MINUTE_MS
    flapping_df = failures.detect_flapping_periods(
        failing(a=[0, 2, 3, 4, 4.5, end_ms], b=[1, 2, 3, 4, end_ms])
    )
    assert collect_sorted_rows(flapping_df) == [
        ("b", timestamp_at(end_ms), timestamp_at(end_ms), 1, 5)
    ]


@pytest.mark.parametrize("fleet, incidents", [(60, 1), (61, 0)])
def test_mass_outage_requires_three_machines_and_five_percent_of_fleet(
    spark, failing, fleet, incidents
):
    slot_ms = 5 * MINUTE_MS
    failures_df = failing(
        a=[0, 1, slot_ms, 2 * slot_ms],
        b=[0, slot_ms, 2 * slot_ms],
        c=[slot_ms - 1, 2 * slot_ms - 1],
    )
    idle_df = statuses(spark, [(f"idle-{n}", None, None) for n in range(fleet - 3)])
    incidents_df = failures.detect_mass_outages(failures_df.union(idle_df))
    assert (
        collect_sorted_rows(incidents_df)
        == [(timestamp_at(0), timestamp_at(2 * slot_ms), 7, 3, 0.05)] * incidents
    )


def test_weekly_ranking_starts_on_monday_and_breaks_ties_by_name(failing):
    assert collect_sorted_rows(
        failures.rank_machines_by_weekly_failures(
            failing(a=[-2, -1, 0], B=[-1, 0]), places=1
        )
    ) == [
        (date(2023, 12, 25), 1, "a", 2, 2 / 3, 0),
        (MONDAY, 1, "B", 1, 0.5, 1),
    ]

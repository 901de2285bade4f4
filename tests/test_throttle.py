import random

import pytest

from pulsekeep.model import HEALTHY, UNHEALTHY
from pulsekeep.operators.throttle import throttle_alerts
from pulsekeep.primitives.ordered import RowCountChunking
from tests.builders import timestamp_at, sort_rows, collect_sorted_rows, statuses


def get_suppressed_counts(failure_times: set[int], quiet_ms: int) -> dict[int, int]:
    suppressed_counts, last_alert_ms = {}, None
    for ms in sorted(failure_times):
        if last_alert_ms is None or ms - last_alert_ms >= quiet_ms:
            suppressed_counts[ms], last_alert_ms = 0, ms
        else:
            suppressed_counts[last_alert_ms] += 1
    return suppressed_counts


@pytest.mark.parametrize(
    "quiet_ms, chunk",
    [
        (1_000, RowCountChunking()),
        (7_000, RowCountChunking(500)),
        (3_600_000, RowCountChunking()),
    ],
)
def test_throttle_alerts_matches_sequential_reference(spark, quiet_ms, chunk):
    rng = random.Random(quiet_ms)
    span_ms = 200 * quiet_ms
    failures_by_machine = {
        "dense": {rng.randrange(-span_ms, span_ms) for _ in range(5_000)},
        "sparse": {rng.randrange(-span_ms, span_ms) for _ in range(300)},
        "periodic": set(range(-span_ms, span_ms, quiet_ms // 4)),
        "silenced across midnight": {-1, 0, 1},
        "": {5},
    }
    rows = [
        (name, ms, UNHEALTHY)
        for name, failure_times in failures_by_machine.items()
        for ms in failure_times
    ]
    rows += [
        *rows[:50],
        (None, 0, UNHEALTHY),
        ("dense", None, UNHEALTHY),
        ("well", 0, HEALTHY),
    ]
    assert collect_sorted_rows(
        throttle_alerts(statuses(spark, rows), quiet_ms, chunk)
    ) == sort_rows(
        (name, timestamp_at(ms), suppressed_count)
        for name, failure_times in failures_by_machine.items()
        for ms, suppressed_count in get_suppressed_counts(
            failure_times, quiet_ms
        ).items()
    )

"""Compare the DataFrame implementation of the liveness rules with the sequential reference model."""

import random
from itertools import groupby

import pytest

from pulsekeep.model import UNHEALTHY, LivenessRules
from pulsekeep.operators.replay import (
    replay_history,
    replay_log,
    rebuild_liveness_state,
)
from tests.builders import heartbeat_log, heartbeats, sort_rows, collect_sorted_rows
from tests.liveness_model import compute_expected_changes, generate_random_batches

CHANGE_COLUMNS = ("batch_no", "machine_name", "status")
RULE_VARIANTS = [
    LivenessRules(2_000, 500),
    LivenessRules(0, 1),
    LivenessRules(3_000, 4_000),
]


@pytest.mark.parametrize("rules", RULE_VARIANTS)
def test_replay_log_with_late_rows_matches_reference_model(spark, rules):
    batches = generate_random_batches(seed=rules.grace_ms, count=150)
    log_df = heartbeat_log(spark, batches)
    expected_changes = compute_expected_changes(batches, rules)
    assert (
        collect_sorted_rows(replay_log(log_df, rules), *CHANGE_COLUMNS)
        == expected_changes
    )

    latest_status = {name: status for _, name, status in expected_changes}
    expected_state = sort_rows(
        item for item in latest_status.items() if item[1] != UNHEALTHY
    )
    assert (
        collect_sorted_rows(
            rebuild_liveness_state(log_df, rules), "machine_name", "status"
        )
        == expected_state
    )


@pytest.mark.parametrize("slot_ms, closing_batch", [(500, True), (200, False)])
def test_replay_history_in_time_slots_matches_reference_model(
    spark, slot_ms, closing_batch
):
    rng = random.Random(slot_ms)
    rows = [
        (rng.choice(["a", "b", "", None]), rng.randrange(-60_000, 60_000))
        for _ in range(400)
    ]
    rows += [("steady", ms) for ms in range(-20_000, 50_000, 190)]
    rows.sort(key=lambda row: row[1])
    batches = [
        list(slot_rows)
        for _, slot_rows in groupby(rows, key=lambda row: row[1] // slot_ms)
    ]
    changes_df = replay_history(
        heartbeats(spark, rows * 2), slot_ms, closing_batch=closing_batch
    )
    assert collect_sorted_rows(changes_df, *CHANGE_COLUMNS) == compute_expected_changes(
        batches + [[]] * closing_batch
    )

"""Integration tests that run the liveness job as a Structured Streaming query."""

import json
import re
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from pulsekeep.model import HEALTHY, INITIALIZING, STATUSES, UNHEALTHY, LivenessRules
from pulsekeep.operators.messages import decode_statuses
from pulsekeep.plans import liveness, sql
from pulsekeep.sources.logs import EARLIEST, ParquetLog, JsonLinesSink
from pulsekeep.sources.recording import playback
from pulsekeep.streaming.base import wait_until_idle
from pulsekeep.streaming.processor import LivenessJob
from pulsekeep.streaming.watchdog import SilenceWatchdog
from tests.builders import heartbeat_log, sort_rows, collect_sorted_rows, statuses
from tests.comparison import assert_same_rows, run_sql
from tests.liveness_model import compute_expected_changes, generate_random_batches

pytestmark = pytest.mark.usefixtures("few_partitions")

# Micro-batches are separated by `|`, and `a@500` is a heartbeat from machine a at 500 ms. In the
# expected changes, `4bU` means that machine b becomes Unhealthy in batch 4.
SCENARIOS = {
    "deadline is exceeded, not just reached": (
        "a@0 b@0 | a@500 b@500 | a@1000 | a@1001 | a@1500 | a@2000 b@2000 | a@2500 b@2500",
        "0aI 0bI 1aH 1bH 4bU 5bI 6bH",
    ),
    "promotion takes a second batch": ("a@0 a@500 a@1000", "0aI 1aU"),
    "late means at or before the previous watermark": (
        "a@0 | a@100000 p@-40000 | a@100500 q@-30000 r@-29999 | a@101000 s@70000.9 u@70001",
        "0aI 1aH 1pI 2pU 2rI 3uI",
    ),
    "a heartbeat beats an overdue deadline": (
        "a@0 | a@500 | a@5000 | a@5500",
        "0aI 1aH",
    ),
}


def parse_batches(text: str) -> list[list[tuple]]:
    return [
        [(token[0], float(token[2:])) for token in batch.split()]
        for batch in text.split("|")
    ]


def parse_changes(text: str) -> list[tuple]:
    status_by_letter = {status[0]: status for status in STATUSES}
    return [
        (int(batch), name, status_by_letter[letter])
        for batch, name, letter in text.split()
    ]


def make_job(source, base_dir, **options) -> LivenessJob:
    sink = JsonLinesSink(source.spark, f"{base_dir}/feed")
    return LivenessJob(
        source, sink, f"{base_dir}/checkpoints", **{"start": EARLIEST, **options}
    )


def read_published_changes(job: LivenessJob) -> list[tuple]:
    return collect_sorted_rows(
        decode_statuses(job.sink.read()), "batch_no", "machine_name", "status"
    )


def append_heartbeats(spark, base_dir, batch_spec: str) -> None:
    log = heartbeat_log(spark, parse_batches(batch_spec))
    log.coalesce(1).write.mode("append").parquet(f"{base_dir}/log")


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario_publishes_expected_changes(spark, tmp_path, scenario):
    batches, changes = SCENARIOS[scenario]
    with playback(heartbeat_log(spark, parse_batches(batches))) as recording:
        job = make_job(recording, tmp_path)
        job.catch_up()
    assert read_published_changes(job) == parse_changes(changes)
    assert compute_expected_changes([*parse_batches(batches), []]) == parse_changes(
        changes
    )


@pytest.mark.parametrize("state_groups", [None, 1])
@pytest.mark.parametrize("anchor", ["watermark", "last_seen"])
def test_random_batches_match_reference_model_for_any_state_group_count(
    spark, tmp_path, anchor, state_groups
):
    batches = generate_random_batches(seed=3, count=10)
    rules = LivenessRules(delay_ms=2_000, grace_ms=500)
    with playback(heartbeat_log(spark, batches)) as recording:
        job = make_job(
            recording, tmp_path, rules=rules, anchor=anchor, state_groups=state_groups
        )
        job.catch_up()
    assert read_published_changes(job) == compute_expected_changes(
        [*batches, []], rules, anchor == "last_seen"
    )


def test_expired_machine_is_evicted_from_state_store(spark, tmp_path):
    with playback(heartbeat_log(spark, parse_batches("a@0 b@0 | a@500"))) as recording:
        make_job(recording, tmp_path, state_groups=10).catch_up()
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/checkpoints/liveness/query"
    )
    assert [row.value.groupState.names for row in state_df.collect()] == [["a"]]


def test_restart_replays_only_uncommitted_batch(spark, tmp_path):
    batches, changes = SCENARIOS["deadline is exceeded, not just reached"]
    attempted_batches = []

    def publish_then_crash_once(messages, batch_no):
        job.sink.publish(messages, batch_no)
        attempted_batches.append(batch_no)
        if attempted_batches == [0, 1, 2, 3, 4]:
            raise RuntimeError("planned crash")

    with playback(heartbeat_log(spark, parse_batches(batches))) as recording:
        job = make_job(recording, tmp_path, state_groups=10)
        flaky_job = replace(job, sink=SimpleNamespace(publish=publish_then_crash_once))
        with pytest.raises(StreamingQueryException, match="planned crash"):
            flaky_job.catch_up()
        replace(flaky_job, state_groups=10**9).catch_up()
    assert attempted_batches == [0, 1, 2, 3, 4, 4, 5, 6, 7]
    assert read_published_changes(job) == parse_changes(changes)


def test_latest_start_skips_backlog_and_checkpoint_takes_precedence_on_restart(
    spark, tmp_path
):
    append_heartbeats(spark, tmp_path, "o@0")
    log = ParquetLog(spark, f"{tmp_path}/log")
    job = LivenessJob(
        log, JsonLinesSink(spark, f"{tmp_path}/feed"), f"{tmp_path}/checkpoints"
    )
    job.catch_up()
    assert read_published_changes(job) == []

    append_heartbeats(spark, tmp_path, "a@500 o@0")
    replace(job, initial_statuses=statuses(spark, [("x", 0, HEALTHY)])).catch_up()
    assert read_published_changes(job) == parse_changes("1aI 2aU")

    replace(job, start=EARLIEST).catch_up()
    assert read_published_changes(job) == parse_changes("1aI 2aU")


def test_warm_start_publishes_only_changes_from_stored_statuses(spark, tmp_path):
    stored_rows = [
        ("h", 0, HEALTHY),
        ("i", None, INITIALIZING),
        ("u", 0, UNHEALTHY),
        ("v", 0, HEALTHY),
    ]
    with playback(
        heartbeat_log(spark, parse_batches("h@0 i@0 u@0 | h@1 i@1 u@1"))
    ) as recording:
        job = make_job(
            recording, tmp_path, initial_statuses=statuses(spark, stored_rows)
        )
        job.catch_up()
    assert read_published_changes(job) == parse_changes("0iH 0uI 1uH 1vU")


def test_no_data_batches_in_long_running_query_can_expire_machine(spark, tmp_path):
    log = heartbeat_log(spark, parse_batches("a@0 | a@500 | a@5000 | a@5500"))
    with playback(log) as recording:
        job = make_job(recording.landing, tmp_path)
        query = job.launch()
        for batch_count in range(1, 5):
            recording.first(batch_count).deliver()
            wait_until_idle(query)
        query.stop()
    assert read_published_changes(job) == parse_changes("0aI 1aU 2aI 4aH 5aU 6aI")


@pytest.mark.parametrize("anchor", ["watermark", "last_seen"])
def test_watchdog_fires_once_on_idle_stream_and_machines_can_recover(
    spark, tmp_path, anchor
):
    now = 0.0
    with playback(
        heartbeat_log(spark, parse_batches("a@0 | a@500 | a@60000"))
    ) as recording:
        job = make_job(recording.first(2), tmp_path, anchor=anchor)
        query = job.launch()
        watchdog = SilenceWatchdog(job, query, patience_s=10, clock=lambda: now)
        fired = []
        for now in (0, 9, 10, 11, 100):
            wait_until_idle(query)
            fired.append(watchdog.check())
        recording.deliver()
        wait_until_idle(query)
        query.stop()
    assert fired == [False, False, True, False, False]
    history = [status for _, _, status in read_published_changes(job)]
    assert history[:4] == [INITIALIZING, HEALTHY, UNHEALTHY, INITIALIZING]


def run_with_silences(job: LivenessJob, *deliveries) -> list[str]:
    """Run the job, simulating a long idle period at startup and after each delivery."""
    now = 0
    query = job.launch()
    watchdog = SilenceWatchdog(job, query, patience_s=10, clock=lambda: now)
    for deliver in (lambda: None, *deliveries):
        deliver()
        for now in range(now, now + 400, 100):
            wait_until_idle(query)
            watchdog.check()
    query.stop()
    return [name + status[0] for _, name, status in read_published_changes(job)]


def test_watchdog_detects_idle_period_that_began_before_restart(spark, tmp_path):
    with playback(heartbeat_log(spark, parse_batches("a@0 | a@500"))) as recording:
        job = make_job(recording, tmp_path)
        job.catch_up()
        assert run_with_silences(job) == ["aI", "aH", "aU"]
        assert run_with_silences(job) == ["aI", "aH", "aU"]


def test_watchdog_expires_machine_that_arrives_after_it_fired(spark, tmp_path):
    with playback(
        heartbeat_log(spark, parse_batches("a@0 | a@500 | b@400"))
    ) as recording:
        job = make_job(recording.first(2), tmp_path)
        assert run_with_silences(job, recording.deliver) == [
            "aI",
            "aH",
            "aU",
            "bI",
            "bU",
        ]


@pytest.mark.parametrize("stored, changes", [([("a", 0, HEALTHY)], ["aU"]), (None, [])])
def test_watchdog_expires_warm_start_machines_when_no_heartbeats_arrive(
    spark, tmp_path, stored, changes
):
    initial_df = stored and statuses(spark, stored)
    job = make_job(
        ParquetLog(spark, f"{tmp_path}/log"), tmp_path, initial_statuses=initial_df
    )
    assert run_with_silences(job) == changes


def test_batches_without_status_changes_write_no_output(spark, tmp_path):
    with playback(
        heartbeat_log(spark, [[("a", ms)] for ms in range(0, 2_500, 500)])
    ) as recording:
        make_job(recording, tmp_path, state_partitions=2).catch_up()
    assert {path.parent.name for path in tmp_path.glob("feed/*/*")} == {
        "batch_no=0",
        "batch_no=1",
    }
    assert len(list(tmp_path.glob("checkpoints/liveness/query/state/0/[0-9]*"))) == 2


def test_blackouts_mark_all_machines_unhealthy_and_machines_recover(spark, data_dir):
    changes = collect_sorted_rows(
        liveness.blackout_recovery(spark, data_dir),
        "batch_no",
        "machine_name",
        "status",
    )
    histories, live_counts = defaultdict(str), []
    for _, batch in groupby(changes, key=lambda change: change[0]):
        for _, name, status in batch:
            histories[name] += status[0]
        live_counts.append(
            sum(not history.endswith("U") for history in histories.values())
        )
    assert all(re.fullmatch("(IH?U)*(IH?)?", history) for history in histories.values())
    assert live_counts[:-1].count(0) >= 2


def test_watchdog_guard_runs_on_wall_clock_until_query_stops(spark, tmp_path):
    with playback(heartbeat_log(spark, parse_batches("a@0 | a@500"))) as recording:
        job = make_job(recording, tmp_path)
        query = job.launch()
        deadline = time.monotonic() + 120
        with ThreadPoolExecutor() as pool:
            guard_future = pool.submit(
                SilenceWatchdog(job, query, patience_s=0.2).guard
            )
            while len(read_published_changes(job)) < 3 and time.monotonic() < deadline:
                time.sleep(0.2)
            query.stop()
            guard_future.result()
    assert [status for _, _, status in read_published_changes(job)] == [
        INITIALIZING,
        HEALTHY,
        UNHEALTHY,
    ]


def test_unparseable_heartbeats_are_grouped_under_null_machine_name(spark, tmp_path):
    with playback(heartbeat_log(spark, [[(None, 0)], [(None, 500)]])) as recording:
        job = make_job(recording, tmp_path, stamp="watermark")
        job.catch_up()
    assert [
        json.loads(body)
        for _, body in collect_sorted_rows(job.sink.read(), "batch_no", "body")
    ] == [
        {"last_status_change_time": "1970-01-01T00:00:00.000Z", "status": INITIALIZING},
        {"last_status_change_time": "2023-12-31T23:59:30.000Z", "status": HEALTHY},
    ]


def test_live_plan_publishes_baseline_changes_with_wall_clock_timestamps(
    spark, data_dir
):
    start_time = datetime.now(UTC) - timedelta(milliseconds=1)
    changes_df = liveness.liveness_processor_live(spark, data_dir)
    columns = ["machine_name", "batch_no", "status"]
    baseline = run_sql(sql.render_sql("liveness_processor"), data_dir)
    assert_same_rows(changes_df.select(columns), baseline.select(columns))
    timestamps = [
        ts
        for _, ts in collect_sorted_rows(
            changes_df, "batch_no", "last_status_change_time"
        )
    ]
    assert [start_time, *timestamps] == sorted([start_time, *timestamps])
    assert timestamps[-1] <= datetime.now(UTC)


def test_watchdog_plan_marks_all_remaining_live_machines_unhealthy(spark, data_dir):
    changes_df = liveness.silence_watchdog(spark, data_dir)
    baseline = run_sql(sql.render_sql("liveness_processor_restart"), data_dir)
    assert_same_rows(changes_df.filter("NOT by_watchdog").drop("by_watchdog"), baseline)
    final_statuses = run_sql(
        sql.render_sql("liveness_end_to_end"), data_dir
    ).to_pylist()
    expected_timeouts = [
        (row["machine_name"], UNHEALTHY)
        for row in final_statuses
        if row["status"] != UNHEALTHY
    ]
    assert collect_sorted_rows(
        changes_df.filter("by_watchdog"), "machine_name", "status"
    ) == sort_rows(expected_timeouts)


@pytest.mark.parametrize("settings", [{"delay_ms": -1}, {"grace_ms": 0}])
def test_invalid_rules_raise_value_error(settings):
    with pytest.raises(ValueError):
        LivenessRules(**settings)

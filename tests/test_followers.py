"""Tests for the streaming jobs that maintain tables. The malformed message bodies are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from pulsekeep.functions.times import DAY_MS
from pulsekeep.model import HEALTHY, INITIALIZING, STATUSES, UNHEALTHY
from pulsekeep.operators.messages import parse_heartbeats
from pulsekeep.plans import followers, sql
from pulsekeep.primitives.joins import lookup
from pulsekeep.sources.logs import ParquetLog
from pulsekeep.sources.recording import playback
from pulsekeep.streaming import heartbeat_tables, timeline
from pulsekeep.streaming.heartbeat_tables import (
    HeartbeatRateTable,
    HeavyHitterTracker,
    LastSeenTable,
    HeartbeatDeduplicator,
)
from pulsekeep.streaming.status_tables import (
    CurrentStatusTable,
    StatusIntervalTable,
    SustainedOutageAlerts,
)
from pulsekeep.streaming.subscribers import FleetStatusCounts, StatusBoard, StatusReport
from tests.builders import (
    timestamp_at,
    make_envelopes,
    make_heartbeat_body,
    heartbeat_log,
    collect_sorted_rows,
    make_status_body,
    status_log,
    statuses,
)
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def build(spark, tmp_path):
    """Return a factory for jobs that share output and state directories, simulating a restart."""
    return lambda job_cls, **options: job_cls(
        spark, f"{tmp_path}/out", f"{tmp_path}/state", **options
    )


@pytest.fixture
def run_with_crash(build):
    """Return a runner that crashes a job after it writes batch 1, then resumes in a new instance."""

    def run(job_cls, log_df, **options):
        class CrashingJob(job_cls):
            def write_batch(self, batch, batch_no):
                super().write_batch(batch, batch_no)
                if batch_no == 1:
                    raise RuntimeError("planned crash")

        with playback(log_df) as source:
            with pytest.raises(StreamingQueryException, match="planned crash"):
                build(CrashingJob, **options).catch_up(source)
            job = build(job_cls, **options)
            job.catch_up(source)
        return job

    return run


def test_report_preserves_head_offsets_without_duplicate_lines(spark, run_with_crash):
    log_df = status_log(
        spark, [[("a", 0, HEALTHY), b"null"], [b"oops"], [("a", 1, UNHEALTHY)]]
    )
    report_df = run_with_crash(StatusReport, log_df).read()
    assert collect_sorted_rows(
        report_df, "sequence_number", "head", "corrupt", "color"
    ) == [
        (0, 1, False, "green"),
        (2, 2, True, None),
        (3, 3, False, "red"),
    ]


def test_board_follows_feed_order_and_counts_each_message_once(spark, run_with_crash):
    log_df = status_log(
        spark, [[(None, 0, status)] for status in (INITIALIZING, HEALTHY, UNHEALTHY)]
    )
    assert collect_sorted_rows(run_with_crash(StatusBoard, log_df).read()) == [
        (None, UNHEALTHY, timestamp_at(0), "red", 3)
    ]


def test_board_handles_non_monotonic_enqueued_times(spark, run_with_crash):
    log_df = make_envelopes(
        spark,
        [
            [(9, make_status_body("a", 0, HEALTHY))],
            [(1, make_status_body("a", 0, UNHEALTHY))],
        ],
    )
    assert collect_sorted_rows(
        run_with_crash(StatusBoard, log_df).read(), "status"
    ) == [(UNHEALTHY,)]


def test_counts_ignore_stale_changes_and_cover_every_batch(spark, run_with_crash):
    log_df = status_log(spark, [[b"null"], [("a", 5, HEALTHY)], [("a", 5, UNHEALTHY)]])
    counts_df = run_with_crash(FleetStatusCounts, log_df).read()
    assert collect_sorted_rows(counts_df) == [(0, 0, 0, 0), (1, 0, 1, 0), (2, 0, 1, 0)]


def test_status_table_breaks_ties_and_quarantines_with_reasons(
    spark, build, run_with_crash
):
    seed_rows = [("tie", 5, HEALTHY), ("ahead", 5.001, "odd"), ("timeless", None, None)]
    build(CurrentStatusTable).seed(statuses(spark, seed_rows))
    batches = [
        [(name, 5, UNHEALTHY) for name, _, _ in seed_rows] + [("new", 5, HEALTHY)],
        [
            b"null",
            b"oops",
            (None, 1, HEALTHY),
            ("a", None, HEALTHY),
            ("a", 1, None),
            ("a", 1, "x"),
        ],
        [("new", 5, INITIALIZING), ("tie", 4, HEALTHY)],
    ]
    job = run_with_crash(CurrentStatusTable, status_log(spark, batches))
    assert collect_sorted_rows(job.read()) == [
        ("ahead", timestamp_at(5.001), "odd"),
        ("new", timestamp_at(5), HEALTHY),
        ("tie", timestamp_at(5), UNHEALTHY),
        ("timeless", timestamp_at(5), UNHEALTHY),
    ]
    reasons = [
        "null_message",
        "corrupt",
        "no_name",
        "no_time",
        "no_status",
        "unknown_status",
    ]
    assert collect_sorted_rows(job.quarantine.read(), "sequence_number", "reason") == [
        *enumerate(reasons, 4)
    ]


def test_late_change_splits_interval_and_restores_collapsed_change(
    spark, run_with_crash
):
    batches = [
        [("a", 0, INITIALIZING), ("a", 10, HEALTHY)],
        [("a", 30, HEALTHY), ("a", 40, UNHEALTHY)],
        [("a", 20, UNHEALTHY)],
    ]
    assert collect_sorted_rows(
        run_with_crash(StatusIntervalTable, status_log(spark, batches)).read()
    ) == [
        ("a", timestamp_at(0), INITIALIZING, timestamp_at(10), False),
        ("a", timestamp_at(10), HEALTHY, timestamp_at(20), False),
        ("a", timestamp_at(20), UNHEALTHY, timestamp_at(30), False),
        ("a", timestamp_at(30), HEALTHY, timestamp_at(40), False),
        ("a", timestamp_at(40), UNHEALTHY, None, True),
    ]


def test_alert_is_raised_resolved_and_withdrawn_across_batches(spark, build):
    steps = [
        (("a", 0, UNHEALTHY), "pending"),
        (("b", 100, INITIALIZING), "pending"),
        (b"oops", "pending"),
        (("b", 101, INITIALIZING), "raised"),
        (("a", 150, HEALTHY), "resolved"),
        (("a", 100, HEALTHY), "withdrawn"),
        (("a", 0, UNHEALTHY), "withdrawn"),
    ]
    job = build(SustainedOutageAlerts, patience_ms=100)
    for batch_no, (message, expected_state) in enumerate(steps):
        job.write_batch(job.transform(status_log(spark, [[message]])), batch_no)
        assert collect_sorted_rows(job.failures(), "state") == [(expected_state,)]
    assert collect_sorted_rows(job.read()) == []


@pytest.mark.parametrize("kind", [StatusIntervalTable, SustainedOutageAlerts])
def test_rows_read_by_on_time_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    rows_read = []

    def counting_lookup(df, *args, **kwargs):
        rows_read[-1] += df.count()
        return lookup(df, *args, **kwargs)

    for days in (3, 30):
        job = kind(spark, f"{tmp_path}/{days}", f"{tmp_path}/unused")
        history_rows = [
            (name, -half_day * DAY_MS // 2, HEALTHY if half_day % 2 else UNHEALTHY)
            for name in "abc"
            for half_day in range(2 * days)
        ]
        job.apply(statuses(spark, history_rows), 0)
        rows_read.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(timeline, "lookup", counting_lookup)
            job.apply(statuses(spark, [("a", 5, HEALTHY)]), 1)
    assert 0 < rows_read[0] == rows_read[1]


def test_incremental_load_with_late_changes_matches_full_load(spark, tmp_path):
    rng = random.Random(7)
    changes = [
        (rng.choice("ab"), rng.randrange(12) * DAY_MS // 3, rng.choice(STATUSES))
        for _ in range(40)
    ]
    full, incremental = (
        StatusIntervalTable(spark, f"{tmp_path}/{n}", "unused") for n in range(2)
    )
    full.apply(statuses(spark, changes), 0)
    for batch_no in range(10):
        incremental.apply(statuses(spark, changes[batch_no::10]), batch_no)
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(full.read())
    assert len(list(tmp_path.glob("1/intervals/open/batch_no=*"))) == 2


def test_counts_receive_only_machines_in_current_batch(spark, build):
    batch_sizes = []

    class FleetStatusCountsSpy(FleetStatusCounts):
        def write_batch(self, batch, batch_no):
            batch_sizes.append(batch.count())
            super().write_batch(batch, batch_no)

    log_df = status_log(
        spark, [[(f"m{n}", 0, HEALTHY) for n in range(50)], [("m7", 1, UNHEALTHY)]]
    )
    with playback(log_df) as source:
        build(FleetStatusCountsSpy).catch_up(source)
    assert batch_sizes == [50, 1]
    assert collect_sorted_rows(build(FleetStatusCounts).read()) == [
        (0, 0, 50, 0),
        (1, 0, 49, 1),
    ]


def test_counts_query_plan_has_no_pandas_udf(spark, build, capsys):
    with playback(status_log(spark, [[("a", 0, HEALTHY)]])) as source:
        query = build(FleetStatusCounts).start(source, bounded=True)
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "InPandas" not in plan


def test_counts_handle_invalid_duplicate_and_late_messages_across_restart(
    spark, run_with_crash
):
    invalid_messages = [
        (None, 9, HEALTHY),
        ("x", None, HEALTHY),
        ("a", 9, None),
        ("a", 9, "healthy"),
        b"",
    ]
    batches = [
        [(name, 5, INITIALIZING) for name in ("a", "a", "A", "a ", "a\0", "")],
        [
            ("a", 5, HEALTHY),
            ("a", 5, HEALTHY),
            ("A", 4, HEALTHY),
            ("", 6, UNHEALTHY),
            *invalid_messages,
        ],
        invalid_messages,
        [
            ("x", -30_000 * DAY_MS, UNHEALTHY),
            ("a", 6, UNHEALTHY),
            ("a", 6, INITIALIZING),
        ],
    ]
    log_df = status_log(spark, batches)
    counts_df = run_with_crash(
        FleetStatusCounts, log_df.withColumn("batch_id", log_df.batch_id * 10)
    ).read()
    assert collect_sorted_rows(counts_df) == [
        (0, 5, 0, 0),
        (10, 3, 1, 1),
        (20, 3, 1, 1),
        (30, 4, 0, 2),
    ]


def test_counts_assign_batch_number_when_batch_is_empty_or_has_no_id(
    spark, tmp_path, build
):
    job = build(FleetStatusCounts)
    source = ParquetLog(spark, f"{tmp_path}/log")
    for messages in ([], [("a", 0, HEALTHY)], []):
        status_log(spark, [messages]).drop("batch_id").write.parquet(
            f"{tmp_path}/log", "append"
        )
        job.catch_up(source)
    assert collect_sorted_rows(job.read()) == [(0, 0, 0, 0), (1, 0, 1, 0), (2, 0, 1, 0)]


def test_counts_fail_when_machine_state_is_missing(spark, build):
    job = build(FleetStatusCounts)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.write_batch(job.transform(status_log(spark, [[("a", 0, HEALTHY)]])), 3)


def test_retried_batch_does_not_duplicate_alerts(spark, run_with_crash):
    batches = [[("a", 500, HEALTHY)], [("a", 0, UNHEALTHY)], [("a", 200, HEALTHY)]]
    job = run_with_crash(
        SustainedOutageAlerts, status_log(spark, batches), patience_ms=100
    )
    assert collect_sorted_rows(job.read()) == [
        ("a", timestamp_at(0), timestamp_at(100), timestamp_at(200))
    ]


def test_last_seen_is_monotonic(spark, run_with_crash):
    log_df = heartbeat_log(
        spark, [[("a", 90_000)], [("b", 91_000)], [("a", 0), (None, 1)]]
    )
    last_seen_df = run_with_crash(LastSeenTable, log_df).read()
    assert collect_sorted_rows(last_seen_df) == [
        (None, timestamp_at(1)),
        ("a", timestamp_at(90_000)),
        ("b", timestamp_at(91_000)),
    ]


def test_rate_table_finalizes_windows_and_evicts_their_state(
    spark, tmp_path, run_with_crash
):
    log_df = heartbeat_log(
        spark, [[("a", 1), ("a", 15)], [("a", 2)], [("a", 3), ("a", 16)]]
    )
    rates_df = run_with_crash(
        HeartbeatRateTable, log_df, window_ms=10, slide_ms=10, delay_ms=5
    ).read()
    assert collect_sorted_rows(rates_df) == [
        ("a", timestamp_at(0), timestamp_at(10), 2),
        ("a", timestamp_at(10), timestamp_at(20), 2),
    ]
    assert spark.read.format("statestore").load(f"{tmp_path}/state/query").count() == 1


def test_dedup_removes_duplicates_across_restart(spark, run_with_crash):
    first_body = make_heartbeat_body("a", 0)
    second_body = make_heartbeat_body("a", 500)
    batches = [
        [(0, first_body)],
        [(1, second_body), (2, second_body), (3, b"oops")],
        [(10**9, first_body)],
    ]
    job = run_with_crash(HeartbeatDeduplicator, make_envelopes(spark, batches))
    assert collect_sorted_rows(job.read(), "batch_id", "event_time") == [
        (0, timestamp_at(0)),
        (1, timestamp_at(1)),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "sequence_number", "body") == [
        (3, b"oops")
    ]


def test_dedup_batch_triggers_bounded_number_of_spark_jobs(spark, build):
    job = build(HeartbeatDeduplicator)
    sc = spark.sparkContext
    job.write_batch(job.transform(heartbeat_log(spark, [[("a", 0)]])), 0)
    batch_df = job.transform(
        heartbeat_log(spark, [[("a", 0), ("a", 500), (None, 500)]])
    )
    sc.setLocalProperty("spark.jobGroup.id", "unique heartbeats")
    try:
        job.write_batch(batch_df, 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("unique heartbeats")) <= 9


def test_dedup_handles_empty_batches_and_incomplete_or_redelivered_messages(
    spark, build
):
    valid_body = make_heartbeat_body("a", 0)
    no_name_body = make_heartbeat_body(None, 0)
    empty_fields_body = b'{"machine_name":"","machine_time":""}'
    no_time_body = b'{"machine_name":"a"}'
    incomplete_messages = [
        (1, None),
        (2, b""),
        (3, no_name_body),
        (3, no_name_body),
        (4, no_time_body),
    ]
    batches = [
        [],
        incomplete_messages,
        [(6, valid_body), (5, valid_body)],
        [],
        [(0, valid_body), (7, empty_fields_body), (8, None)],
    ]
    job = build(HeartbeatDeduplicator)
    for batch_no, messages in enumerate(batches):
        log_df = make_envelopes(spark, [messages]).withColumn(
            "batch_id", F.lit(None).cast("bigint")
        )
        job.write_batch(job.transform(log_df.union(log_df)), batch_no)
    assert collect_sorted_rows(job.read()) == [
        ("", "", 4, timestamp_at(7)),
        ("a", timestamp_at(0).isoformat(), 2, timestamp_at(5)),
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "batch_no", "event_time", "body"
    ) == [
        *[(1, timestamp_at(ms), body) for ms, body in incomplete_messages],
        (4, timestamp_at(8), None),
    ]


def test_clock_skew_does_not_create_many_small_files(spark, tmp_path, build):
    log_df = make_envelopes(
        spark, [[(0, make_heartbeat_body(f"m{n}", n * DAY_MS)) for n in range(100)]]
    )
    job = build(HeartbeatDeduplicator)
    job.write_batch(job.transform(log_df), 0)
    assert job.read().count() == 100
    assert len(list(tmp_path.glob("out/heartbeats/*/*.parquet"))) < 10


@pytest.mark.parametrize("large_batch_rows", [1, 1_000])
def test_dedup_removes_duplicates_in_dense_and_sparse_minutes(
    spark, run_with_crash, monkeypatch, large_batch_rows
):
    monkeypatch.setattr(heartbeat_tables, "_LARGE_BATCH_ROWS", large_batch_rows)
    all_days = [("a", day) for day in range(20)]
    early_days, late_days = (
        [("b", day) for day in days] for days in (range(8), range(12, 20))
    )
    batches = [
        all_days + early_days,
        all_days + late_days + [("c", 10)],
        early_days + late_days + [("c", 10)],
    ]
    messages = [
        [(0, make_heartbeat_body(name, day * DAY_MS)) for name, day in batch]
        for batch in batches
    ]
    job = run_with_crash(HeartbeatDeduplicator, make_envelopes(spark, messages))
    first_batch_by_key = {
        key: batch_no for batch_no in (2, 1, 0) for key in batches[batch_no]
    }
    assert collect_sorted_rows(job.read()) == sorted(
        (name, timestamp_at(day * DAY_MS).isoformat(), batch_no, timestamp_at(0))
        for (name, day), batch_no in first_batch_by_key.items()
    )


def test_canonical_and_padded_json_bodies_parse_identically(spark):
    values = [
        b"",
        b"a",
        b" a ",
        "é😀".encode(),
        b"\xff",
        b"\xe2\x82",
        rb"\"",
        rb"\u0061",
        b"\t",
    ]
    template = b'{"machine_name":"%s","machine_time":"%s"}'
    bodies = [template % (name, time) for name in values for time in values]
    canonical_rows, padded_rows = (
        collect_sorted_rows(
            parse_heartbeats(
                make_envelopes(spark, [[(0, b + pad) for b in bodies]])
            ).drop("body")
        )
        for pad in (b"", b" ")
    )
    assert canonical_rows == padded_rows


def test_dedup_keeps_one_row_per_key_from_earliest_batch_on_sample_data(
    spark, data_dir
):
    query = f"""
        WITH {sql.render_sql("shared/logged_heartbeats")}
        SELECT machine_name, machine_time, batch_id, enqueued_time FROM logged_heartbeats
        WHERE machine_name IS NOT NULL AND machine_time IS NOT NULL
        QUALIFY batch_id = min(batch_id) OVER (PARTITION BY machine_name, machine_time)
    """
    first_batch_rows = {
        tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()
    }
    deduplicated_rows = collect_sorted_rows(
        followers.heartbeat_dedup_stream(spark, data_dir)
    )
    assert set(deduplicated_rows) <= first_batch_rows
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in first_batch_rows}
    )


def test_finds_heavy_hitters_in_high_cardinality_input_with_few_counters(
    spark, run_with_crash
):
    rng = random.Random(5)
    sender_batches = [
        [f"quiet-{rng.randrange(900)}" for _ in range(600)]
        + [f"burst-{batch_no}-{n}" for n in range(30)] * 10
        + ["steady"] * 100
        + [None] * (400 if batch_no == 3 else 0)
        for batch_no in range(4)
    ]
    log_df = heartbeat_log(
        spark, [[(name, 0) for name in batch] for batch in sender_batches]
    )
    job = run_with_crash(HeavyHitterTracker, log_df, min_share=0.09, counters=20)
    exact_counts = Counter(name for batch in sender_batches for name in batch)
    heavy_hitters = collect_sorted_rows(job.read())
    assert [name for name, _, _ in heavy_hitters] == [None, "steady"]
    for name, estimate, total in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[name] - estimate <= total / 20
        )
    assert job.summaries.read([3]).count() <= 21


def test_heavy_hitters_are_within_error_bounds_on_sample_data(spark, data_dir):
    names = run_sql(sql.render_sql("parse_heartbeats"), data_dir)[
        "machine_name"
    ].to_pylist()
    exact_counts, total = Counter(names), len(names)
    heavy_hitters = {
        row[0]: row[1:]
        for row in collect_sorted_rows(followers.approx_heavy_senders(spark, data_dir))
    }
    assert {
        name for name, count in exact_counts.items() if count >= total * 0.005
    } <= set(heavy_hitters)
    for name, (estimate, total_rows) in heavy_hitters.items():
        assert total_rows == total and exact_counts[name] >= total * 0.004
        assert abs(estimate - exact_counts[name]) <= total / 1_000

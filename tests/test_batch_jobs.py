"""Tests for batch job output. The malformed message bodies are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from pulsekeep.jobs import exports
from pulsekeep.jobs.archives import HeartbeatArchive, StatusChangelog
from pulsekeep.jobs.publishing import publish_heartbeats, publish_statuses
from pulsekeep.model import HEALTHY, TICK_SCHEMA, UNHEALTHY
from pulsekeep.sources.logs import ParquetLog, JsonLinesSink
from tests.builders import (
    timestamp_at,
    make_df,
    make_heartbeat_body,
    heartbeat_log,
    heartbeats,
    collect_sorted_rows,
    status_log,
    statuses,
)


def test_partial_and_repeated_loads_are_idempotent(spark, tmp_path):
    archive = HeartbeatArchive(spark, str(tmp_path))
    log_df = heartbeat_log(
        spark, [[("a", 0), ("a", -1), ("a", -1), (None, 2)], [("a", 0.001)]]
    )
    for load_id, messages_df in enumerate(
        [log_df.filter("batch_id = 0"), log_df, log_df]
    ):
        archive.seed(heartbeats(spark, [("a", 0), ("a", 0), (None, 1)]))
        archive.load(messages_df, str(load_id))
    assert collect_sorted_rows(
        archive.read(), "event_time", "machine_name", "load_id"
    ) == [
        (timestamp_at(-1), "a", "0"),
        (timestamp_at(0), "a", None),
        (timestamp_at(0), "a", None),
        (timestamp_at(0.001), "a", "1"),
        (timestamp_at(1), None, None),
    ]
    rejected_df = spark.read.parquet(archive.rejected_messages)
    assert collect_sorted_rows(rejected_df, "sequence_number", "body") == [
        (3, make_heartbeat_body(None, 2))
    ]
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("heartbeats/event_date=*")
    )
    assert partition_dirs == ["event_date=2023-12-31", "event_date=2024-01-01"]


def test_repeated_backfill_inserts_each_missing_tick_once(spark, tmp_path):
    archive = HeartbeatArchive(spark, str(tmp_path))
    history_rows = [("a", 0), (None, 2_000)]
    ticks = [("a", timestamp_at(ms)) for ms in (250, 251, 251.5, 2_001, None)]
    archive.seed(heartbeats(spark, history_rows))
    for load_id in ("first", "second"):
        archive.backfill(
            make_df(spark, ticks, TICK_SCHEMA), heartbeats(spark, history_rows), load_id
        )
    inserted_df = archive.read().dropna(subset=["load_id"])
    assert collect_sorted_rows(inserted_df, "event_time", "load_id") == [
        (timestamp_at(251), "first")
    ]
    assert collect_sorted_rows(spark.read.parquet(archive.rejected_ticks)) == [
        ("a", None, "incomplete"),
        ("a", timestamp_at(2_001), "out_of_range"),
    ]


def test_repeated_merge_does_not_duplicate_changes_or_rejects(spark, tmp_path):
    changelog = StatusChangelog(spark, str(tmp_path))
    history_df = statuses(
        spark, [("a", 0.5, HEALTHY), ("a", 0, UNHEALTHY), (None, 0, HEALTHY)]
    )
    feed_df = status_log(spark, [[("a", 0, HEALTHY), ("", -1, HEALTHY), b"oops"]])
    for _attempt in range(2):
        changelog.merge(history_df, feed_df)
    assert collect_sorted_rows(
        changelog.read(), "machine_name", "status", "origin"
    ) == [
        ("", HEALTHY, "feed"),
        ("a", HEALTHY, "both"),
        ("a", UNHEALTHY, "history"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(changelog.rejected_rows), "reason"
    ) == [("no_name",)]
    rejected_df = spark.read.parquet(changelog.rejected_messages)
    assert collect_sorted_rows(rejected_df) == [("0", 2, "corrupt", b"oops")]


def test_incremental_merge_matches_full_merge(spark, tmp_path):
    history_df = statuses(spark, [("a", 0, HEALTHY), ("b", 0, HEALTHY)])
    feed_df = status_log(spark, [[("c", 0, HEALTHY)], [("a", 0, HEALTHY)]])
    full, incremental = (StatusChangelog(spark, f"{tmp_path}/{n}") for n in range(2))
    full.merge(history_df, feed_df)
    incremental.merge(history_df, feed_df.filter("batch_id = 0"))
    incremental.merge(history_df.limit(0), feed_df.filter("batch_id = 1"))
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(full.read())
    assert [row[-1] for row in collect_sorted_rows(full.read())] == [
        "both",
        "history",
        "feed",
    ]


@pytest.mark.parametrize("kind", [JsonLinesSink, ParquetLog])
def test_publishing_different_statuses_requires_new_batch_number(spark, tmp_path, kind):
    first_df, second_df = (statuses(spark, [(name, 0, HEALTHY)]) for name in "ab")
    for _attempt in range(2):
        publish_statuses(first_df, kind(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="another table"):
        publish_statuses(second_df, kind(spark, str(tmp_path)))
    publish_statuses(second_df, kind(spark, str(tmp_path)), batch_no=5)
    assert kind(spark, str(tmp_path)).read().select("body").distinct().count() == 2


@pytest.mark.parametrize(
    "other",
    [[("b", timestamp_at(0)), ("x", None)], [("a", timestamp_at(0)), ("y", None)]],
)
def test_reusing_batch_number_with_different_ticks_or_rejects_raises(
    spark, tmp_path, other
):
    sink = JsonLinesSink(spark, f"{tmp_path}/messages")
    rejects_path = f"{tmp_path}/rejects"
    publish_heartbeats(
        make_df(spark, [("a", timestamp_at(0)), ("x", None)], TICK_SCHEMA),
        sink,
        rejects_path,
    )
    with pytest.raises(ValueError, match="another table"):
        publish_heartbeats(make_df(spark, other, TICK_SCHEMA), sink, rejects_path)


def test_publish_heartbeats_accepts_custom_columns_and_is_idempotent(spark, tmp_path):
    ticks_df = make_df(
        spark,
        [(7, timestamp_at(500)), (7, timestamp_at(500)), (None, timestamp_at(0))],
        "host bigint, seen timestamp",
    )
    sink = JsonLinesSink(spark, f"{tmp_path}/messages")
    for _attempt in range(2):
        publish_heartbeats(
            ticks_df, sink, f"{tmp_path}/rejects", name="host", time="seen"
        )
    body = '{"machine_name":"7","machine_time":"2024-01-01T00:00:00.5Z"}'
    assert collect_sorted_rows(sink.read(), "body") == [(body,), (body,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejects"), "host", "seen"
    ) == [(None, timestamp_at(0))]


def test_state_export_includes_offsets_and_does_not_overwrite(spark, tmp_path):
    log_df = heartbeat_log(spark, [[("a", 0), ("gone", 0)], [("a", 500)]])
    machines_df = exports.export_liveness_state(log_df, str(tmp_path))
    assert collect_sorted_rows(machines_df) == [
        ("a", HEALTHY, 0, 1, timestamp_at(-29_000))
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/positions")) == [
        ("0", 2)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_liveness_state(log_df, str(tmp_path))


def test_late_heartbeat_export_includes_message_bodies(spark, tmp_path):
    log_df = heartbeat_log(
        spark, [[("a", 30_000)], [("a", 30_001)], [("b", 0), ("c", 1)]]
    )
    late_df = exports.export_late_heartbeats(log_df, f"{tmp_path}/late")
    assert collect_sorted_rows(late_df, "late_by_ms", "hid_machine", "body") == [
        (0, True, make_heartbeat_body("b"))
    ]

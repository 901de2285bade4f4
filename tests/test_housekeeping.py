"""Tests for the compaction and purge jobs. The malformed message bodies are synthetic."""

import pytest

from pulsekeep.cli import main
from pulsekeep.jobs.housekeeping import (
    IdleMachineArchiver,
    compact_feed,
    with_retention_reasons,
)
from pulsekeep.model import ENVELOPE_SCHEMA, HEALTHY, UNHEALTHY
from pulsekeep.sources.stores import VersionedTable
from tests.builders import (
    timestamp_at,
    make_df,
    heartbeats,
    collect_sorted_rows,
    make_status_body,
    status_log,
    statuses,
)

FEED_ROWS = [
    ("0", 1, timestamp_at(0), make_status_body("a", 5, HEALTHY)),
    ("0", 2, timestamp_at(1), make_status_body("a", 5, UNHEALTHY)),
    ("0", 3, timestamp_at(2), make_status_body("a", 9, "unknown")),
    ("0", 4, timestamp_at(3), b"oops"),
    ("1", 1, timestamp_at(899.999), make_status_body("b", 0, HEALTHY)),
    ("1", 2, timestamp_at(900), None),
    ("1", 3, timestamp_at(1_000), make_status_body("b", 1, HEALTHY)),
]
CURRENT_STATUS_ROWS = [
    ("gone", 0, HEALTHY),
    ("on the limit", 900, HEALTHY),
    ("timeless", None, None),
]
HISTORY_ROWS = [
    ("gone", 899.9, "odd"),
    ("gone", None, None),
    ("gone", None, None),
    (None, 0, HEALTHY),
]
HISTORY_ROWS += [("on the feed", 0, HEALTHY), ("beating", 0, HEALTHY)]


def write_table(spark, path, df):
    table = VersionedTable(spark, str(path), df.schema.toDDL())
    table.replace(df)
    return table


@pytest.fixture
def tables(spark, tmp_path):
    rows_by_table = {
        "machine_status": CURRENT_STATUS_ROWS,
        "status_history": HISTORY_ROWS,
    }
    return {
        name: write_table(spark, tmp_path / name, statuses(spark, rows_by_table[name]))
        for name in rows_by_table
    }


@pytest.fixture
def evidence(spark):
    feed_df = status_log(spark, [[("on the feed", 950, None)]])
    return feed_df, heartbeats(spark, [("beating", 1_000)])


def test_compaction_keeps_recent_latest_and_head_messages_unchanged(spark, tmp_path):
    feed_table = write_table(
        spark, tmp_path, make_df(spark, FEED_ROWS, ENVELOPE_SCHEMA)
    )
    for _attempt in range(2):
        compact_feed(feed_table, retention_ms=100)
    retained = zip(
        [FEED_ROWS[0], FEED_ROWS[3], *FEED_ROWS[5:]],
        ["latest", "head", "recent", "recent"],
    )
    assert collect_sorted_rows(with_retention_reasons(feed_table.read(), 100)) == [
        (*row, None, reason) for row, reason in retained
    ]
    assert [path.name for path in tmp_path.glob("batch_no=*")] == ["batch_no=2"]


def test_stale_version_from_previous_run_is_listed_but_not_deleted(
    spark, tmp_path, capsys
):
    write_table(spark, tmp_path, make_df(spark, FEED_ROWS, ENVELOPE_SCHEMA))
    main(["thin-feed", str(tmp_path), "--retention-ms", "100"], spark)
    assert VersionedTable(spark, str(tmp_path), ENVELOPE_SCHEMA).read().count() == 4
    assert capsys.readouterr().out == f"no longer needed: {tmp_path}/batch_no=1\n"


def test_interrupted_purge_resumes_and_archives_each_row_exactly_once(
    tmp_path, tables, evidence, monkeypatch
):
    archiver = IdleMachineArchiver(tables, f"{tmp_path}/archive")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables["status_history"], "replace", lambda df: 1 / 0)
        archiver.purge(*evidence, idle_limit_ms=100)
    for _attempt in range(2):
        archiver.purge(*evidence, idle_limit_ms=100)
    assert collect_sorted_rows(archiver.archived()) == [
        ("gone", None, None, "status_history"),
        ("gone", None, None, "status_history"),
        ("gone", timestamp_at(0), HEALTHY, "machine_status"),
        ("gone", timestamp_at(899.9), "odd", "status_history"),
    ]
    assert [(table.version, table.read().count()) for table in tables.values()] == [
        (2, 2),
        (2, 3),
    ]


def test_purge_command_archives_idle_machines(spark, tmp_path, tables, evidence):
    for name, df in zip(("feed", "beats"), evidence):
        df.write.parquet(f"{tmp_path}/{name}")
    paths = [f"{tmp_path}/{name}" for name in (*tables, "feed", "beats", "archive")]
    main(["purge", *paths, "--idle-limit-ms", "99"], spark)
    archived_df = (
        spark.read.parquet(f"{tmp_path}/archive").select("machine_name").distinct()
    )
    assert collect_sorted_rows(archived_df) == [("gone",), ("on the limit",)]

"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from pulsekeep.operators.activity import find_shared_machine_names
from pulsekeep.plans.catalog import PLANS
from pulsekeep.session import overriding
from tests.builders import heartbeats, collect_sorted_rows


@pytest.fixture
def explain(spark, data_root, capsys):
    def get_physical_plan(name: str) -> str:
        PLANS[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    ["parse_heartbeats", "decode_statuses", "payload_quality", "clock_drift_fit"],
)
def test_bodies_are_parsed_once_without_python_udfs(explain, name):
    plan = explain(name)
    assert plan.count("from_json") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("name", ["feed_heads", "sequence_gaps", "watermark_progress"])
def test_position_reports_prune_body_column(explain, name):
    schemas = re.findall("ReadSchema: .*", explain(name))
    assert schemas and not any("body" in schema for schema in schemas)


@pytest.mark.parametrize("name", ["parse_heartbeats", "feed_positions", "status_lines"])
def test_per_message_reports_do_not_shuffle_the_log(explain, name):
    assert "hashpartitioning" not in explain(name)


@pytest.mark.parametrize("name", ["heartbeat_cadence", "approx_gap_quantiles"])
def test_gap_reports_scan_heartbeats_once(spark, data_root, capsys, name):
    result_df = PLANS[name](spark, str(data_root / "sf0.001"))
    result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_shared_name_detection_does_not_group_by_second(spark, capsys):
    times = [
        -1_000,
        -2,
        -1,
        0,
        0,
        0.9,
        1,
        59_997,
        59_998,
        59_999,
        *range(60_000, 60_004),
        120_000,
    ]
    shared_names_df = find_shared_machine_names(
        heartbeats(spark, [(name, ms) for name in ("", None) for ms in times])
    )
    assert collect_sorted_rows(shared_names_df) == [("", 5, 3, 4)]
    shared_names_df.explain()
    grouping_keys = re.findall(
        r" HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out
    )
    assert grouping_keys and all(
        re.fullmatch(r"machine_name#\d+", key) for key in grouping_keys
    )


def test_aqe_splits_skewed_minute_into_bounded_tasks(spark, capsys):
    event_time = F.timestamp_millis(F.col("id") % 60_000).alias("event_time")
    skewed_df = spark.range(120_000, numPartitions=8).select(
        event_time, F.lit("a").alias("machine_name")
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        shared_names_df = find_shared_machine_names(skewed_df)
        assert shared_names_df.collect() == [("a", 60, 60, 1_000)]
    shared_names_df.explain()
    assert re.search("AQEShuffleRead.* skewed", capsys.readouterr().out)


def test_alert_throttle_avoids_python_udfs_and_collect_aggregates(
    spark, data_root, monkeypatch, capsys
):
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    PLANS["alert_throttle"](spark, str(data_root / "sf0.001")).explain()
    assert not re.search("Python|Pandas|Arrow|collect_", capsys.readouterr().out)


def test_validity_filters_are_pushed_down_to_scan(explain):
    pushed_filters = re.findall("PushedFilters: .*", explain("outage_episodes"))
    assert pushed_filters
    assert all(
        "In(status" in line and "IsNotNull(machine_name)" in line
        for line in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["daily_availability", "heartbeat_coverage", "stale_status_audit"]
)
def test_global_aggregates_avoid_cross_join(explain, name):
    assert not re.search("CartesianProduct|NestedLoop", explain(name))

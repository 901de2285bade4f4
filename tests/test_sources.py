"""Tests for table stores, message logs, playback and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulsekeep.model import ENVELOPE_SCHEMA, POSITION_COLUMNS
from pulsekeep.sources.backlog import BacklogSource
from pulsekeep.sources.logs import (
    EARLIEST,
    LATEST,
    ConnectorLog,
    ParquetLog,
    KafkaLog,
    parse_start,
)
from pulsekeep.sources.recording import playback
from pulsekeep.sources.stores import BatchPartitionedTable, UpsertTable, append_missing
from pulsekeep.streaming.base import start_query
from pulsekeep.streaming.combine import combine_in_task
from pulsekeep.workspace import get_shared_folder
from tests.builders import (
    BASE_TIME,
    BASE_TIME_MS,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_batch_partitioned_table_keeps_first_write_of_each_batch(spark, tmp_path):
    table = BatchPartitionedTable(spark, f"{tmp_path}/out", KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_no, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA), batch_no)
    assert collect_sorted_rows(table.read()) == [("a", 1, 0), ("a", 2, 1)]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(make_df(spark, [], KEY_VALUE_SCHEMA), 0)


def test_failed_write_commits_no_batch(spark, tmp_path):
    table = BatchPartitionedTable(spark, f"{tmp_path}/out", "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(99).filter(F.assert_true(F.col("id") < 98).isNull()), 0
        )
    assert table.batches() == []


def test_uncommitted_files_from_killed_writer_are_never_read(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path))
    log.publish(make_df(spark, [("a", "whole")], "key string, body string"), 0)
    make_df(spark, [(b"partial",)], "body binary").write.parquet(
        f"{tmp_path}/_drafts/abandoned"
    )
    assert collect_sorted_rows(log.read(), "body") == [(b"whole",)]
    assert collect_sorted_rows(
        BatchPartitionedTable(spark, str(tmp_path), "body binary").read()
    ) == [(b"whole", 0)]


def test_upsert_table_compacts_and_is_idempotent_on_retry(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    expected = {"seeded": 0, None: 99}
    table.seed(make_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    for batch_no in range(10):
        updates = {None: -batch_no, f"k{batch_no % 3}": batch_no}
        for _attempt in range(2):
            table.upsert(make_df(spark, updates.items(), KEY_VALUE_SCHEMA), batch_no)
        assert dict(collect_sorted_rows(table.read(before=batch_no))) == expected
        expected |= updates
    table.seed(make_df(spark, [("too late", 1)], KEY_VALUE_SCHEMA))
    assert dict(collect_sorted_rows(table.read())) == expected
    assert collect_sorted_rows(table.versions().select("batch_no").distinct()) == [
        (-1,),
        (7,),
        (8,),
        (9,),
    ]
    assert len(list(tmp_path.glob("tier-0/batch_no=*"))) == 4


def test_batches_from_previous_run_are_never_deleted(spark, tmp_path):
    BatchPartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0
    )
    resumed_table = BatchPartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_no in range(3):
        resumed_table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch_no)
    resumed_table.forget_before(2)
    assert resumed_table.batches() == [0, 2]
    with pytest.raises(ValueError, match="another checkpoint"):
        BatchPartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            make_df(spark, [], KEY_VALUE_SCHEMA), 0
        )


def test_append_missing_matches_null_keys(spark, tmp_path):
    for rows in ([(None, 1)], [(None, 2), ("", 3)], [("", 4)]):
        append_missing(
            make_df(spark, rows, KEY_VALUE_SCHEMA), f"{tmp_path}/table", ["key"]
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table")) == [
        (None, 1),
        ("", 3),
    ]


def test_parquet_log_assigns_contiguous_sequence_numbers_and_preserves_order_per_key(
    spark, tmp_path
):
    keys = list(map(str, range(20)))
    for batch_no in (0, 1, 1, 2):
        rows = [(key, f"{key} {batch_no}") for key in keys[batch_no:]]
        messages_df = make_df(spark, rows, "key string, body string")
        ParquetLog(spark, str(tmp_path)).publish(messages_df, batch_no)
    sequences_by_partition = {}
    batches_by_key_partition = {}
    log_df = ParquetLog(spark, str(tmp_path)).read()
    for partition, sequence_number, body in collect_sorted_rows(
        log_df, "partition_id", "sequence_number", "body"
    ):
        key, batch_no = body.split()
        sequences_by_partition.setdefault(partition, []).append(sequence_number)
        batches_by_key_partition.setdefault((key, partition), []).append(int(batch_no))
    assert len(batches_by_key_partition) == len(keys)
    assert all(
        values == list(range(len(values)))
        for values in [
            *sequences_by_partition.values(),
            *batches_by_key_partition.values(),
        ]
    )


def test_parquet_log_distributes_null_keys_across_partitions(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path))
    log.publish(
        make_df(spark, [(None, str(n)) for n in range(200)], "key string, body string"),
        0,
    )
    assert log.read().select("partition_id").distinct().count() == 8


def test_parquet_log_continues_sequence_across_skipped_and_empty_batches(
    spark, tmp_path
):
    for batch_no, bodies in [(5, "ab"), (6, ""), (9, "c")]:
        messages_df = make_df(
            spark, [(body, body) for body in bodies], "key string, body string"
        )
        ParquetLog(spark, str(tmp_path), partitions=1).publish(messages_df, batch_no)
    log_df = ParquetLog(spark, str(tmp_path)).read()
    assert collect_sorted_rows(log_df, "sequence_number", "body") == [
        (0, b"a"),
        (1, b"b"),
        (2, b"c"),
    ]


def test_backlog_is_batched_proportionally_and_later_runs_read_only_new_messages(
    spark, tmp_path
):
    captured_batches = []

    def capture_batch(batch_df, _batch_no):
        captured_batches.append(
            [
                f"{partition}{sequence_number}"
                for partition, sequence_number in collect_sorted_rows(
                    batch_df, *POSITION_COLUMNS
                )
            ]
        )

    for arrivals in ("a90 a1 a2 a7 a7 a8 b5 b6", "", "a90 a91 c0", "b7"):
        positions = [(text[0], int(text[1:])) for text in arrivals.split()]
        make_df(spark, positions, ENVELOPE_SCHEMA).write.parquet(
            f"{tmp_path}/log", mode="append"
        )
        backlog = BacklogSource(
            ParquetLog(spark, f"{tmp_path}/log"), 2, f"{tmp_path}/backlog"
        )
        start_query(
            backlog.follow(), capture_batch, "test", f"{tmp_path}/query", True
        ).awaitTermination()
    assert captured_batches == [
        ["a1", "a2", "b5"],
        ["a7", "a8", "b6"],
        ["a90"],
        ["a91", "c0"],
        ["b7"],
    ]


def test_playback_emits_one_micro_batch_per_recorded_batch(spark, tmp_path):
    batch_id = F.when(F.col("id") == 7, 10).when(F.col("id") % 5 == 0, -2).otherwise(9)
    log_df = spark.range(0, 1_000, numPartitions=6).select(
        F.lit("0").alias("partition_id"),
        F.col("id").alias("sequence_number"),
        batch_id.cast("bigint").alias("batch_id"),
    )
    captured_batches = []

    def capture_batch(batch_df, _batch_no):
        captured_batches.append(
            collect_sorted_rows(batch_df.groupBy("batch_id").count())
        )

    with playback(log_df) as recording:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        start_query(
            recording.follow(), capture_batch, "test", str(tmp_path), True
        ).awaitTermination()
    assert captured_batches == [[(-2, 200)], [(9, 799)], [(10, 1)]]
    assert not recording.folder.exists()


def test_combine_in_task_returns_one_row_per_key_and_task(spark):
    df = spark.range(0, 60_000, numPartitions=2).withColumn(
        "key", F.lit(None).cast("string")
    )
    combined_df = combine_in_task(df, ["key"], {"id": "max"})
    assert collect_sorted_rows(combined_df) == [(None, 29_999), (None, 59_999)]


def test_connector_log_streams_from_timestamp_and_publishes(spark, tmp_path):
    columns = ("'0'", "value", "timestamp", "string(value)")
    options = {"rowsPerBatch": "2", "startTimestamp": str(BASE_TIME_MS)}
    source = ConnectorLog(spark, "rate-micro-batch", options, columns)
    sink = ConnectorLog(spark, "json", {"path": f"{tmp_path}/out"})
    for run, start in enumerate([timestamp_at(0), timestamp_at(1), LATEST]):
        messages_df = source.follow(start).selectExpr(
            "'k' AS key", "string(body) AS body"
        )
        start_query(
            messages_df, sink.publish, "test", f"{tmp_path}/{run}", True
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/out"), "key", "body") == [
        ("k", "0"),
        ("k", "1"),
    ]


def test_kafka_log_builds_reader_options_and_converts_records(spark):
    log = KafkaLog(spark, "broker.invalid:9092", "beats", {"maxOffsetsPerTrigger": "9"})
    assert log.reader_options(LATEST) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "9",
        "subscribe": "beats",
        "startingOffsets": "latest",
    }
    assert log.reader_options(timestamp_at(5))["startingTimestamp"] == str(
        BASE_TIME_MS + 5
    )
    schema = "partition bigint, offset bigint, timestamp timestamp, value binary"
    records_df = make_df(spark, [(3, 7, timestamp_at(0), b"{}")], schema)
    assert collect_sorted_rows(log.to_envelopes(records_df)) == [
        ("3", 7, timestamp_at(0), b"{}", None)
    ]
    outgoing_df = log.to_records(
        make_df(spark, [("a", "{}")], "key string, body string")
    )
    assert collect_sorted_rows(outgoing_df, "topic", "key", "value") == [
        ("beats", "a", "{}")
    ]


def test_parse_start_accepts_keywords_and_iso_timestamps():
    inputs = ["earliest", "latest", "2024-01-01", "2024-01-01T02:00:00+02:00"]
    assert list(map(parse_start, inputs)) == [EARLIEST, LATEST, BASE_TIME, BASE_TIME]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

from pulsekeep.cli import main
from pulsekeep.model import HEALTHY, INITIALIZING, TICK_SCHEMA, UNHEALTHY
from pulsekeep.plans.catalog import PLANS
from tests.builders import (
    timestamp_at,
    make_df,
    heartbeat_log,
    heartbeats,
    collect_sorted_rows,
    statuses,
)


def test_backfill_process_and_follow_end_to_end(spark, tmp_path):
    make_df(
        spark, [("a", timestamp_at(0)), ("a", timestamp_at(500))], TICK_SCHEMA
    ).write.parquet(f"{tmp_path}/ticks")
    for command in (
        "backfill {0}/ticks {0}/beats {0}/rejects",
        "process {0}/beats {0}/feed {0}/checkpoints --start earliest --bounded",
        "follow status_report {0}/feed {0}/report {0}/checkpoints/report --bounded",
    ):
        main(command.format(tmp_path).split(), spark)
    report_df = spark.read.parquet(f"{tmp_path}/report")
    lines = [
        line.split(" at ")[0] for (line,) in collect_sorted_rows(report_df, "line")
    ]
    assert lines == [
        f"[0/1] Machine a is {INITIALIZING}",
        f"[1/1] Machine a is {UNHEALTHY}",
    ]


def test_backlog_of_regular_heartbeats_marks_machine_healthy(spark, tmp_path):
    log_df = heartbeat_log(spark, [[("a", ms) for ms in range(0, 3_000, 500)]])
    log_df.coalesce(1).write.parquet(f"{tmp_path}/log")
    command = "process {0}/log jsonl:{0}/feed {0}/state --start earliest --batch-size 2 --bounded"
    main(command.format(tmp_path).split(), spark)
    changes = collect_sorted_rows(
        spark.read.json(f"{tmp_path}/feed"), "batch_no", "status"
    )
    assert changes == [(0, INITIALIZING), (1, HEALTHY)]


def test_process_supports_generic_source_and_sink_connectors(spark, tmp_path):
    source_df = heartbeat_log(spark, [[("a", 0)]]).toDF(
        "shard", "n", "sent", "payload", "unused"
    )
    source_df.write.orc(f"{tmp_path}/log")
    command = (
        "process connector:orc connector:json {0}/state --start earliest --bounded"
        " --source-option path={0}/log --sink-option path={0}/feed"
        " --source-columns shard n sent payload --source-schema"
    )
    main([*command.format(tmp_path).split(), source_df.schema.toDDL()], spark)
    output_df = spark.read.json(f"{tmp_path}/feed").selectExpr(
        "key", "get_json_object(body, '$.status')"
    )
    assert collect_sorted_rows(output_df) == [("a", INITIALIZING), ("a", UNHEALTHY)]


def test_replay_applies_slot_and_grace_options(spark, tmp_path):
    heartbeats(spark, [("a", 0), ("a", 100)]).write.parquet(f"{tmp_path}/history")
    main(
        f"replay {tmp_path}/history {tmp_path}/out --slot-ms 100 --grace-ms 99".split(),
        spark,
    )
    changes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "batch_no", "status"
    )
    assert changes == [(0, INITIALIZING), (1, HEALTHY), (2, UNHEALTHY)]


def test_republish_writes_json_lines(spark, tmp_path):
    statuses(spark, [("é", None, HEALTHY)]).write.parquet(f"{tmp_path}/table")
    main(["republish", f"{tmp_path}/table", f"jsonl:{tmp_path}/feed"], spark)
    output_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("feed/batch_no=0/part-*")
    )
    assert output_bytes.decode() == '{"machine_name":"é","status":"Healthy"}\n'


def test_queries_can_be_listed_and_run(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(["run", "feed_heads", data_dir, "--output", f"{tmp_path}/out"], spark)
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "partition_id",
        "head",
        "messages",
    ]

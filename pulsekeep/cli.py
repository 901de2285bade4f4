"""Run the liveness jobs and reports.

A LOG is a directory of Parquet envelopes, kafka://HOST:PORT/TOPIC, or connector:FORMAT for any
other Spark connector. A SINK is a LOG, or jsonl:FOLDER for text files with one message per line.
"""

import argparse
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import SparkSession

from pulsekeep.jobs.exports import export_replayed_changelog
from pulsekeep.jobs.housekeeping import (
    IDLE_LIMIT_MS,
    RETENTION_MS,
    IdleMachineArchiver,
    compact_feed,
)
from pulsekeep.jobs.publishing import publish_heartbeats, publish_statuses
from pulsekeep.model import (
    DELAY_MS,
    ENVELOPE_SCHEMA,
    GRACE_MS,
    HEARTBEAT_SCHEMA,
    SEND_INTERVAL_MS,
    STATUS_SCHEMA,
    LivenessRules,
)
from pulsekeep.plans.catalog import PLANS
from pulsekeep.session import build_session
from pulsekeep.sources.backlog import BacklogSource
from pulsekeep.sources.logs import (
    ENVELOPE_COLUMNS,
    LATEST,
    ConnectorLog,
    ParquetLog,
    JsonLinesSink,
    KafkaLog,
    Sink,
    Source,
    parse_start,
)
from pulsekeep.sources.stores import VersionedTable
from pulsekeep.streaming import heartbeat_tables, status_tables, subscribers
from pulsekeep.streaming.liveness import DeadlineAnchor, TimestampMode
from pulsekeep.streaming.processor import LivenessJob
from pulsekeep.streaming.watchdog import SilenceWatchdog

SUBSCRIBER_JOBS = {
    job.name: job
    for job in (
        subscribers.StatusReport,
        subscribers.StatusBoard,
        subscribers.FleetStatusCounts,
        status_tables.CurrentStatusTable,
        status_tables.StatusIntervalTable,
        status_tables.SustainedOutageAlerts,
        heartbeat_tables.LastSeenTable,
        heartbeat_tables.HeartbeatRateTable,
        heartbeat_tables.HeartbeatDeduplicator,
        heartbeat_tables.HeavyHitterTracker,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:32}{plan.__doc__}")
    else:
        args.action(spark or build_session(f"pulsekeep {args.command}"), args)


def _run_liveness_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a heartbeat log into a feed of status changes."""
    initial_statuses_path = args.initial_statuses
    job = LivenessJob(
        _open_source(spark, args, f"{args.checkpoint_root}/liveness"),
        _open_sink(spark, args),
        args.checkpoint_root,
        LivenessRules(args.delay_ms, args.grace_ms),
        stamp=args.stamp,
        anchor=args.anchor,
        start=args.start,
        initial_statuses=(
            spark.read.schema(STATUS_SCHEMA).parquet(initial_statuses_path)
            if initial_statuses_path
            else None
        ),
        state_partitions=args.state_partitions,
        state_groups=args.state_groups,
    )
    query = job.launch(args.bounded)
    if args.watchdog_s:
        SilenceWatchdog(job, query, args.watchdog_s).guard()
    query.awaitTermination()


def _run_subscriber(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a report or table up to date from the status feed or the heartbeat log."""
    job = SUBSCRIBER_JOBS[args.job](spark, args.output, args.checkpoint)
    source = _open_source(spark, args, args.checkpoint)
    job.start(source, args.bounded, args.state_partitions).awaitTermination()
    job.read().show(truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of machine ticks as heartbeat messages."""
    ticks_df = spark.read.parquet(args.table)
    sink = _open_sink(spark, args)
    publish_heartbeats(
        ticks_df,
        sink,
        args.quarantine,
        args.name_column,
        args.time_column,
        args.batch_no,
    )


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of statuses as feed messages."""
    statuses_df = spark.read.schema(STATUS_SCHEMA).parquet(args.table)
    publish_statuses(statuses_df, _open_sink(spark, args), args.batch_no)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a Parquet table of heartbeats in batch mode and write the status changes."""
    history_df = spark.read.schema(HEARTBEAT_SCHEMA).parquet(args.history)
    rules = LivenessRules(args.delay_ms, args.grace_ms)
    export_replayed_changelog(history_df, args.output, args.slot_ms, rules)


def _compact_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a versioned copy of the status feed by deleting old, superseded messages."""
    feed = VersionedTable(spark, args.feed, ENVELOPE_SCHEMA)
    compact_feed(feed, args.retention_ms)
    _print_superseded_paths(feed)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the rows of long-idle machines from the versioned status tables to an archive."""
    paths = {"machine_status": args.statuses, "status_history": args.history}
    tables = {
        name: VersionedTable(spark, path, STATUS_SCHEMA) for name, path in paths.items()
    }
    heartbeats_df = spark.read.schema(HEARTBEAT_SCHEMA).parquet(args.heartbeats)
    feed_df = ParquetLog(spark, args.feed).read()
    IdleMachineArchiver(tables, args.archive).purge(
        feed_df, heartbeats_df, args.idle_limit_ms
    )
    _print_superseded_paths(*tables.values())


def _print_superseded_paths(*tables: VersionedTable) -> None:
    for table in tables:
        for path in table.superseded():
            print(f"no longer needed: {path}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_source(
    spark: SparkSession, args: argparse.Namespace, checkpoint_dir: str
) -> Source:
    uri = args.source
    options = dict(args.source_option)
    if uri.startswith("kafka://"):
        rate_limit = (
            {"maxOffsetsPerTrigger": str(args.batch_size)} if args.batch_size else {}
        )
        return _create_kafka_log(spark, uri, rate_limit | options)
    if uri.startswith("connector:"):
        if args.batch_size:
            raise SystemExit("limit a connector's batches by its own --source-option")
        connector = uri.removeprefix("connector:")
        return ConnectorLog(
            spark, connector, options, args.source_columns, args.source_schema
        )
    log = ParquetLog(spark, uri, args.files_per_batch)
    if not args.batch_size:
        return log
    if not args.bounded:
        raise SystemExit("a folder is cut by --batch-size only in --bounded runs")
    return BacklogSource(log, args.batch_size, f"{checkpoint_dir}/backlog")


def _open_sink(spark: SparkSession, args: argparse.Namespace) -> Sink:
    uri, options = args.sink, dict(args.sink_option)
    if uri.startswith("kafka://"):
        return _create_kafka_log(spark, uri, options)
    if uri.startswith("connector:"):
        return ConnectorLog(spark, uri.removeprefix("connector:"), options)
    if uri.startswith("jsonl:"):
        return JsonLinesSink(spark, uri.removeprefix("jsonl:"))
    return ParquetLog(spark, uri, partitions=args.sink_partitions)


def _create_kafka_log(
    spark: SparkSession, uri: str, options: dict[str, str]
) -> KafkaLog:
    bootstrap_servers, _, topic = uri.removeprefix("kafka://").partition("/")
    return KafkaLog(spark, bootstrap_servers, topic, options)


def _parse_option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--batch-size",
        type=int,
        help="messages per batch, for Kafka or a folder's backlog",
    )
    add_arg("--files-per-batch", type=int, help="files of a folder per batch")
    add_arg(
        "--source-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    add_arg(
        "--source-schema",
        metavar="DDL",
        help="for connectors that cannot tell their own",
    )
    add_arg(
        "--source-columns",
        nargs=4,
        default=ENVELOPE_COLUMNS,
        metavar=("PARTITION", "NUMBER", "TIME", "BODY"),
        help="a connector's columns, or SQL expressions, for the parts of an envelope",
    )
    add_arg(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed at the first start",
    )
    return parser


def _build_sink_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--sink-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    add_arg(
        "--sink-partitions", type=int, help="partitions of a folder log that is begun"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulsekeep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    bounded_help = "stop when what has arrived is done"

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--delay-ms", type=int, default=DELAY_MS, help="allowance for late rows"
    )
    rules_parser.add_argument(
        "--grace-ms", type=int, default=GRACE_MS, help="absence that is tolerated"
    )
    publish_parser = argparse.ArgumentParser(
        add_help=False, parents=[_build_sink_parser()]
    )
    publish_parser.add_argument("table")
    publish_parser.add_argument("sink", metavar="SINK")
    publish_parser.add_argument(
        "--batch-no", type=int, default=0, help="a folder takes each once"
    )

    def add_command(name, action, *parents):
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    process_parser = add_command(
        "process",
        _run_liveness_job,
        rules_parser,
        _build_source_parser(),
        _build_sink_parser(),
    )
    process_parser.add_argument("source", metavar="LOG")
    process_parser.add_argument("sink", metavar="SINK")
    process_parser.add_argument("checkpoint_root")
    process_parser.add_argument(
        "--start",
        type=parse_start,
        default=LATEST,
        help="latest, earliest or an ISO 8601 time",
    )
    process_parser.add_argument(
        "--stamp", choices=get_args(TimestampMode), default="emission"
    )
    process_parser.add_argument(
        "--anchor", choices=get_args(DeadlineAnchor), default="watermark"
    )
    process_parser.add_argument(
        "--initial-statuses", metavar="TABLE", help="warm start from this table"
    )
    process_parser.add_argument(
        "--state-groups", type=int, help="state rows; one per 10,000 machines"
    )
    run_mode_group = process_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument("--bounded", action="store_true", help=bounded_help)
    run_mode_group.add_argument(
        "--watchdog-s", type=float, help="report total silence after this long"
    )

    follow_parser = add_command("follow", _run_subscriber, _build_source_parser())
    follow_parser.add_argument("job", choices=SUBSCRIBER_JOBS)
    follow_parser.add_argument("source", metavar="LOG")
    follow_parser.add_argument("output")
    follow_parser.add_argument("checkpoint")
    follow_parser.add_argument("--bounded", action="store_true", help=bounded_help)

    backfill_parser = add_command("backfill", _backfill, publish_parser)
    backfill_parser.add_argument("quarantine")
    backfill_parser.add_argument("--name-column", default="machine_name")
    backfill_parser.add_argument("--time-column", default="machine_time")

    add_command("republish", _republish, publish_parser)

    replay_parser = add_command("replay", _replay, rules_parser)
    replay_parser.add_argument("history")
    replay_parser.add_argument("output")
    replay_parser.add_argument(
        "--slot-ms", type=int, default=SEND_INTERVAL_MS, help="width of a batch"
    )

    compact_parser = add_command("thin-feed", _compact_feed)
    compact_parser.add_argument("feed")
    compact_parser.add_argument("--retention-ms", type=int, default=RETENTION_MS)

    purge_parser = add_command("purge", _purge)
    for path_arg in ("statuses", "history", "feed", "heartbeats", "archive"):
        purge_parser.add_argument(path_arg)
    purge_parser.add_argument("--idle-limit-ms", type=int, default=IDLE_LIMIT_MS)

    run_parser = add_command("run", _run_query)
    run_parser.add_argument("plan", choices=PLANS, metavar="QUERY")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="write Parquet to this new folder instead of a preview"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser

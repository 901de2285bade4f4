"""Plans that run the streaming liveness job and its batch equivalents on the stored heartbeats."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.jobs.exports import export_liveness_state, export_replayed_changelog
from pulsekeep.operators import replay
from pulsekeep.operators.messages import decode_statuses
from pulsekeep.operators.positions import feed_heads
from pulsekeep.sources.logs import (
    EARLIEST,
    EPOCH,
    LATEST,
    ParquetLog,
    JsonLinesSink,
    Sink,
)
from pulsekeep.sources.recording import ReplaySource, playback
from pulsekeep.sources.tables import read_table
from pulsekeep.streaming.base import wait_until_idle
from pulsekeep.streaming.processor import LivenessJob
from pulsekeep.streaming.subscribers import StatusBoard
from pulsekeep.streaming.watchdog import SilenceWatchdog
from pulsekeep.workspace import create_scratch_path

BACKLOG_DURATION = timedelta(seconds=60)
BATCHES_PER_SCHEDULED_RUN = 4
CATCH_UP_BATCHES = 16
WATCHDOG_TIMEOUT_S = 20
CANDIDATE_SLOTS_MS = (500, 1_000, 5_000)
CANDIDATE_GRACE_PERIODS_MS = (1_000, 2_000, 5_000, 30_000)


def liveness_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw heartbeat log into a feed of status changes, and read the feed back."""
    with _create_recorded_job(spark, data_dir) as (job, _, feed):
        job.catch_up()
    return _read_published_changes(feed, "body")


def liveness_processor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by crashing right after the middle batch is published, then resuming."""
    with _create_recorded_job(spark, data_dir) as (job, source, feed):
        crashing_sink = _CrashingSink(feed, after_batch=len(source.batch_ids) // 2)
        try:
            replace(job, sink=crashing_sink).catch_up()
        except StreamingQueryException:
            if not crashing_sink.crashed:
                raise
        job.catch_up()
    return _read_published_changes(feed)


def liveness_processor_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new job one minute into the log, so that the backlog produces no status changes."""
    with _create_recorded_job(spark, data_dir) as (job, source, feed):
        earliest_us = source.messages.agg(
            F.unix_micros(F.min("enqueued_time"))
        ).first()[0]
        replace(
            job,
            start=EPOCH + timedelta(microseconds=earliest_us or 0) + BACKLOG_DURATION,
        ).catch_up()
    return _read_published_changes(feed)


def liveness_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job after every four new batches, reusing the same checkpoint and feed."""
    with _create_recorded_job(spark, data_dir) as (job, source, feed):
        for num_processed in range(0, len(source.batch_ids), BATCHES_PER_SCHEDULED_RUN):
            replace(
                job, source=source.first(num_processed + BATCHES_PER_SCHEDULED_RUN)
            ).catch_up()
    return _read_published_changes(feed)


def liveness_processor_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job as in production (unbounded, wall-clock time) on an initially empty log."""
    with _create_recorded_job(spark, data_dir) as (job, source, feed):
        live_job = replace(job, source=source.landing, start=LATEST, stamp="emission")
        # Deliver all batches before starting the query to avoid racing with its no-data batches.
        live_job.prepare()
        source.deliver()
        with _running_query(live_job) as query:
            wait_until_idle(query)
    return _read_published_changes(feed, "body")


def liveness_backlog_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored log through the CLI, with a batch size that splits it into 16 batches."""
    # Import here to avoid a circular import: the CLI imports these plans.
    from pulsekeep.cli import main

    partition_stats = feed_heads(read_table(spark, data_dir, "heartbeat_log"))
    batch_size = -(
        -(partition_stats.agg(F.sum("messages")).first()[0] or 1) // CATCH_UP_BATCHES
    )
    scratch_dir = create_scratch_path(spark, "catch-up")
    paths = [
        f"{data_dir}/heartbeat_log.parquet",
        f"jsonl:{scratch_dir}/feed",
        f"{scratch_dir}/checkpoints",
    ]
    options = f"--start earliest --batch-size {batch_size} --stamp watermark --bounded"
    main(["process", *paths, *options.split()], spark)
    return _read_published_changes(JsonLinesSink(spark, f"{scratch_dir}/feed"))


def liveness_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed state from the stored statuses to retain known machines and detect missing ones."""
    with _create_recorded_job(spark, data_dir) as (job, _, feed):
        replace(
            job, initial_statuses=read_table(spark, data_dir, "machine_status")
        ).catch_up()
    return _read_published_changes(feed)


def liveness_last_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base each machine's timeout on its own latest heartbeat to prevent cold-start flapping."""
    with _create_recorded_job(spark, data_dir) as (job, _, feed):
        replace(job, anchor="last_seen").catch_up()
    last_seen = F.get_json_object("body", "$.last_seen").cast("timestamp")
    return _read_published_changes(feed, last_seen.alias("last_seen"))


def silence_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger the watchdog after all traffic stops; `by_watchdog` flags failures only it detects."""
    with _create_recorded_job(spark, data_dir) as (job, source, feed):
        _run_until_watchdog_timeout(job)
    closing_batch_no = len(source.batch_ids)
    return _read_published_changes(
        feed, (F.col("batch_no") > closing_batch_no).alias("by_watchdog")
    )


def blackout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a log in which traffic stops and resumes, triggering the watchdog in each long gap."""
    with _create_recorded_job(spark, data_dir, "blackout_log") as (job, source, feed):
        fetch_times = source.messages.groupBy("batch_id").agg(
            F.max("fetched_time").cast("double")
        )
        fetch_times_s = [seconds for _, seconds in sorted(fetch_times.collect())]
        gaps = enumerate(
            (later - earlier for earlier, later in pairwise(fetch_times_s)), start=1
        )
        for num_batches in [
            num_batches for num_batches, gap_s in gaps if gap_s >= WATCHDOG_TIMEOUT_S
        ]:
            _run_until_watchdog_timeout(replace(job, source=source.first(num_batches)))
        job.catch_up()
    return _read_published_changes(feed)


def liveness_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw heartbeats through a Parquet feed into a status board with one row per machine."""
    scratch_dir = create_scratch_path(spark, "board")
    feed = ParquetLog(spark, f"{scratch_dir}/feed")
    board = StatusBoard(spark, f"{scratch_dir}/board", f"{scratch_dir}/checkpoint")
    with _create_recorded_job(spark, data_dir) as (job, _, _):
        replace(job, sink=feed).catch_up()
        board.catch_up(feed)
    return board.read()


def replay_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in 500 ms batches and return the changes the job would have published."""
    history = read_table(spark, data_dir, "heartbeat_history")
    return export_replayed_changelog(history, create_scratch_path(spark, "changelog"))


def replay_recorded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost feed from the raw log and its recorded batches, without a streaming query."""
    return replay.replay_log(read_table(spark, data_dir, "heartbeat_log")).drop(
        "batch_no"
    )


def liveness_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each tracked machine's status and deadline after a checkpoint is lost."""
    log = read_table(spark, data_dir, "heartbeat_log")
    return export_liveness_state(log, create_scratch_path(spark, "state"))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection latency of each reported failure and flag false alarms."""
    return replay.compute_detection_latency(
        read_table(spark, data_dir, "heartbeat_history")
    )


def liveness_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each combination of batch interval and grace period would publish."""
    history = read_table(spark, data_dir, "heartbeat_history")
    return replay.sweep_liveness_settings(
        history, CANDIDATE_SLOTS_MS, CANDIDATE_GRACE_PERIODS_MS
    )


@contextmanager
def _create_recorded_job(
    spark: SparkSession, data_dir: str, log: str = "heartbeat_log"
) -> Iterator[tuple[LivenessJob, ReplaySource, JsonLinesSink]]:
    """Yield a new job over the whole stored log, along with its source and sink.

    Changes are timestamped with the watermark so that the output is reproducible.
    """
    scratch_dir = create_scratch_path(spark, "liveness")
    feed = JsonLinesSink(spark, f"{scratch_dir}/feed")
    with playback(read_table(spark, data_dir, log)) as source:
        checkpoint_dir = f"{scratch_dir}/checkpoints"
        job = LivenessJob(
            source, feed, checkpoint_dir, stamp="watermark", start=EARLIEST
        )
        yield job, source, feed


@contextmanager
def _running_query(job: LivenessJob) -> Iterator[StreamingQuery]:
    query = job.launch()
    try:
        yield query
    finally:
        query.stop()


def _run_until_watchdog_timeout(job: LivenessJob) -> None:
    """Process all available data, then advance a simulated clock to trigger the watchdog timeout."""
    now_s = 0
    with _running_query(job) as query:
        watchdog = SilenceWatchdog(job, query, WATCHDOG_TIMEOUT_S, clock=lambda: now_s)
        wait_until_idle(query)
        watchdog.check()
        now_s += WATCHDOG_TIMEOUT_S
        watchdog.check()
        wait_until_idle(query)


def _read_published_changes(
    feed: JsonLinesSink, *extra_columns: Column | str
) -> DataFrame:
    return decode_statuses(feed.read()).select(
        "machine_name", "batch_no", "last_status_change_time", "status", *extra_columns
    )


@dataclass
class _CrashingSink:
    """Sink wrapper that raises after batch `after_batch` is published but before it is committed."""

    sink: Sink
    after_batch: int
    crashed: bool = False

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        self.sink.publish(messages, batch_no)
        if batch_no == self.after_batch:
            self.crashed = True
            raise RuntimeError(f"recovery drill: planned crash after batch {batch_no}")

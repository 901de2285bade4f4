"""Liveness job that converts raw heartbeat messages into a feed of status changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.model import DEFAULT_RULES, HEALTHY, INITIALIZING, LivenessRules
from pulsekeep.operators.messages import encode_statuses, to_heartbeats
from pulsekeep.session import get_shuffle_partitions
from pulsekeep.sources.logs import LATEST, Sink, Source, StartPosition, parse_start
from pulsekeep.sources.paths import SharedPath
from pulsekeep.streaming.base import start_query
from pulsekeep.streaming.liveness import (
    CLOCK_SIGNAL,
    SIGNAL_SCHEMA,
    DeadlineAnchor,
    TimestampMode,
    get_default_state_groups,
    read_latest_deadline_ms,
    track_liveness,
)


@dataclass(frozen=True)
class LivenessJob:
    """Consumes `source` and publishes one JSON message per status change to `sink`.

    These options apply on the first start only; afterwards the checkpoint takes precedence:

    - `start`: the starting position in the log. By default the backlog is skipped.
    - `initial_statuses`: a status table whose Initializing and Healthy machines seed the
      state, so that they do not reinitialize and are reported if they send no heartbeats.
    - `state_partitions`: the number of state partitions; defaults to the session's shuffle
      partition count.
    - `state_groups`: the number of state rows that machines are hashed into; defaults to a few
      per partition. Allow one per 10,000 machines at the largest expected fleet size.
    """

    source: Source
    sink: Sink
    checkpoint_root: str
    rules: LivenessRules = DEFAULT_RULES
    stamp: TimestampMode = "emission"
    anchor: DeadlineAnchor = "watermark"
    start: StartPosition = LATEST
    initial_statuses: DataFrame | None = None
    state_partitions: int | None = None
    state_groups: int | None = None
    name: str = "liveness"

    def prepare(self) -> None:
        """Persist the first-start options, such as the resolved `latest` position, if not yet saved."""
        if not self._control.exists():
            self._control.create_once(self._record_first_start)

    def launch(self, bounded: bool = False) -> StreamingQuery:
        """Start or resume the job. Unless `bounded`, it runs until it is stopped."""
        self.prepare()
        spark = self.source.spark
        control_dir = self._control
        start_config = (control_dir / "first_start.json").read_json()
        signal_reader = spark.readStream.schema(SIGNAL_SCHEMA).option(
            "recursiveFileLookup", True
        )
        changes_df = track_liveness(
            to_heartbeats(self.source.follow(parse_start(start_config["start"]))),
            self.rules,
            self.stamp,
            self.anchor,
            signal_reader.parquet(str(control_dir / "signals")),
            start_config["state_groups"],
        )
        messages_df = encode_statuses(
            changes_df, ["last_seen"] if self.anchor == "last_seen" else []
        )
        return start_query(
            messages_df,
            self.sink.publish,
            self.name,
            str(self._folder / "query"),
            bounded,
            state_partitions=self.state_partitions,
        )

    def catch_up(self) -> None:
        """Process the data that has arrived since the last run, then return."""
        self.launch(bounded=True).awaitTermination()

    def expire_tracked_machines(self) -> bool:
        """Advance the watermark just past every deadline; return False if no machine is tracked."""
        checkpoint = self._folder / "query"
        if not (checkpoint / "commits").names():
            return False
        deadline_ms = read_latest_deadline_ms(self.source.spark, str(checkpoint))
        if deadline_ms is not None:
            self.advance_clock(deadline_ms + self.rules.delay_ms + 1)
        return deadline_ms is not None

    def advance_clock(self, event_ms: int) -> None:
        """Advance the job's event time to `event_ms` without recording a heartbeat."""
        signal_df = self.source.spark.range(0, 1, numPartitions=1).select(
            F.timestamp_millis(F.lit(event_ms)).alias("event_time"),
            F.lit(CLOCK_SIGNAL).alias("signal"),
        )
        signal_path = self._control / f"signals/clock-{event_ms}"
        signal_path.create_once(
            lambda staging_dir: signal_df.write.parquet(str(staging_dir))
        )

    @property
    def _folder(self) -> SharedPath:
        return SharedPath(self.source.spark, f"{self.checkpoint_root}/{self.name}")

    @property
    def _control(self) -> SharedPath:
        return self._folder / "control"

    def _record_first_start(self, control_dir: SharedPath) -> None:
        num_partitions = self.state_partitions or get_shuffle_partitions(
            self.source.spark
        )
        state_groups = self.state_groups or get_default_state_groups(num_partitions)
        start_config = {
            "start": str(self.source.pin(self.start)),
            "state_groups": state_groups,
        }
        (control_dir / "first_start.json").write_json(start_config)
        (control_dir / "signals").make_folder()
        if self.initial_statuses is not None:
            tracked_df = self.initial_statuses.filter(
                F.col("status").isin(INITIALIZING, HEALTHY)
            )
            signals_df = tracked_df.select(
                "machine_name", F.col("status").alias("signal")
            )
            signals_df.write.parquet(str(control_dir / "signals/initial"))

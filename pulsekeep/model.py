"""Status constants, record schemas and liveness rule configuration."""

from dataclasses import dataclass

# Wire-format status values and their display colors.
INITIALIZING = "Initializing"
HEALTHY = "Healthy"
UNHEALTHY = "Unhealthy"
STATUSES = (INITIALIZING, HEALTHY, UNHEALTHY)
STATUS_COLORS = {INITIALIZING: "yellow", HEALTHY: "green", UNHEALTHY: "red"}

# Protocol timings: the heartbeat interval, the watermark delay for late messages, and how
# far the watermark may advance before an absent machine is marked as failed.
SEND_INTERVAL_MS = 500
DELAY_MS = 30_000
GRACE_MS = 1_000

# A message as stored in a log. `batch_id` identifies the fetch that delivered it, if known.
ENVELOPE_SCHEMA = (
    "partition_id string, sequence_number bigint, enqueued_time timestamp, body binary, "
    "batch_id bigint"
)
POSITION_COLUMNS = ("partition_id", "sequence_number")

HEARTBEAT_SCHEMA = "event_time timestamp, machine_name string"
TICK_SCHEMA = "machine_name string, machine_time timestamp"
STATUS_SCHEMA = "machine_name string, last_status_change_time timestamp, status string"


@dataclass(frozen=True)
class LivenessRules:
    """Settings for deriving status changes from heartbeats.

    Heartbeats are processed in batches. A batch's watermark is the latest broker time of all
    earlier batches minus `delay_ms`; heartbeats at or before the previous batch's watermark
    are dropped as late. A machine that is present in a batch becomes Initializing if it
    was not tracked and Healthy otherwise, and its timeout is set to the watermark plus
    `grace_ms`. Once the watermark passes an absent machine's timeout, the machine becomes
    Unhealthy and its state is removed.
    """

    delay_ms: int = DELAY_MS
    grace_ms: int = GRACE_MS

    def __post_init__(self) -> None:
        if self.delay_ms < 0:
            raise ValueError(f"delay_ms must not be negative, got {self.delay_ms}")
        if self.grace_ms <= 0:
            raise ValueError(f"grace_ms must be positive, got {self.grace_ms}")


DEFAULT_RULES = LivenessRules()

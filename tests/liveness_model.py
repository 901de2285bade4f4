"""Reference implementation of the liveness rules, applied one batch and one machine at a time."""

import math
import random

from pulsekeep.model import (
    DEFAULT_RULES,
    HEALTHY,
    INITIALIZING,
    UNHEALTHY,
    LivenessRules,
)
from tests.builders import BASE_TIME_MS, sort_rows


def compute_expected_changes(
    batches: list[list[tuple]],
    rules: LivenessRules = DEFAULT_RULES,
    from_last_seen: bool = False,
) -> list[tuple]:
    """Return (batch number, machine, status) changes for batches of (machine, time).

    Only the given batches are processed; no extra no-data batch is added.
    """
    status = {}
    last_seen = {}
    deadline = {}
    changes = []
    watermark = late_cutoff = -BASE_TIME_MS
    for batch_no, rows in enumerate(batches):
        batch = [(name, math.floor(ms)) for name, ms in rows]
        for name in {name for name, _ in batch} | set(status):
            event_times = [
                ms for sender, ms in batch if sender == name and ms > late_cutoff
            ]
            previous_status = status.get(name)
            if event_times:
                status[name] = HEALTHY if previous_status else INITIALIZING
                last_seen[name] = max(
                    event_times + [last_seen[name]] if previous_status else event_times
                )
                grace_start_ms = last_seen[name] if from_last_seen else watermark
                deadline[name] = max(grace_start_ms + rules.grace_ms, watermark)
            elif previous_status and watermark > deadline[name]:
                del status[name]
            if status.get(name) != previous_status:
                changes.append((batch_no, name, status.get(name, UNHEALTHY)))
        late_cutoff, watermark = watermark, max(
            [watermark, *(ms - rules.delay_ms for _, ms in batch)]
        )
    return sort_rows(changes)


def generate_random_batches(seed: int, count: int) -> list[list[tuple]]:
    """Generate batches with intermittent machines and rows that are late or barely on time."""
    rng, now, batches = random.Random(seed), 0, []
    names = ["a", "A", "a ", "", None, "b", "c", "d", "e", "f"]
    delays = [0, 0, 0, 2_000, 3_000, 9_000]
    for _ in range(count):
        now += rng.choice([0, 1, 500, 500, 1_000, 3_000])
        senders = rng.choices(names, k=rng.randint(1, 12))
        batches.append([(name, now - rng.choice(delays)) for name in senders])
    return batches

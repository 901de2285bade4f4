"""A small synthetic test dataset with many ties and boundary cases.

Timestamps fall on or near every threshold, batch ids have gaps, one hot key accounts for a
third of the rows, and some message bodies are deliberately malformed.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from pulsekeep.model import STATUSES, UNHEALTHY
from pulsekeep.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_heartbeat_body,
    make_status_body,
)

MACHINE_NAMES = ["hot"] * 4 + ["a", "A", "a ", "", 'q"\\\t', "～", "\U0001f5a5", None]
EDGE_CASE_STATUSES = [*STATUSES * 5, "healthy", "", None]
MALFORMED_BODIES = [
    None,
    b"",
    b" ",
    b"null",
    b" null\n",
    b"{}",
    b"7",
    b'"text"',
    b"\xff\xfe",
    b'[{"machine_name":"a"}]',
    b'{"machine_name":"a","status":"Heal',
    b'{"Machine_Name":"a"}',
    b'{"machine_name":"a","machine_time":"2023-02-29T00:00:00Z"}',
    b'{"machine_name":"a","last_status_change_time":"2023-02-29T00:00:00Z","status":"Healthy"}',
]
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, leaving those not in `tables` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_offset_ms(step_ms: int, max_steps: int) -> float:
        return rng.randrange(-max_steps, max_steps) * step_ms + rng.choice(
            [0, 0, 0, 0.4, 0.999, 1, -0.001]
        )

    def random_change_ms() -> float:
        return rng.choice([-8 * DAY, -HOUR, 0, 0, 0, HOUR, 2 * DAY]) + random_offset_ms(
            MINUTE, 15
        )

    def generate_log(batch_times: list[int], make_body) -> list[tuple]:
        rows = []
        sequence_numbers = {"0": -70, "10": 2**40 - 5, "9": 60, "": 0}
        batch_ids = sorted(rng.sample(range(-3, 12), len(batch_times)))
        for batch_id, batch_ms in zip(batch_ids, batch_times):
            partitions = rng.sample(sorted(sequence_numbers), 3)
            for _ in range(rng.choice([3, 12, 150])):
                partition = rng.choice(partitions)
                ms = batch_ms + random_offset_ms(500, 3)
                sequence_numbers[partition] += rng.choice([1] * 12 + [2, 64, 3_000_000])
                ms -= rng.choice([0, 0, 0, 30_000, 60_000])
                body = (
                    rng.choice(MALFORMED_BODIES)
                    if rng.random() < 0.15
                    else make_body(ms)
                )
                rows.append(
                    (
                        partition,
                        sequence_numbers[partition],
                        timestamp_at(ms),
                        body,
                        batch_id,
                    )
                )
        return rows

    def random_heartbeat_body(ms: float) -> bytes:
        return make_heartbeat_body(
            rng.choice(MACHINE_NAMES), ms + rng.choice([0, 0, 3, 1_000, -400 * DAY])
        )

    def random_status_body(_ms: float) -> bytes:
        return make_status_body(
            rng.choice(MACHINE_NAMES),
            random_change_ms(),
            rng.choice(EDGE_CASE_STATUSES),
        )

    def random_heartbeat_ms() -> float:
        return rng.choice([0, 0, 0, MINUTE, 9 * MINUTE]) + random_offset_ms(250, 100)

    rack_names = [f"rack-{index}" for index in range(7)]
    chained_failures = [
        (
            name,
            timestamp_at(pair_index * MINUTE + second * 1_000 + rng.randrange(1_000)),
            UNHEALTHY,
        )
        for pair_index in range(len(rack_names) - 1)
        for second in range(3)
        for name in rack_names[pair_index : pair_index + 2]
    ]
    tables = {
        "heartbeat_log": generate_log(
            [0, 30_000, 31_000, 29_000, 62_000, 63_000], random_heartbeat_body
        ),
        "status_log": generate_log([0, HOUR, HOUR, DAY], random_status_body),
        "heartbeat_history": [
            (timestamp_at(random_heartbeat_ms()), rng.choice(MACHINE_NAMES))
            for _ in range(700)
        ]
        + [(timestamp_at(-MINUTE), "once"), (timestamp_at(10 * MINUTE), None)],
        "heartbeat_spool": [
            (rng.choice(MACHINE_NAMES), timestamp_at(random_heartbeat_ms()))
            for _ in range(600)
        ]
        + [
            ("a", None),
            ("a", timestamp_at(-20_000 * DAY)),
            ("unheard", timestamp_at(0)),
        ],
        "status_history": [
            (
                rng.choice(MACHINE_NAMES),
                timestamp_at(random_change_ms()),
                rng.choice(EDGE_CASE_STATUSES),
            )
            for _ in range(500)
        ]
        + [("timeless", None, UNHEALTHY), *chained_failures],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    heartbeat_batch_ids = sorted({row[-1] for row in tables["heartbeat_log"]})
    tables["blackout_log"] = [
        (*row, timestamp_at(heartbeat_batch_ids.index(row[-1]) // 3 * MINUTE))
        for row in tables["heartbeat_log"]
    ]
    tables["machine_status"] = [
        (
            name,
            timestamp_at(rng.choice([None, 2 * DAY + random_offset_ms(MINUTE, 15)])),
            rng.choice(EDGE_CASE_STATUSES),
        )
        for name in ["hot", "a", "a ", "", "once", "unknown", *rack_names]
    ]
    return tables

"""Builders for small test inputs. Times are millisecond offsets from `BASE_TIME`."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsekeep.model import ENVELOPE_SCHEMA, HEARTBEAT_SCHEMA, STATUS_SCHEMA

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
BASE_TIME_MS = int(BASE_TIME.timestamp()) * 1_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(offset_ms: float | None) -> datetime | None:
    return None if offset_ms is None else BASE_TIME + timedelta(milliseconds=offset_ms)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def heartbeats(
    spark: SparkSession, rows: Iterable[tuple[str | None, float]]
) -> DataFrame:
    return make_df(
        spark, [(timestamp_at(ms), name) for name, ms in rows], HEARTBEAT_SCHEMA
    )


def statuses(spark: SparkSession, changes: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark,
        [(name, timestamp_at(ms), status) for name, ms, status in changes],
        STATUS_SCHEMA,
    )


def make_heartbeat_body(name: str | None, offset_ms: float = 0) -> bytes:
    return json.dumps(
        {"machine_name": name, "machine_time": timestamp_at(offset_ms).isoformat()}
    ).encode()


def make_status_body(
    name: str | None, offset_ms: float | None, status: str | None
) -> bytes:
    change_time = None if offset_ms is None else timestamp_at(offset_ms).isoformat()
    fields = {
        "machine_name": name,
        "last_status_change_time": change_time,
        "status": status,
    }
    return json.dumps(fields).encode()


def make_envelopes(
    spark: SparkSession, batches: Iterable[Iterable[tuple[float, bytes]]]
) -> DataFrame:
    """Build a single-partition log from batches of (enqueue time, body)."""
    messages = [
        (timestamp_at(ms), body, batch_id)
        for batch_id, batch in enumerate(batches)
        for ms, body in batch
    ]
    return make_df(
        spark,
        [("0", n, *message) for n, message in enumerate(messages)],
        ENVELOPE_SCHEMA,
    )


def heartbeat_log(spark: SparkSession, batches: Iterable[Iterable[tuple]]) -> DataFrame:
    """Build a heartbeat log from batches of (machine name, enqueue time)."""
    return make_envelopes(
        spark,
        [[(ms, make_heartbeat_body(name, ms)) for name, ms in b] for b in batches],
    )


def status_log(
    spark: SparkSession, batches: Iterable[Iterable[tuple | bytes]]
) -> DataFrame:
    """Build a status log from batches of (machine name, change time, status) or raw bodies."""
    return make_envelopes(
        spark,
        [
            [(0, m if isinstance(m, bytes) else make_status_body(*m)) for m in b]
            for b in batches
        ],
    )

"""Map-side aggregation for stateful operators that Spark does not pre-aggregate."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

_BUFFER_BYTES = 64 * 1024 * 1024


def combine_in_task(
    df: DataFrame, keys: Sequence[str], extremes: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate each task's rows to roughly one per key before they are shuffled by key.

    `extremes` maps each value column to `min` or `max`. This mitigates skew: even a hot key
    with a third of a batch's rows sends only a few rows per task to its state partition.
    """
    projected_df = df.select(*keys, *extremes)
    combine = partial(
        _combine_batches, keys=list(keys), extremes=list(extremes.items())
    )
    return projected_df.mapInArrow(combine, projected_df.schema)


def _combine_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], extremes: list[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        combined = table.group_by(keys, use_threads=False).aggregate(extremes)
        yield from combined.rename_columns(table.column_names).to_batches()


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

"""Run Python functions over texts in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsekeep.llm.arrays import sizes_to_offsets
from pulsekeep.llm.columns import with_struct_fields

# Working memory is a small multiple of this size, or of the longest text, as texts are never split.
BLOCK_BYTES = 1024 * 1024

ColumnBatch = Mapping[str, Any] | pa.RecordBatch


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add the columns of `schema` to `df`, replacing existing columns with the same name.

    `func` receives one block of each input, the first of which must be the text column, and
    returns one value per row for each new column. All other columns stay in the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        blocks = (
            [array[block_slice] for array in arrays]
            for block_slice in _iter_block_slices(arrays[0], BLOCK_BYTES)
        )
        results = [to_record_batch(func(*block), arrow_schema) for block in blocks]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return with_struct_fields(df, F.arrow_udf(annotate_batch, struct_type)(*inputs))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map each block of `df` to rows of `schema`. `df` must have a `text` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in _iter_block_slices(batch["text"], block_bytes):
                yield from (
                    to_record_batch(result, arrow_schema)
                    for result in func(batch[block_slice])
                )

    return df.mapInArrow(map_batches, schema)


def to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch that matches `schema`."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()

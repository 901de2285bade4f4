"""Skew-resistant running aggregates that avoid sending all rows of a key to one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import bucket_index
from pulsekeep.primitives.joins import lookup, estimate_memory_bytes
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

# A table with no partition keys and at most this many rows is sorted in a single partition.
SINGLE_CHUNK_SETTING = "spark.pulsekeep.singleChunkRows"
DEFAULT_SINGLE_CHUNK_ROWS = 100_000

_RANGE_BLOCK_SIZE = 4_096


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` that can merge its own partial results: sum, min, max or product."""

    aggregate: Callable[[str], Column]
    value: Column | str


class RowCountChunking(NamedTuple):
    """Chunks of about `limit` rows, for when a fixed-width value range cannot bound the row count."""

    limit: int = 1_000_000


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: int | RowCountChunking,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding or following rows with the same key.

    Each entry of `before` and `after` becomes a column, which is null if there are no such rows.
    An integer `chunking` splits a key's rows into ranges of that width on the first `order` column,
    which must be a non-null integer; `RowCountChunking` splits them by row count. Each chunk is
    sorted independently and gets the aggregate of the other chunks from one carry row, so even
    for a hot key only one total per chunk is shuffled to a single task.
    """
    before, after = before or {}, after or {}
    agg_specs = {**before, **after}

    def apply_window_aggregates(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        *sort_prefix: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = window.orderBy(*sort_prefix, *order_cols)
        desc_window = window.orderBy(*sort_prefix, *map(F.desc, order_cols))
        return input_df.withColumns(
            {
                name: spec.aggregate(name).over(
                    asc_window if name in before else desc_window
                )
                for name, spec in agg_specs.items()
            }
        )

    values_df = df.withColumns(
        {name: _to_column(spec.value) for name, spec in agg_specs.items()}
    )
    if not keys:
        values_df, metrics = checkpoint_and_measure(values_df, count=F.count("*"))
        max_rows = df.sparkSession.conf.get(
            SINGLE_CHUNK_SETTING, str(DEFAULT_SINGLE_CHUNK_ROWS)
        )
        if metrics["count"] <= int(max_rows):
            return apply_window_aggregates(values_df, [], order)

    if isinstance(chunking, RowCountChunking):
        chunked_df = assign_chunks_by_row_count(values_df, keys, order, chunking.limit)
    else:
        chunked_df = values_df.withColumn(
            "_chunk", bucket_index(F.col(order[0]), chunking)
        )
    chunk_totals_df = chunked_df.groupBy(*keys, "_chunk").agg(
        *[spec.aggregate(name).alias(name) for name, spec in agg_specs.items()]
    )
    carry_df = apply_window_aggregates(chunk_totals_df, keys, ["_chunk"])
    is_data = F.col(order[0]).isNotNull()
    combined_df = chunked_df.unionByName(carry_df, allowMissingColumns=True)
    return (
        apply_window_aggregates(combined_df, [*keys, "_chunk"], order, is_data)
        .filter(is_data)
        .drop("_chunk")
    )


def assign_chunks_by_row_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_chunk: int
) -> DataFrame:
    """Add a `_chunk` ID that increases with the full `order`, about every `rows_per_chunk` rows of a key.

    Only keys with more than `rows_per_chunk` rows incur the range-partitioning shuffle.
    """
    df = checkpoint(df)
    hot_keys_df = df.groupBy(*keys).count().filter(F.col("count") > rows_per_chunk)
    hot_keys_df, metrics = checkpoint_and_measure(
        hot_keys_df, rows=F.sum("count"), bytes=estimate_memory_bytes(hot_keys_df)
    )
    if not metrics["rows"]:
        return df.withColumn("_chunk", F.lit(0))
    hot_keys_df = hot_keys_df.select(*keys)
    skewed_df, unskewed_df = (
        lookup(df, hot_keys_df, keys, how, metrics["bytes"]) for how in ("semi", "anti")
    )
    partitioned_df = skewed_df.repartitionByRange(
        -(-metrics["rows"] // rows_per_chunk), *keys, *order
    )
    chunked_df = checkpoint(partitioned_df.withColumn("_chunk", F.spark_partition_id()))
    return chunked_df.union(unskewed_df.withColumn("_chunk", F.lit(0)))


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from `first` to `last` inclusive, stored in `output_col`.

    The range is generated in blocks, so a very long range is never materialized as one array.
    """
    block_starts = F.when(
        first <= last, F.sequence(first, last, F.lit(_RANGE_BLOCK_SIZE))
    )
    block_values = F.sequence(
        "_block", F.least(F.col("_block") + (_RANGE_BLOCK_SIZE - 1), last)
    )
    blocks_df = df.withColumn("_block", F.explode(block_starts))
    return blocks_df.withColumn(output_col, F.explode(block_values)).drop("_block")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

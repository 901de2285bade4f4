"""Null-safe and skew-resistant join utilities."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekeep.session import get_shuffle_partitions
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.pulsekeep.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Join keys that account for more than this fraction of the rows are salted.
HOT_KEY_SHARE = 0.001

# Row size that `estimate_memory_bytes` assumes for a single numeric column.
_HASH_ENTRY_BYTES = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the join key columns of `left`."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Join large, possibly skewed `rows` to a flat lookup `table` with one or a few rows per key.

    Unless `table_bytes` gives an upper bound on its size, the table is checkpointed and measured.
    If it fits the broadcast limit, it is broadcast and `rows` is not shuffled. Otherwise both
    sides are shuffled and the hot keys of `rows` are salted. Detecting hot keys takes an extra
    pass, so set `costly_rows` to checkpoint `rows` instead of computing it twice.
    `how` is `inner`, `left`, `semi` or `anti`.
    """
    if table_bytes is None:
        table, metrics = checkpoint_and_measure(
            table, bytes=estimate_memory_bytes(table)
        )
        table_bytes = metrics["bytes"]
    if _fits_broadcast(rows.sparkSession, table_bytes):
        return null_safe_join(rows, F.broadcast(table), on, how)
    return _salted_join(checkpoint(rows) if costly_rows else rows, table, on, how)


def grid_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = 512
) -> DataFrame:
    """Inner-join on a many-to-many key that may be skewed on both sides. Each side is read twice.

    A hot key's cross product is split across tasks in tiles of about `tile_rows` by `tile_rows`.
    """
    sides = {"_rows": left, "_columns": right}
    keys_df = union_all(
        [side.select(on, F.lit(axis).alias("axis")) for axis, side in sides.items()]
    )
    tile_counts = [
        F.ceil(F.count_if(F.col("axis") == axis) / tile_rows).alias(axis)
        for axis in sides
    ]
    grids_df = keys_df.groupBy(on).agg(*tile_counts).filter(F.greatest(*sides) > 1)
    grids_df, metrics = checkpoint_and_measure(
        grids_df, bytes=estimate_memory_bytes(grids_df)
    )

    def salt_and_replicate(axis: str, other_axis: str) -> DataFrame:
        side_df = lookup(sides[axis], grids_df, [on], "left", metrics["bytes"]).fillna(
            1, list(sides)
        )
        tile_index = F.pmod(F.xxhash64(*sides[axis].columns), F.col(axis))
        salted_df = side_df.filter(F.col(other_axis) > 0).withColumn(axis, tile_index)
        return salted_df.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        )

    left_df = salt_and_replicate("_rows", "_columns")
    right_df = salt_and_replicate("_columns", "_rows")
    return left_df.join(right_df.hint("merge"), [on, *sides]).drop(*sides)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


def prefilter_by_keys(
    rows: DataFrame,
    filter_df: DataFrame,
    key: Sequence[Column | str],
    filter_row_count: int | None = None,
) -> DataFrame:
    """Shrink a later shuffle by dropping `rows` whose key is not in `filter_df`.

    This is a best-effort optimization that applies only if the key hashes can be broadcast, so
    non-matching rows may remain. If the keys in `filter_df` are mostly unique, pass
    `filter_row_count` to skip the pass that deduplicates and measures them.
    """
    key_hash = F.xxhash64(*key)
    spark = rows.sparkSession
    hashes_df = filter_df.select(key_hash.alias("_hash"))
    if filter_row_count is None or not _fits_broadcast(
        spark, filter_row_count * _HASH_ENTRY_BYTES
    ):
        hashes_df, metrics = checkpoint_and_measure(
            hashes_df.distinct(), bytes=estimate_memory_bytes(hashes_df)
        )
        if not _fits_broadcast(spark, metrics["bytes"]):
            return rows
    return rows.join(F.broadcast(hashes_df), key_hash == F.col("_hash"), "semi")


def estimate_memory_bytes(table: DataFrame) -> Column:
    """Return an aggregate giving an upper estimate of a flat table's size as a hash table."""
    fixed_bytes = F.lit(32 + 16 * len(table.columns)).cast("bigint")
    var_length_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (2 * F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_cols),
        fixed_bytes,
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*[F.col(key).cast(table.schema[key].dataType) for key in on])
    # freqItems finds every hot key in one pass with bounded memory; false positives are harmless.
    hot_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    num_salts = F.when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Salting by partition ID also distributes exact duplicate rows.
    salted_df = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")

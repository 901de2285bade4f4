"""Bitmap operations on mostly consecutive integers, such as sequence numbers or time slots.

Values are packed into 64-bit words during the scan. This deduplicates them, reduces shuffle
size by up to 64x, and distributes a hot key across its words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.primitives.joins import lookup
from pulsekeep.primitives.ordered import MergeableAggregate, add_running_aggregates

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT
_WORDS_PER_CHUNK = 1 << 16


def pack_into_bitmaps(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and `word`, with a `bits` bitmap of its values and any `aggregates`."""
    bit_position = F.col(value_col).bitwiseAND(_WORD_BITS - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    word_index = F.shiftright(value_col, _WORD_SHIFT).alias("word")
    return df.groupBy(*keys, word_index).agg(
        F.bit_or(bit_mask).alias("bits"), *aggregates
    )


def count_set_bits() -> Column:
    """Return an aggregate that counts the distinct values in `pack_into_bitmaps` output."""
    return F.sum(F.bit_count("bits"))


def add_dense_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank`, the zero-based dense rank of `value_col` per key, without sorting the input rows."""
    prefix_counts = {"earlier": MergeableAggregate(F.sum, F.bit_count("bits"))}
    bitmaps_df = add_running_aggregates(
        pack_into_bitmaps(df, keys, value_col),
        keys,
        ["word"],
        _WORDS_PER_CHUNK,
        prefix_counts,
    )
    indexed_df = df.withColumn("word", F.shiftright(value_col, _WORD_SHIFT))
    bit_position = F.col(value_col).bitwiseAND(_WORD_BITS - 1).cast("int")
    count_at_or_above = F.bit_count(
        F.call_function("shiftrightunsigned", F.col("bits"), bit_position)
    )
    rank = F.coalesce("earlier", F.lit(0)) + F.bit_count("bits") - count_at_or_above
    return lookup(indexed_df, bitmaps_df, [*keys, "word"]).select(
        *df.columns, rank.alias("rank")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's consecutive values as disjoint, inclusive ranges from `first` to `last`.

    Ranges are split at word boundaries, so two ranges may be adjacent.
    """
    bits, offset = F.col("bits"), F.col("offset")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    shifted_bits = F.call_function("shiftrightunsigned", bits, offset)
    # Adding 1 clears exactly the trailing set bits; on overflow, every set bit is trailing.
    incremented_bits = F.coalesce(F.try_add(shifted_bits, F.lit(1)), F.lit(0))
    run_length = F.bit_count(shifted_bits.bitwiseAND(F.bitwise_not(incremented_bits)))
    first_value = F.shiftleft("word", _WORD_SHIFT) + offset
    return (
        pack_into_bitmaps(df, keys, value_col)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.getbit(run_starts, offset) == 1)
        .select(
            *keys,
            first_value.alias("first"),
            (first_value + (run_length - 1)).alias("last")
        )
    )

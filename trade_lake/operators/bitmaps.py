"""Sets stored as bitmaps: tables of 64-bit words, up to 64 times smaller than a list of their members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from trade_lake.operators.joins import (
    COLUMN_BYTES,
    ROW_OVERHEAD_BYTES,
    SizedFrame,
    get_broadcast_limit,
    materialise_with_size,
)

WORD_BITS = 64


def get_word_and_bit(id_column: str) -> tuple[Column, Column]:
    """Return the word index and bit mask for an id."""
    return shiftright(id_column, 6), expr(
        f"shiftleft(1L, CAST({id_column} & 63 AS int))"
    )


def _build_bitmap_words(
    df: DataFrame, id_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    word_index, bit_mask = get_word_and_bit(id_column)
    return df.groupBy(*group_by, word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def build_id_bitmap(
    df: DataFrame, id_column: str, group_by: Sequence[str] = ()
) -> SizedFrame:
    """Build an exact bitmap of ids, optionally one per group. Dense ids take one bit each."""
    return materialise_with_size(_build_bitmap_words(df, id_column, group_by))


def flag_bitmap_members(
    df: DataFrame, id_column: str, bitmap: SizedFrame, flag_column: str
) -> DataFrame:
    """Set `flag_column` to whether each row's id is in a bitmap from `build_id_bitmap`.

    The ids in `df` are unique, so at most 64 rows share a join key and the join is not skewed.
    """
    word_index, bit_mask = get_word_and_bit(id_column)
    bitmap_df = (
        broadcast(bitmap.rows)
        if bitmap.fits_broadcast
        else bitmap.rows.hint("shuffle_hash")
    )
    is_member = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return (
        df.join(bitmap_df, word_index == col("_word"), "left")
        .withColumn(flag_column, is_member)
        .drop("_word", "_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_bits: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys_df` and rows whose key is not.

    The keys in `keys_df` are hashed into a Bloom filter capped by the broadcast limit and `max_bits`. The false
    positive rate grows with the number of keys, so this is only a prefilter for a subsequent exact match.
    """
    max_words = max(
        get_broadcast_limit(df.sparkSession) // (ROW_OVERHEAD_BYTES + 2 * COLUMN_BYTES),
        1,
    )
    broadcast_bits = WORD_BITS * max_words
    bit_index = pmod(
        xxhash64(*keys), lit(min(broadcast_bits, max_bits or broadcast_bits))
    )
    word_index, bit_mask = get_word_and_bit("_slot")
    bitmap_df = broadcast(
        _build_bitmap_words(keys_df.withColumn("_slot", bit_index), "_slot")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    hashed_df = df.withColumn("_slot", bit_index)
    return hashed_df.join(bitmap_df, is_set, "semi").drop("_slot"), hashed_df.join(
        bitmap_df, is_set, "anti"
    ).drop("_slot")

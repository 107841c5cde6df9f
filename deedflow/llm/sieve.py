"""Bloom filter pre-filtering, to avoid shuffling long texts in a join where few rows match.

The other side's join keys go into a blocked Bloom filter (Putze et al., 2007), which needs one or two bytes per key
rather than about a hundred per row. The filter is a DataFrame with one row per block, so Spark builds and probes it natively.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from deedflow.scaling.joins import fits_broadcast, equi_join, salted_join
from deedflow.settings import MAX_BROADCAST_BYTES

_WORDS_PER_BLOCK = 8
# A block's words and index, plus the per-row broadcast overhead.
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 1) + 32
# Target and maximum keys per block, with false positive rates of about 1 in 1,000 and 1 in 7 respectively.
_USUAL_KEYS, _MOST_KEYS = 32, 96


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may appear in ``keys_df`` and rows whose keys definitely do not.

    ``df`` is not shuffled, and key comparison is null-safe. ``keys_df`` is read twice, so it should be materialized. The
    filter is sized from its row count and capped at the broadcast limit. If there are too many keys to fit, or the key
    types differ between the two sides and would hash differently, all rows are returned in the first DataFrame.
    """
    num_keys = keys_df.count()
    num_blocks = min(
        math.ceil((num_keys + 1) / _USUAL_KEYS),
        MAX_BROADCAST_BYTES.of(df.sparkSession) // _BLOCK_BYTES,
    )
    if (
        num_keys >= num_blocks * _MOST_KEYS
        or df.select(*keys).dtypes != keys_df.toDF(*keys).dtypes
    ):
        return df, df.limit(0)

    block, masks = _compute_bit_positions(keys_df.columns, num_blocks)
    words = array(*map(bit_or, masks)).alias("words")
    bloom_df = broadcast(keys_df.groupBy(block.alias("block")).agg(words))
    block, masks = _compute_bit_positions(keys, num_blocks)
    conditions = [
        block == bloom_df["block"],
        *(
            bloom_df["words"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(masks)
        ),
    ]
    return df.join(bloom_df, conditions, "left_semi"), df.join(
        bloom_df, conditions, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized ``lookup_df``. If it is too large to broadcast, shuffle only rows that pass the filter."""
    if fits_broadcast(lookup_df):
        return equi_join(df, broadcast(lookup_df), keys, "inner")
    candidates_df, _ = split_by_bloom_filter(df, keys, lookup_df.select(*keys))
    return salted_join(candidates_df, lookup_df, keys, "inner", spread_by=spread_by)


def _compute_bit_positions(
    keys: Sequence[str], num_blocks: int
) -> tuple[Column, list[Column]]:
    """Return a key's block index and a single-bit mask for each word of that block."""
    offsets = (
        shiftright(xxhash64(*keys, lit(1)), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    ]
    return pmod(xxhash64(*keys), lit(num_blocks)), masks

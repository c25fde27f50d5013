"""A Bloom filter for pruning rows with no possible key match before a shuffle.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key sets one bit in each
of the eight words of one block. The filter is therefore a small table with one row per block, built
by an aggregation and applied by one broadcast join, all in compiled code.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Cap the filter at 128 MB. Beyond that, more keys raise the false positive rate, and the filter is
# skipped once the rate would reach about one third.
MAX_BLOCKS = 1 << 21
MIN_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` and those that definitely do not.

    ``n_keys`` is the approximate number of keys. Matching is null-safe, and the rows are neither
    shuffled nor duplicated.
    """
    n_blocks = min(max(1, math.ceil(n_keys * BITS_PER_KEY / BLOCK_BITS)), MAX_BLOCKS)
    if n_blocks * BLOCK_BITS < n_keys * MIN_BITS_PER_KEY:
        return rows, rows.limit(0)
    # Cast to a common schema, since equal numbers only hash the same if their types match.
    common_schema = rows.select(*keys.columns).union(keys).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )

    def with_hash_columns(df: DataFrame) -> DataFrame:
        block = F.pmod(key_hash, F.lit(n_blocks))
        bits = F.xxhash64(key_hash)
        return df.withColumns({"_block": block, "_bits": bits})

    masks = (
        F.bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(WORD_COLUMNS)
    )
    bloom_filter = (
        with_hash_columns(keys)
        .groupBy(F.col("_block").alias("_filled_block"))
        .agg(*masks)
    )
    bit_checks = [
        F.col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(WORD_COLUMNS)
    ]
    join_condition = [F.expr("_block = _filled_block"), *bit_checks]
    splits = (
        with_hash_columns(rows).join(F.broadcast(bloom_filter), join_condition, how)
        for how in ("semi", "anti")
    )
    return tuple(split.drop("_block", "_bits") for split in splits)


def _bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))"
    )

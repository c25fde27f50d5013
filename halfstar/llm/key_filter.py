"""Bitmap pre-filter that avoids shuffling large rows whose join key cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most 2**19 words (33 million bits), regardless of the number of keys.
WORD_ADDRESS_BITS = 19


def split_by_key_filter(
    df: DataFrame, key_col: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    ``keys_df`` has one column, which must have the same type as ``key_col``. Null is treated as an
    ordinary key. ``df`` is not shuffled. The false positive rate grows with the number of keys.
    """
    word, bit = _hash_to_bit_address(keys_df[0])
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap_df = F.broadcast(keys_df.groupBy(word.alias("word")).agg(mask.alias("mask")))
    word, bit = _hash_to_bit_address(df[key_col])
    is_set = (word == bitmap_df["word"]) & (F.bit_get(bitmap_df["mask"], bit) == 1)
    return df.join(bitmap_df, is_set, "semi"), df.join(bitmap_df, is_set, "anti")


def join_sparse(df: DataFrame, lookup_df: DataFrame, key_col: str) -> DataFrame:
    """Inner join ``df`` to a materialized table that matches few of its rows.

    Because the table is materialized, the join's shuffles are not shared with other operators, so
    Spark can split a skewed key.
    """
    candidates_df, _ = split_by_key_filter(df, key_col, lookup_df.select(key_col))
    return candidates_df.join(lookup_df, key_col)


def _hash_to_bit_address(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    return F.shiftrightunsigned(key_hash, 64 - WORD_ADDRESS_BITS), key_hash.bitwiseAND(
        63
    ).cast("int")

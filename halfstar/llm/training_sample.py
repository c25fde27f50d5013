"""Deterministic, size-bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.texts import ROW_OVERHEAD_BYTES

TIERS_PER_HALVING = 64
OVERSIZE_TIER = 1


def text_bytes(text: Column | str) -> Column:
    """Return a document's size for the sampling budget: text bytes plus per-row overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES


def sample_by_byte_budget(df: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample up to ``bytes_per_label`` per label from rows with ``key``, ``label`` and ``n_bytes``.

    Rows are assigned by key hash to tiers of geometrically decreasing size. Whole tiers are
    included, smallest first, while they fit, so the budget holds at any table size without sorting
    rows. A label that fits is kept in full, and a document larger than the budget is skipped.
    A label that would otherwise get no rows falls back to its shortest document.
    """
    key_hash = F.xxhash64("key")
    uniform = (F.shiftrightunsigned(key_hash, 11) + 1) / 2.0**53
    tier = F.when(
        F.col("n_bytes") <= bytes_per_label,
        F.floor(F.log2(uniform) * TIERS_PER_HALVING),
    )
    length_rank = F.shiftleft(F.col("n_bytes").cast("long"), 31) + F.shiftrightunsigned(
        key_hash, 33
    )
    tiered_df = df.withColumns(
        {"tier": tier.otherwise(OVERSIZE_TIER), "length_rank": length_rank}
    )
    cutoffs_df = (
        tiered_df.groupBy("label", "tier")
        .agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("length_rank").alias("length_rank")
        )
        .withColumn(
            "so_far", F.sum("n_bytes").over(Window.partitionBy("label").orderBy("tier"))
        )
        .groupBy("label")
        .agg(
            F.max(F.when(F.col("so_far") <= bytes_per_label, F.col("tier"))).alias(
                "last_tier"
            ),
            F.min("length_rank").alias("shortest"),
        )
    )
    # The cutoffs have one row per class, so they are safe to broadcast.
    joined_df = tiered_df.join(F.broadcast(cutoffs_df), "label")
    return joined_df.where(
        "coalesce(tier <= last_tier, length_rank = shortest)"
    ).select(df.columns)

"""K-core filtering: the largest subset in which every user and movie has enough ratings."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import LookupTable, lookup_all, semi_join
from halfstar.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    scratch_shelf,
)


def mark_k_core(df: DataFrame, min_counts: Mapping[str, int]) -> DataFrame:
    """Add an ``in_core`` flag that marks the rows in the k-core.

    ``min_counts`` maps two key columns, which must not contain nulls, to minimum row counts. The
    k-core is the largest subset of rows in which every key value present meets its minimum.
    Duplicate rows are counted, and the k-core may be empty.
    """
    with scratch_scope(df.sparkSession) as retain:
        core_ids_df = retain(
            _find_k_core_ids(materialize(df.select(*min_counts)), min_counts)
        )
    flags = {key: f"_dense_{key}" for key in min_counts}
    lookups = [
        LookupTable(core_ids_df.selectExpr(key, f"true AS {flags[key]}").dropna(), key)
        for key in min_counts
    ]
    in_core = F.expr(" AND ".join(f"{flag} IS NOT NULL" for flag in flags.values()))
    return lookup_all(df, lookups).withColumn("in_core", in_core).drop(*flags.values())


def _find_k_core_ids(pairs_df: DataFrame, min_counts: Mapping[str, int]) -> DataFrame:
    """Return one row per k-core id, with the id in its own key column and the other column null.

    Each iteration prunes all ids below their minimum count, so the longest cascade of removals
    determines the number of iterations. An iteration's counts are freed as soon as the next ones
    are materialized.
    """
    first_key, second_key = min_counts
    counts_df = pairs_df.groupingSets(
        [[first_key], [second_key]], first_key, second_key
    ).agg(F.count("*").alias("n"))
    is_low_support = F.col("n") < F.when(
        F.isnull(second_key), min_counts[first_key]
    ).otherwise(min_counts[second_key])
    with ExitStack() as iteration_cleanup:
        while True:
            with iteration_cleanup.pop_all():
                support_df, metrics = materialize_with_metrics(
                    counts_df.withColumn("is_thin", is_low_support),
                    store=iteration_cleanup.enter_context(
                        scratch_shelf(pairs_df.sparkSession)
                    ),
                    n_thin="count_if(is_thin)",
                )
            if not metrics["n_thin"]:
                return materialize(support_df.select(first_key, second_key))
            counts_df = _prune_low_support_ids(support_df, pairs_df)


def _prune_low_support_ids(support_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Drop the low-support ids and subtract their rows from the counts of the remaining ids.

    The pairs are only filtered, never fully shuffled or rewritten: if a row's other id was pruned
    earlier, it has no count left to decrement.
    """
    keys = pairs_df.columns
    deltas_df = support_df.where("NOT is_thin").selectExpr(
        *keys, "n", "true AS is_left"
    )
    for key in keys:
        pruned_df = semi_join(
            pairs_df, support_df.where("is_thin").select(key).dropna()
        )
        deltas_df = deltas_df.union(
            pruned_df.withColumn(key, F.lit(None)).selectExpr("*", "-1", "false")
        )
    counts_df = deltas_df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("is_left").alias("is_left")
    )
    return counts_df.where("is_left").drop("is_left")

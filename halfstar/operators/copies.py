"""Number duplicate rows without shuffling a whole group to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

COPIES_PER_RUN = 50_000


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``copy_no``, a zero-based index within each group of identical rows.

    Groups are counted and then exploded back into rows. Large groups are first split into chunks
    that are distributed across the cluster. The result does not depend on the order or
    partitioning of the input.
    """
    columns = rows.columns
    groups_df = materialize(
        rows.groupBy(*columns).agg((F.count("*") - 1).alias("_last"))
    )
    is_small_group = F.col("_last") < COPIES_PER_RUN
    chunk_starts = F.explode(F.sequence(F.lit(0), "_last", F.lit(COPIES_PER_RUN)))
    large_group_chunks_df = groups_df.where(~is_small_group).withColumn(
        "_first", chunk_starts
    )
    chunks_df = groups_df.where(is_small_group).selectExpr("*", "0L AS _first")
    if not large_group_chunks_df.isEmpty():
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        chunks_df = chunks_df.unionByName(
            large_group_chunks_df.repartition(n_partitions, *columns, "_first")
        )
    copy_numbers = F.sequence(
        "_first", F.least("_last", F.col("_first") + (COPIES_PER_RUN - 1))
    )
    return chunks_df.select(*columns, F.explode(copy_numbers).alias("copy_no"))

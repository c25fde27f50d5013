"""Exact ranks, order statistics and top-N queries that avoid a single-partition global sort."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize

# Maximum number of distinct values to collect and search on the driver.
MAX_LOCAL_VALUES = 100_000
MIN_RANGE_PARTITIONS = 16


class PositionedValue(NamedTuple):
    """The value at a sorted position, which is duplicate ``copy_no`` of ``copies`` equal rows."""

    value: Row
    copy_no: int
    copies: int


class SortedValues:
    """Positional index over a DataFrame's rows, sorted ascending by all columns.

    Rows are first aggregated to distinct values and counts. Small results are searched on the
    driver. Larger ones are range-partitioned, and only the partition containing the requested
    position is searched. Nulls are allowed only where earlier columns already determine the order.
    """

    def __init__(self, counts: DataFrame) -> None:
        """Index distinct rows and their ``copies`` counts. The input should be cheap to rescan."""
        self._ranges = None
        self._opened: dict[int, SortedValues] = {}
        entries = counts.take(MAX_LOCAL_VALUES + 1)
        if len(entries) > MAX_LOCAL_VALUES:
            sort_cols = [name for name in counts.columns if name != "copies"]
            self._ranges = _materialize_range_partitions(counts, sort_cols)
            entries = (
                self._ranges.groupBy("_range")
                .agg(F.sum("copies").alias("copies"))
                .collect()
            )
        self._parts = sorted(entries)
        self._ends = list(
            accumulate((entry.copies for entry in self._parts), initial=0)
        )
        self.size = self._ends[-1]

    @classmethod
    def of(cls, rows: DataFrame) -> "SortedValues":
        """Build an index from unaggregated rows, scanning the input once."""
        return cls(
            materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")))
        )

    def at(self, position: int) -> PositionedValue:
        """Return the row at a 1-based position."""
        if not 1 <= position <= self.size:
            raise IndexError(f"position {position} is outside 1..{self.size}")
        index = bisect_left(self._ends, position) - 1
        entry = self._parts[index]
        offset = position - self._ends[index]
        if self._ranges is None:
            return PositionedValue(entry, offset, entry.copies)
        if index not in self._opened:
            partition = self._ranges.where(F.col("_range") == entry["_range"])
            self._opened[index] = SortedValues(partition.drop("_range"))
        return self._opened[index].at(offset)

    def quantile(self, share: float) -> tuple[float, int]:
        """Return a single column's linearly interpolated quantile and the count of rows <= it."""
        position = 1 + share * (self.size - 1)
        lower = self.at(math.floor(position))
        upper = self.at(math.ceil(position))
        low, high = lower.value[0], upper.value[0]
        cumulative_count = math.floor(position) + lower.copies - lower.copy_no
        return low + (position % 1) * (high - low), cumulative_count


def with_position(
    rows: DataFrame, sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Materialize the rows with a 0-based global index: range partition offset plus local index."""
    partitioned = _materialize_range_partitions(rows, sort_cols)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)), "_range").cast("bigint")
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*sort_cols)) - 1
    )
    return materialize(
        partitioned.withColumn(output_col, offset + local_index).drop("_range")
    )


def top_with_ties(rows: DataFrame, sort_col: str, places: int) -> DataFrame:
    """Add ``rank`` by descending ``sort_col`` and keep rows ranked ``places`` or better.

    Only the top values are gathered in a single task. Each row then looks up its rank among them,
    so this scales to any number of ties.
    """
    top_rows = rows.select(sort_col).orderBy(F.desc(sort_col)).limit(places)
    top_values = top_rows.agg(
        F.sort_array(F.collect_list(sort_col), asc=False)
    ).scalar()
    rank = F.array_position(top_values, F.col(sort_col)).cast("int")
    return rows.withColumn("rank", rank).where(F.col("rank") > 0)


def with_count_rank(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank materialized rows by descending count, with gaps after ties as in SQL ``RANK``.

    The unpartitioned window covers only the distinct counts. Counts that sum to n have fewer than
    sqrt(2n) distinct values.
    """
    tie_counts = rows.groupBy(count_col).agg(F.count("*").alias("_tied"))
    n_preceding = F.sum("_tied").over(Window.orderBy(F.desc(count_col))) - F.col(
        "_tied"
    )
    return lookup(
        rows,
        tie_counts.select(count_col, (n_preceding + 1).alias(output_col)),
        count_col,
    )


def top_per_group(
    rows: DataFrame, group_col: str, sort_cols: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first ``places`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_cols))
    return rows.withColumn("rank", rank).where(F.col("rank") <= places)


def _materialize_range_partitions(
    rows: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    n_partitions = max(get_shuffle_partitions(rows.sparkSession), MIN_RANGE_PARTITIONS)
    partitioned = rows.repartitionByRange(n_partitions, *sort_cols)
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))

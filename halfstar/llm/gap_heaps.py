"""Per-cluster min-heaps of vectors, materialized as sorted runs because they do not fit in memory.

This is the layout of an external priority queue (Sanders, 1999). A push writes a run sorted by
cluster and key. A pop reads the head of every run with a predicate pushed down to the Parquet
reader, which skips the remaining pages. Entries that stay in a heap are neither read nor written.

A key is an entry's gap plus its cluster's drift at push time. Drift only increases, so the order
within a heap never changes, and the live entries are those whose key is above the drift.
"""

from contextlib import ExitStack
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double_array
from halfstar.sources.workspace import materialize_with_metrics, scratch_shelf

# Compact the runs once the ratio of stored entries (including popped ones) to live entries reaches
# this value. A run that holds all live entries replaces the earlier runs.
MAX_STORED_TO_LIVE_RATIO = 2
# Maximum key ranges pushed down to a scan; with more clusters, adjacent clusters share a range.
MAX_PUSHED_RANGES = 32


class GapHeaps:
    """Per-cluster min-heaps of rows whose ``key`` is above the ``drift`` of their ``cluster``."""

    def __init__(self, n_clusters: int) -> None:
        self.drift = np.zeros(n_clusters)
        self.n_pushed: list[int] = []
        self._runs: list[DataFrame] = []
        self._shelves = ExitStack()
        self._n_stored = 0
        self._n_files = 0

    def push(self, entries_df: DataFrame) -> DataFrame:
        """Insert the initial entries, or reinsert all popped entries.

        Rows with a null key are returned instead of being added to a heap. This lets the pass that
        computes the entries emit its aggregates alongside them.
        """
        should_compact = (
            bool(self._runs)
            and self._n_stored >= MAX_STORED_TO_LIVE_RATIO * self.n_pushed[0]
        )
        run_df = entries_df.withColumn("is_pushed", F.lit(True))
        if should_compact:
            run_df = run_df.unionByName(
                self.entries().withColumn("is_pushed", F.lit(False))
            )
        if self._runs:
            run_df = run_df.coalesce(self._n_files)
        with ExitStack() as stack:
            stored_df, metrics = materialize_with_metrics(
                run_df.sortWithinPartitions("cluster", "key"),
                store=stack.enter_context(scratch_shelf(run_df.sparkSession)),
                n_stored="count(key)",
                n_pushed="count_if(is_pushed AND key IS NOT NULL)",
            )
            self.n_pushed.append(metrics["n_pushed"])
            if metrics["n_stored"] == self.n_pushed[0]:
                self.close()
            self._shelves.push(stack.pop_all())
        self._runs.append(stored_df.drop("is_pushed"))
        self._n_stored += metrics["n_stored"]
        self._n_files = self._n_files or max(1, len(stored_df.inputFiles()))
        return stored_df.where("key IS NULL")

    def pop_expired(self, drift_delta: np.ndarray) -> DataFrame:
        """Increase each cluster's drift and pop the entries whose key no longer exceeds it."""
        prev_drift, self.drift = self.drift, self.drift + drift_delta
        cluster_groups = np.array_split(
            np.arange(len(prev_drift)), min(len(prev_drift), MAX_PUSHED_RANGES)
        )
        range_filter = " OR ".join(
            f"(cluster >= {group[0]} AND cluster <= {group[-1]}"
            f" AND key > {prev_drift[group].min()}D AND key <= {self.drift[group].max()}D)"
            for group in cluster_groups
        )
        return (
            self._stored()
            .where(range_filter)
            .where(_is_above_drift(prev_drift) & ~_is_above_drift(self.drift))
        )

    def entries(self) -> DataFrame:
        """Return all live entries."""
        return self._stored().where(_is_above_drift(self.drift))

    def close(self) -> None:
        """Release the storage of all runs."""
        self._shelves.close()
        self._runs, self._n_stored = [], 0

    def _stored(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._runs)


def _is_above_drift(drift: np.ndarray) -> Column:
    return F.col("key") > double_array(drift)[F.col("cluster")]

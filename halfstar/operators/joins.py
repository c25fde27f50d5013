"""Skew-resistant joins between a large table and keyed lookup tables."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import compress, groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.bloom import split_by_bloom_filter
from halfstar.session import (
    SHUFFLE_PARTITIONS_KEY,
    run_concurrently,
    estimated_bytes,
    get_shuffle_partitions,
)
from halfstar.sources.workspace import materialize, materialize_with_metrics

# Hot keys are detected from a sample. A key that the sample misses is joined unsalted, so sampling
# affects a join's partition balance but never its result.
HOT_KEY_SAMPLE_FRACTION = 0.02
MIN_SALTS = 128

# Number of narrow rows that a task can sort without spilling.
ROWS_PER_TASK = 1_000_000

SALT_COLUMN = "_salt"
# Bucketed tables store their salt in this column, and their hot keys in its metadata.
BUCKET_SALT_COLUMN = "_bucket_salt"


@dataclass(frozen=True)
class LookupTable:
    """A lookup table, its join keys, and whether the join uses null-safe equality."""

    table: DataFrame
    on: str | Sequence[str]
    match_nulls: bool = False

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)


@dataclass(frozen=True)
class SaltingSpec:
    """The join keys, the hashes of their ``hot`` values, and the number of salts per hot value."""

    keys: list[str]
    hot: list[int]
    n_salts: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
    ) -> Self:
        """Return the spec saved with ``rows`` for these keys, or else infer one from a sample."""
        for saved_spec in cls.saved_with(rows):
            if saved_spec.keys == list(keys):
                return saved_spec
        n_partitions = n_partitions or get_join_partition_count(rows)
        return cls(
            list(keys), hot_keys(rows, keys, n_partitions), max(n_partitions, MIN_SALTS)
        )

    @classmethod
    def saved_with(cls, rows: DataFrame) -> list[Self]:
        """Return the specs saved with a bucketed table, starting with that of the bucket key."""
        if BUCKET_SALT_COLUMN not in rows.columns:
            return []
        return [
            cls(**spec)
            for spec in json.loads(rows.schema[BUCKET_SALT_COLUMN].metadata["saltings"])
        ]

    def salted(self, rows: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        # Unlike a random salt, this one stays the same when a task is retried. It includes the
        # input partition id so that duplicate rows are spread out too.
        id_columns = [column for column, dtype in rows.dtypes if dtype == "bigint"]
        return rows.withColumn(
            salt_column,
            F.pmod(F.hash(F.spark_partition_id(), *id_columns), self._spread()),
        )

    def join(
        self,
        salted_df: DataFrame,
        lookup_table: LookupTable,
        salt_column: str = SALT_COLUMN,
    ) -> DataFrame:
        """Left-join a lookup table, replicating its hot-key rows once per salt."""
        # Hashes depend on the data type, so both sides need the same key types to agree on hot keys.
        key_casts = {
            key: F.col(key).cast(salted_df.schema[key].dataType) for key in self.keys
        }
        all_salts = F.explode(F.sequence(F.lit(0), self._spread() - 1))
        table = lookup_table.table.withColumns(key_casts).withColumn(
            salt_column, all_salts
        )
        return _join(
            salted_df,
            table,
            [*self.keys, salt_column],
            lookup_table.match_nulls,
            "left",
        )

    def _spread(self) -> Column:
        return F.when(F.xxhash64(*self.keys).isin(self.hot), self.n_salts).otherwise(1)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's underlying files are within the session's broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join a single lookup table; see :func:`lookup_all`."""
    return lookup_all(rows, [LookupTable(table, on, match_nulls)])


def lookup_all(
    rows: DataFrame, lookups: Sequence[LookupTable], n_tasks: int | None = None
) -> DataFrame:
    """Left-join lookup tables to ``rows``, adding their non-key columns.

    A lookup table within the broadcast threshold is broadcast. A larger one uses a shuffle join, in
    which each hot key is salted across all partitions and its lookup rows are replicated to match.
    Consecutive lookups on the same key share one shuffle of ``rows``. If ``rows`` is bucketed by a
    lookup's key, that join does not shuffle it, unless an earlier lookup has repartitioned it. Each
    shuffle of ``rows`` uses at least ``n_tasks`` tasks, regardless of the session's settings; see
    :func:`estimate_task_count`. A lookup may join on a column added by an earlier lookup.
    """

    def get_salting_spec(keys: Sequence[str]) -> SaltingSpec:
        missing_keys = set(keys) - set(rows.columns)
        upstream_lookups = [
            side
            for side in lookups
            if missing_keys & (set(side.table.columns) - set(side.keys))
        ]
        return SaltingSpec.of(
            lookup_all(rows, upstream_lookups) if upstream_lookups else rows,
            keys,
            n_tasks,
        )

    is_large = [not fits_broadcast(side.table) for side in lookups]
    shuffle_keys = list({tuple(side.keys) for side in compress(lookups, is_large)})
    salting_jobs = [partial(get_salting_spec, keys) for keys in shuffle_keys]
    saltings = dict(
        zip(shuffle_keys, run_concurrently(rows.sparkSession, salting_jobs))
    )
    for keys, lookup_group in groupby(
        zip(lookups, is_large), key=lambda pair: tuple(pair[0].keys)
    ):
        salting, salt_column = saltings.get(keys), None
        if salting and salting in SaltingSpec.saved_with(rows)[:1]:
            salt_column = BUCKET_SALT_COLUMN
        elif salting and salting.hot:
            rows, salt_column = salting.salted(rows), SALT_COLUMN
        if salting and n_tasks and salt_column != BUCKET_SALT_COLUMN:
            rows = rows.repartition(n_tasks, *keys, *filter(None, [salt_column]))
        for side, must_shuffle in lookup_group:
            if must_shuffle and salt_column:
                rows = salting.join(rows, side, salt_column)
            else:
                table = side.table if must_shuffle else F.broadcast(side.table)
                rows = _join(rows, table, keys, side.match_nulls, "left")
        if salt_column == SALT_COLUMN:
            rows = rows.drop(SALT_COLUMN)
    return rows


@contextmanager
def laid_out(table: DataFrame, n_partitions: int, *keys: str) -> Iterator[DataFrame]:
    """Cache a table partitioned and sorted by ``keys``, so that joins on them do not shuffle it.

    The cache keeps its lineage, so partitions lost with an executor are recomputed.
    """
    cached_df = (
        table.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # The planner only uses a cache's partitioning and sort order once it is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def repeated_lookups(rows: DataFrame) -> Iterator[Callable[[LookupTable], DataFrame]]:
    """Yield a reusable function that left-joins a lookup table to the same materialized rows.

    The first time a join key is used with a large lookup table, its hot values are detected and the
    rows are salted, partitioned by that key and cached. Later joins shuffle only the lookup table.
    """

    @cache
    def get_salted_rows(*keys: str) -> tuple[DataFrame, SaltingSpec]:
        salting = SaltingSpec.of(rows, keys)
        cache_context = laid_out(
            salting.salted(rows), get_join_partition_count(rows), *keys, SALT_COLUMN
        )
        return cleanup.enter_context(cache_context), salting

    def join(lookup_table: LookupTable) -> DataFrame:
        if fits_broadcast(lookup_table.table):
            return lookup_all(rows, [lookup_table])
        cached_df, salting = get_salted_rows(*lookup_table.keys)
        return salting.join(cached_df, lookup_table).drop(SALT_COLUMN)

    with ExitStack() as cleanup:
        yield join


def hot_keys(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> list[int]:
    """Return the hashes of all keys that would each fill at least half a partition."""
    max_hot_keys = 2 * (n_partitions or get_join_partition_count(rows))
    sample_df = rows.select(F.xxhash64(*keys).alias("key")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    top_counts = (
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    if not top_counts:
        return []
    threshold = top_counts[0]["count"] / max_hot_keys
    return [key for key, count in top_counts if key is not None and count >= threshold]


def semi_join(
    rows: DataFrame,
    keys: DataFrame,
    *,
    match_nulls: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Semi-join on all columns of ``keys``, shuffling very few unmatched rows.

    A key set within the broadcast threshold is broadcast. A larger one is used to build a Bloom
    filter, and only the rows that pass the filter enter the shuffle join. With ``distinct``, rows
    are deduplicated before that join, so that hot keys do not skew it.
    """
    key_columns = keys.columns
    keys_df = keys.distinct()
    if not fits_broadcast(keys_df):
        keys_df, metrics = materialize_with_metrics(keys_df, n_keys="count(*)")
        if not fits_broadcast(keys_df):
            candidates_df, _ = split_by_bloom_filter(rows, keys_df, **metrics)
            candidates_df = candidates_df.distinct() if distinct else candidates_df
            return _join(candidates_df, keys_df, key_columns, match_nulls, "semi")
    matched_df = _join(rows, F.broadcast(keys_df), key_columns, match_nulls, "semi")
    return matched_df.distinct() if distinct else matched_df


def anti_join(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Null-safe anti-join on all columns of ``keys``, a materialized table of about ``n_keys`` rows.

    This is lazy and triggers no Spark job. A key set within the broadcast threshold is broadcast.
    For a larger one, the rows ruled out by its Bloom filter bypass the shuffle.
    """
    if fits_broadcast(keys):
        return _join(rows, F.broadcast(keys), keys.columns, True, "anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys, n_keys)
    return unmatched_df.union(_join(candidates_df, keys, keys.columns, True, "anti"))


def flag_existing_keys(
    rows: DataFrame,
    other: DataFrame,
    *,
    match_nulls: bool = False,
    **flags: str | Sequence[str],
) -> DataFrame:
    """Add boolean columns indicating whether each row's key exists in ``other``.

    Each keyword argument maps a new column name to its key columns. Filtering on such a column is a
    semi-join or an anti-join that preserves duplicate rows and tolerates hot keys on both sides.
    The larger table is filtered by the keys of the smaller one before any shuffle.
    """

    def build_flag_lookup(flag: str) -> LookupTable:
        keys = LookupTable(other, flags[flag]).keys
        smaller_df, larger_df = sorted(
            [rows.select(*keys), other.select(*keys)], key=estimated_bytes
        )
        shared_keys_df = semi_join(
            larger_df, smaller_df, match_nulls=match_nulls, distinct=True
        )
        return LookupTable(
            materialize(shared_keys_df.withColumn(flag, F.lit(True))), keys, match_nulls
        )

    lookups = run_concurrently(
        rows.sparkSession, [partial(build_flag_lookup, flag) for flag in flags]
    )
    return lookup_all(rows, lookups).fillna(False, subset=list(flags))


def anti_join_on_shared_columns(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows with no match in ``other`` on all shared columns, using null-safe equality."""
    shared_columns = [name for name in rows.columns if name in other.columns]
    flagged_df = flag_existing_keys(
        rows, other, match_nulls=True, _known=shared_columns
    )
    return flagged_df.where(~F.col("_known")).drop("_known")


def estimate_task_count(rows: DataFrame, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that keeps the cores busy and bounds the rows per task."""
    spark = rows.sparkSession
    n_cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return n_cores * max(1, math.ceil(n_rows / ROWS_PER_TASK / n_cores))


def get_join_partition_count(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for a join of these rows."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], match_nulls: bool, how: str
) -> DataFrame:
    key_aliases = {key: f"_side_{key}" for key in keys}

    def build_join_condition(key: str) -> Column:
        return F.expr(f"`{key}` {'<=>' if match_nulls else '='} `{key_aliases[key]}`")

    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases),
        [build_join_condition(key) for key in keys],
        how,
    )
    return joined_df.drop(*key_aliases.values())

"""Compute movie and user effects for a whole penalty grid with one shuffle of the ratings.

A movie's effect at any penalty depends only on its rating count and sum. These are joined to each
rating, the ratings are partitioned into blocks by user, and each task evaluates the grid locally
with NumPy. The user effects, which would be many times larger than the ratings, are never
materialized or shuffled.

Rows of heavy users, who are too large for a block, stay in their existing partitions. Spark
pre-aggregates those users' totals, and the tasks read them instead of computing them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.buckets import bucket_columns
from halfstar.operators.features import parse_movie_attributes
from halfstar.operators.joins import fits_broadcast, lookup
from halfstar.operators.vectors import lists_to_matrix
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.sources.workspace import materialize, materialize_with_metrics

# Fold ID for rows that are used only for training.
TRAIN_ONLY_FOLD = -1

BLOCK_ROWS = 400_000

# A user is heavy if a sample suggests that they would fill a quarter of a block.
HEAVY_USER_BLOCK_FRACTION = 0.25
HEAVY_USER_SAMPLE_ROWS = 200


@dataclass(frozen=True)
class Trials:
    """Ratings prepared for trials; trial k tests on ``fold`` k and trains on all other rows.

    ``with_totals`` is ``rows`` joined with each movie's training count and sum for every trial.
    """

    rows: DataFrame
    with_totals: DataFrame
    n_rows: int
    n_train: list[int]
    means: list[float]
    heavy_users: DataFrame | None
    block_rows: int

    def n_test(self, fold: int) -> int:
        return self.n_rows - self.n_train[fold]


@dataclass(frozen=True)
class BlockTrial:
    """One trial on one block. ``users`` gives each row's index into the per-user arrays."""

    block: pa.Table
    fold: int
    is_test: np.ndarray
    users: np.ndarray
    user_n: np.ndarray
    # Per penalty: each row's residual after its movie's effect, and each user's training total.
    residuals: Iterator[tuple[np.ndarray, np.ndarray]]


def prepare_trials(
    ratings: DataFrame,
    folds: int,
    block_rows: int = BLOCK_ROWS,
    movies: DataFrame | None = None,
) -> Trials:
    """Aggregate movie totals per trial and detect heavy users.

    ``ratings`` must be materialized and have a ``fold`` column. If the ``movies`` catalogue is
    given, it can omit ``genres`` and ``release_year``. Those columns are then joined in with the
    totals, so the ratings are shuffled by movie at most once.
    """
    agg_exprs = ["count(*) AS n_rows"]
    for fold in range(folds):
        agg_exprs.append(f"count_if(fold != {fold}) AS movie_n_{fold}")
        agg_exprs.append(f"sum(IF(fold != {fold}, rating, 0D)) AS movie_sum_{fold}")

    def aggregate_movie_totals() -> tuple[DataFrame, list]:
        by_movie = ratings.groupBy("movie_id").agg(*map(F.expr, agg_exprs))
        metric_exprs = {
            name: f"coalesce(sum({name}), 0)" for name in by_movie.columns[1:]
        }
        if movies is not None:
            by_movie = by_movie.join(
                parse_movie_attributes(movies).drop("name"), "movie_id", "left"
            )
        materialized, metrics = materialize_with_metrics(by_movie, **metric_exprs)
        return materialized.drop("n_rows"), [metrics[name] for name in metric_exprs]

    (movie_totals, (n_rows, *fold_totals)), heavy_users = run_concurrently(
        ratings.sparkSession,
        [aggregate_movie_totals, lambda: _find_heavy_users(ratings, block_rows)],
    )
    n_train = fold_totals[0::2]
    means = [total / n if n else 0.0 for n, total in zip(n_train, fold_totals[1::2])]
    with_totals = lookup(ratings, movie_totals, "movie_id").drop("movie_id", "ts")
    if movies is not None:
        # Grid scoring reads these rows twice, so materialize them if the join needs a shuffle.
        is_shuffle_free = fits_broadcast(movie_totals) or bucket_columns(ratings)
        ratings = with_totals = (
            with_totals if is_shuffle_free else materialize(with_totals)
        )
    return Trials(ratings, with_totals, n_rows, n_train, means, heavy_users, block_rows)


def prepare_train_test_trial(
    labelled: DataFrame, block_rows: int = BLOCK_ROWS, movies: DataFrame | None = None
) -> Trials:
    """Prepare a single trial from the rows whose ``split`` is 'train' or 'test'."""
    fold = F.when(F.col("split") == "test", 0).otherwise(TRAIN_ONLY_FOLD)
    ratings = labelled.where(F.col("split").isin("train", "test")).withColumn(
        "fold", fold
    )
    return prepare_trials(ratings, 1, block_rows, movies)


@dataclass(frozen=True)
class UserBlocks:
    """Ratings with movie totals, split into ``light`` users (by block) and any ``heavy`` users."""

    trials: Trials
    light: DataFrame
    heavy: DataFrame | None

    def summarize(
        self,
        penalties: Sequence[float],
        summarize: Callable[[BlockTrial], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``summarize`` on every block in every trial; its output must be additive over blocks.

        ``penalties`` apply to the movie effects.
        """
        means = self.trials.means
        heavy_block_rows = self.trials.block_rows * HEAVY_USER_BLOCK_FRACTION

        def summarize_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
            for fold, mu in enumerate(means):
                yield from summarize(_build_block_trial(block, fold, mu, penalties))

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, heavy_block_rows):
                yield from summarize_block(block)

        by_block = self.light.groupBy("block")
        light_sums = by_block.applyInArrow(
            lambda block: pa.Table.from_batches(summarize_block(block)), schema
        )
        if self.heavy is None:
            return light_sums
        heavy_totals = materialize(_aggregate_user_totals(self.heavy, means, penalties))
        return light_sums.unionByName(
            lookup(self.heavy, heavy_totals, "user_id").mapInArrow(
                summarize_partition, schema
            )
        )


def partition_by_user(trials: Trials, extra_columns: Sequence[str] = ()) -> UserBlocks:
    """Hash-partition the ratings into blocks by user, retaining any ``extra_columns``."""
    spark = trials.rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(trials.n_rows, 1) / trials.block_rows / cores) * cores
    total_columns = (
        f"movie_{stat}_{fold}"
        for fold in range(len(trials.means))
        for stat in ("n", "sum")
    )
    light = trials.with_totals.select(
        "user_id", "rating", "fold", *extra_columns, *total_columns
    )
    heavy = None
    if trials.heavy_users is not None:
        flagged = lookup(light, trials.heavy_users, "user_id")
        light = flagged.where("is_heavy IS NULL").drop("is_heavy")
        heavy = flagged.where("is_heavy")
    with_blocks = light.selectExpr("*", f"pmod(hash(user_id), {n_blocks}) AS block")
    n_partitions = min(n_blocks, get_shuffle_partitions(spark))
    return UserBlocks(trials, with_blocks.repartitionById(n_partitions, "block"), heavy)


def factorize_keys(keys: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``keys`` into per-row indices and distinct keys, treating null as a key."""
    encoded = pc.dictionary_encode(keys.combine_chunks(), null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary


def shrunk_mean(
    total: np.ndarray, n: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Return ``total / (n + penalty)``; a key with no training rows has a total and effect of 0."""
    return total / (np.maximum(n, 1) + penalty)


def _find_heavy_users(ratings: DataFrame, block_rows: int) -> DataFrame | None:
    row_threshold = HEAVY_USER_BLOCK_FRACTION * block_rows
    fraction = min(1.0, HEAVY_USER_SAMPLE_ROWS / row_threshold)
    counts = (
        ratings.select("user_id").sample(fraction, seed=0).groupBy("user_id").count()
    )
    heavy = counts.where(F.col("count") > fraction * row_threshold)
    return (
        None
        if heavy.isEmpty()
        else materialize(heavy.selectExpr("user_id", "true AS is_heavy"))
    )


def _aggregate_user_totals(
    ratings: DataFrame, means: Sequence[float], penalties: Sequence[float]
) -> DataFrame:
    agg_exprs = []
    for fold, mu in enumerate(means):
        n, movie_total = (
            f"movie_n_{fold}",
            f"(movie_sum_{fold} - movie_n_{fold} * {mu!r}D)",
        )
        residual_sums = (
            f"sum(IF(fold = {fold}, 0D, rating - {mu!r}D - {movie_total} / ({n} + {penalty!r}D)))"
            for penalty in penalties
        )
        agg_exprs.append(f"count_if(fold != {fold}) AS user_n_{fold}")
        agg_exprs.append(f"array({', '.join(residual_sums)}) AS user_totals_{fold}")
    return ratings.groupBy("user_id").agg(*map(F.expr, agg_exprs))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: float
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _build_block_trial(
    block: pa.Table, fold: int, mu: float, penalties: Sequence[float]
) -> BlockTrial:
    user_indices, _ = factorize_keys(block["user_id"])
    is_test = block["fold"].to_numpy() == fold
    is_train = 1.0 - is_test
    movie_n = block[f"movie_n_{fold}"].to_numpy().astype(float)
    movie_total = block[f"movie_sum_{fold}"].to_numpy() - movie_n * mu
    centred = block["rating"].to_numpy() - mu
    movie_divisor = np.maximum(movie_n, 1)

    if f"user_n_{fold}" in block.column_names:
        _, first_rows = np.unique(user_indices, return_index=True)
        user_n = block[f"user_n_{fold}"].to_numpy()[first_rows]
        precomputed = lists_to_matrix(block[f"user_totals_{fold}"].take(first_rows))
    else:
        user_n, precomputed = np.bincount(user_indices, is_train), None

    def iter_residuals() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for index, penalty in enumerate(penalties):
            residual = centred - movie_total / (movie_divisor + penalty)
            totals = (
                np.bincount(user_indices, residual * is_train)
                if precomputed is None
                else precomputed[:, index]
            )
            yield residual, totals

    return BlockTrial(block, fold, is_test, user_indices, user_n, iter_residuals())

"""Item-based neighbourhood correction of predictions, using a user's residuals on similar movies.

The weight of a movie pair is the sum of the residual products of users who rated both, shrunk by
the number of those users. A user's rating pairs are never materialized as a table. Instead, movies
are hash-partitioned into blocks, and each user's residuals are sent as one packed list to every
block containing one of their movies. A task computes the weights for its block's movies and applies
them immediately, so the shuffle has about one row per rating.

A skewed block, such as one with a very popular movie, is split into slices by user. Only the
partial sums of these blocks are shuffled, and each slice receives just the totals its rows need.

The replicated lists are as large as all pairs of a user's ratings. Blocks are therefore processed
in batches (waves), and each batch's files are released once its votes are materialized.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.factors import build_residual_matrix
from halfstar.operators.deliveries import USER_MOVIE_KEYS
from halfstar.operators.joins import LookupTable, lookup, lookup_all
from halfstar.session import run_concurrently, cleanup_shuffle_files
from halfstar.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

MOVIES_PER_BLOCK = 2_000
MOVIES_PER_LIST = 1_000
PAIRS_PER_SLICE = 4_000_000

# Batch size: this many pairs per cell of the full matrix or this many slices, whichever is larger.
WAVE_PAIRS_PER_CELL = 6
WAVE_SLICES = 24

MOVIE_PAIR_KEYS = ["movie_id", "other_id"]
SUM_SCHEMA = """
    block BIGINT, slice BIGINT, movie_id BIGINT, other_id BIGINT, total DOUBLE, n DOUBLE,
    is_asked BOOLEAN"""
VOTE_SCHEMA = "user_id BIGINT, movie_id BIGINT, n DOUBLE, vote DOUBLE, weight DOUBLE"


def predict_with_neighbours(
    model: BiasModel,
    train: DataFrame,
    rows: DataFrame,
    movies_per_block: int = MOVIES_PER_BLOCK,
    pairs_per_slice: int = PAIRS_PER_SLICE,
) -> DataFrame:
    """Add ``n_neighbours``, the model's ``base_prediction`` and the corrected ``prediction``.

    The neighbours of a row are all of its user's other ``train`` movies that share a user with its
    movie. The correction is the weighted mean of their residuals, shrunk by the model's penalty.
    """
    spark = train.sparkSession
    penalty = model.shrinkage.penalty
    min_blocks = model.effects["movie_id"].count() / movies_per_block
    with scratch_scope(spark) as retain:
        query_keys = rows.select(*USER_MOVIE_KEYS).dropna().distinct()
        cells = build_residual_matrix(model, train).unionByName(
            query_keys, allowMissingColumns=True
        )
        batch_votes = []
        for batch, has_split_blocks in _iter_block_batches(
            materialize(cells), min_blocks, pairs_per_slice
        ):
            if batch_votes:
                cleanup_shuffle_files(spark)
            with scratch_scope(spark) as retain_batch:
                batch_votes.append(
                    retain_batch(_aggregate_votes(batch, has_split_blocks, penalty))
                )
        votes = retain(reduce(DataFrame.union, batch_votes))
    return lookup(
        model.predict(rows, "base_prediction"), votes, USER_MOVIE_KEYS
    ).selectExpr(
        *rows.columns,
        "bigint(zeroifnull(n)) AS n_neighbours",
        "base_prediction",
        f"base_prediction + zeroifnull(try_divide(vote, weight + {penalty!r}D)) AS prediction",
    )


def _iter_block_batches(
    cells: DataFrame, min_blocks: float, pairs_per_slice: int
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield batches of whole blocks, each with a flag for whether any of its blocks is split.

    Each row pairs a user's cells in one block (``own``) with a list of their ``rated`` cells. Query
    cells, which need a prediction, have a null value. A user with many ratings has several lists.
    """
    user_counts, metrics = materialize_with_metrics(
        cells.groupBy("user_id").agg(
            F.count("*").alias("n"), F.count("value").alias("n_rated")
        ),
        n_pairs="coalesce(sum(double(n) * n_rated), 0)",
        n_cells="coalesce(sum(n), 0)",
    )
    # Size the average block at half a slice so that few blocks need splitting.
    n_blocks = math.ceil(max(1, min_blocks, 2 * metrics["n_pairs"] / pairs_per_slice))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks))
    block_cells = materialize(
        lookup(cells, user_counts.drop("n"), "user_id").withColumn("block", block)
    )
    list_no = F.expr(
        f"pmod(hash(movie_id), ceil(n_rated / {MOVIES_PER_LIST})) AS list_no"
    )
    n_slices = F.ceil(F.sum("n_rated") / pairs_per_slice).alias("n_slices")
    pairs_per_batch = max(
        WAVE_PAIRS_PER_CELL * metrics["n_cells"], WAVE_SLICES * pairs_per_slice
    )
    n_batches = math.ceil(max(1, metrics["n_pairs"] / pairs_per_batch))
    batch_col = F.col("block") % n_batches
    user_blocks = (
        block_cells.where("n_rated > 0")
        .groupBy("user_id", "block")
        .agg(*_pack_cells("own"))
    )
    rated_lists = (
        block_cells.dropna(subset="value")
        .groupBy("user_id", list_no)
        .agg(*_pack_cells("rated"))
    )
    split_blocks = block_cells.groupBy("block").agg(n_slices).where("n_slices > 1")
    job_args = [
        (user_blocks.withColumn("wave", batch_col), "wave"),
        (rated_lists,),
        (split_blocks,),
    ]
    jobs = [partial(materialize, *args) for args in job_args]
    user_blocks, rated_lists, split_blocks = run_concurrently(cells.sparkSession, jobs)
    for batch_id in range(n_batches):
        batch = user_blocks.where(F.col("wave") == batch_id).drop("wave")
        joined = lookup_all(
            batch,
            [LookupTable(split_blocks, "block"), LookupTable(rated_lists, "user_id")],
        )
        sliced = joined.selectExpr(
            "*", "pmod(xxhash64(user_id, list_no), n_slices) AS slice"
        )
        yield sliced, not split_blocks.where(batch_col == batch_id).isEmpty()


def _pack_cells(prefix: str) -> tuple[Column, Column]:
    cells = F.collect_list(F.struct("movie_id", "value"))
    return cells["movie_id"].alias(f"{prefix}_ids"), cells["value"].alias(
        f"{prefix}_values"
    )


def _aggregate_votes(
    batch: DataFrame, has_split_blocks: bool, penalty: float
) -> DataFrame:
    unsplit_blocks = batch.where("n_slices IS NULL").groupBy("block")
    votes = unsplit_blocks.applyInArrow(
        lambda rows: _CellPairs(rows).votes(penalty), VOTE_SCHEMA
    )
    if has_split_blocks:
        slices = batch.where("n_slices IS NOT NULL").groupBy("block", "slice")
        partial_sums = materialize(
            slices.applyInArrow(lambda rows: _CellPairs(rows).sum_table(), SUM_SCHEMA)
        )
        sums = partial_sums.groupBy(*MOVIE_PAIR_KEYS).agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
        query_sums = (
            partial_sums.where("is_asked")
            .select("block", "slice", *MOVIE_PAIR_KEYS)
            .join(sums, MOVIE_PAIR_KEYS)
        )
        cogrouped = slices.cogroup(query_sums.groupBy("block", "slice"))
        votes = votes.union(
            cogrouped.applyInArrow(
                lambda rows, pair_sums: _CellPairs(rows).votes(penalty, pair_sums),
                VOTE_SCHEMA,
            )
        )
    return votes.groupBy(*USER_MOVIE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n", "vote", "weight"))
    )


class _SliceCells:
    """A slice's flattened ``own`` or ``rated`` lists, with each entry's row and movie index."""

    def __init__(self, rows: pa.Table, kind: str) -> None:
        self.per_row = pc.list_value_length(rows[f"{kind}_ids"]).to_numpy()
        self.rows = np.repeat(np.arange(len(rows)), self.per_row)
        self.values = pc.list_flatten(rows[f"{kind}_values"]).to_numpy()
        self.ids, self.movies = np.unique_inverse(
            pc.list_flatten(rows[f"{kind}_ids"]).to_numpy()
        )


class _CellPairs:
    """All pairs of an ``own`` cell and a ``rated`` cell of the same user within a slice.

    ``links`` maps each cell pair to the index of its movie pair in ``keys``.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.own = _SliceCells(rows, "own")
        self.rated = _SliceCells(rows, "rated")
        counts = self.rated.per_row[self.own.rows]
        self.cells = np.repeat(np.arange(len(counts)), counts)
        offsets = np.cumsum(self.rated.per_row)[self.own.rows] - np.cumsum(counts)
        rated_indices = np.arange(len(self.cells)) + offsets[self.cells]
        self.residuals = self.rated.values[rated_indices]
        keys = (
            self.own.movies[self.cells] * len(self.rated.ids)
            + self.rated.movies[rated_indices]
        )
        encoded = pa.array(keys).dictionary_encode()
        self.keys = encoded.dictionary.to_numpy()
        self.links = encoded.indices.to_numpy()
        self.is_asking = np.isnan(self.own.values)[self.cells]

    def sum_table(self) -> pa.Table:
        slice_keys = {
            name: pa.repeat(self.rows[name][0], len(self.keys))
            for name in ("block", "slice")
        }
        is_queried = np.bincount(self.links, self.is_asking) > 0
        columns = dict(
            zip([*MOVIE_PAIR_KEYS, "total", "n"], [*self._link_ids(), *self._sums()])
        )
        return pa.table({**slice_keys, **columns, "is_asked": is_queried})

    def votes(self, penalty: float, pair_sums: pa.Table | None = None) -> pa.Table:
        """Sum each query cell's neighbour votes, using ``pair_sums`` or the slice's local sums."""
        totals, counts = self._sums() if pair_sums is None else self._placed(pair_sums)
        cells = self.cells[self.is_asking]
        pair_indices = self.links[self.is_asking]
        weights = totals[pair_indices] / (counts[pair_indices].clip(min=1) + penalty)
        measures = (
            counts[pair_indices] > 0,
            weights * self.residuals[self.is_asking],
            abs(weights),
        )
        query_cells = np.flatnonzero(np.isnan(self.own.values))
        sums = (
            np.bincount(cells, measure, len(self.own.values))[query_cells].astype(float)
            for measure in measures
        )
        users = self.rows["user_id"].take(self.own.rows[query_cells])
        movies = self.own.ids[self.own.movies[query_cells]]
        return pa.table(
            [users, movies, *sums], [*USER_MOVIE_KEYS, "n", "vote", "weight"]
        )

    def _sums(self) -> np.ndarray:
        """Return the residual product sum and user count per movie pair, with 0 for self-pairs."""
        products = np.nan_to_num(self.own.values)[self.cells] * self.residuals
        sums = np.array(
            [
                np.bincount(self.links, measure)
                for measure in (products, ~self.is_asking)
            ]
        )
        return sums * np.not_equal(*self._link_ids())

    def _placed(self, pair_sums: pa.Table) -> np.ndarray:
        own_indices = np.searchsorted(self.own.ids, pair_sums["movie_id"].to_numpy())
        rated_indices = np.searchsorted(
            self.rated.ids, pair_sums["other_id"].to_numpy()
        )
        pair_indices = pc.index_in(
            own_indices * len(self.rated.ids) + rated_indices, pa.array(self.keys)
        ).to_numpy()
        sums = np.zeros((2, len(self.keys)))
        sums[:, pair_indices] = pair_sums["total"].to_numpy(), pair_sums["n"].to_numpy()
        return sums

    def _link_ids(self) -> tuple[np.ndarray, np.ndarray]:
        own_indices, rated_indices = np.divmod(self.keys, len(self.rated.ids))
        return self.own.ids[own_indices], self.rated.ids[rated_indices]

"""Grid search that computes the bias model's exact test errors for many shrinkage settings at once.

One pass over the ratings subtracts the movie and user effects of every setting and aggregates the
residuals by genres string, release year and review week. The context effects are then fitted on
those aggregates. The number of Spark jobs and shuffled ratings is independent of the grid size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from halfstar.models.bias import CONTEXT_TERMS, ID_TERMS, Shrinkage
from halfstar.models.grid_context import ContextProblem, count_key_pairs
from halfstar.models.user_blocks import (
    BlockTrial,
    Trials,
    partition_by_user,
    factorize_keys,
    shrunk_mean,
)
from halfstar.operators.vectors import (
    MATRIX_SCHEMA,
    matrix_to_lists,
    matrix_to_record_batch,
    sum_matrices,
    vector_sum,
)
from halfstar.sources.workspace import materialize_all


@dataclass(frozen=True)
class TrialScore:
    """Test RMSE after each term for one setting and fold; None if the fold has no test rows."""

    shrinkage: Shrinkage
    fold: int
    rmse_by_term: tuple[float | None, ...]

    @property
    def rmse(self) -> float | None:
        return self.rmse_by_term[-1]


def score_grid(
    trials: Trials,
    settings: Sequence[Shrinkage],
    context: Sequence[str] = CONTEXT_TERMS,
) -> list[TrialScore]:
    """Fit and score the movie, user and ``context`` effects for every trial and setting.

    Keys unseen in training contribute 0 to a prediction.
    """
    if any(term in setting.damped for setting in settings for term in ID_TERMS):
        raise ValueError("only context terms can be damped in a grid")
    penalties = sorted({setting.penalty for setting in settings})
    penalty_indices = [penalties.index(setting.penalty) for setting in settings]
    keys_df = trials.rows.select("fold", *context)
    block_sums = partition_by_user(trials, context).summarize(
        penalties,
        partial(
            _aggregate_block,
            penalties=penalties,
            slots=penalty_indices,
            context=context,
        ),
        f"term STRING, {keys_df.schema.toNullable().toDDL()}, sums ARRAY<DOUBLE>",
    )
    totals = block_sums.groupBy("term", *keys_df.columns).agg(
        vector_sum("sums").alias("sums")
    )
    materialized = materialize_all(totals, count_key_pairs(trials.rows, context))
    sse_deltas = ContextProblem(
        *materialized, context, settings, len(trials.means)
    ).error_changes()
    return [
        TrialScore(
            setting, fold, tuple(_rmse(sse, trials.n_test(fold)) for sse in sse_by_term)
        )
        for fold, sse_by_setting in enumerate(sse_deltas.cumsum(axis=-1).clip(min=0))
        for setting, sse_by_term in zip(settings, sse_by_setting)
    ]


def score_penalty_pairs(trial: Trials, penalties: Sequence[float]) -> np.ndarray:
    """Return the movie-and-user model's test SSE by movie (row) and user (column) penalty."""
    summarize = partial(
        _compute_penalty_pair_errors, penalties=np.array(penalties, dtype=float)
    )
    block_errors = partition_by_user(trial).summarize(
        penalties, summarize, MATRIX_SCHEMA
    )
    return sum_matrices(block_errors, len(penalties), len(penalties)).clip(min=0)


def _aggregate_block(
    trial: BlockTrial,
    penalties: Sequence[float],
    slots: Sequence[int],
    context: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one block's partial aggregates for the totals of a :class:`ContextProblem`."""
    test_indices = np.flatnonzero(trial.is_test)
    levels, bins = {}, {}
    # Axis 0: the row count, then one entry per penalty. Axis 1: a (train, test) pair per key.
    sums = {term: np.zeros((1 + len(penalties), 2)) for term in ID_TERMS}
    for term in context:
        codes, levels[term] = factorize_keys(trial.block[term])
        bins[term] = 2 * codes + trial.is_test
        sums[term] = np.empty((1 + len(penalties), 2 * len(levels[term])))
        sums[term][0] = np.bincount(bins[term], minlength=sums[term].shape[1])

    for row, (penalty, (residual, user_totals)) in enumerate(
        zip(penalties, trial.residuals), 1
    ):
        sse_after_movies = np.square(residual[test_indices]).sum()
        residual -= shrunk_mean(user_totals, trial.user_n, penalty)[trial.users]
        sums["movie_id"][row, 1] = sse_after_movies
        sums["user_id"][row, 1] = (
            np.square(residual[test_indices]).sum() - sse_after_movies
        )
        for term in context:
            sums[term][row] = np.bincount(bins[term], residual, sums[term].shape[1])

    for term, sums_by_penalty in sums.items():
        n_keys = sums_by_penalty.shape[1] // 2
        sums_by_setting = sums_by_penalty[
            [0, *(penalty_index + 1 for penalty_index in slots)]
        ]
        key_columns = {
            key: values if key == term else pa.nulls(n_keys, values.type)
            for key, values in levels.items()
        }
        yield pa.record_batch(
            {
                "term": pa.repeat(term, n_keys),
                "fold": np.full(n_keys, trial.fold, np.int32),
                **key_columns,
                "sums": matrix_to_lists(sums_by_setting.T.reshape(n_keys, -1)),
            }
        )


def _compute_penalty_pair_errors(
    trial: BlockTrial, penalties: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one block's sum of squared test errors for every pair of movie and user penalties.

    Expands (residual - total / (n + penalty))^2. The user penalty appears only alongside n, so the
    terms can be pre-aggregated by n.
    """
    test_users = trial.users[trial.is_test]
    unique_counts, count_indices = np.unique(
        trial.user_n[test_users], return_inverse=True
    )
    scale = shrunk_mean(1.0, unique_counts[:, np.newaxis], penalties)
    sse = np.empty((len(penalties), len(penalties)))
    for index, (residual, user_totals) in enumerate(trial.residuals):
        error = residual[trial.is_test]
        total = user_totals[test_users]
        cross_terms = np.bincount(count_indices, error * total)
        squared_terms = np.bincount(count_indices, total**2)
        sse[index] = (
            np.square(error).sum() - 2 * cross_terms @ scale + squared_terms @ scale**2
        )
    yield matrix_to_record_batch(sse)


def _rmse(sse: float, n: int) -> float | None:
    return math.sqrt(sse / n) if n else None

"""Hyperparameter tuning for the shrinkage of the bias model."""

import math
from collections.abc import Iterable, Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import Chebyshev, chebpts2
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import assign_fold
from halfstar.models.bias import STUDY_LAMBDA, Shrinkage
from halfstar.models.grid import TrialScore, score_grid, score_penalty_pairs
from halfstar.models.user_blocks import Trials, prepare_trials
from halfstar.session import create_local_df
from halfstar.sources.workspace import materialize

# The study's grid: 0 to 10 in steps of 0.1.
LAMBDAS = tuple(step / 10 for step in range(101))
MIXED_GRID = tuple(Shrinkage.mixed(penalty) for penalty in LAMBDAS)

N_SEARCH_FITS = 24

FOLDS = 5
FOLD_SEED = 2024


class FoldErrors(NamedTuple):
    """Mean, minimum and maximum RMSE of a setting across folds; None if no fold is usable."""

    shrinkage: Shrinkage
    rmse: float | None
    min_rmse: float | None
    max_rmse: float | None


class PenaltyPair(NamedTuple):
    movie_lambda: float
    user_lambda: float
    rmse: float | None


def select_best_score[T: (TrialScore, FoldErrors)](scores: Iterable[T]) -> T:
    """Return the score with the lowest RMSE, or the smallest penalty if RMSEs tie or are None."""
    return min(
        scores,
        key=lambda score: (
            score.rmse is None,
            score.rmse or 0.0,
            score.shrinkage.penalty,
        ),
    )


def build_tuning_curve(spark: SparkSession, scores: Sequence[TrialScore]) -> DataFrame:
    """Return the RMSE for each lambda, with the best one flagged."""
    best = select_best_score(scores)
    rows = [
        (index, score.shrinkage.penalty, score.rmse, score is best)
        for index, score in enumerate(scores)
    ]
    schema = "lambda_no INT, lambda_value DOUBLE, rmse DOUBLE, is_best BOOLEAN"
    return create_local_df(spark, rows, schema)


def search_by_interpolation(
    trial: Trials, penalties: Sequence[float] = LAMBDAS
) -> tuple[list[TrialScore], TrialScore]:
    """Score a few mixed-shrinkage fits in one pass and interpolate to find the best penalty.

    Returns the scores of those fits and the best score among ``penalties``.

    The mean squared error is a rational function of the penalty with no pole above -1. As a
    function of log(1 + penalty), its Chebyshev interpolant therefore gains over half a digit of
    accuracy per node (Trefethen, 2013). With 24 nodes, every error in the range is about as precise
    as a direct fit, regardless of the number of local minima.
    """
    low, high = np.log1p([min(penalties), max(penalties)])
    interior_nodes = np.expm1(
        low + (high - low) * (chebpts2(N_SEARCH_FITS)[1:-1] + 1) / 2
    ).tolist()
    nodes = [min(penalties), *interior_nodes, max(penalties)]
    evaluated = score_grid(
        trial, [Shrinkage.mixed(penalty) for penalty in min(penalties, nodes, key=len)]
    )
    if len(penalties) <= len(nodes) or evaluated[0].rmse is None:
        return evaluated, select_best_score(evaluated)

    mse = np.square([score.rmse for score in evaluated])
    curve = Chebyshev.fit(np.log1p(nodes), mse - mse[0], len(nodes) - 1)
    errors = np.sqrt((mse[0] + curve(np.log1p(penalties))).clip(min=0)).tolist()
    scores = {
        penalty: TrialScore(Shrinkage.mixed(penalty), 0, (error,))
        for penalty, error in zip(penalties, errors)
    }
    return evaluated, select_best_score(
        (scores | {nodes[0]: evaluated[0], nodes[-1]: evaluated[-1]}).values()
    )


def cross_validate(
    features: DataFrame,
    grid: Sequence[Shrinkage],
    folds: int = FOLDS,
    seed: int = FOLD_SEED,
    movies: DataFrame | None = None,
) -> list[FoldErrors]:
    """Run k-fold cross-validation for every setting in ``grid`` in a single pass.

    Folds that are empty or contain every row are skipped, and the rest are weighted equally in the
    mean. If the ``movies`` catalogue is given, ``features`` can omit genres and release year.
    """
    with_folds = materialize(
        features.withColumn("fold", assign_fold(seed, folds)).drop("ts")
    )
    trials = prepare_trials(with_folds, folds, movies=movies)
    errors: dict[Shrinkage, list[float]] = {setting: [] for setting in grid}
    for score in score_grid(trials, grid):
        if 0 < trials.n_train[score.fold] < trials.n_rows:
            errors[score.shrinkage].append(score.rmse)
    return [
        FoldErrors(
            setting,
            *(aggregate(rmses) if rmses else None for aggregate in (fmean, min, max)),
        )
        for setting, rmses in errors.items()
    ]


def tune_by_coordinate_descent(
    trial: Trials,
    penalties: Sequence[float] = LAMBDAS,
    initial_penalty: float = STUDY_LAMBDA,
) -> list[PenaltyPair]:
    """Alternately tune the movie and user penalties until convergence; return each step's pair.

    All pairs are scored up front in one pass, so the search itself does not read the ratings.
    """
    squared_errors = score_penalty_pairs(trial, penalties)
    n_test = trial.n_test(0)
    previous = None
    position = (penalties.index(initial_penalty),) * 2
    history = []
    while position != previous:
        movie_index = int(squared_errors[:, position[1]].argmin())
        user_index = int(squared_errors[movie_index].argmin())
        previous = position
        position = (movie_index, user_index)
        rmse = math.sqrt(squared_errors[position] / n_test) if n_test else None
        history.append(PenaltyPair(penalties[movie_index], penalties[user_index], rmse))
    return history

"""Tests for lambda tuning, joint fits and the bootstrap against brute-force references."""

import re

import numpy as np
import pytest

from halfstar.functions.ratings import assign_fold
from halfstar.models import joint
from halfstar.models.bias import ALL_TERMS, NO_SHRINKAGE, STUDY_DAMPED_TERMS, Shrinkage
from halfstar.models.evaluation import bootstrap_rmse
from halfstar.models.grid import score_grid
from halfstar.models.grid_context import BAND, ContextProblem
from halfstar.models.tuning import LAMBDAS
from halfstar.models.user_blocks import prepare_trials, prepare_train_test_trial
from halfstar.operators.features import with_model_keys
from halfstar.plans import common_sql, evaluation, fitting, tuning, tuning_sql
from halfstar.sources.tables import read_table, read_valid_ratings
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, run_sql


def test_approx_search_finds_minimum_of_full_sweep(spark, any_dir, output):
    sweep = (
        run_sql(tuning_sql.ERROR_BY_LAMBDA, any_dir)
        .to_pandas()
        .set_index("lambda_value")
    )
    actual = tuning.approx_best_lambda(spark, any_dir, output.path)
    assert_same_rows(actual, [(sweep.rmse.idxmin(), sweep.rmse.min())], tolerance=1e-12)

    evaluations = output.read("lambdas_tried").collect()
    splits = brute_force.load_study_splits(any_dir)
    assert len(evaluations) <= 30
    for penalty, rmse, _ in evaluations:
        penalties = dict.fromkeys(ALL_TERMS, penalty)
        test = splits["test"]
        predicted = brute_force.predict(
            splits["train"], test, penalties, STUDY_DAMPED_TERMS
        )
        assert abs(rmse - brute_force.root_mean_square(predicted - test.rating)) < 1e-9


def test_coordinate_descent_path_matches_brute_force_refitting(spark, sample_dir):
    splits = brute_force.load_study_splits(sample_dir)

    def compute_rmse(movie_lambda: float, user_lambda: float) -> float:
        penalties = {"movie_id": movie_lambda, "user_id": user_lambda}
        predicted = brute_force.predict(splits["train"], splits["test"], penalties)
        return brute_force.root_mean_square(predicted - splits["test"].rating)

    expected, previous, current = [], None, (4.7, 4.7)
    while current != previous:
        movie_lambda = LAMBDAS[
            np.argmin([compute_rmse(lam, current[1]) for lam in LAMBDAS])
        ]
        user_lambda = LAMBDAS[
            np.argmin([compute_rmse(movie_lambda, lam) for lam in LAMBDAS])
        ]
        previous, current = current, (movie_lambda, user_lambda)
        expected.append((len(expected) + 1, *current, compute_rmse(*current)))
    assert_same_rows(tuning.tune_lambda_per_effect(spark, sample_dir), expected)


def test_heavy_user_handling_does_not_change_fold_rmse(spark, awkward_dir):
    movies_df = read_table(spark, awkward_dir, "movies")
    ratings_df = with_model_keys(read_valid_ratings(spark, awkward_dir), movies_df)
    ratings_df = ratings_df.withColumn("fold", assign_fold(seed=1, folds=3))
    grid = [NO_SHRINKAGE, Shrinkage.mixed(0), Shrinkage(3.5)]

    default_scores = score_grid(prepare_trials(ratings_df, folds=3), grid)
    small_block_trials = prepare_trials(ratings_df, folds=3, block_rows=400)
    assert small_block_trials.heavy_users.count() == 2
    small_block_scores = score_grid(small_block_trials, grid)
    for actual, expected in zip(small_block_scores, default_scores, strict=True):
        assert actual.rmse_by_term == pytest.approx(expected.rmse_by_term, abs=1e-10)


def test_context_terms_are_fitted_in_jvm_for_ragged_grid(
    spark, awkward_dir, monkeypatch
):
    plans = []
    changes_by_band = ContextProblem.changes_by_band

    def capture_plan(problem):
        plans.append(get_physical_plan(changes_df := changes_by_band(problem)))
        return changes_df

    monkeypatch.setattr(ContextProblem, "changes_by_band", capture_plan)
    splits = brute_force.load_study_splits(awkward_dir)
    rows = run_sql(f"WITH {common_sql.STUDY_ROWS_CTE} SELECT * FROM study", awkward_dir)
    grid = [Shrinkage(i / 2, ALL_TERMS[2 + i % 4 :]) for i in range(BAND + 1)]
    for score in score_grid(
        prepare_train_test_trial(spark.createDataFrame(rows)), grid
    ):
        penalties = dict.fromkeys(ALL_TERMS, score.shrinkage.penalty)
        train = splits["train"]
        test = splits["test"]
        damped = score.shrinkage.damped
        errors = brute_force.predict(train, test, penalties, damped) - test.rating
        assert score.rmse == pytest.approx(
            brute_force.root_mean_square(errors), abs=1e-10
        )
    assert len(plans) == 1
    assert not re.search("Python|Arrow|UDF|NestedLoop", plans[0])


def test_joint_effects_converge(spark, any_dir):
    ratings = brute_force.load_valid_ratings(any_dir)
    effects = (
        fitting.joint_movie_user_effects(spark, any_dir)
        .toPandas()
        .set_index(["term", "id"])
    )
    for term, other_term in (("movie_id", "user_id"), ("user_id", "movie_id")):
        other_effects = ratings[other_term].map(effects.effect[other_term])
        groups = (ratings.rating - ratings.rating.mean() - other_effects).groupby(
            ratings[term]
        )
        term_effects = effects.loc[term].sort_index()
        assert term_effects.n_ratings.to_dict() == groups.size().to_dict()
        assert (
            term_effects.effect - groups.sum() / (groups.size() + 4.7)
        ).abs().max() <= 0.001


def test_joint_regression_converges_to_exact_solution(spark, sample_dir, monkeypatch):
    """Treat the movie and user effects as too large to broadcast with the other effects."""
    monkeypatch.setattr(joint, "fits_broadcast", lambda df: "review_week" in df.columns)
    splits = brute_force.load_study_splits(sample_dir)
    n_effects, loss, rmse = brute_force.solve_ridge(
        splits["train"], splits["test"], ALL_TERMS, 4.7
    )
    actual = fitting.joint_regression_rmse(spark, sample_dir).first()
    assert actual.n_effects == n_effects
    assert loss <= actual.loss <= loss * 1.001
    assert actual.test_rmse == pytest.approx(rmse, rel=0.001)


def test_bootstrap_interval_matches_normal_approximation(spark, sample_dir):
    model_cte = common_sql.fit_model_cte(
        "model", common_sql.single_trial_sql("study", "split != 'holdout'")
    )
    sql = f"WITH {common_sql.STUDY_ROWS_CTE}, {model_cte} SELECT r5 * r5 FROM model WHERE NOT is_train"
    squared_errors = run_sql(sql, sample_dir)[0].to_numpy()
    rmse = np.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * np.sqrt(len(squared_errors)))

    actual = evaluation.bootstrap_rmse_interval(spark, sample_dir).first()
    assert (actual.n_holdout, actual.rmse) == (
        len(squared_errors),
        pytest.approx(rmse, abs=1e-9),
    )
    assert actual.rmse_low == pytest.approx(rmse - 1.96 * std_error, abs=std_error / 2)
    assert actual.rmse_high == pytest.approx(rmse + 1.96 * std_error, abs=std_error / 2)


def test_bootstrap_resamples_duplicate_rows_independently_and_deterministically(spark):
    scored_df = spark.range(2_000).selectExpr(
        "1L user_id",
        "1L movie_id",
        "double(3 + id % 2) rating",
        "0L ts",
        "3D prediction",
    )
    actual = bootstrap_rmse(scored_df).first()
    std_error = 0.5 / (2 * np.sqrt(0.5) * np.sqrt(2_000))
    assert actual.rmse_high - actual.rmse_low == pytest.approx(
        2 * 1.96 * std_error, rel=0.2
    )
    assert bootstrap_rmse(scored_df.repartition(3)).first() == actual

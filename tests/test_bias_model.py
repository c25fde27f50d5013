"""Tests for the bias model and its grid search, on a dataset small enough to solve exactly."""

import pytest

from halfstar.models import user_blocks
from halfstar.models.bias import (
    ALL_TERMS,
    NO_SHRINKAGE,
    BiasModel,
    Shrinkage,
    fit_effects,
)
from halfstar.models.evaluation import errors_by_step, naive_errors, rmse
from halfstar.models.grid import score_grid
from halfstar.operators.features import with_model_keys
from halfstar.operators.splits import filter_split
from halfstar.session import create_local_df
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from tests.support import assert_same_rows, rows_of

# One second apart, on either side of a review week boundary.
EARLY, LATE = 1_711_540_799, 1_711_540_800

MOVIES = [
    (10, "Alpha (1994)", "A|B"),
    (20, "Beta (1995)", "A|B"),
    (30, "Gamma (1995)", "C"),
    (40, "Delta", "C"),
]
TRAIN = [
    (1, 10, 5.0, EARLY),
    (1, 20, 4.0, EARLY),
    (1, 30, 3.0, LATE),
    (2, 10, 4.0, LATE),
    (2, 30, 1.5, EARLY),
    (2, 40, 2.0, LATE),
    (3, 20, 4.5, LATE),
    (3, 40, 4.0, EARLY),
]
TEST = [(1, 40, 3.5, LATE), (2, 20, 3.0, EARLY), (3, 10, 5.0, EARLY)]

TEST_ERRORS = {
    NO_SHRINKAGE: [0.829156, 0.312731, 0.211350, 0.241163, 0.231600],
    Shrinkage.mixed(0): [0.829156, 0.312731, 0.211350, 0.216052, 0.211047],
    Shrinkage.mixed(2): [0.780625, 0.429404, 0.434878, 0.386008, 0.387773],
    Shrinkage(2): [0.780625, 0.429404, 0.434878, 0.305675, 0.315732],
}


@pytest.fixture(scope="module")
def keyed(spark):
    def make_keyed_df(rows, schema=RATING_SCHEMA):
        movies = create_local_df(spark, MOVIES, MOVIE_SCHEMA)
        return with_model_keys(create_local_df(spark, rows, schema), movies)

    return make_keyed_df


@pytest.fixture(scope="module")
def rows(keyed):
    labelled_rows = [(*row, "train") for row in TRAIN] + [
        (*row, "test") for row in TEST
    ]
    return keyed(labelled_rows, f"{RATING_SCHEMA}, split STRING")


@pytest.fixture(scope="module")
def model(rows):
    return fit_effects(filter_split(rows, "train"), Shrinkage.mixed(2))


def test_effects_match_reference_values(model):
    expected = {
        "mu": {None: 3.5},
        "movie_id": {"10": 0.5, "20": 0.375, "30": -0.625, "40": -0.25},
        "user_id": {"1": 0.25, "2": -0.525, "3": 0.34375},
        "genres": {"A|B": 0.238542, "C": -0.215625},
        "release_year": {"1994": 0.099740, "1995": -0.036024, None: 0.0140625},
        "review_week": {"1711238400": 0.003903, "1711843200": -0.005472},
    }
    expected_rows = [
        (term, *entry)
        for term, effects in expected.items()
        for entry in effects.items()
    ]
    assert_same_rows(model.to_table().drop("n_ratings"), expected_rows, tolerance=1e-6)


def test_rmse_matches_reference_values(model, rows):
    step_rmse_df = errors_by_step(model, rows).select("term", "test_rmse")
    assert_same_rows(
        step_rmse_df, zip(ALL_TERMS, TEST_ERRORS[model.shrinkage]), tolerance=1e-6
    )
    baseline_df = naive_errors(rows).select("method", "test_rmse")
    assert_same_rows(
        baseline_df, [("mean", 0.912871), ("constant", 1.581139)], tolerance=1e-6
    )


@pytest.mark.parametrize("block_rows", [1_000, 10], ids=["usual", "heavy-users"])
def test_grid_scores_match_reference_with_and_without_heavy_users(rows, block_rows):
    trial = user_blocks.prepare_train_test_trial(rows, block_rows)
    assert (trial.heavy_users is not None) == (block_rows == 10)
    for score in score_grid(trial, list(TEST_ERRORS)):
        assert score.rmse_by_term == pytest.approx(
            TEST_ERRORS[score.shrinkage], abs=1e-6
        )


def test_spark_job_count_does_not_grow_with_grid_size(spark, rows):
    trial = user_blocks.prepare_train_test_trial(rows)
    sc = spark.sparkContext

    def count_jobs(grid_size: int) -> int:
        sc.setJobGroup(f"grid-{grid_size}", "")
        try:
            score_grid(trial, [Shrinkage(penalty) for penalty in range(grid_size)])
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"grid-{grid_size}"))

    assert 0 < count_jobs(200) <= count_jobs(2)


def test_unseen_keys_have_zero_effect_and_null_year_has_its_own_effect(model, keyed):
    requests_df = keyed(
        [(9, 99, None, 0), (None, None, None, None), (1, 10, None, EARLY)]
    )
    known_keys_prediction = 3.5 + 0.5 + 0.25 + 0.238542 + 0.099740 + 0.003903
    predictions_df = model.predict(requests_df).select("prediction", "n_unseen")
    assert_same_rows(
        predictions_df,
        [(3.5140625, 4), (3.5140625, 4), (known_keys_prediction, 0)],
        tolerance=1e-6,
    )


def test_strict_prediction_and_rmse_are_null_for_unseen_key(model, keyed):
    effects_df = model.with_effects(keyed([(1, 10, 4.0, 0), (1, 10, 4.0, EARLY)]))
    predictions_df = effects_df.withColumn(
        "prediction", model.prediction(ALL_TERMS, strict=True)
    )
    assert rows_of(predictions_df.where("prediction IS NULL").select("ts")) == [(0,)]
    assert rows_of(predictions_df.agg(rmse())) == [(None,)]


def test_fit_uses_provided_global_mean(rows):
    model = fit_effects(filter_split(rows, "train"), terms=["movie_id"], mu=3.0)
    effects_df = model.effects["movie_id"].select("movie_id", "effect")
    assert_same_rows(effects_df, [(10, 1.5), (20, 1.25), (30, -0.75), (40, 0.0)])


def test_saved_model_round_trips_and_cannot_be_overwritten(model, output):
    model.save(output)
    loaded = BiasModel.load(output)
    assert (loaded.mu, loaded.shrinkage) == (model.mu, model.shrinkage)
    assert tuple(loaded.effects) == ALL_TERMS
    assert_same_rows(loaded.to_table(), model.to_table(), tolerance=0)
    with pytest.raises(FileExistsError):
        model.save(output)


def test_rejects_negative_penalty():
    with pytest.raises(ValueError, match="negative"):
        Shrinkage(-1)

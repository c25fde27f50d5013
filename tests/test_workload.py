"""Tests that bound the rows read and shuffled by expensive jobs, using Spark task metrics."""

import pytest

from halfstar.models.grid import score_grid
from halfstar.models.neighbourhood import predict_with_neighbours
from halfstar.models.tuning import MIXED_GRID, search_by_interpolation
from halfstar.models.user_blocks import prepare_train_test_trial
from halfstar.operators.buckets import get_or_create_bucketed_table
from halfstar.operators.features import with_model_keys, with_review_week
from halfstar.plans import splits
from halfstar.plans.common import fit_movie_user_model, load_split_ratings
from halfstar.sources.tables import read_valid_ratings
from halfstar.sources.workspace import materialize
from tests.support import assert_same_rows, measured

N_RATINGS = 100_000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write ratings for distinct user-movie pairs across 401 users and 251 movies."""
    tmp_dir = tmp_path_factory.mktemp("workload")
    columns = (
        "id % 401 user_id",
        "id % 251 movie_id",
        "double(1 + id % 5) rating",
        "id ts",
    )
    spark.range(0, N_RATINGS, 1, 2).selectExpr(*columns).write.parquet(
        f"{tmp_dir}/ratings.parquet"
    )
    return str(tmp_dir)


def test_nested_split_has_bounded_reads_and_reuses_stored_output(
    spark, data_dir, output
):
    with measured(spark) as split_metrics:
        assert splits.split_nested(spark, data_dir, output.path).count() == N_RATINGS
    with measured(spark) as reload_metrics:
        assert load_split_ratings(spark, data_dir, output.path).count() == N_RATINGS
    assert N_RATINGS < split_metrics["read"] <= 6 * N_RATINGS
    assert split_metrics["jobs"] <= 20
    assert reload_metrics["read"] == N_RATINGS


def test_random_split_does_not_shuffle_ratings(spark, data_dir):
    with measured(spark) as metrics:
        splits.approx_stratified_split(spark, data_dir)
    assert metrics["shuffled"] < 0.05 * N_RATINGS


def test_interpolation_search_shuffles_ratings_once(spark, data_dir):
    key_exprs = ("'A' genres", "1999 release_year", "0L review_week")
    split_expr = "IF(ts < 9999, 'test', 'train') AS split"
    trial = prepare_train_test_trial(
        read_valid_ratings(spark, data_dir).selectExpr("*", *key_exprs, split_expr)
    )
    with measured(spark) as sweep_metrics:
        score_grid(trial, MIXED_GRID)
    with measured(spark) as search_metrics:
        search_by_interpolation(trial)
    assert N_RATINGS < search_metrics["shuffled"] < 1.01 * sweep_metrics["shuffled"]


def test_grid_search_shuffles_ratings_by_movie_once_unless_bucketed(
    spark, data_dir, no_broadcast
):
    """Both cases also shuffle once by user. The highest movie IDs are not in the catalogue."""
    movie_exprs = (
        "concat('Movie (', 1990 + id % 9, ')') title",
        "concat('Genre ', id % 4) genres",
    )
    movies_df = materialize(spark.range(240).selectExpr("id movie_id", *movie_exprs))
    split_expr = "IF(ts < 9999, 'test', 'train') AS split"
    split_df = read_valid_ratings(spark, data_dir).selectExpr("*", split_expr)
    grid = MIXED_GRID[::50]
    expected = score_grid(
        prepare_train_test_trial(materialize(with_model_keys(split_df, movies_df))),
        grid,
    )
    for df, n_shuffles in (split_df, 2), (
        get_or_create_bucketed_table(split_df, "movie_id"),
        1,
    ):
        with measured(spark) as metrics:
            actual = score_grid(
                prepare_train_test_trial(with_review_week(df), movies=movies_df), grid
            )
        assert metrics["shuffled"] < (n_shuffles + 0.1) * N_RATINGS
        assert_same_rows(
            *([score.rmse_by_term for score in scores] for scores in (actual, expected))
        )


def test_neighbour_model_shuffle_is_bounded_regardless_of_block_count(spark):
    """Each user's roughly 100 movies are spread across nearly 100 of the 800 blocks."""
    columns = (
        "id % 401 user_id",
        "id % 1600 movie_id",
        "double(1 + id % 7 % 5) rating",
        "id ts",
    )
    ratings_df = materialize(spark.range(40_000).selectExpr(*columns))
    train_df = ratings_df.where("ts >= 8000")
    test_df = ratings_df.where("ts < 8000")
    model = fit_movie_user_model(train_df)
    with measured(spark) as metrics:
        predictions_df = predict_with_neighbours(
            model, train_df, test_df, movies_per_block=2
        )
        assert predictions_df.where("n_neighbours > 0").count() == 8_000
    assert metrics["shuffled"] < 5 * 40_000

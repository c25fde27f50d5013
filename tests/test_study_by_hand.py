"""Tests for the study and its profiles against hand-calculated expected values.

One user rates two movies 40 times each: 2 and 4 stars respectively for the first 12 ratings, then
1 and 5. Each movie is a stratum whose earliest ratings are sampled first, so per movie the holdout
set gets 4 moderate ratings, the test set 8, and the training set the 28 extreme ones. The mean is 3
in every split. The movies share genres but not release year, so only the movie and year effects are
nonzero, and stronger shrinkage gives better predictions for the moderate ratings.
"""

from datetime import date
from math import sqrt

import pytest

from halfstar.plans import evaluation, exploration, profile, study, tuning
from tests.support import assert_same_rows, write_tables

SUNDAY_TS = 3 * 86_400

HISTORY = [
    (1, movie_id, 3.0 + sign * (1 if second < 12 else 2), SUNDAY_TS + second)
    for movie_id, sign in ((1, -1), (2, 1))
    for second in range(40)
]


def effects(
    mean_deviation: float, n: int, penalty: float, is_mixed: bool = True
) -> float:
    """Return the movie plus year effect for n ratings ``mean_deviation`` from the global mean."""
    residual = mean_deviation * penalty / (n + penalty)
    return mean_deviation - residual + residual * (1 if is_mixed else n) / (n + penalty)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    movies = [(1, "Low (1990)", "A"), (2, "High (2000)", "A")]
    feed = [
        (1, 1, 2, 5.0, SUNDAY_TS - 1, 9),
        (2, 9, 9, 1.5, SUNDAY_TS, 9),
        (3, *HISTORY[0], 9),
    ]
    tmp_dir = tmp_path_factory.mktemp("by-hand")
    return write_tables(tmp_dir, ratings=HISTORY, movies=movies, rating_feed=feed)


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("split"))


def test_model_leaderboard(spark, data_dir, split_dir):
    actual = study.model_leaderboard(spark, data_dir, split_dir=split_dir).drop(
        "method"
    )
    assert round(effects(2, 28, 10) - 1, 5) == 0.48753
    unregularised = [(step, 1.0, 0.1351) for step in range(1, 6)]
    assert_same_rows(
        actual, [(0, 0.8649, None), *unregularised, (6, 0.48753, -0.37737)]
    )


def test_compare_shrinkage_rules(spark, data_dir, split_dir):
    tuned = [
        (rule, 10.0, effects(2, 28, 10, rule == "mixed") - 1)
        for rule in ("mixed", "sum")
    ]
    actual = tuning.compare_shrinkage_rules(spark, data_dir, split_dir)
    assert_same_rows(actual, [("none", 0.0, 1.0), *tuned])


def test_holdout_rmse(spark, data_dir, split_dir):
    rmse = effects((28 * 2 + 8) / 36, 36, 10) - 1
    actual = study.holdout_rmse(spark, data_dir, split_dir)
    assert_same_rows(actual, [(10.0, 3.0, 8, 0, rmse, True)])


def test_cross_validation_predicts_each_movie_from_other_movie_mean(spark, data_dir):
    rmse = sqrt((28 * 3.7**2 + 12 * 2.7**2) / 40)
    actual = tuning.cross_validate_lambda(spark, data_dir).drop("is_best")
    assert_same_rows(actual, [(penalty, rmse, rmse, rmse) for penalty in range(11)])


def test_evaluate_on_feed(spark, data_dir):
    expected = [
        (True, True, 1, 2 - effects(1.7, 40, 4.7), 2.0),
        (False, False, 1, 1.5, 1.5),
    ]
    assert_same_rows(evaluation.evaluate_on_feed(spark, data_dir), expected)


def test_exploration_report_on_dev_set(spark, data_dir):
    expected = {
        **{
            "n_ratings": "72",
            "n_users": "1",
            "n_movies": "2",
            "most_by_one_user": "72",
        },
        **{
            "min_rating": "1",
            "max_rating": "5",
            "top_rating": "1",
            "top_share": "38.89%",
        },
        **{
            "n_whole": "72",
            "whole_share": "100.0%",
            "n_half": "0",
            "half_share": "0.0%",
        },
        **{"movies_rated_once": "0", "users_under_ten": "0"},
    }
    actual = exploration.exploration_report(spark, data_dir).drop("amount")
    assert_same_rows(actual, expected.items())


def test_profiles_on_full_dataset(spark, data_dir):
    week = (SUNDAY_TS, date(1970, 1, 4), 80, 3.0)
    years = [(1990, 40, 1.3), (2000, 40, 4.7)]
    assert_same_rows(
        profile.dataset_overview(spark, data_dir), [(80, 4, 1, 2, 1.0, 5.0)]
    )
    assert_same_rows(profile.review_week_stats(spark, data_dir), [week])
    assert_same_rows(profile.release_year_stats(spark, data_dir), years)

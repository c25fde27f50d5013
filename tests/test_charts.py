"""Tests for histograms, the trend curve and small profiling tables, on hand-picked values."""

import numpy as np
import pytest

from halfstar.operators import profile
from halfstar.operators.histogram import histogram, histogram_by_width
from halfstar.operators.trend import local_quadratic_trend
from halfstar.session import create_local_df
from halfstar.sources.tables import MOVIE_SCHEMA
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def column(spark):
    return lambda values: create_local_df(spark, zip(values), "x DOUBLE")


@pytest.fixture
def trend(spark):
    def fit_trend(xs, ys, **options):
        series_df = create_local_df(spark, zip(xs, ys), "x INT, y DOUBLE")
        rows = rows_of(local_quadratic_trend(series_df, "x", "y", **options))
        return {x: y for _, x, y in rows}

    return fit_trend


def test_half_star_ratings_fall_into_right_closed_bins(column):
    bins = rows_of(
        histogram_by_width(column([step / 2 for step in range(1, 11)]), "x", 0.2)
    )
    assert [bin_no for bin_no, _, _, count in bins if count] == [
        0,
        2,
        4,
        7,
        9,
        12,
        14,
        17,
        19,
        22,
    ]
    assert bins[:3] == [(0, 0.5, 0.7, 1), (1, 0.7, 0.9, 0), (2, 0.9, 1.1, 1)]
    assert len(bins) == 23


def test_bin_origin_has_no_floating_point_error(column):
    assert rows_of(histogram_by_width(column([0.7, 0.9, None]), "x", 0.2)) == [
        (0, 0.7, 0.9, 2)
    ]


def test_bins_are_centred_on_multiples_of_bin_width(column):
    bins = histogram(column([-1.0, -0.5, 0.0, 1.0]), "x", bins=3)
    assert_same_rows(bins, [(0, -1.5, -0.5, 2), (1, -0.5, 0.5, 1), (2, 0.5, 1.5, 1)])


def test_log_histogram_ignores_non_positive_values(column):
    bins = histogram(column([0.0, -3.0, 1.0, 10.0, 100.0]), "x", bins=2, log=True)
    assert_same_rows(bins, [(0, 0.1, 10.0, 2), (1, 10.0, 1000.0, 1)])


def test_histogram_handles_constant_null_and_empty_input(column):
    assert rows_of(histogram(column([3.0, 3.0]), "x")) == [(0, 3.0, 3.0, 2)]
    assert rows_of(histogram(column([None]), "x")) == []
    assert rows_of(histogram_by_width(column([]), "x", 0.2)) == []


def test_trend_matches_reference_values(trend):
    fitted = trend(range(1, 13), [x * x % 7 for x in range(1, 13)], points=3)
    assert fitted == pytest.approx(
        {1.0: 1.608453, 6.5: 1.204235, 12.0: 3.494131}, abs=1e-6
    )


def test_trend_recovers_parabola_despite_outlier_year(trend):
    parabola = np.polynomial.Polynomial([3.0, 1e-3, -4e-7])
    years = [5, *range(1950, 2020)]
    fitted = trend([*years, None], [*parabola(np.array(years)), 9.0])
    assert len(fitted) == 80
    assert fitted == pytest.approx({x: parabola(x) for x in fitted}, abs=1e-6)


def test_trend_requires_three_points_with_nonzero_weight(trend):
    assert trend([1, 2, 3, 4], [1, 2, 4, 8], points=2) == {1.0: None, 4.0: None}
    assert trend([7], [1], points=2) == {7.0: None}
    assert trend([], []) == {}


def test_null_counts_include_nan_but_not_blank_strings(spark):
    df = create_local_df(
        spark, [(float("nan"), ""), (None, " "), (1.0, None)], "x DOUBLE, y STRING"
    )
    assert_same_rows(profile.null_counts(df), [("x", 2, 3), ("y", 1, 3)])


def test_genre_means_round_half_to_even(spark):
    totals_df = create_local_df(
        spark,
        [(1, 8, 25.0), (2, 200, 627.0), (3, 200, 629.0)],
        "movie_id BIGINT, n_ratings BIGINT, rating_sum DOUBLE",
    )
    movies = create_local_df(
        spark, [(1, "", "A"), (2, "", "B"), (3, "", "C")], MOVIE_SCHEMA
    )
    expected = [("B", 200, 3.14), ("C", 200, 3.14), ("A", 8, 3.12)]
    assert rows_of(profile.genre_means(totals_df, movies)) == expected

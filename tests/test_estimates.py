"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from halfstar.operators import sketches
from halfstar.plans import estimates
from halfstar.session import create_local_df
from halfstar.sources.tables import MOVIE_SCHEMA
from tests import brute_force
from tests.support import rows_of, table_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_genre_audience_estimates_are_within_tolerance(spark, any_dir):
    pairs_by_genre = {}
    for row in brute_force.load_valid_ratings(any_dir).itertuples():
        for genre_name in [None] if row.genres is None else row.genres.split("|"):
            pairs_by_genre.setdefault(genre_name, []).append(
                (row.user_id, row.movie_id)
            )
    expected = {
        genre: [
            len(genre_pairs),
            *(approx_count(len(set(ids))) for ids in zip(*genre_pairs)),
        ]
        for genre, genre_pairs in pairs_by_genre.items()
    }
    actual = rows_of(estimates.approx_audience_by_genre(spark, any_dir))
    assert {genre: counts for genre, *counts in actual} == expected


def test_weekly_audience_estimates_are_within_tolerance(spark, any_dir):
    ratings = brute_force.load_valid_ratings(any_dir)
    expected, seen_users = [], set()
    for week, users in ratings.user_id.groupby((ratings.ts + 43_200) // 604_800):
        seen_users |= set(users)
        sunday_ts = week * 604_800 + 259_200
        expected.append(
            (
                sunday_ts,
                len(users),
                approx_count(users.nunique()),
                approx_count(len(seen_users)),
            )
        )
    assert sorted(rows_of(estimates.approx_weekly_audience(spark, any_dir))) == expected


def test_popular_movies_returns_heavy_hitters_with_titles(spark, any_dir):
    counts = brute_force.load_valid_ratings(any_dir).movie_id.value_counts()
    titles = {movie_id: title for movie_id, title, _ in table_rows(any_dir, "movies")}
    actual = rows_of(estimates.approx_popular_movies(spark, any_dir))
    assert set(counts.index[counts >= 0.002 * counts.sum()]) <= {
        row[0] for row in actual
    }
    for movie_id, title, estimate in actual:
        assert title == titles.get(movie_id)
        assert counts[movie_id] >= 0.0015 * counts.sum()
        assert abs(estimate - counts[movie_id]) <= 0.0005 * counts.sum()


def test_popular_movies_are_not_evicted_by_long_tail(spark):
    """Movie 1 has exactly 0.2% of the rows and comes first, long before the sketch overflows."""
    movie_id_expr = (
        "CASE WHEN id < 2000 THEN 1 WHEN id < 3490 THEN 2 ELSE id END AS movie_id"
    )
    ratings = spark.range(0, 1_000_000, numPartitions=3).selectExpr(movie_id_expr)
    actual = rows_of(
        sketches.popular_movies(ratings, create_local_df(spark, [], MOVIE_SCHEMA))
    )
    assert actual == [(1, None, pytest.approx(2_000, abs=500))]


def test_percentile_rank_error_is_within_tolerance(spark, any_dir):
    ratings, values_by_measure = brute_force.load_valid_ratings(any_dir), {}
    for entity in ("user", "movie"):
        groups = ratings.groupby(f"{entity}_id").rating
        values_by_measure |= {
            f"{entity}_count": groups.size(),
            f"{entity}_mean": groups.mean(),
        }

    actual = rows_of(estimates.approx_profile_quantiles(spark, any_dir))
    assert sorted(row[:2] for row in actual) == [
        (measure, pct)
        for measure in sorted(values_by_measure)
        for pct in sketches.PERCENTILES
    ]
    for measure, pct, n_values, estimate in actual:
        exact_values = values_by_measure[measure]
        rank_tolerance = 0.001 + 1 / n_values
        assert n_values == len(exact_values)
        assert np.isclose(exact_values, estimate).any()
        assert (exact_values < estimate - 1e-12).mean() <= pct / 100 + rank_tolerance
        assert (exact_values <= estimate + 1e-12).mean() >= pct / 100 - rank_tolerance

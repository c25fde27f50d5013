"""Tests for the k-core against a reference that iteratively prunes low-degree users and movies."""

import random
from collections import Counter

import pytest

from halfstar.operators.core import mark_k_core
from halfstar.plans.upkeep import dense_rating_core
from halfstar.session import create_local_df
from tests.support import assert_same_rows, write_tables


def reference_core(pairs: list[tuple], per_user: int, per_movie: int) -> set[tuple]:
    user_counts, movie_counts = (Counter(pair[i] for pair in pairs) for i in (0, 1))
    remaining = [
        pair
        for pair in pairs
        if user_counts[pair[0]] >= per_user and movie_counts[pair[1]] >= per_movie
    ]
    return (
        set(remaining)
        if remaining == pairs
        else reference_core(remaining, per_user, per_movie)
    )


def assert_core_matches_reference(
    spark, pairs: list[tuple], per_user: int, per_movie: int
) -> set[tuple]:
    pairs_df = create_local_df(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    marked_df = mark_k_core(pairs_df, {"user_id": per_user, "movie_id": per_movie})
    core = reference_core(pairs, per_user, per_movie)
    assert_same_rows(marked_df, [(*pair, pair in core) for pair in pairs])
    return core


def test_k_core_matches_reference_on_skewed_data(spark, no_broadcast):
    rng = random.Random(0)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(1_100)]
    pairs += [(user, 7) for user in range(200, 800)] + [(900, 900)] * 3
    assert (900, 900) in assert_core_matches_reference(
        spark, pairs, per_user=3, per_movie=2
    )


@pytest.mark.parametrize("is_closed", [True, False], ids=["ring", "chain"])
def test_k_core_keeps_cycle_and_prunes_entire_path(spark, is_closed):
    pairs = [(user, (user + step) % 9) for user in range(9) for step in (0, 1)]
    core = assert_core_matches_reference(
        spark, pairs[not is_closed :], per_user=2, per_movie=2
    )
    assert len(core) == 18 * is_closed


def test_k_core_of_empty_input_is_empty(spark):
    assert assert_core_matches_reference(spark, [], per_user=10, per_movie=2) == set()


def test_pruning_single_rating_movie_drops_user_below_threshold(
    spark, tmp_path, output
):
    core_rows = [(user, movie, 3.0, 0) for user in (1, 2) for movie in range(10)]
    pruned_rows = [
        *((3, movie, 3.0, 0) for movie in [*range(8), 20, 21]),
        (1, 20, 3.0, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[*core_rows, *pruned_rows, (3, 21, 7.0, 0), (3, 21, 3.0, None)],
    )
    marked_df = dense_rating_core(spark, data_dir, output.path)
    assert_same_rows(
        marked_df, [(*row, row in core_rows) for row in core_rows + pruned_rows]
    )
    assert_same_rows(output.read("core").drop("split"), core_rows)

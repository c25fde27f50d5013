"""Tests for blocked alternating least squares against a loop-based reference, on synthetic data."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.factors import FactorSettings, fit_factors, build_residual_matrix
from halfstar.operators import key_blocks
from halfstar.session import create_local_df
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.sources.workspace import materialize
from tests.support import assert_same_rows, rows_of


def reference_ridge_solutions(
    residuals: pd.DataFrame, key: str, fixed_key: str, fixed_factors: dict
) -> dict:
    def solve(group: pd.DataFrame) -> np.ndarray:
        design = np.array([fixed_factors[fixed_id] for fixed_id in group[fixed_key]])
        penalty = FactorSettings().penalty * len(group) * np.eye(design.shape[1])
        return np.linalg.solve(design.T @ design + penalty, design.T @ group.value)

    return {entity_id: solve(group) for entity_id, group in residuals.groupby(key)}


@pytest.mark.parametrize("n_more", [0, 1_500], ids=["whole users", "cut users"])
def test_als_iterations_match_reference_ridge_solutions(spark, n_more):
    """Cover skewed movie popularity, negative IDs and a heavily duplicated user-movie pair."""
    rng = np.random.default_rng(0)
    pairs = [*zip(rng.integers(-200, 200, 4_000), rng.zipf(1.3, 4_000) % 300 - 9)]
    pairs += [(7, i % 400) for i in range(n_more)] + [(2**40, 3)] * n_more
    rows = [(*pair, rng.integers(1, 11) / 2, 0) for pair in pairs]
    ratings = materialize(create_local_df(spark, rows, RATING_SCHEMA))
    grid = [FactorSettings(rank=3, iterations=n) for n in (1, 6)]
    initial_model, final_model = fit_factors(ratings, grid, cells_per_block=1_200)

    residuals = build_residual_matrix(initial_model.base, ratings).toPandas()
    movie_factors = dict(rows_of(initial_model.vectors["movie_id"]))
    for _ in range(5):
        user_factors = reference_ridge_solutions(
            residuals, "user_id", "movie_id", movie_factors
        )
        movie_factors = reference_ridge_solutions(
            residuals, "movie_id", "user_id", user_factors
        )
    for key, expected in {"user_id": user_factors, "movie_id": movie_factors}.items():
        actual = [
            (entity_id, *vector)
            for entity_id, vector in rows_of(final_model.vectors[key])
        ]
        assert_same_rows(
            actual,
            [(entity_id, *vector) for entity_id, vector in expected.items()],
            1e-4,
        )

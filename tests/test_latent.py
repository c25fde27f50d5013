"""Compare SVD, preference profiles, factor models and neighbour search with dense NumPy references."""

import numpy as np
import pandas as pd
import pytest
from halfstar.models.factors import fit_factors
from halfstar.session import create_local_df
from halfstar.sources.tables import RATING_SCHEMA
from tests import brute_force
from tests.support import rows_of, table_rows, write_tables


def vectors_of(df) -> pd.DataFrame:
    ids, vectors = zip(*sorted(rows_of(df)))
    return pd.DataFrame(list(vectors), ids)


def assert_valid_top_k(
    actual, scores: pd.DataFrame, k: int, tolerance: float = 1e-9
) -> None:
    """Assert that (query, rank, item, score) rows hold each query's top k non-NaN scores."""
    entries_by_query = {}
    for query, *entry in sorted(rows_of(actual)):
        entries_by_query.setdefault(query, []).append(entry)
    assert set(entries_by_query) == set(scores.dropna(how="all").index)
    for query, entries in entries_by_query.items():
        ranks, items, actual_scores = map(list, zip(*entries))
        top_scores = scores.loc[query].dropna().nlargest(k)
        assert ranks == list(range(1, len(top_scores) + 1))
        assert len(set(items)) == len(items)
        assert actual_scores == pytest.approx(top_scores.tolist(), abs=tolerance)
        assert actual_scores == pytest.approx(
            scores.loc[query][items].tolist(), abs=tolerance
        )


@pytest.fixture(scope="module")
def tagged_dir(tmp_path_factory) -> str:
    """Write eight user clusters that each prefer one genre, and movies with 5,000 extra labels."""
    rng = np.random.default_rng(3)
    tags = np.arange(5_000).reshape(200, 25)
    movies = [
        (i, "", "|".join([f"g{i % 8}", *map(str, labels)]))
        for i, labels in enumerate(tags)
    ]
    ratings = [
        (user, movie, 5.0 if movie % 8 == user % 8 else rng.integers(1, 5) / 2, 0)
        for user in range(200)
        for movie in [*range(16), user]
    ]
    return write_tables(
        tmp_path_factory.mktemp("tagged"), ratings=ratings, movies=movies
    )


@pytest.fixture(scope="module")
def train_and_test(spark, sample_dir):
    splits = map(brute_force.load_study_splits(sample_dir).get, ("train", "test"))
    return [
        create_local_df(spark, pdf.iloc[:, :4].itertuples(False), RATING_SCHEMA)
        for pdf in splits
    ]


def test_movie_split_across_blocks_gets_exact_ridge_solution(
    sample_dir, train_and_test
):
    train, test = train_and_test
    residuals = brute_force.add_residuals(
        brute_force.load_study_splits(sample_dir)["train"]
    )
    cells = residuals.groupby(["movie_id", "user_id"]).residual.mean()
    (model,) = fit_factors(
        train, cells_per_block=int(cells.groupby("movie_id").size().max())
    )
    movie_factors, user_factors = (
        vectors_of(model.vectors[key]) for key in ("movie_id", "user_id")
    )
    assert len(movie_factors) == model.base.effects["movie_id"].count()
    for movie_id, vector in movie_factors.iterrows():
        design = user_factors.loc[cells[movie_id].index].to_numpy()
        hessian = design.T @ design + model.settings.penalty * len(design) * np.eye(
            len(vector)
        )
        expected = np.linalg.solve(hessian, design.T @ cells[movie_id])
        assert vector.to_numpy() == pytest.approx(expected, abs=1e-6)
    scored = model.predict(test).toPandas()
    baseline_rmse = brute_force.root_mean_square(scored.base_prediction - scored.rating)
    assert (
        brute_force.root_mean_square(scored.prediction - scored.rating)
        <= 0.97 * baseline_rmse
    )

"""Naive single-machine reference implementations used to verify the library's results."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from halfstar.plans.common_sql import STUDY_ROWS_CTE, VALID_RATINGS_CTE
from halfstar.sources.archives import MEMBERS
from tests.support import run_sql


def unzip_in_memory(content: bytes) -> dict[str, list[str]] | None:
    """Read each expected member in full and return its lines, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {
                name: archive.read(name)
                for name in MEMBERS
                if name in archive.namelist()
            }
    except zipfile.BadZipFile:
        return None
    member_lines = {
        name: re.split("\r?\n", data.decode(errors="replace"))
        for name, data in members.items()
    }
    return {
        name: lines if lines[-1] else lines[:-1] for name, lines in member_lines.items()
    }


def load_valid_ratings(data_dir: str) -> pd.DataFrame:
    sql = f"WITH {VALID_RATINGS_CTE} SELECT valid.*, genres FROM valid LEFT JOIN movies USING (movie_id)"
    return run_sql(sql, data_dir).to_pandas()


def load_study_splits(data_dir: str) -> dict[str, pd.DataFrame]:
    study_df = run_sql(
        f"WITH {STUDY_ROWS_CTE} SELECT * FROM study", data_dir
    ).to_pandas()
    return {name: split_df for name, split_df in study_df.groupby("split")}


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def predict(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    penalties: Mapping[str, float],
    damped_terms: Sequence[str] = (),
) -> pd.Series:
    """Fit regularized effects one term at a time and return predictions for ``test_df``."""
    fill_values = {"genres": "no genres known", "release_year": -1}
    train_df = train_df.fillna(fill_values)
    test_df = test_df.fillna(fill_values)
    residual = train_df.rating - train_df.rating.mean()
    prediction = pd.Series(train_df.rating.mean(), test_df.index)
    for term, penalty in penalties.items():
        groups = residual.groupby(train_df[term])
        effects = (groups.mean() if term in damped_terms else groups.sum()) / (
            groups.size() + penalty
        )
        residual = residual - train_df[term].map(effects)
        prediction += test_df[term].map(effects).fillna(0)
    return prediction


def add_residuals(ratings_df: pd.DataFrame) -> pd.DataFrame:
    """Add the residuals from fitting movie and user effects with lambda = 4.7."""
    fitted = predict(ratings_df, ratings_df, {"movie_id": 4.7, "user_id": 4.7})
    return ratings_df.assign(residual=ratings_df.rating - fitted)


def solve_ridge(
    train_df: pd.DataFrame, test_df: pd.DataFrame, terms: Sequence[str], penalty: float
) -> tuple[int, float, float]:
    """Solve the normal equations and return the effect count, training loss and test RMSE."""
    indicators = pd.get_dummies(train_df[list(terms)].astype(str), dtype=float)
    x_test = pd.get_dummies(test_df[list(terms)].astype(str), dtype=float)
    x_test = x_test.reindex(columns=indicators.columns, fill_value=0.0).to_numpy()
    x_train = indicators.to_numpy()
    global_mean = train_df.rating.mean()
    target = train_df.rating.to_numpy() - global_mean
    regularized_gram = x_train.T @ x_train + penalty * np.eye(x_train.shape[1])
    effects = np.linalg.solve(regularized_gram, x_train.T @ target)
    loss = (
        np.square(target - x_train @ effects).sum() + penalty * effects @ effects
    ) / len(train_df)
    return (
        len(effects),
        loss,
        root_mean_square(test_df.rating - global_mean - x_test @ effects),
    )


def compute_genre_profiles(data_dir: str) -> pd.DataFrame:
    """Return a user-by-genre matrix of effects for users with a genre-labelled rating."""
    ratings_df = add_residuals(load_valid_ratings(data_dir)).dropna(subset="genres")
    ratings_df["label"] = [
        sorted(set(genres.split("|")) - {""}) for genres in ratings_df.genres
    ]
    groups = ratings_df.explode("label").groupby(["user_id", "label"]).residual
    return (groups.sum() / (groups.size() + 4.7)).unstack(fill_value=0.0)

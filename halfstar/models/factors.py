"""Latent user and movie factors, fitted by ALS on the residuals of the movie and user effects."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import (
    ID_TERMS,
    STUDY_LAMBDA,
    BiasModel,
    Shrinkage,
    effect_column,
    build_effect_lookup_side,
    fit_effects,
)
from halfstar.models.evaluation import rmse
from halfstar.operators.alternation import CELLS_PER_BLOCK, alternation
from halfstar.operators.joins import LookupTable, lookup_all
from halfstar.operators.vectors import elementwise, inner_product
from halfstar.session import run_concurrently
from halfstar.sources.folder import OutputFolder


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: rank, regularization penalty per rating, iteration count and seed."""

    rank: int = 8
    penalty: float = 0.12
    iterations: int = 8
    seed: int = 0


DEFAULT_SETTINGS = FactorSettings()
TUNING_GRID = tuple(
    FactorSettings(rank, penalty) for rank in (4, 8) for penalty in (0.08, 0.12, 0.18)
)

# Above this, one fit saturates the cores, and concurrent fits only accumulate broadcasts and files.
MAX_CONCURRENT_FIT_RATINGS = 1_000_000


class FactorScore(NamedTuple):
    """The RMSE for one hyperparameter setting, alongside that of the bias model alone."""

    settings: FactorSettings
    n_scored: int
    base_rmse: float | None
    rmse: float | None


@dataclass(frozen=True)
class FactorModel:
    """A movie-and-user bias model plus a latent factor ``vector`` for each movie and user."""

    base: BiasModel
    settings: FactorSettings
    vectors: dict[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``base_prediction`` and ``prediction``, which adds the factors' dot product to it."""
        vector_cols = {key: f"{key}_vector" for key in ID_TERMS}
        lookups = []
        for key, vector_col in vector_cols.items():
            lookups.append(build_effect_lookup_side(key, self.base.effects[key]))
            lookups.append(
                LookupTable(
                    self.vectors[key].withColumnRenamed("vector", vector_col), key
                )
            )
        dot_product = F.zeroifnull(
            inner_product(*vector_cols.values(), self.settings.rank)
        )
        base_prediction = self.base.prediction(ID_TERMS)
        predictions = {
            "base_prediction": base_prediction,
            "prediction": base_prediction + dot_product,
        }
        scored_df = lookup_all(df, lookups).withColumns(predictions)
        return scored_df.drop(*map(effect_column, ID_TERMS), *vector_cols.values())

    def score(self, ratings: DataFrame) -> FactorScore:
        metrics = (
            self.predict(ratings)
            .agg(F.count("*"), rmse("base_prediction"), rmse())
            .first()
        )
        return FactorScore(self.settings, *metrics)

    def save(self, folder: OutputFolder, name: str = "model") -> Self:
        """Publish the effects and both factor tables atomically and return the reloaded model."""
        with folder.publishing(name) as staging:
            self.base.save(staging, "effects")
            (staging / "factors").write_all(self.vectors)
            staging.write_json("settings.json", vars(self.settings))
        return self.load(folder, name)

    @classmethod
    def load(cls, folder: OutputFolder, name: str = "model") -> Self:
        model_dir = folder / name
        return cls(
            BiasModel.load(model_dir, "effects"),
            FactorSettings(**model_dir.read_json("settings.json")),
            {
                key: model_dir.read(f"factors/{key}", _vector_schema(key))
                for key in ID_TERMS
            },
        )


def fit_factors(
    train: DataFrame,
    grid: Sequence[FactorSettings] = (DEFAULT_SETTINGS,),
    cells_per_block: int = CELLS_PER_BLOCK,
    base_model: BiasModel | None = None,
) -> list[FactorModel]:
    """Fit one model per setting on materialized ratings, partitioning them once for all settings.

    ALS alternates between users and movies, solving each ID's ridge regression exactly. The normal
    equations are sums over an ID's ratings, so a popular movie can be split across many tasks.
    Pass ``base_model`` to reuse a movie-and-user bias model already fitted on ``train``.
    """
    base_model = base_model or fit_effects(train, Shrinkage(STUDY_LAMBDA), ID_TERMS)

    def fit_model(settings: FactorSettings) -> FactorModel:
        scale = (3 / settings.rank) ** 0.5 / 2.0**63
        initial_vector = elementwise(
            f"xxhash64({settings.seed}, movie_id, {{i}}) * {scale}D", settings.rank
        )
        movie_factors = base_model.effects["movie_id"].select(
            "movie_id", initial_vector.alias("vector")
        )
        solve = partial(_solve_ridge, settings=settings)
        user_factors, movie_factors = run_als(
            movie_factors, _normal_equation_terms, solve, settings.iterations
        )
        double_vector = F.col("vector").cast("array<double>")
        vectors = [
            table.withColumn("vector", double_vector)
            for table in (movie_factors, user_factors)
        ]
        return FactorModel(base_model, settings, dict(zip(ID_TERMS, vectors)))

    centered_df = train.select(
        *ID_TERMS, (F.col("rating") - base_model.intercept).alias("value")
    )
    with alternation(
        centered_df, "user_id", "movie_id", cells_per_block, base_model.effects
    ) as run_als:
        return _run_actions(
            base_model, [partial(fit_model, settings) for settings in grid]
        )


def score_settings(
    train: DataFrame, test: DataFrame, grid: Sequence[FactorSettings] = TUNING_GRID
) -> list[FactorScore]:
    """Fit every setting on ``train`` and score it on ``test``."""
    models = fit_factors(train, grid)
    return (
        _run_actions(models[0].base, [partial(model.score, test) for model in models])
        if models
        else []
    )


def build_residual_matrix(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Build the sparse user-by-movie matrix, with each rated pair's mean residual as ``value``."""
    residuals = model.with_residual(ratings)
    return residuals.groupBy("user_id", "movie_id").agg(
        F.avg("residual").alias("value")
    )


def _run_actions[T](
    base_model: BiasModel, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run one action per setting: concurrently for small training sets, otherwise sequentially."""
    if base_model.n_ratings > MAX_CONCURRENT_FIT_RATINGS:
        return [action() for action in actions]
    return run_concurrently(base_model.effects["movie_id"].sparkSession, actions)


def _normal_equation_terms(
    residuals: np.ndarray, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-rating terms of an ID's count, right-hand side and Gram matrix upper triangle."""
    yield np.ones_like(residuals)
    yield from (residuals * coordinate for coordinate in vectors)
    yield from (vectors[i] * vectors[j] for i, j in zip(*np.triu_indices(len(vectors))))


def _solve_ridge(sums: np.ndarray, settings: FactorSettings) -> np.ndarray:
    rank = settings.rank
    counts, rhs, upper_triangles = np.hsplit(sums, [1, 1 + rank])
    matrices, (rows, columns) = np.empty((len(sums), rank, rank)), np.triu_indices(rank)
    regularized = upper_triangles + settings.penalty * counts * (rows == columns)
    matrices[:, rows, columns] = matrices[:, columns, rows] = regularized
    return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def _vector_schema(key: str) -> str:
    return f"{key} BIGINT, vector ARRAY<DOUBLE>"

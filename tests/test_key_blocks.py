"""Tests for model fitting on block-partitioned ratings, with a hot user and movie in every block."""

import numpy as np
import pytest

from halfstar.models.bias import ALL_TERMS, Shrinkage, fit_bias_models, fit_effects
from halfstar.models.evaluation import model_rmse
from halfstar.models.joint import check_fit, fit_jointly
from halfstar.operators import key_blocks
from halfstar.operators.features import with_model_keys
from halfstar.session import create_local_df
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from halfstar.sources.workspace import materialize
from tests import brute_force
from tests.support import assert_same_rows, measured

N_RATINGS = 4_000


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(key_blocks, "ROWS_PER_BLOCK", 1_000)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return synthetic ratings, half from user 0. Negative movie IDs are not in the catalogue."""
    rng = np.random.default_rng(0)
    user_ids = (
        rng.integers(-40, 40, N_RATINGS) * rng.integers(2, size=N_RATINGS) * (2**56 + 1)
    )
    movie_ids = rng.integers(-3, 60, N_RATINGS) * rng.integers(2, size=N_RATINGS)
    rating_values = (rng.integers(1, 7, N_RATINGS) + user_ids % 3 + movie_ids % 3) / 2
    columns = (
        user_ids,
        movie_ids,
        rating_values,
        rng.integers(-5_000_000, 5_000_000, N_RATINGS),
    )
    return materialize(
        create_local_df(spark, zip(*(col.tolist() for col in columns)), RATING_SCHEMA)
    )


@pytest.fixture(scope="module")
def movies(spark):
    genres = [None, "", "A", "A|B"]
    rows = [
        (i, f"M ({1990 + i % 7})" if i % 9 else "M", genres[i % 4]) for i in range(70)
    ]
    return materialize(create_local_df(spark, rows, MOVIE_SCHEMA))


def test_hot_user_key_is_spread_across_blocks(spark, ratings):
    df = ratings.selectExpr("*", "rating AS value", "1D AS weight")
    with measured(spark) as metrics, key_blocks.key_blocks(
        df, ["user_id", "ts"], 8
    ) as blocks:
        totals = blocks.totals(
            {"ts": df.selectExpr("0 ts", "0D effect").limit(1)}, ["user_id"]
        )
        actual = totals.select("key", "total").toArrow()
    assert_same_rows(actual, ratings.groupBy("user_id").sum("rating"))
    assert metrics["largest_task"] < N_RATINGS / 4


def test_joint_fit_converges_to_exact_ridge_solution(ratings, movies):
    df = materialize(with_model_keys(ratings, movies))
    train = df.where("ts % 5 != 0")
    test = df.where("ts % 5 = 0")
    n_effects, loss, rmse = brute_force.solve_ridge(
        train.toPandas(), test.toPandas(), ALL_TERMS, 4.7
    )
    model = fit_jointly(train, ALL_TERMS, 4.7, max_loss_gap=1e-6)
    diagnostics = check_fit(model, train)
    assert diagnostics.n_effects == n_effects == model.to_table().count() - 1
    assert diagnostics.loss_gap <= 1e-6
    assert loss <= diagnostics.loss <= loss * (1 + 1e-6)
    assert model_rmse(model, test) == pytest.approx(rmse, rel=1e-4)


def test_check_fit_reports_loss_and_gradient_metrics_for_any_model(ratings, movies):
    df = materialize(with_model_keys(ratings, movies))
    model = fit_effects(df, Shrinkage(4.7))
    residuals = model.with_residual(df).toPandas()
    gradients = []
    counts = []
    loss = residuals.residual.pow(2).sum()
    for term, effects_df in model.effects.items():
        totals = residuals.groupby(term, dropna=False, as_index=False).residual.sum()
        term_stats = effects_df.toPandas().merge(totals, on=term)
        gradients += list(term_stats.residual - 4.7 * term_stats.effect)
        counts += list(term_stats.n_ratings + 4.7)
        loss += 4.7 * term_stats.effect.pow(2).sum()
    loss_gap = np.square(gradients).sum() / 4.7 / loss
    max_step = np.max(np.abs(gradients) / counts)
    expected = (len(gradients), loss / N_RATINGS, loss_gap, max_step)
    assert tuple(vars(check_fit(model, df)).values()) == pytest.approx(
        expected, rel=1e-9
    )


def test_blockwise_fit_matches_fit_on_joined_ratings(spark, ratings, movies):
    extreme_ts_df = create_local_df(
        spark, [(0, 1, 5.0, 2**63 - 1), (7, 2, 0.5, -(2**63))], RATING_SCHEMA
    )
    df = ratings.union(extreme_ts_df)
    rules = [Shrinkage(), Shrinkage.mixed()]
    ref_models = fit_bias_models(materialize(with_model_keys(df, movies)), rules)
    assert (
        not ref_models[0].effects["review_week"].where("review_week IS NULL").isEmpty()
    )
    for actual, expected in zip(
        fit_bias_models(df, rules, movies=movies), ref_models, strict=True
    ):
        assert_same_rows(actual.to_table(), expected.to_table(), 1e-12)
        for term, effects_df in expected.effects.items():
            assert actual.effects[term].dtypes == effects_df.dtypes

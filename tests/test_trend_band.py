"""Tests for the trend's standard errors and residuals against a dense smoother matrix."""

import math

import numpy as np
import pytest

from halfstar.operators.trend import t_critical_value, trend_residuals, trend_with_band
from halfstar.plans import charts, profile_sql
from halfstar.session import create_local_df
from tests.support import assert_same_rows, rows_of, run_sql


def compute_kernel_weights(point: float, xs: np.ndarray) -> np.ndarray:
    """Return the intercept row of the local quadratic weighted least-squares solution at ``point``."""
    offsets = (xs - point) / np.sort(np.abs(xs - point))[3 * len(xs) // 4 - 1]
    sqrt_weights = np.sqrt(np.clip(1 - np.abs(offsets) ** 3, 0, None) ** 3)
    return (
        np.linalg.pinv(np.vander(offsets, 3, increasing=True) * sqrt_weights[:, None])[
            0
        ]
        * sqrt_weights
    )


def fit_dense_smoother(
    xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the smoother matrix, the residual standard deviation and its degrees of freedom."""
    smoother = np.array([compute_kernel_weights(x, xs) for x in xs])
    residual_cov = (np.eye(len(xs)) - smoother) @ (np.eye(len(xs)) - smoother).T
    sd = math.sqrt(np.square(ys - smoother @ ys).sum() / np.trace(residual_cov))
    return (
        smoother,
        sd,
        float(np.trace(residual_cov) ** 2 / np.trace(residual_cov @ residual_cov)),
    )


def load_yearly_means(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    yearly_stats = (
        run_sql(profile_sql.RELEASE_YEAR_STATS, data_dir).to_pandas().dropna()
    )
    return (
        yearly_stats.release_year.to_numpy(float),
        yearly_stats.mean_rating.to_numpy(),
    )


def make_series_df(spark, xs, ys):
    return create_local_df(spark, zip(xs, ys), "x INT, y DOUBLE")


def test_confidence_band_matches_dense_smoother(spark, any_dir):
    xs, ys = load_yearly_means(any_dir)
    _, sd, dof = fit_dense_smoother(xs, ys)
    t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(dof)
    t_critical = t_dist.inverseCumulativeProbability(0.975)
    expected = []
    for i, point in enumerate(np.linspace(xs.min(), xs.max(), 80).tolist()):
        kernel = compute_kernel_weights(point, xs)
        trend = float(kernel @ ys)
        std_error = sd * math.hypot(*kernel)
        band = trend - t_critical * std_error, trend + t_critical * std_error
        expected.append((i, point, trend, sd, dof, std_error, *band))
    assert_same_rows(
        charts.trend_confidence_band(spark, any_dir), expected, tolerance=1e-8
    )


def test_residuals_match_dense_smoother(spark, sample_dir):
    xs, ys = load_yearly_means(sample_dir)
    smoother, sd, _ = fit_dense_smoother(xs, ys)
    residuals = ys - smoother @ ys
    std_errors = sd * np.linalg.norm(np.eye(len(xs)) - smoother, axis=1)
    columns = (
        xs.astype(int),
        ys,
        smoother @ ys,
        residuals,
        np.diag(smoother),
        residuals / std_errors,
    )
    expected = zip(*(column.tolist() for column in columns))
    assert_same_rows(
        charts.release_year_residuals(spark, sample_dir), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    ("level", "df", "bound"),
    [
        (0.95, 1, math.tan(0.475 * math.pi)),
        (0.95, 2, 0.95 * math.sqrt(2 / (1 - 0.95**2))),
        (0.95, 10, 2.228138852),
        (0.99, 30, 2.749995654),
        (0.95, 100_000, 1.959987708),
    ],
)
def test_t_critical_value_matches_known_values(level, df, bound):
    assert t_critical_value(level, df) == pytest.approx(bound, rel=1e-9)


@pytest.mark.parametrize(
    "xs",
    [[], [7], range(6), [0, 1, 3, 7, 15, 31]],
    ids=["none", "one", "unfitted", "interpolated"],
)
def test_band_is_null_with_zero_degrees_of_freedom_or_unfitted_value(spark, xs):
    series_df = make_series_df(spark, xs, [float(x * x % 5) for x in xs])
    rows = rows_of(trend_with_band(series_df, "x", "y", points=5))
    assert len(rows) == (5 if xs else 0)
    assert any(row[2] is not None for row in rows) == (len(xs) == 6)
    assert {value for row in rows for value in row[3:]} <= {None}


def test_outlier_has_largest_standardised_residual(spark):
    ys = [3 + 0.01 * (x % 3) + (x == 17) for x in range(40)]
    residuals_df = trend_residuals(make_series_df(spark, range(40), ys), "x", "y")
    assert rows_of(residuals_df.where("abs(std_residual) > 3").select("x")) == [(17,)]

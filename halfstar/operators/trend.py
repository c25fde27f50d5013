"""Local quadratic smoothing (LOESS; Cleveland and Devlin, 1988) of an aggregated series.

Each local fit is a weighted sum of the series values. The curve, its standard errors and its
degrees of freedom are all aggregated from these weights, known as the equivalent kernel.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import run_concurrently
from halfstar.sources.workspace import materialize_with_metrics, scratch_scope

DEFAULT_SPAN = 0.75
DEFAULT_POINTS = 80
DEFAULT_CONFIDENCE_LEVEL = 0.95

# With fewer residual degrees of freedom than this, the curve interpolates every observation.
MIN_DEGREES_OF_FREEDOM = 1e-9


class ResidualScale(NamedTuple):
    """The residual standard deviation of a fit and its degrees of freedom."""

    residual_sd: float | None = None
    residual_df: float | None = None


def local_quadratic_trend(
    series: DataFrame,
    x: str,
    y: str,
    at: str = "x_at",
    span: float = DEFAULT_SPAN,
    points: int = DEFAULT_POINTS,
) -> DataFrame:
    """Fit a LOESS curve to a series and evaluate it at evenly spaced points.

    ``series`` has one equally weighted row per ``x``, such as a mean per year. At each evaluation
    point, the nearest ``span`` fraction of rows get tricube weights. ``trend`` is the value of
    their weighted least-squares quadratic fit, or null if fewer than three rows have nonzero
    weight. Returns ``point_no``, the evaluation point in the column named by ``at``, and ``trend``.
    """
    return _evaluate_curve(
        _select_non_null_points(series, x, y), at, span, points
    ).drop("kernel_length")


def trend_with_band(
    series: DataFrame,
    x: str,
    y: str,
    at: str = "x_at",
    span: float = DEFAULT_SPAN,
    points: int = DEFAULT_POINTS,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute :func:`local_quadratic_trend` with a pointwise confidence band at ``level``.

    Adds the fields of :class:`ResidualScale`, the trend's ``std_error``, and the Student's t
    bounds ``band_low`` and ``band_high``. All five are null where the trend is null, and in every
    row if the residual scale cannot be estimated.
    """
    if not 0 < level < 1:
        raise ValueError(f"the level must lie between 0 and 1, not {level}")
    observations = _select_non_null_points(series, x, y)
    scale = _estimate_residual_scale(observations, span)
    t_crit = scale.residual_df and t_critical_value(level, scale.residual_df)
    sd, dof, t_crit = (
        F.when(F.isnotnull("trend"), F.lit(value).cast("double"))
        for value in (*scale, t_crit)
    )
    std_error = sd * F.col("kernel_length")
    band_cols = {
        "residual_sd": sd,
        "residual_df": dof,
        "std_error": std_error,
        "band_low": F.col("trend") - t_crit * std_error,
        "band_high": F.col("trend") + t_crit * std_error,
    }
    return (
        _evaluate_curve(observations, at, span, points)
        .withColumns(band_cols)
        .drop("kernel_length")
    )


def trend_residuals(
    series: DataFrame, x: str, y: str, span: float = DEFAULT_SPAN
) -> DataFrame:
    """Compute residual diagnostics for each observation in a series.

    Returns ``x``, ``y``, the fitted ``trend``, the ``residual``, the ``leverage`` (the row's weight
    in its own fitted value) and ``std_residual`` (the residual divided by its standard error).
    ``std_residual`` is null if the residual scale cannot be estimated or the fit necessarily
    interpolates the row.
    """
    observations = _select_non_null_points(series, x, y)
    sd = F.lit(_estimate_residual_scale(observations, span).residual_sd).cast("double")
    residual = F.expr("sum(share * y)")
    dof = F.expr("sum(share * share)")
    std_residual = F.when(
        dof >= MIN_DEGREES_OF_FREEDOM, F.try_divide(residual, sd * F.sqrt(dof))
    )
    original_x = F.col("x_at").cast(series.schema[x].dataType).alias(x)
    return (
        _residual_weights(observations, span)
        .groupBy(original_x)
        .agg(
            F.expr("max(y) FILTER (WHERE x = x_at)").alias(y),
            F.expr("sum(kernel * y)").alias("trend"),
            residual.alias("residual"),
            F.expr("max(kernel) FILTER (WHERE x = x_at)").alias("leverage"),
            std_residual.alias("std_residual"),
        )
    )


def t_critical_value(level: float, dof: float) -> float:
    """Return the two-sided Student's t critical value at ``level``, for ``dof`` >= 1.

    Substituting t = sqrt(dof) * tan(angle) makes the density a power of cos(angle). Its integral
    is concave, so Newton's method converges monotonically from 0.
    """
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    nodes, weights = np.polynomial.legendre.leggauss(128)
    angle, step = 0.0, 1.0
    while step > 1e-14:
        coverage = (
            scale * angle / 2 * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
        )
        step = (level - coverage) / (scale * math.cos(angle) ** (dof - 1))
        angle += step
    return math.sqrt(dof) * math.tan(angle)


def _select_non_null_points(series: DataFrame, x: str, y: str) -> DataFrame:
    return series.select(
        F.col(x).cast("double").alias("x"), F.col(y).alias("y")
    ).dropna()


def _evaluate_curve(
    observations: DataFrame, at: str, span: float, points: int
) -> DataFrame:
    if points < 2:
        raise ValueError(f"a curve needs at least two points, not {points}")
    extent = observations.selectExpr("struct(min(x) AS low, max(x) AS high)").scalar()
    pairs = (
        observations.withColumn("extent", extent)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .selectExpr(
            "*",
            f"extent.low + point_no * (extent.high - extent.low) / {points - 1} x_at",
        )
    )
    by_point = _with_kernel_weights(pairs, "point_no", span).groupBy(
        "point_no", F.col("x_at").alias(at)
    )
    return by_point.agg(
        F.expr("sum(kernel * y) AS trend"),
        F.expr("sqrt(sum(kernel * kernel)) AS kernel_length"),
    )


def _residual_weights(observations: DataFrame, span: float) -> DataFrame:
    """Return each value's weight (``share``) in the residual at each ``x_at``: I - kernel."""
    with_all_x = observations.withColumn(
        "all_x", observations.selectExpr("collect_list(x)").scalar()
    )
    weighted = _with_kernel_weights(
        with_all_x.selectExpr("x", "y", "explode(all_x) AS x_at"), "x_at", span
    )
    return weighted.selectExpr(
        "x_at", "x", "y", "kernel", "int(x = x_at) - kernel AS share"
    )


def _estimate_residual_scale(observations: DataFrame, span: float) -> ResidualScale:
    """Estimate the residual standard deviation and its degrees of freedom.

    With R the residual weight matrix and M = R R', the variance is RSS / tr(M) and the degrees
    of freedom are tr(M)^2 / tr(M M).
    """
    with scratch_scope(observations.sparkSession):
        weights, metrics = materialize_with_metrics(
            _residual_weights(observations, span).where("NOT share <=> 0"),
            n_unfitted="count_if(share IS NULL)",
            freedom="coalesce(sum(share * share), 0)",
        )
        if (
            metrics["n_unfitted"]
            or (trace_m := metrics["freedom"]) < MIN_DEGREES_OF_FREEDOM
        ):
            return ResidualScale()
        residuals = weights.groupBy("x_at").agg(F.expr("sum(share * y) AS entry"))
        gram_matrix = (
            weights.join(
                weights.selectExpr("x", "x_at AS other_at", "share AS other"), "x"
            )
            .groupBy("x_at", "other_at")
            .agg(F.expr("sum(share * other) AS entry"))
        )
        actions = [
            df.selectExpr("sum(entry * entry)").first for df in (residuals, gram_matrix)
        ]
        (rss,), (trace_mm,) = run_concurrently(observations.sparkSession, actions)
    return ResidualScale(math.sqrt(rss / trace_m), trace_m**2 / trace_mm)


def _with_kernel_weights(pairs: DataFrame, fit_key: str, span: float) -> DataFrame:
    """Add ``kernel``: the weight of the value at ``x`` in the local fit at ``x_at``, or null."""
    if not 0 < span <= 1:
        raise ValueError(f"the span must be above 0 and at most 1, not {span}")
    over_clause = f"OVER (PARTITION BY {fit_key})"

    def weighted_sum(expression: str) -> str:
        return f"sum(w * {expression}) {over_clause}"

    def weighted_mean(expression: str) -> str:
        return f"try_divide({weighted_sum(expression)}, {weighted_sum('1')})"

    # The fit uses polynomials that are orthogonal under the weights. Unlike raw powers of a
    # year, they stay numerically stable when a few years are extreme outliers.
    projections = " + ".join(
        f"try_divide({term} * {term_at}, {weighted_sum(f'{term} * {term}')})"
        for term, term_at in (("1", "1"), ("u", "u_at"), ("v", "v_at"))
    )
    return (
        pairs.selectExpr(
            "*", "abs(x - x_at) AS distance", f"count(*) {over_clause} AS n"
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {fit_key} ORDER BY distance) AS nearness",
        )
        .selectExpr(
            "*",
            f"max(IF(nearness = floor({span} * n), distance, NULL)) {over_clause} AS reach",
        )
        .selectExpr(
            "*", "IF(distance < reach, pow(1 - pow(distance / reach, 3), 3), 0) AS w"
        )
        .selectExpr(
            "*",
            f"{weighted_mean('x')} AS centre",
            f"count_if(w > 0) {over_clause} AS n_weighted",
        )
        .selectExpr("*", "x - centre AS u", "x_at - centre AS u_at")
        .selectExpr(
            "*",
            f"{weighted_mean('u * u')} AS m2",
            f"{weighted_mean('u * u * u')} AS m3",
        )
        .selectExpr(
            "*",
            "u * (u - try_divide(m3, m2)) - m2 AS v",
            "u_at * (u_at - try_divide(m3, m2)) - m2 AS v_at",
        )
        .selectExpr("*", f"IF(n_weighted >= 3, w * ({projections}), NULL) AS kernel")
    )

"""Jobs that compute chart data: histograms and the release-year trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import materialize_rating_totals
from halfstar.operators.histogram import histogram, histogram_by_width
from halfstar.operators.profile import rating_means
from halfstar.operators.trend import (
    DEFAULT_CONFIDENCE_LEVEL,
    local_quadratic_trend,
    trend_residuals,
    trend_with_band,
)
from halfstar.plans.profile import release_year_stats
from halfstar.sources.tables import read_valid_ratings
from halfstar.sources.workspace import materialize

RATING_BIN_WIDTH = 0.2


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid ratings in bins of width 0.2."""
    ratings = read_valid_ratings(spark, data_dir)
    return histogram_by_width(ratings, "rating", RATING_BIN_WIDTH, "n_ratings")


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of mean rating per movie."""
    return histogram(
        _materialize_rating_means(spark, data_dir, "movie_id"),
        "mean_rating",
        "n_movies",
    )


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of mean rating per user."""
    return histogram(
        _materialize_rating_means(spark, data_dir, "user_id"), "mean_rating", "n_users"
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin log-scale histogram of rating count per user."""
    return histogram(
        _materialize_rating_means(spark, data_dir, "user_id"),
        "n_ratings",
        "n_users",
        log=True,
    )


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of movie effects (movie mean minus global mean)."""
    return effect_histogram(read_valid_ratings(spark, data_dir))


def effect_histogram(ratings: DataFrame) -> DataFrame:
    """Bin the movie effects, averaging before centering so equal means give identical effects."""
    totals, _, global_mean = materialize_rating_totals(ratings, "movie_id")
    effect = F.expr("rating_sum / n_ratings") - F.lit(global_mean)
    return histogram(totals.withColumn("effect", effect), "effect", "n_movies")


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean rating by release year, evaluated at 80 points."""
    year_stats = materialize(release_year_stats(spark, data_dir))
    return local_quadratic_trend(
        year_stats, "release_year", "mean_rating", at="year_at"
    )


def trend_confidence_band(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> DataFrame:
    """Return the release-year trend with its standard errors and confidence band."""
    year_stats = materialize(release_year_stats(spark, data_dir))
    return trend_with_band(
        year_stats, "release_year", "mean_rating", at="year_at", level=level
    )


def release_year_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release year's residual and leverage in the trend fit."""
    year_stats = materialize(release_year_stats(spark, data_dir))
    return trend_residuals(year_stats, "release_year", "mean_rating")


def _materialize_rating_means(
    spark: SparkSession, data_dir: str, key: str
) -> DataFrame:
    return materialize(rating_means(read_valid_ratings(spark, data_dir), key).drop(key))

"""Sketch-based estimates of audience sizes, popular movies and percentiles."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches
from halfstar.sources.tables import read_table, read_valid_ratings


def approx_audience_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and rated movies per genre."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return sketches.genre_audience(ratings, movies)


def approx_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per review week and cumulative audience growth."""
    return sketches.weekly_audience(read_valid_ratings(spark, data_dir))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.2% of all ratings, with estimated counts."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return sketches.popular_movies(ratings, movies)


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of activity and mean rating over all users and all movies."""
    return sketches.activity_quantiles(read_valid_ratings(spark, data_dir))

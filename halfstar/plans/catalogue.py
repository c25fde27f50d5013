"""Jobs that derive movie names, release years, genres and model features from the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.catalogue import split_genres
from halfstar.operators.features import parse_movie_attributes, with_features
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder


def parse_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title into a name and release year, using the first year for a series."""
    return parse_movie_attributes(read_table(spark, data_dir, "movies")).drop("genres")


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre string into one numbered row per genre, keeping values as is."""
    genre_cols = F.posexplode(split_genres("genres")).alias("position", "genre")
    exploded = read_table(spark, data_dir, "movies").select("movie_id", genre_cols)
    return exploded.selectExpr("movie_id", "position + 1 AS genre_no", "genre")


def rating_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model features by adding name, genres, release year and review week to valid ratings.

    Writes the ``features`` table.
    """
    output = resolve_output_folder(spark, output_dir, "rating_features", data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return output.write("features", with_features(ratings, movies))

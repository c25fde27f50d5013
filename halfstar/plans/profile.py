"""Data profiling: counts, distributions, top-N lists, and means by movie, user, genre and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import profile
from halfstar.operators.histogram import histogram
from halfstar.operators.ordering import top_with_ties, with_count_rank
from halfstar.sources.tables import read_table, read_valid_ratings, get_table_path
from halfstar.sources.workspace import materialize, resolve_output_folder

FREQUENT_USER_THRESHOLD = 100


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings table's shape, distinct user and movie counts, and rating range."""
    return profile.summarize_ratings(
        spark.read.parquet(get_table_path(data_dir, "ratings"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the ratings joined to the catalogue."""
    return profile.fact_null_counts(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def rating_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of rating values, including invalid ones, and flag the mode."""
    return profile.rating_distribution(read_table(spark, data_dir, "ratings"))


def star_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of whole-star, half-star and other ratings."""
    return profile.star_type_distribution(read_table(spark, data_dir, "ratings"))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by number of rating rows, including ties."""
    counts = profile.rating_totals(read_table(spark, data_dir, "ratings"), "movie_id")
    return profile.most_rated_titles(counts, read_table(spark, data_dir, "movies"))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most rating rows, including ties."""
    ratings = read_table(spark, data_dir, "ratings").where(F.isnotnull("user_id"))
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    return top_with_ties(counts, "n_ratings", places=1).drop("rank")


def low_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sparsity by counting movies with one rating and users with fewer than ten."""
    return profile.summarize_low_activity(read_valid_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count, mean rating and popularity rank for each rated movie."""
    means = materialize(
        profile.rating_means(read_valid_ratings(spark, data_dir), "movie_id")
    )
    ranked = with_count_rank(means, "n_ratings", "popularity_rank")
    enriched = ranked.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
    return enriched.select(
        "movie_id", "title", "n_ratings", "mean_rating", "popularity_rank"
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating for each user."""
    return (
        read_valid_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def frequent_user_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_ratings: int = FREQUENT_USER_THRESHOLD,
) -> DataFrame:
    """Return the mean rating for each user with at least ``min_ratings`` ratings.

    Writes ``frequent_users`` and ``frequent_user_histogram``.
    """
    output = resolve_output_folder(
        spark, output_dir, "frequent_user_means", data_dir, min_ratings
    )
    means = profile.rating_means(read_valid_ratings(spark, data_dir), "user_id")
    frequent_users = output.write(
        "frequent_users", means.where(F.col("n_ratings") >= min_ratings)
    )
    output.write(
        "frequent_user_histogram", histogram(frequent_users, "mean_rating", "n_users")
    )
    return frequent_users


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each individual genre, largest genre first."""
    totals = profile.rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    return profile.genre_means(totals, read_table(spark, data_dir, "movies"))


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating by movie release year."""
    totals = profile.rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    return profile.release_year_means(totals, read_table(spark, data_dir, "movies"))


def review_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating by review week."""
    return profile.review_week_means(read_valid_ratings(spark, data_dir))

"""Descriptive statistics for a ratings table.

Ratings are aggregated to one row per movie before they are joined to the catalogue. The join key
is then unique on both sides, so heavily rated movies cannot cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from halfstar.functions.catalogue import split_genres
from halfstar.functions.ratings import classify_star_rating
from halfstar.functions.weeks import review_week, utc_date
from halfstar.operators.features import parse_movie_attributes
from halfstar.operators.ordering import top_with_ties

# Movies and users with fewer ratings than these thresholds count as low-activity.
MIN_RATING_COUNTS = {"movie": 2, "user": 10}


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``n_ratings`` and ``rating_sum`` per key, for rolling up means to a coarser grain."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def rating_means(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``n_ratings`` and ``mean_rating`` per key."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return the table shape, distinct user and movie counts (including null) and rating range."""
    entity_ids = F.explode(
        F.create_map(F.lit("user"), F.col("user_id"), F.lit("movie"), F.col("movie_id"))
    )
    stats_by_id = (
        ratings.select(entity_ids.alias("entity", "id"), "rating")
        .groupBy((F.col("entity") == "user").alias("is_user"), "id")
        .agg(
            F.count("*").alias("n"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )
    return stats_by_id.selectExpr(
        "coalesce(sum(n) FILTER (WHERE is_user), 0) AS n_rows",
        f"{len(ratings.columns)} AS n_columns",
        "count_if(is_user) AS n_users",
        "count_if(NOT is_user) AS n_movies",
        "min(low) AS min_rating",
        "max(high) AS max_rating",
    )


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``n_null`` and ``n_rows`` per ``column_name``, treating NaN as null.

    If given, ``weight`` names a column holding the number of rows each input row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    null_checks = {
        field.name: (
            F.isnull(field.name) | F.isnan(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else F.isnull(field.name)
        )
        for field in df.schema
        if field.name != weight
    }
    counts = [
        F.zeroifnull(F.sum(F.when(is_null, row_weight))).alias(name)
        for name, is_null in null_checks.items()
    ]
    return (
        df.agg(F.zeroifnull(F.sum(row_weight)).alias("_rows"), *counts)
        .unpivot("_rows", list(null_checks), "column_name", "n_null")
        .select("column_name", "n_null", F.col("_rows").alias("n_rows"))
    )


def fact_null_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the null counts the ratings would have after a left join to the catalogue."""
    presence_cols = [
        name if name == "movie_id" else F.when(F.isnotnull(name), True).alias(name)
        for name in ratings.columns
    ]
    null_patterns = ratings.groupBy(*presence_cols).count()
    return null_counts(null_patterns.join(movies, "movie_id", "left"), weight="count")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count and share per rating value, flagging the most frequent non-null values."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n_ratings"))
    overall = counts.selectExpr(
        "struct(sum(n_ratings) AS rows, max(n_ratings) FILTER (WHERE rating IS NOT NULL) AS most)"
    ).scalar()
    return counts.withColumn("overall", overall).selectExpr(
        "rating",
        "n_ratings",
        "n_ratings / overall.rows AS share",
        "rating IS NOT NULL AND n_ratings = overall.most AS is_most_used",
    )


def star_type_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count and share of whole-star, half-star and other ratings (always three rows)."""
    star_types = ["whole", "half", "other"]
    counts = ratings.select(classify_star_rating().alias("kind")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("kind") == star_type).alias(star_type)
            for star_type in star_types
        ),
    )
    return counts.unpivot("n_rows", star_types, "kind", "n_ratings").select(
        "kind", "n_ratings", F.try_divide("n_ratings", "n_rows").alias("share")
    )


def summarize_low_activity(ratings: DataFrame) -> DataFrame:
    """Count the low-activity movies and users, and the ratings they account for."""

    def summarize_entity(entity: str) -> DataFrame:
        is_low_activity = f"count < {MIN_RATING_COUNTS[entity]}"
        return (
            ratings.groupBy(f"{entity}_id")
            .count()
            .selectExpr(
                f"'{entity}' AS entity",
                "count(*) AS n_entities",
                f"count_if({is_low_activity}) AS n_low",
                f"coalesce(sum(count) FILTER (WHERE {is_low_activity}), 0) AS n_low_ratings",
            )
        )

    return summarize_entity("movie").unionByName(summarize_entity("user"))


def most_rated_titles(
    movie_counts: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most rated raw titles from per-movie ``n_ratings``, in rank order with ties."""
    with_titles = movie_counts.join(movies, "movie_id", "left")
    counts = with_titles.groupBy("title").agg(F.sum("n_ratings").alias("n_ratings"))
    return top_with_ties(counts, "n_ratings", top_n).orderBy("rank", "title")


def genre_means(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie totals to a count and two-decimal mean per genre, most rated first."""
    exploded = movie_totals.join(movies, "movie_id", "left").withColumn(
        "genre", F.explode(split_genres("genres"))
    )
    # Remove floating-point error first so halfway values round the same in any summation order.
    rounded_mean = F.bround(F.round("mean_rating", 12), 2)
    means = _pooled_means(exploded, "genre").withColumn("mean_rating", rounded_mean)
    return means.orderBy(F.desc("n_ratings"), "genre")


def release_year_means(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie totals to a count and mean per release year, weighting ratings equally."""
    with_release_year = movie_totals.join(
        parse_movie_attributes(movies), "movie_id", "left"
    )
    return _pooled_means(with_release_year, "release_year")


def review_week_means(ratings: DataFrame) -> DataFrame:
    """Return the count and mean per review week, with the week's Sunday as a date."""
    return rating_means(ratings, review_week("ts").alias("review_week")).select(
        "review_week",
        utc_date("review_week").alias("week_date"),
        "n_ratings",
        "mean_rating",
    )


def _pooled_means(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
    )

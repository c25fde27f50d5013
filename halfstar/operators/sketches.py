"""Approximate aggregates from mergeable sketches, for tables too large for exact distinct counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.catalogue import split_genres
from halfstar.functions.weeks import review_week
from halfstar.operators.joins import lookup
from halfstar.operators.profile import rating_means

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION_BITS = 14

# A frequent-items sketch of this size has a count error below 0.025% of the total row count,
# regardless of input order.
MAX_TRACKED_MOVIES = 10_000
COUNT_ERROR_BOUND = 0.00025

QUANTILE_ACCURACY = 10_000
PERCENTILES = (1, 25, 50, 75, 90, 99)


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the exact ``n_ratings`` and approximate distinct user and movie counts per genre."""
    movie_genres = movies.select("movie_id", split_genres("genres").alias("pieces"))
    exploded = lookup(ratings, movie_genres, "movie_id").withColumn(
        "genre", F.explode_outer("pieces")
    )
    return exploded.groupBy("genre").agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_PRECISION_BITS)).alias(
            "approx_users"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("movie_id", SKETCH_PRECISION_BITS)
        ).alias("approx_movies"),
    )


def weekly_audience(ratings: DataFrame) -> DataFrame:
    """Estimate the weekly and cumulative distinct user counts for each review week.

    User ids are never shuffled. The cumulative union processes one sketch per calendar week.
    """
    weekly_sketches = ratings.groupBy(review_week("ts").alias("review_week")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION_BITS).alias("users"),
    )
    users_to_date = F.hll_union_agg("users").over(Window.orderBy("review_week"))
    return weekly_sketches.select(
        "review_week",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("approx_users"),
        F.hll_sketch_estimate(users_to_date).alias("approx_users_to_date"),
    )


def popular_movies(
    ratings: DataFrame, movies: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the title and estimated count of each movie with at least ``min_share`` of ratings.

    The threshold allows for sketch error, so movies just below ``min_share`` may also be included.
    """
    if min_share <= 2 * COUNT_ERROR_BOUND:
        raise ValueError(
            f"the share must be above {2 * COUNT_ERROR_BOUND}, not {min_share}"
        )
    top_k = min(math.ceil(1 / (min_share - 2 * COUNT_ERROR_BOUND)), MAX_TRACKED_MOVIES)
    frequent_movies = (
        ratings.selectExpr(
            f"approx_top_k(movie_id, {top_k}, {MAX_TRACKED_MOVIES}) top", "count(*) n"
        )
        .select(F.inline("top").alias("movie_id", "approx_ratings"), "n")
        .where(F.col("approx_ratings") >= F.col("n") * (min_share - COUNT_ERROR_BOUND))
    )
    return frequent_movies.join(movies, "movie_id", "left").select(
        "movie_id", "title", "approx_ratings"
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the per-user and per-movie rating counts and means."""
    probabilities = [pct / 100 for pct in percentiles]

    def estimate_quantiles(entity: str) -> DataFrame:
        measures = {f"{entity}_count": "n_ratings", f"{entity}_mean": "mean_rating"}
        estimates = rating_means(ratings, f"{entity}_id").agg(
            F.count("*").alias("n_values"),
            *(
                F.percentile_approx(
                    F.col(column).cast("double"), probabilities, QUANTILE_ACCURACY
                ).alias(measure)
                for measure, column in measures.items()
            ),
        )
        return estimates.unpivot("n_values", list(measures), "measure", "estimates")

    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        estimate_quantiles("user")
        .unionByName(estimate_quantiles("movie"))
        .select("measure", "n_values", by_percentile.alias("pct", "estimate"))
        .select("measure", "pct", "n_values", "estimate")
    )

"""Exploratory data analysis report: headline metrics and the tables used by its charts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numbers import format_count, format_percent, format_plain_number
from halfstar.functions.ratings import RATING_FIELDS, classify_star_rating
from halfstar.operators import profile
from halfstar.operators.histogram import histogram, histogram_by_width
from halfstar.operators.splits import dev_holdout_split, filter_split
from halfstar.operators.trend import trend_with_band
from halfstar.plans.charts import RATING_BIN_WIDTH
from halfstar.plans.common import stored_table
from halfstar.session import run_concurrently
from halfstar.sources.folder import OutputFolder
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sources.workspace import resolve_output_folder, scratch_scope


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the development set, and return its headline metrics as raw and formatted values.

    The holdout set is excluded. See :func:`write_exploration` for the tables written.
    """
    output = resolve_output_folder(spark, output_dir, "exploration_report", data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    with scratch_scope(spark):
        dev = filter_split(dev_holdout_split(ratings), "dev")
        return write_exploration(dev, read_table(spark, data_dir, "movies"), output)


def write_exploration(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the report tables for the given valid ratings, and return the headline metrics.

    Totals per movie, user and rating value are written first. The null counts, top titles, four
    histograms, genre and release-year tables, trend, band and metrics are then built concurrently.
    """
    ratings = ratings.select(*RATING_FIELDS)
    mean = F.expr("rating_sum / n_ratings")
    by_movie, by_user, by_value = output.write_all(
        {
            f"totals_by_{key}": profile.rating_totals(ratings, key).withColumn(
                "mean_rating", mean
            )
            for key in ("movie_id", "user_id", "rating")
        }
    ).values()

    def build_year_trend() -> DataFrame:
        year_stats = output.write(
            "release_years", profile.release_year_means(by_movie, movies)
        )
        compute_band = partial(
            trend_with_band, year_stats, "release_year", "mean_rating", at="year_at"
        )
        band = stored_table(output, "release_year_band", compute_band)
        return band.select("point_no", "year_at", "trend")

    table_builders = {
        "figures": lambda: _build_headline_metrics(by_movie, by_user, by_value),
        "release_year_trend": build_year_trend,
        "null_counts": lambda: profile.fact_null_counts(ratings, movies),
        "top_titles": lambda: profile.most_rated_titles(by_movie, movies),
        "genres": lambda: profile.genre_means(by_movie, movies),
        "rating_histogram": lambda: histogram_by_width(
            ratings, "rating", RATING_BIN_WIDTH, "n_ratings"
        ),
        "movie_mean_histogram": lambda: histogram(by_movie, "mean_rating", "n_movies"),
        "user_mean_histogram": lambda: histogram(by_user, "mean_rating", "n_users"),
        "user_activity_histogram": lambda: histogram(
            by_user, "n_ratings", "n_users", log=True
        ),
    }
    tasks = [
        partial(stored_table, output, name, compute)
        for name, compute in table_builders.items()
    ]
    return dict(zip(table_builders, run_concurrently(output.spark, tasks)))["figures"]


def _build_headline_metrics(
    by_movie: DataFrame, by_user: DataFrame, by_value: DataFrame
) -> DataFrame:
    n = F.col("n_ratings")
    n_total = F.sum(n)
    n_whole, n_half = (
        F.sum(F.when(classify_star_rating() == kind, n).otherwise(0))
        for kind in ("whole", "half")
    )
    metric_dfs = [
        _aggregate_metrics(
            by_value,
            _count("n_ratings", n_total),
            _rating_metric("min_rating", F.min("rating")),
            _rating_metric("max_rating", F.max("rating")),
            _rating_metric("top_rating", F.min_by("rating", F.struct(-n, "rating"))),
            _percent_metric("top_share", F.max(n), n_total, decimals=2),
            _count("n_whole", n_whole),
            _percent_metric("whole_share", n_whole, n_total, decimals=1),
            _count("n_half", n_half),
            _percent_metric("half_share", n_half, n_total, decimals=1),
        ),
        _aggregate_metrics(
            by_movie,
            _count("n_movies", F.count("*")),
            _count(
                "movies_rated_once", F.count_if(n < profile.MIN_RATING_COUNTS["movie"])
            ),
        ),
        _aggregate_metrics(
            by_user,
            _count("n_users", F.count("*")),
            _count(
                "users_under_ten", F.count_if(n < profile.MIN_RATING_COUNTS["user"])
            ),
            _count("most_by_one_user", F.max(n)),
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def _aggregate_metrics(totals: DataFrame, *figures: Column) -> DataFrame:
    return totals.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def _metric_struct(name: str, value: Column, formatted: Column) -> Column:
    return F.struct(
        F.lit(name).alias("figure"),
        value.cast("double").alias("amount"),
        formatted.alias("shown"),
    )


def _count(name: str, count: Column) -> Column:
    return _metric_struct(name, F.zeroifnull(count), format_count(F.zeroifnull(count)))


def _rating_metric(name: str, rating: Column) -> Column:
    return _metric_struct(name, rating, format_plain_number(rating))


def _percent_metric(name: str, count: Column, total: Column, decimals: int) -> Column:
    return _metric_struct(
        name, F.try_divide(count, total), format_percent(count, total, decimals)
    )

"""Data quality checks for the models' assumptions about the ratings and the catalogue."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import (
    RATING_FIELDS,
    is_complete_rating,
    is_rating_in_range,
    classify_star_rating,
)


def count_violations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the violation count ``n_found`` for each of eight checks, by ``check_name``.

    A row may fail several checks. The ratings are scanned once and aggregated in stages: by
    distinct row, by user and movie, and by movie. Each stage computes its own checks and rolls up
    the earlier counts.
    """
    row_count = F.col("count")
    row_checks = {
        "null_field": F.when(~is_complete_rating(), row_count),
        "off_scale": F.when(~is_rating_in_range(), row_count),
        "between_steps": F.when(
            is_rating_in_range() & (classify_star_rating() == "other"), row_count
        ),
        "repeated_row": row_count - 1,
    }
    pair_counts_df = (
        ratings.groupBy(*RATING_FIELDS)
        .count()
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum(row_count).alias("n"),
            *(F.sum(n).alias(name) for name, n in row_checks.items()),
        )
    )
    row_check_sums = [F.sum(name).alias(name) for name in row_checks]
    movie_counts_df = pair_counts_df.groupBy("movie_id").agg(
        F.sum("n").alias("n"),
        F.expr(
            "count_if(n > 1 AND user_id IS NOT NULL AND movie_id IS NOT NULL)"
        ).alias("repeats"),
        *row_check_sums,
    )
    catalogue_ids_df = movies.select("movie_id", F.lit(True).alias("listed"))
    totals_df = movie_counts_df.join(catalogue_ids_df, "movie_id", "full").agg(
        *row_check_sums,
        F.sum("repeats").alias("repeated_pair"),
        F.expr("sum(IF(listed OR movie_id IS NULL, 0, n))").alias("unknown_movie"),
        F.expr("count_if(n IS NULL)").alias("unrated_movie"),
    )
    title_counts_df = movies.dropna(subset="title").groupBy("title").count()
    duplicate_titles_df = title_counts_df.where(row_count > 1).agg(
        F.sum(row_count).alias("shared_title")
    )
    return _unpivot_checks(totals_df).unionByName(_unpivot_checks(duplicate_titles_df))


def _unpivot_checks(counts_df: DataFrame) -> DataFrame:
    return counts_df.fillna(0).unpivot([], counts_df.columns, "check_name", "n_found")


def content_digest(*tables: DataFrame) -> str:
    """Return a short hash of the tables' contents, independent of row order and file layout."""
    aggregates = []
    for table in tables:
        row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
        aggregates += table.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
        ).first()
    return hashlib.sha256(repr(aggregates).encode()).hexdigest()[:16]

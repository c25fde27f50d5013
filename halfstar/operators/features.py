"""Enrich ratings with catalogue attributes and model keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import extract_title_name, extract_title_year
from halfstar.functions.weeks import review_week
from halfstar.operators.joins import LookupTable, lookup_all


def parse_movie_attributes(movies: DataFrame) -> DataFrame:
    """Return each movie's ``name``, unsplit ``genres`` string and ``release_year``."""
    return movies.select(
        "movie_id",
        extract_title_name("title").alias("name"),
        "genres",
        extract_title_year("title").alias("release_year"),
    )


def with_features(
    df: DataFrame, movies: DataFrame, extra_lookups: Sequence[LookupTable] = ()
) -> DataFrame:
    """Add ``name``, ``genres``, ``release_year`` and ``review_week`` to ratings or requests.

    Titles are parsed once per movie, before the join. Movies missing from the catalogue get nulls.
    ``extra_lookups`` are joined in the same call, so if the first is keyed by movie it shares the
    catalogue join's shuffle.
    """
    movie_lookup = LookupTable(parse_movie_attributes(movies), "movie_id")
    joined_df = lookup_all(with_review_week(df), [movie_lookup, *extra_lookups])
    if "review_week" in df.columns:
        return joined_df
    return joined_df.selectExpr("* EXCEPT (review_week)", "review_week")


def with_review_week(df: DataFrame) -> DataFrame:
    """Add ``review_week``, the only derived model key that does not need the catalogue."""
    return df.withColumn("review_week", review_week("ts"))


def with_model_keys(
    df: DataFrame, movies: DataFrame, extra_lookups: Sequence[LookupTable] = ()
) -> DataFrame:
    """Add only the features that the bias model groups by."""
    return with_features(df, movies, extra_lookups).drop("name")


def deduplicate_catalogue(entries_df: DataFrame) -> DataFrame:
    """Return one entry per non-null ``movie_id``, with its original entry count in ``n_entries``.

    Keeps the first entry by title and then genres, in code point order with nulls last, so the
    result does not depend on the order of the files.
    """
    sort_key = F.struct(F.isnull("title"), "title", F.isnull("genres"), "genres")
    return (
        entries_df.where(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(F.min(sort_key).alias("chosen"), F.count("*").alias("n_entries"))
        .select("movie_id", "chosen.title", "chosen.genres", "n_entries")
    )

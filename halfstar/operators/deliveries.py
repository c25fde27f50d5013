"""Reconcile incoming rating events with the stored ratings."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_FIELDS, is_valid_rating
from halfstar.operators.joins import flag_existing_keys, semi_join

USER_MOVIE_KEYS = ["user_id", "movie_id"]


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Remove duplicate events from a batch or streaming DataFrame.

    A stream keeps every event id in state, because a redelivery may arrive arbitrarily late. In a
    batch, redeliveries are dropped as exact duplicates, which requires no ordering.
    """
    if not events_df.isStreaming:
        return events_df.distinct()
    # Streaming deduplication shuffles every duplicate, so deduplicate each Arrow batch first in
    # case one event is redelivered many times.
    return events_df.mapInArrow(_deduplicate_batches, events_df.schema).dropDuplicates(
        ["event_id"]
    )


def get_valid_events(events_df: DataFrame) -> DataFrame:
    """Return the deduplicated events that are complete and within the rating scale."""
    return deduplicate_events(events_df.where(is_valid_rating()))


def classify_events(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add a ``novelty`` column that classifies each valid event against the rating history.

    The first matching category applies:

    - 'resent': the identical rating already exists.
    - 'rerated': the user has already rated the movie.
    - 'new_pair': the user and the movie both exist, but not together.
    - 'new_user', 'new_movie' or 'new_both': the user, the movie or both are not in the history.
    """
    flag_keys = {
        "_row": RATING_FIELDS,
        "_pair": USER_MOVIE_KEYS,
        "_user": "user_id",
        "_movie": "movie_id",
    }
    novelty = """CASE
        WHEN _row THEN 'resent' WHEN _pair THEN 'rerated' WHEN _user AND _movie THEN 'new_pair'
        WHEN _movie THEN 'new_user' WHEN _user THEN 'new_movie' ELSE 'new_both' END AS novelty"""
    return flag_existing_keys(events_df, history_df, **flag_keys).selectExpr(
        *events_df.columns, novelty
    )


def get_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, breaking ties by the highest rating."""
    latest_df = ratings_df.groupBy(*USER_MOVIE_KEYS).agg(
        F.max(F.struct("ts", "rating")).alias("newest")
    )
    return latest_df.select(*USER_MOVIE_KEYS, "newest.rating", "newest.ts")


def get_rating_upserts(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming ratings that are new or newer, with ``outcome`` 'inserted' or 'updated'.

    Both tables have one row per user and movie, so the join is not skewed. From ``current_df``,
    only the incoming pairs and a few Bloom filter false positives are shuffled.
    """
    existing_df = semi_join(current_df, incoming_df.select(*USER_MOVIE_KEYS)).select(
        *USER_MOVIE_KEYS, F.struct("ts", "rating").alias("stored")
    )
    outcome = F.when(F.isnull("stored"), "inserted").when(
        F.struct("ts", "rating") > F.col("stored"), "updated"
    )
    compared_df = incoming_df.join(existing_df, USER_MOVIE_KEYS, "left").select(
        *RATING_FIELDS, outcome.alias("outcome")
    )
    return compared_df.dropna(subset="outcome")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["event_id"].unique(), batch["event_id"]))

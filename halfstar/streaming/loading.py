"""Streaming jobs that ingest raw lines and rating events into tables."""

from pyspark.sql import DataFrame

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.deliveries import (
    USER_MOVIE_KEYS,
    get_latest_ratings,
    get_valid_events,
)
from halfstar.operators.features import with_model_keys
from halfstar.sources.delimited import (
    get_accepted_ratings,
    validate_rating_lines,
    get_rejected_lines,
)
from halfstar.sources.incremental import AppendTable, UpsertTable
from halfstar.sources.tables import FEED_SCHEMA, RATING_SCHEMA
from halfstar.streaming.runner import FileStream


def load_rating_lines(stream: FileStream) -> DataFrame:
    """Append valid lines from incoming text files to ``ratings`` and the rest to ``quarantine``."""
    ratings_table = AppendTable(stream.output / "ratings", RATING_SCHEMA)
    quarantine_table = AppendTable(
        stream.output / "quarantine", "file_path STRING, line STRING, reason STRING"
    )

    def write_batch(batch_id: int, validated_df: DataFrame) -> None:
        ratings_table.write(batch_id, get_accepted_ratings(validated_df))
        quarantine_table.write(batch_id, get_rejected_lines(validated_df))

    lines_df = stream.read("line STRING", "text").select("_metadata.file_path", "line")
    stream.run(validate_rating_lines(lines_df), write_batch)
    return ratings_table.read()


def load_event_features(stream: FileStream, movies: DataFrame) -> DataFrame:
    """Append valid, deduplicated events to ``features``, with the model's grouping keys."""
    features_table = AppendTable(
        stream.output / "features",
        f"event_id BIGINT, {RATING_SCHEMA}, genres STRING, release_year INT, review_week BIGINT",
    )

    def write_batch(batch_id: int, events_df: DataFrame) -> None:
        features_table.write(batch_id, with_model_keys(events_df, movies))

    stream.run(
        get_valid_events(stream.read(FEED_SCHEMA)).drop("received_ts"), write_batch
    )
    return features_table.read()


def maintain_latest_ratings(stream: FileStream) -> DataFrame:
    """Upsert the latest rating for each (user, movie) pair into ``latest_ratings``.

    A max aggregation is unaffected by duplicates and ordering, so event ids need no deduplication.
    """
    latest_table = UpsertTable(
        stream.output / "latest_ratings", RATING_SCHEMA, USER_MOVIE_KEYS
    )
    events_df = stream.read(FEED_SCHEMA).where(is_valid_rating())
    stream.run(get_latest_ratings(events_df), latest_table.write, mode="update")
    return latest_table.read()

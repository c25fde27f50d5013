"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import is_valid_rating

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
FEED_SCHEMA = f"event_id BIGINT, {RATING_SCHEMA}, received_ts BIGINT"
REQUEST_SCHEMA = "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts BIGINT"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id BIGINT, file_name STRING, content BINARY",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that are complete and on the rating scale, without deduplicating."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())

"""Parsers for headerless, unquoted, '::'-delimited rating and catalogue files.

Lines are split as plain text because a CSV reader would drop blank lines and interpret quotes.
Missing or malformed fields become null, and the rest of the line is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from halfstar.functions.numbers import parse_decimal, parse_integer
from halfstar.functions.ratings import (
    RATING_FIELDS,
    is_rating_in_range,
    is_valid_rating,
)
from halfstar.sources.files import read_lines
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA

SEPARATOR = "::"

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_decimal,
    StringType(): lambda text: text,
}


def parse_lines(
    lines_df: DataFrame,
    schema: str,
    keep: Sequence[str] = (),
    separator: str = SEPARATOR,
) -> DataFrame:
    """Parse ``line`` by position into the fields of ``schema``, retaining the ``keep`` columns.

    Extra fields are ignored, and string fields are preserved verbatim.
    """
    fields = StructType.fromDDL(schema).fields
    # Lines never contain a line feed, and splitting on a single character avoids regex matching.
    newline_delimited = F.replace("line", F.lit(separator), F.lit("\n"))
    split_df = lines_df.select(
        *keep, F.split(newline_delimited, "\n", len(fields) + 1).alias("_pieces")
    )
    typed_columns = [
        _PARSERS[field.dataType](F.get("_pieces", position)).alias(field.name)
        for position, field in enumerate(fields)
    ]
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the line.
    return split_df.select(*keep, F.inline(F.array(F.struct(*typed_columns))))


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str = SEPARATOR
) -> DataFrame:
    """Read one row per line. Supports BIGINT, DOUBLE and STRING fields and any literal separator."""
    return parse_lines(read_lines(spark, path), schema, separator=separator)


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read 'user_id::movie_id::rating::ts' lines as typed rows."""
    return read_delimited(spark, path, RATING_SCHEMA)


def read_movie_files(spark: SparkSession, path: str) -> DataFrame:
    """Read 'movie_id::title::genres' lines as typed rows."""
    return read_delimited(spark, path, MOVIE_SCHEMA)


def validate_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's parsed fields and first rejection ``reason`` (null for valid lines)."""
    parsed_df = parse_lines(lines_df, RATING_SCHEMA, keep=lines_df.columns)
    reason = (
        F.when(is_valid_rating(), None)
        .when(F.btrim("line", F.lit(" \t")) == "", "blank")
        .when(F.size(F.split("line", SEPARATOR)) < len(RATING_FIELDS), "too_few_fields")
    )
    for field in RATING_FIELDS:
        reason = reason.when(F.isnull(field), f"bad_{field}")
    return parsed_df.withColumn(
        "reason", reason.when(~is_rating_in_range(), "off_scale")
    )


def get_accepted_ratings(validated_df: DataFrame) -> DataFrame:
    """Return the parsed ratings that passed validation."""
    return validated_df.where(is_valid_rating()).select(*RATING_FIELDS)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return validated_df.where(~is_valid_rating()).drop(*RATING_FIELDS)

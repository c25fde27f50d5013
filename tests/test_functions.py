"""Unit tests for column expressions, using hand-picked inputs."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from halfstar.functions import catalogue, numbers, ratings, weeks
from halfstar.sources.tables import RATING_SCHEMA
from tests.support import rows_of


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(values, data_type, *expressions):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        rows = rows_of(df.select("x", *expressions))
        return {
            x: results[0] if len(results) == 1 else tuple(results)
            for x, *results in rows
        }

    return evaluate_expressions


def test_titles_split_into_name_and_year(evaluate):
    expected = {
        "Alpha (1994)": ("Alpha", 1994),
        " Beta (a.k.a. B) (1977)\t": ("Beta (a.k.a. B)", 1977),
        "　Wide  (2012)\xa0": ("Wide ", 2012),
        "Gamma (2005-2008)": ("Gamma", 2005),
        "Gamma (2005 - 2008)": ("Gamma", 2005),
        "Zeta (2007-)": ("Zeta", 2007),
        "Short (1-2)": ("Short", None),
        "Delta": ("Delta", None),
        "Eps ()": ("Eps", None),
        "Eta(1999)": ("Eta(1999)", None),
        " (1999)": ("(1999)", None),
        "Theta (1999 2000)": ("Theta", None),
        "Dash (2008–2010)": ("Dash (2008–2010)", None),
        "Huge (2147483648)": ("Huge", None),
        "Two\nLines (1980)\n": ("Two\nLines", 1980),
        "": ("", None),
        None: (None, None),
    }
    name = catalogue.extract_title_name("x")
    year = catalogue.extract_title_year("x")
    assert evaluate(expected, "STRING", name, year) == expected


def test_genre_split_keeps_all_tokens_and_labels_drop_empty_and_duplicate_tokens(
    evaluate,
):
    expected = {
        "A|A|": (["A", "A", ""], ["A"]),
        "a| A": (["a", " A"], ["a", " A"]),
        "": ([""], []),
        None: ([None], None),
    }
    tokens = catalogue.split_genres("x")
    labels = catalogue.extract_genre_labels("x")
    assert evaluate(expected, "STRING", tokens, labels) == expected


def test_review_week_is_the_nearest_sunday(evaluate):
    sundays = {
        1_711_238_400: (2024, 3, 24),
        1_711_540_799: (2024, 3, 24),
        1_711_540_800: (2024, 3, 31),
        0: (1970, 1, 4),
        -43_200: (1970, 1, 4),
        -43_201: (1969, 12, 28),
        2**31: (2038, 1, 17),
    }
    expected = {
        ts: int(datetime(*day, tzinfo=UTC).timestamp()) for ts, day in sundays.items()
    }
    assert evaluate(expected, "BIGINT", weeks.review_week("x")) == expected


def test_out_of_range_timestamps_do_not_raise(evaluate):
    actual = evaluate(
        [2**63 - 1, -(2**63)], "BIGINT", weeks.review_week("x"), weeks.utc_date("x")
    )
    for ts, (week, day) in actual.items():
        assert day is None
        assert week is None or abs(week - ts) <= weeks.SECONDS_PER_HALF_WEEK


def test_utc_date_floors_negative_timestamps(evaluate):
    expected = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    assert evaluate(expected, "BIGINT", weeks.utc_date("x")) == expected


def test_numbers_are_parsed_strictly(evaluate):
    expected = {
        " 007\t": (7, 7.0),
        "+3": (3, 3.0),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        "3.7": (None, 3.7),
        ".5": (None, 0.5),
        "3e0": (None, 3.0),
        **dict.fromkeys(
            ["", ".", "-", "NaN", "inf", "1e999", "3d", "3,5", "1 2"], (None, None)
        ),
        **dict.fromkeys(["４", "4\n", "\x0b4", "0x10", None], (None, None)),
    }
    integer = numbers.parse_integer(F.col("x"))
    decimal = numbers.parse_decimal(F.col("x"))
    assert evaluate(expected, "STRING", integer, decimal) == expected


def test_numbers_are_formatted_for_reports(evaluate):
    x = F.col("x")
    counts = {0: "0", 999: "999", 9_000_055: "9,000,055"}
    assert evaluate(counts, "BIGINT", numbers.format_count(x)) == counts
    plain = {5.0: "5", 0.5: "0.5", 0.7: "0.7", 10.0: "10", 0.00071: "0.00071"}
    assert evaluate(plain, "DOUBLE", numbers.format_plain_number(x)) == plain
    percents = {
        1_600: "80.0%",
        1: "0.0%",
        3: "0.2%",
        5: "0.2%",
        7: "0.4%",
        2_000: "100.0%",
    }
    assert (
        evaluate(percents, "BIGINT", numbers.format_percent(x, F.lit(2_000), 1))
        == percents
    )


def test_rating_validity_is_never_null(spark):
    cases = {
        (1, 1, 0.5, 0): (True, "half"),
        (1, 1, 5.0, -1): (True, "whole"),
        (1, 1, 3.25, 0): (True, "other"),
        (1, 1, 0.0, 0): (False, "other"),
        (1, 1, 5.5, 0): (False, "other"),
        (1, 1, None, 0): (False, "other"),
        (None, 1, 3.0, 0): (False, "whole"),
        (1, 1, 3.0, None): (False, "whole"),
    }
    df = spark.createDataFrame(list(cases), RATING_SCHEMA)
    actual = rows_of(
        df.select(ratings.is_valid_rating(), ratings.classify_star_rating())
    )
    assert actual == list(cases.values())

"""Tests for order statistics, ranking and duplicate numbering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import copies, ordering
from halfstar.operators.ordering import SortedValues
from halfstar.session import create_local_df
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.mark.parametrize("local_limit", [10, 10_000], ids=["ranged", "local"])
def test_quantiles_and_positions_are_exact(spark, monkeypatch, local_limit):
    monkeypatch.setattr(ordering, "MAX_LOCAL_VALUES", local_limit)
    values = np.append(np.random.default_rng(1).normal(size=400), [0.25] * 200)
    sorted_values = SortedValues.of(create_local_df(spark, zip(values), "x DOUBLE"))

    assert sorted_values.size == 600
    for q in (0.0, 0.25, 0.5, 1.0):
        quantile = np.quantile(values, q)
        assert sorted_values.quantile(q) == (
            pytest.approx(quantile),
            (values <= quantile).sum(),
        )
    actual = sorted_values.at(int((values < 0.25).sum()) + 3)
    assert (actual.value.x, actual.copy_no, actual.copies) == (0.25, 3, 200)
    with pytest.raises(IndexError):
        sorted_values.at(601)


def test_positions_follow_sort_order_across_range_partitions(spark):
    df = spark.range(1_000).selectExpr("id", "id % 7 AS score")
    numbered = ordering.with_position(df, [F.desc("score"), "id"], "position")
    expected = sorted(range(1_000), key=lambda row_id: (-(row_id % 7), row_id))
    assert [
        row_id for row_id, _, _ in rows_of(numbered.orderBy("position"))
    ] == expected
    assert_same_rows(numbered.select("position"), zip(range(1_000)))


def test_top_k_keeps_ties_and_leaves_rank_gaps(spark):
    df = create_local_df(spark, zip("abcde", [5, 3, 3, 2, 1]), "name STRING, n BIGINT")
    expected = [("a", 5, 1), ("b", 3, 2), ("c", 3, 2), ("d", 2, 4), ("e", 1, 5)]
    assert_same_rows(ordering.top_with_ties(df, "n", 2), expected[:3])
    assert_same_rows(ordering.top_with_ties(df, "n", 3), expected[:3])
    assert_same_rows(ordering.top_with_ties(df, "n", 9), expected)
    assert_same_rows(ordering.top_with_ties(df.limit(0), "n", 2), [])
    assert_same_rows(ordering.with_count_rank(df, "n", "rank"), expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    top_df = ordering.top_per_group(df, "parity", ["id"], 2)
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])


def test_duplicates_are_numbered_consecutively_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 4)
    counts = {"one": 1, "full": 4, "over": 5, None: 12}
    df = create_local_df(
        spark, [(name,) for name, n in counts.items() for _ in range(n)], "x STRING"
    )
    expected = [(name, i) for name, n in counts.items() for i in range(n)]
    assert_same_rows(copies.number_duplicates(df), expected)

"""Tests for lookup joins and key membership checks, with and without broadcasting."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators import bloom
from halfstar.operators.bloom import split_by_bloom_filter
from halfstar.operators.deliveries import get_rating_upserts
from halfstar.operators.joins import (
    LookupTable,
    fits_broadcast,
    hot_keys,
    lookup,
    lookup_all,
    flag_existing_keys,
    semi_join,
    anti_join_on_shared_columns,
)
from halfstar.session import create_local_df
from halfstar.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    measured,
    get_physical_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows: a third with key 7, a third with a null key, the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 60_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def side(spark):
    return create_local_df(
        spark, [(7, "hot"), (None, "null"), (2, "cold")], "key INT, label STRING"
    )


def test_small_lookup_table_is_broadcast(skewed, side):
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed, side, "key"))


def test_large_lookup_table_is_not_broadcast(spark, skewed):
    large_df = materialize(
        spark.range(1_500_000).selectExpr("id AS key", "xxhash64(id) AS noise")
    )
    assert not fits_broadcast(large_df)
    assert "Broadcast" not in get_physical_plan(lookup(skewed, large_df, "key"))


def test_detects_hot_keys_including_null(skewed):
    assert len(hot_keys(skewed, ["key"])) == 2
    assert hot_keys(skewed.where("key > 7"), ["key"]) == []
    assert hot_keys(skewed.limit(0), ["key"]) == []


def test_hot_key_count_is_not_capped(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert (
            len(hot_keys(spark.range(3_000_000).selectExpr("id % 600 AS key"), ["key"]))
            == 600
        )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(skewed, side, no_broadcast, match_nulls):
    joined = lookup(skewed, side, "key", match_nulls=match_nulls)
    other_counts = (
        [("null", 20_000), (None, 19_999)] if match_nulls else [(None, 39_999)]
    )
    assert joined.columns == ["key", "label"]
    assert_same_rows(
        joined.groupBy("label").count(), [("hot", 20_000), ("cold", 1), *other_counts]
    )


def test_identical_hot_key_rows_are_spread_across_tasks(
    spark, skewed, side, no_broadcast
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(skewed, side, "key").withColumn("task", F.spark_partition_id())
        counts_per_task = (
            joined.groupBy("task", "key").count().where("key = 7").collect()
        )
    assert len(counts_per_task) >= 4
    assert max(row["count"] for row in counts_per_task) <= 10_000


def test_lookups_on_same_join_key_share_one_shuffle(spark, skewed, side, no_broadcast):
    lookup_tables = [
        LookupTable(side, "key"),
        LookupTable(side.toDF("key", "again"), "key"),
    ]
    with measured(spark) as metrics:
        actual = lookup_all(skewed, lookup_tables).toArrow()
    assert actual.column_names == ["key", "label", "again"]
    assert actual["label"] == actual["again"]
    assert 60_000 < metrics["shuffled"] < 62_000


def test_flag_existing_keys_checks_keys_independently_and_keeps_duplicates(spark):
    schema = "user_id BIGINT, movie_id BIGINT"
    existing_df = create_local_df(
        spark, [(1, 10), (1, 10), (2, 20), (None, 30)], schema
    )
    df = create_local_df(spark, [(1, 20), (1, 20), (3, 10), (None, 40)], schema)
    flagged = flag_existing_keys(
        df, existing_df, user="user_id", movie="movie_id", pair=df.columns
    )
    assert_same_rows(
        flagged,
        [
            (1, 20, True, True, False),
            (1, 20, True, True, False),
            (3, 10, False, True, False),
            (None, 40, False, False, False),
        ],
    )


def test_anti_join_on_shared_columns_is_null_safe(spark):
    left = create_local_df(
        spark, [(1, None, "x"), (2, 2, "y"), (2, 2, "y")], "a INT, b INT, c STRING"
    )
    right = create_local_df(spark, [(None, 1, 0), (9, 2, 0)], "b INT, a INT, d INT")
    assert_same_rows(anti_join_on_shared_columns(left, right), [(2, 2, "y")] * 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).selectExpr(
        "nullif(id, 7) AS id", "string(id % 3) AS kind"
    )
    keys = df.where("id % 10 = 0 OR id IS NULL")
    candidates, rejected = split_by_bloom_filter(df, keys, n_keys=30_001)
    assert keys.exceptAll(candidates).isEmpty()
    assert (
        30_001
        <= candidates.count()
        == 300_000 - rejected.count()
        < 30_001 + 0.002 * 270_000
    )
    assert "Python" not in get_physical_plan(candidates)


@pytest.mark.parametrize(("max_blocks", "most_passing"), [(100, 35_000), (10, 100_000)])
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    candidates, _ = split_by_bloom_filter(
        spark.range(100_000), spark.range(10_000), n_keys=10_000
    )
    assert candidates.where("id < 10000").count() == 10_000
    assert candidates.count() <= most_passing


@pytest.mark.parametrize("match_nulls", [False, True])
def test_bloom_semi_join_matches_equal_values_across_types(
    spark, no_broadcast, match_nulls
):
    matched = [(1, -0.0, "zero"), (2, 0.5, "twice"), (2, 0.5, "twice")]
    others = [(None, 0.5, "null"), (1, 0.5, "unmatched")]
    df = create_local_df(spark, matched + others, "a BIGINT, b DOUBLE, label STRING")
    keys = create_local_df(
        spark, [(1, 0.0), (2, 0.5), (2, 0.5), (None, 0.5)], "a INT, b FLOAT"
    )
    actual = semi_join(df, keys, match_nulls=match_nulls)
    assert_same_rows(actual, matched + others[:match_nulls])


def test_batch_too_large_to_broadcast_avoids_shuffling_full_history(
    spark, no_broadcast
):
    columns = ("id AS user_id", "id % 100 AS movie_id", "3D AS rating", "id AS ts")
    history = spark.range(400_000).selectExpr(*columns)
    batch = spark.range(399_000, 401_000).selectExpr(*columns)
    with measured(spark) as metrics:
        assert_same_rows(
            anti_join_on_shared_columns(batch, history), batch.where("ts >= 400000")
        )
        assert get_rating_upserts(history, batch).count() == 1_000
    assert metrics["shuffled"] < 0.1 * 400_000

"""Tests for the upsert table's change feed and for restoring an earlier version."""

import random
from pathlib import Path

import pytest

from halfstar.plans import upkeep
from halfstar.session import create_local_df
from halfstar.sources.incremental import UpsertTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    measured,
    rows_of,
    write_tables,
)

SCHEMA = "key INT, value STRING"


def merge(table: UpsertTable, updates: dict) -> None:
    table.write(
        table.next_batch(), create_local_df(table.stored.spark, updates.items(), SCHEMA)
    )


def diff_snapshots(before: dict, after: dict) -> list[tuple]:
    old, new = (
        {key: {"value": value} for key, value in snapshot.items()}
        for snapshot in (before, after)
    )
    return [
        (key, old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    ]


def test_single_key_change_reads_one_bucket_and_shuffles_few_rows(
    spark, output, no_broadcast
):
    table = UpsertTable(output, SCHEMA, ["key"], n_buckets=8)
    table.write(0, spark.range(80_000).selectExpr("int(id) AS key", "'a' AS value"))
    merge(table, {7: "b"})
    with measured(spark) as metrics:
        assert rows_of(table.changes_since(0)) == diff_snapshots({7: "a"}, {7: "b"})
    assert metrics["read"] < 11_000
    assert metrics["shuffled"] < 100


def test_restore_rolls_back_bad_batch_without_rewriting_data_files(
    spark, tmp_path, output
):
    history = [(1, 1, 3.0, 10), (2, 1, 4.0, 10)]
    feed = [(1, 1, 1, 0.5, 20, 30), (2, 2, 1, 1.0, 5, 30), (3, 3, 1, 5.0, 20, 30)]
    data_dir = write_tables(tmp_path / "tables", ratings=history, rating_feed=feed)
    changes_df = upkeep.rating_change_feed(spark, data_dir, output.path)
    assert_same_rows(
        changes_df, [(1, 1, 3.0, 10, 0.5, 20), (3, 1, None, None, 5.0, 20)]
    )

    table_dir = Path(output.path, "current_ratings")
    mtimes_before = get_file_mtimes(table_dir / "parts")
    rollback_df = upkeep.restore_latest_ratings(spark, output.path, version=0)
    assert_same_rows(
        rollback_df, [(1, 1, 0.5, 20, 3.0, 10), (3, 1, 5.0, 20, None, None)]
    )
    current_df = upkeep.read_latest_ratings(spark, output.path)
    assert_same_rows(current_df.drop("outcome", "delivery_no"), history)
    assert get_file_mtimes(table_dir / "parts") == mtimes_before

    # Simulate a manifest truncated by an interrupted write.
    (table_dir / "manifests/000000000003.json").write_text('{"n_buckets"')
    with pytest.raises(ValueError, match="has no version 3"):
        upkeep.restore_latest_ratings(spark, output.path, version=3)

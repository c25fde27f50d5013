"""Tests for manifest-versioned tables: commits, compaction, crashes and concurrent writers."""

import random
from pathlib import Path

import pytest
from halfstar.session import create_local_df
from halfstar.sources.folder import OutputFolder
from halfstar.sources.incremental import UpsertTable
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_file_mtimes,
    measured,
    rows_of,
    session_settings,
    write_tables,
)

SCHEMA = "key INT, value STRING"


@pytest.fixture
def table_of(spark):
    return lambda values_by_key: create_local_df(spark, values_by_key.items(), SCHEMA)


@pytest.fixture
def reopen(spark, output):
    """Return a factory that opens a fresh table instance, simulating a new run."""
    return lambda **options: UpsertTable(
        OutputFolder(spark, output.path), SCHEMA, ["key"], **options
    )


def test_failure_before_or_during_commit_preserves_last_version(
    spark, output, table_of, reopen
):
    reopen().write(0, table_of({1: "a"}))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "int(id) AS key", "IF(id < 99, 'x', raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        reopen().write(1, failing_df)
    reopen().stored.store(table_of({1: "never committed"}))
    # Simulate a manifest truncated by a crash during the commit.
    Path(output.path, "manifests", "000000000001.json").write_text(
        '{"n_buckets": 16, "par'
    )
    assert (rows_of(reopen().read()), reopen().next_batch()) == ([(1, "a")], 1)

    reopen().write(1, table_of({2: "b"}))
    assert_same_rows(reopen().read(), [(1, "a"), (2, "b")])
    assert rows_of(reopen(version=0).read()) == [(1, "a")]


def test_replay_is_idempotent_and_concurrent_writer_is_rejected(
    output, table_of, reopen
):
    writer = reopen(n_buckets=2)
    concurrent_writer = reopen()
    assert rows_of(writer.read()) == []
    writer.write(0, table_of({1: "first"}))
    with pytest.raises(FileExistsError, match="another writer"):
        concurrent_writer.write(0, table_of({1: "rival"}))
    mtimes_before = get_file_mtimes(output.path)
    reopen().write(0, table_of({1: "replayed"}))
    assert get_file_mtimes(output.path) == mtimes_before
    assert (rows_of(reopen().read()), reopen().stored.n_buckets) == ([(1, "first")], 2)


def test_small_batches_never_rewrite_or_shuffle_a_large_table(spark, table_of, reopen):
    table = reopen(n_buckets=2)
    table.write(
        0, spark.range(100_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    base_parts = table.stored.parts
    with measured(spark) as write_metrics:
        for batch_id in range(1, 23):
            table.write(
                batch_id,
                table_of(dict.fromkeys(range(batch_id, 100, 10), str(batch_id))),
            )
    assert set(base_parts) <= set(table.stored.parts)
    assert write_metrics["written"] < 1_000
    with session_settings(spark, NO_BROADCAST), measured(spark) as read_metrics:
        actual = dict(rows_of(table.read()))
    assert (len(actual), actual[91]) == (100_000, "21")
    assert read_metrics["shuffled"] < 1_000

"""Tests for bucketed tables with salted hot keys and lookup joins that avoid shuffling them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.models.bias import fit_effects
from halfstar.operators import joins
from halfstar.operators.buckets import read_bucketed_table, get_or_create_bucketed_table
from halfstar.operators.joins import SaltingSpec, LookupTable, lookup_all
from halfstar.plans import fitting, fitting_sql, upkeep
from halfstar.sources.folder import OutputFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    measured,
    write_tables,
)

N_RATINGS = 90_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Build skewed ratings: one movie and one user each have a third; some movie IDs are null."""
    movie_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id % 251 END AS movie_id"
    )
    columns = (
        "IF(id % 3 = 1, 5, id % 401) user_id",
        movie_id_expr,
        "double(1 + id % 5) rating",
        "id ts",
    )
    return spark.range(0, N_RATINGS, 1, 4).selectExpr(*columns)


@pytest.fixture(scope="module")
def stored(spark, ratings, tmp_path_factory) -> OutputFolder:
    folder = OutputFolder(
        spark, str(tmp_path_factory.mktemp("buckets") / "it's 100% new")
    )
    get_or_create_bucketed_table(
        ratings, "movie_id", ["user_id"], folder, "by_movie", n_buckets=12
    )
    return folder / "by_movie"


@pytest.fixture
def movies(spark):
    return spark.range(250).selectExpr(
        "int(id) movie_id", "'A (1999)' title", "hex(id % 3) genres"
    )


def test_hot_key_is_salted_across_all_buckets(spark, stored):
    bucket_sizes = [
        pq.read_metadata(file).num_rows for file in Path(stored.path).glob("*.parquet")
    ]
    assert (len(bucket_sizes), sum(bucket_sizes)) == (12, N_RATINGS)
    assert max(bucket_sizes) < 1.6 * N_RATINGS / 12
    specs = SaltingSpec.saved_with(read_bucketed_table(stored))
    assert [(spec.keys, len(spec.hot)) for spec in specs] == [
        (["movie_id"], 1),
        (["user_id"], 1),
    ]
    assert spark.catalog.listTables() == []


def test_lookups_on_bucket_key_do_not_sample_or_shuffle_ratings(
    spark, ratings, stored, movies, no_broadcast
):
    lookups = [
        LookupTable(movies.select("movie_id", column), "movie_id")
        for column in ("title", "genres")
    ]
    with measured(spark) as metrics:
        actual = (
            lookup_all(read_bucketed_table(stored), lookups)
            .drop(joins.BUCKET_SALT_COLUMN)
            .toArrow()
        )
    assert metrics["read"] < 1.01 * N_RATINGS
    assert metrics["shuffled"] < 1_000
    assert_same_rows(
        actual, ratings.join(movies, "movie_id", "left").select(*actual.column_names)
    )


def test_lookup_on_non_bucket_key_uses_saved_hot_keys(
    spark, stored, no_broadcast, monkeypatch
):
    monkeypatch.setattr(
        joins, "hot_keys", lambda *_: pytest.fail("the rows were sampled")
    )
    users = spark.range(400).selectExpr("id AS user_id", "id = 5 AS is_hot")
    joined_df = joins.lookup(
        read_bucketed_table(stored).where("ts < 300"), users, "user_id"
    )
    assert_same_rows(joined_df.groupBy("is_hot").count(), [(True, 101), (False, 199)])


def test_fit_shuffles_ratings_by_movie_at_most_once(
    spark, ratings, stored, movies, no_broadcast
):
    """Both thresholds allow for one additional shuffle, from the lookup join on user_id."""
    with measured(spark) as unbucketed_metrics:
        expected = fit_effects(ratings.dropna(), movies=movies)
    with measured(spark) as bucketed_metrics:
        actual = fit_effects(read_bucketed_table(stored).dropna(), movies=movies)
    assert unbucketed_metrics["shuffled"] < 2.2 * N_RATINGS
    assert bucketed_metrics["shuffled"] < 1.2 * N_RATINGS
    assert_same_rows(actual.to_table(), expected.to_table())


def test_jobs_reuse_bucketed_table_until_ratings_change(spark, tmp_path, output):
    history = [(i % 7, i % 5, 1.0 + i % 4, i) for i in range(60)]
    data_dir = write_tables(tmp_path / "tables", ratings=history)
    assert upkeep.bucket_ratings(spark, data_dir, output.path).count() == 60
    mtimes_before = get_file_mtimes(output.path)
    effects_df = fitting.fit_regularized_model(spark, data_dir, buckets_dir=output.path)
    assert_matches_sql(effects_df, fitting_sql.SHRUNK_EFFECTS, data_dir)
    assert get_file_mtimes(output.path) == mtimes_before

    write_tables(tmp_path / "tables", ratings=history * 2)
    with pytest.raises(ValueError, match="holds the outputs of"):
        upkeep.bucket_ratings(spark, data_dir, output.path)

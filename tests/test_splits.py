"""Tests for stratified and random sampling, and for cold-start handling in splits."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.functions.ratings import RATING_STEPS
from halfstar.operators import ordering, sampling
from halfstar.operators.sampling import (
    SampleSpec,
    CumulativeCounts,
    mark_stratified_sample,
)
from halfstar.operators.splits import mark_held_out, nested_split, random_split
from halfstar.plans.splits import approx_stratified_split, split_nested
from halfstar.session import create_local_df
from halfstar.sources.tables import RATING_SCHEMA, read_valid_ratings
from tests.support import assert_same_rows, get_file_mtimes, rows_of

RATINGS = st.tuples(
    st.sampled_from([-1, 1, 2, 2**40]),
    st.integers(1, 3),
    st.sampled_from([0.5, 1.0, 3.0, 3.25, 5.0]),
    st.integers(-1, 1),
)


def reference_split(rows: list[tuple], spec: SampleSpec) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        user_id, movie_id, rating, ts = row
        return (
            hashlib.md5(f"{spec.seed}:{user_id}:{movie_id}".encode()).hexdigest(),
            ts,
            rating,
        )

    boundaries = (
        set(np.quantile([row[2] for row in rows], sampling.QUARTILES))
        if rows
        else set()
    )
    strata = {row: max(1, sum(bound < row[2] for bound in boundaries)) for row in rows}
    sizes = Counter(strata[row] for row in rows)
    seen = Counter()
    marked = []
    for row in sorted(rows, key=sort_key):
        stratum = int(strata[row])
        seen[stratum] += 1
        marked.append(
            (*row, stratum, seen[stratum] <= math.ceil(spec.share * sizes[stratum]))
        )
    return marked


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RATINGS, min_size=5, max_size=60), st.sampled_from([0.1, 0.2, 0.5]))
@example([], 0.2)
@example([(1, 1, 3.0, 0)], 0.1)
@example([(1, 1, 3.0, 0)] * 100, 0.07)
@example([(1, 1, 1.0, 0), (1, 2, 5.0, 0)], 1)
@example([(1, 1, 3.0, ts) for ts in range(30)], 0.2)
def test_stratified_sample_matches_sort_based_reference(spark, rows, share):
    spec = SampleSpec(share, seed=3)
    marked_df = mark_stratified_sample(
        create_local_df(spark, rows, RATING_SCHEMA), spec
    )
    assert_same_rows(marked_df, reference_split(rows, spec))


def test_stratified_sample_is_exact_above_local_search_limit(spark, monkeypatch):
    """Lower the hash prefix length and local limit so a small table hits the large-table paths."""
    monkeypatch.setattr(ordering, "MAX_LOCAL_VALUES", 100)
    monkeypatch.setattr(sampling, "STORED_DIGITS", 1)
    ratings = np.random.default_rng(2).uniform(0.5, 5, 3_000).tolist()
    rows = [(i % 211, i % 97, rating, i) for i, rating in enumerate(ratings)]
    spec = SampleSpec(Fraction(1, 5), seed=2024)
    marked_df = mark_stratified_sample(
        create_local_df(spark, rows, RATING_SCHEMA), spec
    )
    assert_same_rows(marked_df, reference_split(rows, spec))


@pytest.mark.parametrize(("share", "seed"), [(0, 1), (1.5, 1), (0.1, -1)])
def test_sample_spec_rejects_invalid_share_or_seed(share, seed):
    with pytest.raises(ValueError, match="share"):
        SampleSpec(share, seed)


def test_cold_start_check_ignores_other_candidates(spark):
    train = [(1, 10, False), (2, 20, False)]
    sampled = [(1, 20, True), (3, 10, True), (3, 20, True), (1, 30, True)]
    marked_df = create_local_df(
        spark, train + sampled, "user_id BIGINT, movie_id BIGINT, candidate BOOLEAN"
    )
    expected = [(*row, row == (1, 20, True)) for row in train + sampled]
    assert_same_rows(mark_held_out(marked_df), expected)


def test_nested_split_is_order_independent_and_resumable(spark, awkward_dir, tmp_path):
    stored_rows = rows_of(split_nested(spark, awkward_dir, str(tmp_path)))
    reordered_df = (
        read_valid_ratings(spark, awkward_dir).repartition(5).sortWithinPartitions("ts")
    )
    assert_same_rows(nested_split(reordered_df), stored_rows)
    for key in (0, 1):
        assert {row[key] for row in stored_rows} == {
            row[key] for row in stored_rows if row[4] == "train"
        }

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(split_nested(spark, awkward_dir, str(tmp_path)), stored_rows)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_random_split_is_balanced_deterministic_and_avoids_cold_start(spark, any_dir):
    split_df = approx_stratified_split(spark, any_dir)
    ratings_df = read_valid_ratings(spark, any_dir)
    assert_same_rows(split_df.drop("candidate", "split"), ratings_df)
    assert_same_rows(random_split(ratings_df.repartition(5)), split_df)

    pdf = split_df.toPandas().assign(everything=0)
    for key in ("everything", "rating", "movie_id"):
        groups = pdf.groupby(key).candidate
        assert (
            abs(groups.sum() - groups.size() / 5) <= 3 * np.sqrt(groups.size())
        ).all()
    unsampled = pdf[~pdf.candidate]
    is_known = pdf.user_id.isin(unsampled.user_id) & pdf.movie_id.isin(
        unsampled.movie_id
    )
    assert (pdf.split == np.where(pdf.candidate & is_known, "test", "train")).all()


def test_duplicates_skewing_only_a_rating_value_are_sampled_separately(spark):
    """Each movie's ten duplicates are within its tolerance, but all of them would be sampled."""
    unique_df = spark.range(500).selectExpr(
        "1L user_id", "id movie_id", "3D rating", "0L ts"
    )
    sampled = rows_of(
        sampling.mark_random_sample(unique_df, SampleSpec(0.2, 1)).where("candidate")
    )
    duplicates_df = create_local_df(
        spark, [row[:4] for row in sampled] * 10, RATING_SCHEMA
    )
    marked_df = sampling.mark_random_sample(duplicates_df, SampleSpec(0.2, 1))
    assert marked_df.where("candidate").count() == 2 * len(sampled)


def test_stratified_sample_is_exact_when_hot_key_moves_cutoff_outside_all_windows(
    spark,
):
    """The hot key hashes past the leading range for one seed, before the first window for the other."""
    rows = [(i, i, 3.0, 0) for i in range(2_000)] + [
        (1, 5, 3.0, i % 9) for i in range(4_000)
    ]
    ratings_df = create_local_df(spark, rows, RATING_SCHEMA)
    seed_by_prefix = {
        hashlib.md5(f"{seed}:1:5".encode()).hexdigest()[0]: seed for seed in range(99)
    }
    for spec in (
        SampleSpec(0.2, seed_by_prefix["f"]),
        SampleSpec(0.5, seed_by_prefix["4"]),
    ):
        assert_same_rows(
            mark_stratified_sample(ratings_df, spec), reference_split(rows, spec)
        )


@given(
    st.lists(
        st.sampled_from([0.5, 0.7, 1.0, 3.0, 3.25, 3.5, 5.0]), min_size=1, max_size=12
    )
)
@settings(deadline=None, derandomize=True, database=None)
def test_cumulative_counts_give_exact_quartiles_unless_between_rating_steps(ratings):
    ops = (np.less, np.less_equal)
    counts = CumulativeCounts(
        [
            *(op(ratings, step).sum() for step in RATING_STEPS for op in ops),
            len(ratings),
        ]
    )
    for q in sampling.QUARTILES:
        exact = np.quantile(ratings, q)
        nearest = {
            np.quantile(ratings, q, method=method) for method in ("lower", "higher")
        }
        expected = (
            (exact, np.less_equal(ratings, exact).sum())
            if nearest <= set(RATING_STEPS)
            else None
        )
        assert counts.quantile(q) == expected

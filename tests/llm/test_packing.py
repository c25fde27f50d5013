"""Test splitting documents into pieces and bin packing the pieces into sequences."""

import math
import zlib
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from halfstar.llm import queries
from halfstar.llm.bin_search import best_fit_decreasing, improve_packing
from halfstar.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.samples import make_opaque_empty_df
from tests.support import assert_same_rows, measured, rows_of, table_rows


def reference_chunks(library_tokenizer, rows, capacity: int):
    for doc_id, text, *_ in rows:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end]
            )


def assert_contiguous_packing(packed, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    rows = (
        packed.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (end_offsets - rows.length == rows.offset).all()
    assert end_offsets.max() <= capacity
    return rows.sequence_id.nunique()


@pytest.mark.parametrize(
    ("bins", "expected"),
    [
        ([[6], [4]], [[4, 6]]),
        ([[5, 4], [5, 3]], [[3, 4], [5, 5]]),
        ([[4, 4], [3, 3, 3], [3]], [[3, 3, 4], [3, 3, 4]]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_moves_and_swaps_increase_sum_of_squared_loads(bins, expected):
    assert sorted(map(sorted, improve_packing(bins, 10))) == expected


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.random.default_rng(0).integers(20, 101, 1_000).tolist()
    initial_bins = best_fit_decreasing(sizes, 150)
    assert (
        math.ceil(sum(sizes) / 150)
        <= len(improve_packing(initial_bins, 150))
        < len(initial_bins)
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_local_search_preserves_items_and_respects_capacity(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def brute_force_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins by trying every bin for every item."""
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    feasible_bins = (i for i, load in enumerate([*loads, 0]) if load + size <= capacity)
    candidate_loads = (
        (*loads[:i], (*loads, 0)[i] + size, *loads[i + 1 :]) for i in feasible_bins
    )
    return min(
        brute_force_min_bins(remaining, capacity, candidate)
        for candidate in candidate_loads
    )


def test_packing_is_near_optimal_for_small_inputs():
    cases = np.random.default_rng(0).integers(4, 19, (300, 8)).tolist()
    excess_bins = [
        len(improve_packing(best_fit_decreasing(sizes, 30), 30))
        - brute_force_min_bins(sizes, 30)
        for sizes in cases
    ]
    assert set(excess_bins) <= {0, 1}
    assert sum(excess_bins) <= 0.02 * len(cases)


def test_full_length_pieces_are_not_shuffled(spark):
    pieces = spark.range(1_000).selectExpr(
        "7L doc_id", "0 piece", "IF(id < 10, 5L, 10L) length"
    )
    with measured(spark) as metrics:
        assert (
            assert_contiguous_packing(pack_pieces(pieces, sequence_length=10), 10)
            == 995
        )
    assert metrics["shuffled"] == 10


def test_packs_edge_case_rows_across_groups_without_token_loss(
    odd_docs, tokenizer, library_tokenizer
):
    packed = pack_pieces(
        split_into_pieces(odd_docs, tokenizer, sequence_length=256), 256, 500
    )
    pieces = reference_chunks(library_tokenizer, rows_of(odd_docs), 256)
    expected = [
        (*metadata, token_ids.astype("<u2").tobytes())
        for *metadata, token_ids in pieces
    ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert_contiguous_packing(packed, 256)

    sequences = dict(
        rows_of(assemble_sequences(packed).select("sequence_id", "tokens"))
    )
    for tokens, sequence_id, offset in rows_of(
        packed.select("tokens", "sequence_id", "offset")
    ):
        assert sequences[sequence_id][2 * offset :].startswith(tokens)


def test_duplicate_rows_are_distributed_across_all_groups(spark):
    duplicates = spark.range(4_000).selectExpr(
        "7L doc_id", "0 piece", "3L length", "0 AS offset"
    )
    packed = pack_pieces(duplicates, sequence_length=10, pieces_per_group=500)
    group_counts = rows_of(
        packed.selectExpr("sequence_id >> 32 AS no").groupBy("no").count()
    )
    assert len(group_counts) == 8
    assert max(count for _, count in group_counts) < 800


def test_empty_input_returns_no_pieces(odd_docs, tokenizer):
    assert (
        rows_of(
            pack_pieces(split_into_pieces(make_opaque_empty_df(odd_docs), tokenizer))
        )
        == []
    )


def test_rejects_token_id_overflow_and_oversized_pieces(spark, odd_docs, tokenizer):
    with pytest.raises(ValueError, match="do not fit"):
        split_into_pieces(odd_docs, tokenizer, token_bytes=1)
    with pytest.raises(PythonException, match="1 to 4 tokens"):
        pack_pieces(spark.sql("SELECT 1L doc_id, 0 piece, 5L length"), 4).collect()


def test_corpus_sequence_count_is_near_lower_bound(
    spark, corpus_dir, library_tokenizer
):
    packed = queries.packed_pieces(spark, corpus_dir)
    pieces = reference_chunks(
        library_tokenizer, table_rows(corpus_dir, "documents"), 1024
    )
    expected = [
        (*metadata, zlib.crc32(token_ids.astype("<u4")))
        for *metadata, token_ids in pieces
    ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        assert_contiguous_packing(packed, 1024)
        <= 1.005 * sum(row[3] for row in expected) / 1024
    )

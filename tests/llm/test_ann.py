"""Test multi-probe LSH nearest neighbour search against brute-force search."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.ann import (
    find_exact_neighbours,
    build_vector_index,
    find_nearest_neighbours,
)
from halfstar.llm.stable_hash import StableHash
from halfstar.session import create_local_df
from tests.llm.samples import make_opaque_empty_df
from tests.support import assert_same_rows, rows_of, table_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbors(vectors: np.ndarray, query_ids) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score, _ in actual}
    assert len(actual) == len(expected)
    return np.mean(
        [abs(scores.get((row[0], row[2]), 9) - row[3]) < 1e-12 for row in expected]
    )


def test_probes_buckets_in_distance_order():
    hasher = replace(
        StableHash.draw(n_tables=2, n_functions=4, dimension=6), n_probes=20
    )
    vector = np.random.default_rng(1).normal(size=6)
    for table, probed_buckets in enumerate(hasher.probes(vector[None])[0]):
        slots, fractions = np.divmod(
            vector @ hasher.directions[:, table] + hasher.offsets[table], 1
        )
        deltas = np.array(list(product([-1, 0, 1], repeat=4)))
        costs = (
            (deltas == -1) * fractions**2 + (deltas == 1) * (1 - fractions) ** 2
        ).sum(axis=1)
        nearest_slots = slots.astype(int) + deltas[np.argsort(costs)[:20]]
        assert (
            probed_buckets.tolist() == (nearest_slots @ hasher.strides[table]).tolist()
        )


def test_embedding_neighbours_meet_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array([row[1] for row in sorted(table_rows(data_dir, "embeddings"))])
    actual = rows_of(queries.embedding_neighbours(spark, data_dir))
    assert (
        compute_recall(
            actual, brute_force_neighbors(vectors, range(0, len(vectors), 50))
        )
        >= 0.9
    )


def test_prunes_candidates_on_clustered_data_and_tiles_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.1, (3_000, 32)
    )
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_vector_index(df, tile_values=32 * 200)
    query_df = df.where("vec_id % 4 = 0")
    expected = brute_force_neighbors(vectors, range(0, 3_000, 4))
    assert (
        compute_recall(rows_of(find_nearest_neighbours(query_df, index)), expected)
        >= 0.9
    )
    assert_same_rows(find_exact_neighbours(query_df, index), expected, tolerance=1e-12)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    buckets = index.hashing.without_probing().probes(unit_vectors)[..., 0]
    candidate_ratios = [
        np.isin(buckets, probes).any(axis=1).mean()
        for probes in index.hashing.probes(unit_vectors[1::30])
    ]
    assert np.mean(candidate_ratios) < 0.05


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (4, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (4, [0.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 5),
    ]
    df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS vector", "0 cell", "0 score"
    )
    index = replace(build_vector_index(df), hashing=StableHash.draw(2, 8, 2, width=0.1))
    result_df = find_nearest_neighbours(df.where("vec_id NOT IN (2, 3, 4)"), index)
    assert_same_rows(
        result_df, [(1, 1, 2, 1.0, True), (1, 2, 3, 1.0, True), (1, 3, 4, 0.0, True)]
    )


def test_query_with_less_common_dimension_finds_same_dimension_vectors(spark):
    rng = np.random.default_rng(0)
    vectors_3d = rng.normal(size=(60, 3))
    vectors_4d = rng.normal(size=(300, 4))
    df = create_local_df(
        spark, enumerate(vectors_3d.tolist() + vectors_4d.tolist()), SCHEMA
    )
    actual = rows_of(find_nearest_neighbours(df, build_vector_index(df)))
    assert len(actual) == 5 * 360
    assert (
        compute_recall(
            [row for row in actual if row[0] < 60],
            brute_force_neighbors(vectors_3d, range(60)),
        )
        >= 0.9
    )
    assert np.mean([is_exhaustive for *_, is_exhaustive in actual]) < 0.5


@pytest.mark.parametrize("is_empty", [False, True], ids=["one row", "no rows"])
def test_returns_no_neighbours_without_candidates(spark, is_empty):
    df = create_local_df(spark, [(0, [1.0, 2.0])], SCHEMA)
    df = make_opaque_empty_df(df) if is_empty else df
    assert rows_of(find_nearest_neighbours(df, build_vector_index(df))) == []

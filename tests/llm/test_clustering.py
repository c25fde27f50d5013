"""Test k-means with heap-ordered distance bounds against naive Lloyd's algorithm."""

import math
from contextlib import closing
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from halfstar.llm import gap_heaps, queries
from halfstar.llm.clustering import cluster_points, init_centroids, quantize
from halfstar.llm.clustering_sql import EMBEDDING_CLUSTERS
from halfstar.llm.packed_vectors import pack_vectors, unpack_vectors
from halfstar.session import create_local_df
from tests.llm.samples import make_opaque_empty_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    measured,
    rows_of,
    table_rows,
)

POINT_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def reference_kmeans(
    vectors: np.ndarray, centroids: np.ndarray, n_steps: int = 10
) -> tuple[list, list, list]:
    """Return the final centroids and each vector's cluster assignment and squared distance."""
    centroids = centroids.copy()
    for step in range(n_steps + 1):
        squared_distances = np.square(vectors[:, np.newaxis] - centroids).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        for cluster in set(assignments) if step < n_steps else ():
            members = vectors[assignments == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    return (
        centroids.tolist(),
        assignments.tolist(),
        squared_distances.min(axis=1).tolist(),
    )


def cluster_and_compare(
    spark, vectors: np.ndarray, initial_centroids: np.ndarray, n_steps: int = 10
):
    points_df = create_local_df(
        spark, enumerate(vectors.tolist()), POINT_SCHEMA
    ).coalesce(2)
    result = cluster_points(points_df, initial_centroids, n_steps)
    centroids, assignments, distances = reference_kmeans(
        vectors, initial_centroids, n_steps
    )
    assert result.centroids.tolist() == centroids
    assert_same_rows(result.members, zip(range(len(vectors)), assignments, distances))
    return result


def test_embedding_clusters_match_reference_kmeans(spark, corpus_dir):
    rows = [row[:2] for row in table_rows(corpus_dir, "embeddings")]
    rows.sort(key=lambda row: sha256(f"3:{row[0]}".encode()).hexdigest())
    vectors = np.floor(1024 * np.array([vector for _, vector in rows])).astype(np.int64)
    centroids, assignments, distances = reference_kmeans(vectors, vectors[:8])
    inertias = np.bincount(assignments, distances).astype(np.int64).tolist()
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (vec_id, cluster, distance, inertias[cluster], sum(distances), digests[cluster])
        for (vec_id, _), cluster, distance in zip(rows, assignments, distances)
    ]
    assert_same_rows(queries.embedding_clusters(spark, corpus_dir), expected)


def test_clusters_match_sql_with_duplicate_and_invalid_vectors(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(-0.01, 0.1, (300, 64))
    vectors[::3] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 65,
        *([1.0] * 63 + [value] for value in (None, math.nan, math.inf)),
    ]
    rows = enumerate([*vectors.tolist(), *invalid_vectors], -20)
    df = create_local_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    df.coalesce(2).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_clusters(spark, str(tmp_path))
    assert_matches_sql(result_df, EMBEDDING_CLUSTERS, str(tmp_path))


def test_well_separated_clusters_avoid_rescanning_most_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 300, (6, 8))
    vectors = (np.tile(centres, (500, 1)) + rng.normal(0, 150, (3_000, 8))).astype(
        np.int64
    )
    result = cluster_and_compare(spark, vectors, vectors[:6])
    assert result.n_scanned[0] == 3_000
    assert len(result.n_scanned) > 2
    assert result.n_scanned[-1] < 150


def test_pop_expired_avoids_full_heap_scan(spark):
    columns = ("int(id % 2) cluster", "1D + id div 2 AS key", "array(id) vector")
    with closing(gap_heaps.GapHeaps(n_clusters=2)) as heaps:
        heaps.push(spark.range(0, 600_000, 1, 1).selectExpr(*columns))
        with measured(spark) as metrics:
            popped_df = heaps.pop_expired(np.array([100.0, 1_000.0])).toPandas()
    keys = popped_df.groupby("cluster")["key"]
    assert keys.size().tolist() == keys.max().tolist() == [100, 1_000]
    assert metrics["read"] < 0.15 * 600_000


def test_handles_ties_duplicates_and_empty_clusters(spark, monkeypatch):
    """A coarse grid produces many ties, and a duplicate centroid starts with an empty cluster."""
    monkeypatch.setattr(gap_heaps, "MAX_PUSHED_RANGES", 3)
    vectors = np.random.default_rng(1).integers(-9, 10, (900, 2))
    vectors[::3] = vectors[0]
    initial_centroids = np.vstack([vectors[:7], [[500, 500]]])
    result = cluster_and_compare(spark, vectors, initial_centroids, n_steps=6)
    assert result.inertias()[-1] == 0
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/shelf-*"))


def test_single_centroid_converges_to_floored_mean(spark):
    result = cluster_and_compare(
        spark, np.array([[-1, 1], [-2, 2]]), np.array([[-1, 1]])
    )
    assert (result.centroids.tolist(), result.n_scanned) == ([[-2, 1]], [2, 0])


def test_skips_invalid_vectors_and_uses_points_as_centroids_when_fewer_than_k(spark):
    valid_rows = [(1, [0.0, -0.0001]), (1, [0.0, -0.0001]), (None, [1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = create_local_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors)],
        "vec_id INT, embedding ARRAY<FLOAT>",
    )
    points_df = quantize(
        df.selectExpr("*", "0 vector", "0 cluster", "0 key", "0 digest"), 2
    )
    result = cluster_points(points_df, init_centroids(points_df, 8))
    assert result.centroids.tolist() == [[0, -1], [0, -1], [1024, 1024]]
    assert_same_rows(result.members, [(1, 0, 0), (1, 0, 0), (None, 2, 0)])


def test_empty_input_returns_no_members(spark, tmp_path):
    empty_df = make_opaque_empty_df(
        create_local_df(spark, [(0, [1.0])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )
    assert rows_of(cluster_points(quantize(empty_df, 1), np.array([[5]])).members) == []
    empty_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows_of(queries.embedding_clusters(spark, str(tmp_path))) == []


def test_raises_when_distances_overflow_int64(spark):
    points_df = create_local_df(spark, [(0, [2**31]), (1, [-(2**31)])], POINT_SCHEMA)
    with pytest.raises(Exception, match="smaller scale"):
        cluster_points(points_df, init_centroids(points_df, 1))


def test_raises_when_sums_overflow_int64(spark):
    points_df = create_local_df(
        spark, [(i, [2**62]) for i in range(3)], POINT_SCHEMA
    ).coalesce(1)
    with pytest.raises(Exception, match="smaller scale"):
        cluster_points(points_df, init_centroids(points_df, 1))


def test_packs_each_vector_in_smallest_integer_type():
    boundary_values = [
        2**63 - 1,
        127,
        -129,
        2**15,
        -128,
        -(2**31),
        128,
        2**31,
        -(2**15),
        -(2**63),
        0,
    ]
    vectors = np.array([[1, value, -1] for value in boundary_values])
    packed = pack_vectors(vectors)
    assert [len(blob) // 3 for blob in packed.to_pylist()] == [
        8,
        1,
        2,
        4,
        1,
        4,
        2,
        8,
        2,
        8,
        1,
    ]
    assert unpack_vectors(packed, 3).tolist() == vectors.tolist()
    assert unpack_vectors(packed[2:7], 3).tolist() == vectors[2:7].tolist()


def test_clusters_vectors_of_mixed_magnitudes(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-99, 100, (400, 3)) * rng.choice([1, 200, 40_000], (400, 1))
    cluster_and_compare(spark, vectors, vectors[:5], n_steps=4)

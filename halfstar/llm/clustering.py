"""Exact k-means with heap-ordered bounds (Hamerly and Drake, 2015), in integer arithmetic.

A vector's gap is its lower bound (the distance to the second nearest centroid) minus its upper
bound (the distance to the assigned centroid). When the centroids move, the gap shrinks by at most
the shift of the assigned centroid plus the largest shift of any other. This drift is the same for
a whole cluster, so it is accumulated once per cluster instead of being subtracted from every gap.
Only vectors whose gap is exhausted by the drift are popped from their cluster's heap and compared
with all centroids again. The result is the same as comparing every vector in every iteration.

Vectors are never shuffled, and are stored in the heaps as packed bytes. Cluster sums are updated
incrementally from reassigned vectors only, with each task aggregating its deltas during the scan.
Integer arithmetic makes the result independent of row order and of the number of tasks.
"""

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.gap_heaps import GapHeaps
from halfstar.llm.packed_vectors import pack_vectors, unpack_vectors
from halfstar.operators.vectors import matrix_to_lists
from halfstar.session import create_local_df
from halfstar.sources.workspace import materialize

QUANTIZATION_SCALE = 1024
N_ITERATIONS = 10

NO_CLUSTER = -1
# Relative margin that lowers each heap key, so rounding error can only pop a vector too early.
KEY_MARGIN = 1e-9
DISTANCE_BATCH_SIZE = 1 << 20

# Rows with a null key hold no vector; ``change`` is one task's delta to a cluster's sums and count.
RUN_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.binary(),
        "cluster": pa.int32(),
        "key": pa.float64(),
        "change": pa.list_(pa.int64()),
    }
)
MEMBER_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and the materialized cluster assignments, ``members``.

    ``members`` has the columns ``vec_id``, ``cluster`` and squared ``distance``. ``n_scanned`` is
    the number of vectors compared with all centroids in each assignment step.
    """

    centroids: np.ndarray
    members: DataFrame
    n_scanned: list[int]

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster, or 0 for an empty cluster."""
        inertia_by_cluster = dict(
            self.members.groupBy("cluster").sum("distance").collect()
        )
        return [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]


def quantize(
    df: DataFrame,
    dimension: int,
    scale: int = QUANTIZATION_SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to ``floor(scale * x)``.

    A vector is dropped if it is null, its length is not ``dimension``, or it contains a null or
    non-finite value. Duplicate rows and rows with a null id are kept; other columns are ignored.
    """
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.where((F.size("vector") == dimension) & is_finite)
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda value: F.floor(value * scale))
    )


def init_centroids(points: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Return up to ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.

    Rows with a null id sort last, and rows with the same id are ordered by vector.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = points.withColumn("digest", digest).orderBy(
        F.asc_nulls_last("digest"), "vector"
    )
    return np.array([row.vector for row in sorted_df.take(k)], np.int64)


def cluster_points(
    points: DataFrame, centroids: np.ndarray, n_iterations: int = N_ITERATIONS
) -> ClusteringResult:
    """Run k-means from ``centroids`` on the output of :func:`quantize`, then assign every vector.

    Each iteration assigns every vector to the nearest centroid, breaking ties by lowest index. It
    then moves each centroid to the mean of its vectors, rounded down; the centroid of an empty
    cluster is unchanged. Every row counts, including duplicates, and empty input yields no members.
    Components large enough to overflow a 64-bit distance or sum are rejected; use a smaller scale.
    """
    if not len(centroids):
        return ClusteringResult(
            centroids, create_local_df(points.sparkSession, [], MEMBER_SCHEMA), []
        )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    with closing(GapHeaps(len(centroids))) as heaps:
        unassigned_df = points.withColumn("cluster", F.lit(NO_CLUSTER))
        deltas_df = heaps.push(
            _reassign_clusters(unassigned_df, centroids, heaps.drift)
        )
        for _ in range(n_iterations):
            totals += _aggregate_cluster_deltas(deltas_df, totals.shape)
            sums, counts = totals[:, :-1], totals[:, -1:]
            means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
            shifts, centroids = np.linalg.norm(means - centroids, axis=1), means
            if not shifts.any():
                break
            expired_df = heaps.pop_expired(shifts + _max_excluding_self(shifts))
            deltas_df = heaps.push(
                _reassign_clusters(expired_df, centroids, heaps.drift)
            )
        assigned_df = heaps.entries().select("vec_id", "cluster", "vector")
        members_df = assigned_df.mapInArrow(
            partial(_compute_member_distances, centroids=centroids), MEMBER_SCHEMA
        )
        return ClusteringResult(centroids, materialize(members_df), heaps.n_pushed)


def _reassign_clusters(
    entries_df: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    """Return the entries with their nearest cluster and heap key, plus each task's delta rows."""
    reassign = partial(_reassign_batches, centroids=centroids, drift=drift)
    vectors_df = entries_df.select("vec_id", "vector", "cluster")
    return vectors_df.mapInArrow(reassign, from_arrow_schema(RUN_SCHEMA))


def _aggregate_cluster_deltas(
    deltas_df: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-task deltas into one row per cluster: the component sums, then the count."""
    grouped = deltas_df.select("cluster", F.posexplode("change")).groupBy(
        "cluster", "pos"
    )
    clusters, positions, sums = (
        column.to_numpy() for column in grouped.sum("col").toArrow().columns
    )
    deltas = np.zeros(shape, np.int64)
    deltas[clusters, positions] = sums
    return deltas


def _max_excluding_self(shifts: np.ndarray) -> np.ndarray:
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return np.where(shifts == largest, second_largest, largest)


def _reassign_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray
) -> Iterator[pa.RecordBatch]:
    chunk_size = math.ceil(DISTANCE_BATCH_SIZE / len(centroids))
    deltas = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    sum_bound = 0.0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = _to_matrix(chunk["vector"], centroids)
            previous = chunk["cluster"].to_numpy()
            nearest, keys = _placed(vectors, centroids, drift)
            is_added = nearest != previous
            is_removed = (nearest != previous) & (previous != NO_CLUSTER)
            sum_bound += np.abs(vectors[is_added], dtype=float).max(axis=1).sum()
            if sum_bound >= 2.0**63:
                raise OverflowError(
                    "the clusters' sums do not fit 64 bits; use a smaller scale"
                )
            _accumulate_deltas(deltas, nearest[is_added], vectors[is_added], sign=1)
            _accumulate_deltas(
                deltas, previous[is_removed], vectors[is_removed], sign=-1
            )
            yield _build_run_batch(
                nearest, vec_id=chunk["vec_id"], vector=pack_vectors(vectors), key=keys
            )
    changed_clusters = np.flatnonzero(deltas.any(axis=1))
    yield _build_run_batch(
        changed_clusters, change=matrix_to_lists(deltas[changed_clusters])
    )


def _placed(
    vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid and its key in that cluster's heap."""
    sq_distances = _squared_distances(vectors, centroids)
    rows = np.arange(len(vectors))
    nearest = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances)
    upper_bounds = distances[rows, nearest]
    distances[rows, nearest] = np.inf
    keys = (distances.min(axis=1) + drift[nearest]) * (1 - KEY_MARGIN) - upper_bounds
    # A tied vector has a zero gap. Keep it in its heap until any centroid moves.
    return nearest, np.maximum(keys, np.nextafter(drift[nearest], np.inf))


def _accumulate_deltas(
    deltas: np.ndarray, clusters: np.ndarray, vectors: np.ndarray, sign: int
) -> None:
    order = clusters.argsort()
    cluster_ids, starts, counts = np.unique(
        clusters[order], return_index=True, return_counts=True
    )
    deltas[cluster_ids] += sign * np.column_stack(
        [np.add.reduceat(vectors[order], starts), counts]
    )


def _build_run_batch(
    clusters: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(clusters), field.type) for field in RUN_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, **columns, "cluster": clusters}, schema=RUN_SCHEMA
    )


def _compute_member_distances(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        residuals = (
            _to_matrix(batch["vector"], centroids)
            - centroids[batch["cluster"].to_numpy()]
        )
        distances = pa.array(np.square(residuals).sum(axis=1))
        yield batch.drop_columns("vector").append_column("distance", distances)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    ranges = np.ptp(np.vstack([vectors, centroids]).astype(float), axis=0)
    if np.square(ranges).sum() >= 2.0**63:
        raise OverflowError(
            "the squared distances do not fit 64 bits; use a smaller scale"
        )
    sq_norm_sums = np.square(vectors).sum(axis=1, keepdims=True) + np.square(
        centroids
    ).sum(axis=1)
    return sq_norm_sums - 2 * vectors @ centroids.T


def _to_matrix(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    """Convert vectors to a matrix, from lists (first scan) or packed bytes (heap entries)."""
    if not pa.types.is_nested(vectors.type):
        return unpack_vectors(vectors, centroids.shape[1])
    return vectors.flatten().to_numpy().reshape(len(vectors), centroids.shape[1])

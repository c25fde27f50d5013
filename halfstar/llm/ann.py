"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Vectors are L2-normalized before hashing, so the smallest distance gives the highest cosine. Each
hash table's buckets are partitioned into cells, and a query is shuffled only to the cells whose
buckets it probes. Candidates are scored exactly within each cell, then the results of all tables
are merged and ranked. Skewed cells are split into tiles on both the candidate and the query side,
so no bucket is capped and none overloads a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from halfstar.llm.ragged import RaggedArray, concat_ranges
from halfstar.llm.stable_hash import StableHash, tune_hash
from halfstar.operators.joins import lookup
from halfstar.sources.workspace import materialize

N_NEIGHBOURS = 5
N_TABLES = 8
MAX_PROBES = 256
TARGET_RECALL = 0.98
SAMPLE_SIZE = 200
# Vector elements on each side of a tile, and bucket keys that a task computes per batch.
MAX_VALUES_PER_TILE = 1 << 20
KEY_BATCH_SIZE = 1 << 16
SCORE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vec_id`` and ``vector`` rows of one dimension, with a hash tuned for them.

    The index for the most common dimension holds the remaining indexes in ``other_lengths``.
    """

    vectors: DataFrame
    n_vectors: int
    dimension: int
    hashing: StableHash
    tile_rows: int
    other_lengths: tuple[Self, ...] = ()

    def by_length(self) -> tuple[Self, ...]:
        return self, *self.other_lengths

    def exhaustive(self) -> Self:
        """Return a copy that hashes all rows to a single bucket, for brute-force search."""
        return replace(self, hashing=StableHash.draw(1, 0, self.dimension))


def build_vector_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = N_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    tile_values: int = MAX_VALUES_PER_TILE,
) -> VectorIndex:
    """Build an LSH index over all rows, tuned to reach ``target_recall`` on a sample.

    Each vector dimension is tuned separately, collecting only ``sample_size`` rows and their ``k``
    neighbours to the driver. Rows are deduplicated. A row is excluded if its id is null, or its
    vector is null, all zeros, or contains a null or non-finite value.
    """
    valid_df = materialize(_filter_valid_vectors(df, id_col, vector_col))

    def build_index(dimension: int, n_vectors: int) -> VectorIndex:
        vectors_df = valid_df.where(F.size("vector") == dimension)
        single_bucket_hash = StableHash.draw(1, 0, dimension)
        tile_rows = math.ceil(tile_values / dimension)
        index = VectorIndex(
            vectors_df, n_vectors, dimension, single_bucket_hash, tile_rows
        )
        return (
            _tune_index(index, k, target_recall, sample_size)
            if n_vectors > 1
            else index
        )

    dim_counts = valid_df.groupBy(
        F.size("vector").alias("length")
    ).count().collect() or [(1, 0)]
    primary, *others = (
        build_index(*row)
        for row in sorted(dim_counts, key=lambda row: (-row[1], row[0]))
    )
    return replace(primary, other_lengths=tuple(others))


def find_nearest_neighbours(
    queries_df: DataFrame,
    index: VectorIndex,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is cosine similarity, so only vectors of the query's dimension are candidates. The
    query's own id is excluded, ties are broken by the smaller id, and an id with several vectors
    takes its highest score. Invalid queries produce no rows. ``is_exhaustive`` flags queries that
    fell back to brute force, because their buckets held fewer than ``k`` ids or no hash reached
    the target recall.
    """
    valid_df = _filter_valid_vectors(queries_df, id_col, vector_col)
    return reduce(
        DataFrame.union,
        (_search_with_fallback(valid_df, idx, k) for idx in index.by_length()),
    )


def find_exact_neighbours(
    queries_df: DataFrame,
    index: VectorIndex,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Return the exact top ``k``, for measuring the recall of :func:`find_nearest_neighbours`."""
    valid_df = _filter_valid_vectors(queries_df, id_col, vector_col)
    result_dfs = (_search(valid_df, idx.exhaustive(), k) for idx in index.by_length())
    return reduce(DataFrame.union, result_dfs).drop("is_exhaustive")


def _tune_index(
    index: VectorIndex, k: int, target_recall: float, sample_size: int
) -> VectorIndex:
    sample_df = materialize(
        index.vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_size)
    )
    exact_df = _search(sample_df, index, k)
    queries_df = sample_df.toDF("query_id", "query")
    joined_df = index.vectors.join(F.broadcast(exact_df), "vec_id").join(
        F.broadcast(queries_df), "query_id"
    )
    pairs = (
        joined_df.groupBy("query_id", "vec_id")
        .agg(F.min("query"), F.min("vector"))
        .toArrow()
    )
    queries, neighbours = (
        _normalize_vectors(column, index.dimension) for column in pairs.columns[2:]
    )
    hashing = tune_hash(queries, neighbours, N_TABLES, MAX_PROBES, target_recall)
    return replace(index, hashing=hashing)


def _search_with_fallback(
    queries_df: DataFrame, index: VectorIndex, k: int
) -> DataFrame:
    """Run the LSH search, falling back to brute force for queries with fewer than ``k`` results."""
    results_df = materialize(_search(queries_df, index, k))
    complete_df = results_df.where(F.col("rank") == k).select("query_id")
    same_dim_df = queries_df.where(F.size("vector") == index.dimension)
    fallback_df = materialize(
        same_dim_df.join(complete_df.toDF("vec_id"), "vec_id", "anti")
    )
    if fallback_df.isEmpty():
        return results_df
    return results_df.join(complete_df, "query_id", "semi").union(
        _search(fallback_df, index.exhaustive(), k)
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors_df.where(F.isnotnull("vec_id") & is_finite & is_nonzero).distinct()


def _search(queries_df: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    def count_salts(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / index.tile_rows).alias(f"n_{salt_col}s")
        )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        return (
            lookup(df, salt_counts_df, "cell")
            .select(
                *df.columns,
                F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"n_{salt_col}s")).alias(
                    salt_col
                ),
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )
            .groupBy("cell", "part", "turn")
        )

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(queries, candidates, dimension, k)

    dimension = index.dimension
    candidates_df = _assign_cells(
        index.vectors, replace(index, hashing=index.hashing.without_probing())
    )
    probes_df = _assign_cells(queries_df.where(F.size("vector") == dimension), index)
    salt_counts_df = materialize(
        count_salts(candidates_df, "part").join(count_salts(probes_df, "turn"), "cell")
    )
    tiles = group_by_tile(probes_df, "turn", "part").cogroup(
        group_by_tile(candidates_df, "part", "turn")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(rerank, SCORE_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
        .withColumn("is_exhaustive", F.lit(index.hashing.strides.size == 0))
    )


def _assign_cells(df: DataFrame, index: VectorIndex) -> DataFrame:
    """Emit each row once per ``cell`` it probes, with the ``buckets`` it probes in that cell."""
    hashing = index.hashing
    dimension = index.dimension
    n_tables = len(index.hashing.strides)
    cells_per_table = 1 + 2 * index.n_vectors // index.tile_rows
    rows_per_chunk = math.ceil(KEY_BATCH_SIZE / (n_tables * hashing.n_probes))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(rows_per_chunk):
                keys = hashing.probes(_normalize_vectors(chunk["vector"], dimension))
                cells = keys % cells_per_table * n_tables + np.arange(n_tables)[:, None]
                order = np.argsort(cells, kind="stable")
                cells, keys = (
                    np.take_along_axis(arr, order, axis=2) for arr in (cells, keys)
                )
                cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
                buckets = RaggedArray(
                    keys.ravel(), np.append(cell_starts, keys.size)
                ).to_lists()
                exploded = chunk.take(cell_starts // keys[0].size).append_column(
                    "buckets", buckets
                )
                yield exploded.append_column(
                    "cell", pa.array(cells.ravel()[cell_starts])
                )

    return df.mapInArrow(
        hash_batches, f"{df.schema.toDDL()}, buckets ARRAY<BIGINT>, cell BIGINT"
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> pa.Table:
    bucket_keys = pc.list_flatten(candidates["buckets"]).to_numpy()
    candidates, bucket_keys = candidates.take(np.argsort(bucket_keys)), np.sort(
        bucket_keys
    )
    ids = candidates["vec_id"].to_numpy()
    unit_vectors = _normalize_vectors(candidates["vector"], dimension)
    probes = RaggedArray.of_lists(queries["buckets"].combine_chunks())
    query_rows = zip(
        queries["vec_id"].to_pylist(),
        _normalize_vectors(queries["vector"], dimension),
        probes,
    )
    results = []
    for query_id, query, buckets in query_rows:
        starts, ends = (
            np.searchsorted(bucket_keys, buckets, side) for side in ("left", "right")
        )
        indices = concat_ranges(starts, ends - starts)
        indices = indices[ids[indices] != query_id]
        # Unlike matmul, einsum gives identical vectors bitwise-identical scores.
        scores = np.einsum("ij,j->i", unit_vectors[indices], query)
        results += [(query_id, *pair) for pair in _top_k_ids(ids[indices], scores, k)]
    result_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(results, result_type))


def _top_k_ids(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> Iterator[tuple[int, float]]:
    """Yield ``(id, score)`` for the ``k`` highest-scoring distinct ids."""
    for _ in range(k):
        if (best_score := scores.max(initial=-np.inf)) > -np.inf:
            best_id = ids[scores == best_score].min()
            scores[ids == best_id] = -np.inf
            yield best_id, best_score


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling first so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=float).reshape(-1, dimension)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

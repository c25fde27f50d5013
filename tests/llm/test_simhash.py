"""Test SimHash fingerprints against a SQL reference and their clusters against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import hamming_trie, queries
from halfstar.llm.hamming_trie import Tries
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.simhash import find_hamming_links, simhash, cluster_by_simhash
from halfstar.session import create_local_df
from tests.llm.samples import make_documents_df, make_opaque_empty_df, generate_words
from tests.support import assert_same_rows, rows_of


def reference_fingerprints(docs, size: int = 4):
    """Compute each distinct text's SimHash by exploding its shingles and using Spark's xxhash64."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(
        F.translate("text", upper, upper.lower()), F.lit(r"\S+"), 0
    )
    shingle_hash = f"xxhash64(array_join(slice(words, i, {size}), ' '))"
    hashes = f"transform(sequence(1, greatest(1, size(words) - {size - 1})), i -> {shingle_hash})"
    bit_exprs = (
        f"IF(2 * sum(bit_get(h, {bit})) > count(h), 1L << {bit}, 0L)"
        for bit in range(64)
    )
    return (
        docs.select(F.xxhash64("text").alias("text"), words.alias("words"))
        .distinct()
        .selectExpr("text", f"explode_outer(IF(size(words) > 0, {hashes}, NULL)) AS h")
        .groupBy("text")
        .agg(F.expr(" | ".join(bit_exprs)))
    )


def find_connected_components(values: list[int], links) -> dict[int, int]:
    """Map each value to the smallest value in its connected component, using union-find."""
    parent = {value: value for value in values}

    def find_root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for left, right in links:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {value: find_root(value) for value in values}


def brute_force_clusters(values: list[int], max_distance: int) -> dict[int, int]:
    distinct = np.unique(np.array(values, np.int64))
    distances = np.bitwise_count(
        np.bitwise_xor.outer(distinct, distinct).view(np.uint64)
    )
    return find_connected_components(
        values, distinct[np.argwhere(np.triu(distances <= max_distance))].tolist()
    )


def assert_clusters_match_brute_force(actual: list[tuple]) -> None:
    roots = brute_force_clusters([row[1] for row in actual], 4)
    min_doc_ids = {}
    for doc_id, fingerprint, *_ in sorted(row for row in actual if row[0] is not None):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    expected = [(*row[:2], min_doc_ids.get(roots[row[1]])) for row in actual]
    assert_same_rows(actual, [(*row, row[0] == row[2]) for row in expected])


def make_clustered_fingerprints(
    n_clusters: int, cluster_size: int, max_flips: int, seed: int
) -> list[int]:
    """Generate fingerprints within ``max_flips`` bit flips of random cluster centers."""
    rng = np.random.default_rng(seed)
    values = rng.integers(2**64, size=n_clusters, dtype=np.uint64).repeat(cluster_size)
    for _ in range(max_flips):
        is_flipped = rng.integers(2, size=len(values), dtype=np.uint64)
        values ^= is_flipped << rng.integers(64, size=len(values), dtype=np.uint64)
    return values.view(np.int64).tolist()


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_sql_reference(spark, sample_dir, odd_docs, size):
    corpus = spark.read.parquet(f"{sample_dir}/documents.parquet").select("text")
    docs = corpus.union(odd_docs.select("text")).distinct()
    actual = docs.select(F.xxhash64("text"), simhash("text", size))
    assert_same_rows(actual, reference_fingerprints(docs, size))


@pytest.mark.parametrize(
    ("max_distance", "piece_leaves"), [(4, 1 << 16), (4, 7), (1, 50), (7, 50)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, piece_leaves):
    dense_cluster = make_clustered_fingerprints(1, 1_500, 9, seed=1)
    pairs = make_clustered_fingerprints(1_200, 2, 5, seed=2)
    values = sorted({*dense_cluster, *pairs, 0, -1, 15, 2**63 - 1, -(2**63)})
    fingerprints_df = create_local_df(spark, zip(values), "fingerprint BIGINT")
    links = rows_of(find_hamming_links(fingerprints_df, max_distance, piece_leaves))
    assert find_connected_components(values, links) == brute_force_clusters(
        values, max_distance
    )


def test_dense_cluster_emits_few_links(spark):
    """Each fingerprint has 1,470 neighbors within the Hamming distance threshold."""
    links = rows_of(find_hamming_links(spark.range(1 << 14).toDF("fingerprint")))
    assert set(find_connected_components(range(1 << 14), links).values()) == {0}
    assert len(links) <= 10 << 14


def test_trie_traversal_prunes_most_unrelated_leaf_pairs(monkeypatch):
    batch_sizes, original_descend = [], Tries._descend

    def descend_spy(tries, pairs, *args):
        batch_sizes.append(pairs.shape[1])
        return original_descend(tries, pairs, *args)

    monkeypatch.setattr(Tries, "_descend", descend_spy)
    paths = np.unique(
        np.random.default_rng(0).integers(2**52, size=100_000, dtype=np.uint64)
    )
    tries = Tries.build(RaggedArray.of_lengths(paths, [len(paths)]))
    tries.join(tries.siblings(np.ones(len(paths), bool)), max_distance=4)
    assert max(batch_sizes) <= hamming_trie.PAIR_BATCH_SIZE
    assert sum(batch_sizes) < 0.01 * len(paths) ** 2 / 2


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    actual = rows_of(queries.simhash_duplicates(spark, corpus_dir))
    assert {len(row[1]) for row in actual} == {16}
    decoded_rows = [
        (row[0], int.from_bytes(bytes.fromhex(row[1]), signed=True), *row[2:])
        for row in actual
    ]
    assert_clusters_match_brute_force(decoded_rows)
    assert not all(is_kept for *_, is_kept in actual)


def test_clusters_edge_case_rows_and_large_duplicate_groups(
    spark, odd_docs, no_broadcast
):
    words = generate_words(400)
    near_duplicates = [
        (100 + i, " ".join([*words[:i], "edit", *words[i:]])) for i in range(400)
    ]
    exact_duplicates = [(1_000 + i, "the same again") for i in range(400)]
    id_edge_cases = [
        (None, "the same again"),
        (None, "nobody else says this"),
        (100, "an id twice"),
    ]
    docs = odd_docs.union(
        make_documents_df(spark, near_duplicates + exact_duplicates + id_edge_cases)
    )
    colliding_df = docs.selectExpr("*", "0 AS fingerprint", "0 AS leader")
    actual = rows_of(cluster_by_simhash(colliding_df, piece_leaves=20))
    assert len(actual) == docs.count()
    assert_clusters_match_brute_force(actual)
    assert {row[0] for row in actual if row[1:3] == (0, 0)} == {0, 1, 2, None}


def test_empty_input_returns_no_clusters(odd_docs):
    assert rows_of(cluster_by_simhash(make_opaque_empty_df(odd_docs))) == []

"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import pytest

from halfstar.llm import linking, queries
from halfstar.llm.components import connected_components
from halfstar.llm.fingerprints import cluster_by_fingerprint
from halfstar.llm.key_filter import split_by_key_filter
from halfstar.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from halfstar.session import create_local_df
from tests.llm.brute_force import brute_force_similarity_clusters
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_opaque_empty_df,
    generate_words,
)
from tests.support import assert_same_rows, measured, rows_of, table_rows


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def tangle() -> list[tuple[int | None, str | None]]:
    """Return rows with borderline duplicates, a transitive chain, boilerplate and edge cases."""
    texts = [
        *(
            apply_random_edits(generate_words(150, 1), seed % 5, seed)
            for seed in range(200)
        ),
        *(
            " ".join(generate_words(500, 2)[start : start + 120])
            for start in range(0, 380, 8)
        ),
        *(" ".join(generate_words(104, 3)[:length]) for length in (104, 89)),
        *(" ".join(generate_words(104, 4)[:length]) for length in (104, 88)),
        *(
            " ".join(generate_words(80, 5) + generate_words(30, seed))
            for seed in range(10, 70)
        ),
        *EDGE_CASE_TEXTS[:-1] * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -50))
    return [*rows, *rows[:9], (None, texts[0]), (2**62, "two texts"), (2**62, "one")]


def test_clusters_match_brute_force_with_oversized_buckets(spark, tangle):
    actual = cluster_near_duplicates(
        make_documents_df(spark, tangle), 85, block_weight=20_000
    )
    expected = brute_force_similarity_clusters(tangle, 85)
    assert_same_rows(actual, [(*row, row[0] == row[2]) for row in expected])


def test_tiled_comparison_finds_all_links_without_heuristic_pass(
    spark, tangle, monkeypatch
):
    empty_links = create_local_df(spark, [], linking.LINK_SCHEMA)
    monkeypatch.setattr(linking, "_likely_links", lambda *_: empty_links)
    assert_same_rows(
        cluster_by_fingerprint(make_documents_df(spark, tangle)),
        brute_force_similarity_clusters(tangle, 80),
    )


def test_prefix_filtering_finds_all_links_in_oversized_buckets(
    spark, tangle, monkeypatch
):
    empty_links = create_local_df(spark, [], linking.LINK_SCHEMA)
    monkeypatch.setattr(linking, "_likely_links", lambda *_: empty_links)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", 0)
    actual = cluster_near_duplicates(
        make_documents_df(spark, tangle), 85, block_weight=50_000
    )
    assert_same_rows(actual.drop("kept"), brute_force_similarity_clusters(tangle, 85))


def test_shuffle_size_scales_linearly_for_templated_pages(spark):
    def count_shuffled_rows(n_pages: int) -> int:
        pages = [
            (i, " ".join(generate_words(84) + generate_words(20, i)))
            for i in range(1, n_pages + 1)
        ]
        with measured(spark) as metrics:
            clusters = cluster_near_duplicates(
                make_documents_df(spark, pages), 85, block_weight=20_000
            )
            assert clusters.where("kept").count() == n_pages
        return metrics["shuffled"]

    assert count_shuffled_rows(4_000) <= 5 * count_shuffled_rows(1_000)


def test_large_near_duplicate_cluster_skips_tiled_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tile_links = linking._tile_links

    def tile_links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(linking, "_tile_links", tile_links_spy)
    near_duplicates = make_documents_df(
        spark,
        [(i, apply_random_edits(generate_words(200), 1, i)) for i in range(1_000)],
    )
    clusters = cluster_near_duplicates(near_duplicates, block_weight=120_000)
    assert rows_of(clusters.groupBy("component_id").count()) == [(0, 1_000)]
    assert tile_row_counts == [0]


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    expected = brute_force_similarity_clusters(
        [row[:2] for row in table_rows(corpus_dir, "documents")], 85
    )
    assert_same_rows(queries.near_duplicates(spark, corpus_dir).drop("kept"), expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark, odd_docs):
    docs = odd_docs.union(
        make_documents_df(spark, [(20, f"{EDGE_CASE_TEXTS[-1]} more")])
    )
    expected = [row for row in enumerate(EDGE_CASE_TEXTS) if row[0] != 5] + [
        (None, None)
    ]
    assert_same_rows(drop_near_duplicates(docs), make_documents_df(spark, expected))


def test_empty_input_returns_no_rows(odd_docs):
    assert rows_of(drop_near_duplicates(make_opaque_empty_df(odd_docs))) == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    links = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (-1, -2), (500, 500)], linking.LINK_SCHEMA
    )
    assert_same_rows(
        connected_components(links), [(-1, -2), *((node, 0) for node in range(1, 300))]
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 7) AS id", "0 AS word", "0 AS mask"
    )
    keys = df.where("id % 10 = 0 OR id IS NULL").select("id")
    candidates_df, unmatched_df = split_by_key_filter(df, "id", keys)
    assert unmatched_df.select("id").intersect(keys).isEmpty()
    assert 10_001 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100

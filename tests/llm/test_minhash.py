"""Test shingle sets, parity sketches, MinHash signatures and fingerprints."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.fingerprints import N_HASHES, fingerprint, estimate_jaccard
from halfstar.llm.minhash import Banding, CirculantMinHash, UniversalMinHash
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.shingles import (
    may_be_similar,
    compute_parity_sketches,
    compute_shingle_sets,
)
from halfstar.session import create_local_df
from tests.llm.brute_force import jaccard, shingles
from tests.llm.samples import EDGE_CASE_TEXTS, make_opaque_empty_df, generate_words
from tests.support import assert_same_rows, rows_of


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b",
        "b a",
        "a b a b a b a b",
        "É é",
        "é é",
        "a b a b a",
    ]
    hashed = [set(row.tolist()) for row in compute_shingle_sets(pa.array(texts))]
    for (hashes_a, shingles_a), (hashes_b, shingles_b) in product(
        zip(hashed, map(shingles, texts)), repeat=2
    ):
        assert len(hashes_a & hashes_b) == len(shingles_a & shingles_b)


def test_sketches_keep_similar_pairs_and_prune_dissimilar_pairs():
    texts = [
        " ".join(generate_words(600)[start:end])
        for start in (0, 9, 30)
        for end in range(40, 600, 13)
    ]
    hashed_sets = compute_shingle_sets(pa.array(texts))
    raw_sets = list(map(shingles, texts))
    is_candidate = may_be_similar(
        hashed_sets.lengths, compute_parity_sketches(hashed_sets), 80
    )
    similarity = np.array(
        [[jaccard(left, right) for right in raw_sets] for left in raw_sets]
    )
    assert is_candidate[similarity >= 0.8].all()
    assert not is_candidate[similarity < 0.6].any()


def test_circulant_coordinates_are_shifts_of_one_permutation(monkeypatch):
    permutation_keys = []

    def identity(values, multipliers):
        permutation_keys.append(tuple(multipliers))
        return values

    monkeypatch.setattr("halfstar.llm.minhash._permute", identity)
    permuted = [
        hashes.tolist()
        for hashes in CirculantMinHash(3).permuted(np.array([2, 9], np.uint32))
    ]
    assert permuted == [[1, 8], [0, 7], [2**32 - 1, 6]]
    assert len(set(permutation_keys)) == 2


@pytest.mark.parametrize("family", [UniversalMinHash, CirculantMinHash])
def test_hash_and_band_collision_rates_match_theory(family):
    """Each pair shares 170 of 200 shingles, giving a Jaccard similarity of 0.85."""
    shingle_pools = np.random.default_rng(0).integers(
        2**64, size=(2_000, 200), dtype=np.uint64
    )
    banding = Banding(85)
    signatures_a, signatures_b = (
        family(banding.n_hashes).signatures(
            RaggedArray.of_lengths(subsets.ravel(), [185] * len(shingle_pools))
        )
        for subsets in (shingle_pools[:, :185], shingle_pools[:, 15:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.003)
    assert estimates.std() <= 1.1 * np.sqrt(0.85 * 0.15 / banding.n_hashes)
    shared_bands = banding.buckets(signatures_a) == banding.buckets(signatures_b)
    assert shared_bands.mean() == pytest.approx(0.85**6, abs=0.01)
    assert shared_bands.any(axis=1).all()


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_band_count_bounds_false_negative_rate(percent):
    assert (1 - (percent / 100) ** 6) ** Banding(percent).n_bands <= 1e-6


def test_fingerprints_depend_only_on_full_text(odd_docs):
    fingerprints = rows_of(odd_docs.select("doc_id", fingerprint("text")))
    by_id = dict(fingerprints)
    assert_same_rows(
        odd_docs.repartition(5).select("doc_id", fingerprint("text")), fingerprints
    )
    assert by_id[0] == by_id[1] == by_id[2] == by_id[None] == b"\xff" * 4 * N_HASHES
    assert by_id[3] != by_id[4] == by_id[5]
    assert rows_of(make_opaque_empty_df(odd_docs).select(fingerprint("text"))) == []


def test_estimate_jaccard_approximates_exact_similarity(spark):
    words = generate_words(40_000)
    variants = [
        " ".join(words[:n] + generate_words(40_000 - n, 1))
        for n in (0, 20_000, 36_000, 40_000)
    ]
    pairs_df = create_local_df(
        spark,
        [(variants[-1], variant) for variant in variants],
        "text STRING, edited STRING",
    )
    original = fingerprint("text")
    edited = fingerprint("edited")
    other_fingerprints = (
        edited,
        fingerprint("edited", n_hashes=8),
        F.lit(None).cast("binary"),
    )
    estimates_df = pairs_df.select(
        "*", *(estimate_jaccard(original, other) for other in other_fingerprints)
    )
    for text, variant, estimate, *incomparable in rows_of(estimates_df):
        assert estimate == pytest.approx(
            jaccard(shingles(text), shingles(variant)), abs=0.1
        )
        assert incomparable == [None, None]

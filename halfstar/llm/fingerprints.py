"""Document fingerprints: MinHash signatures computed with universal hash permutations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.linking import cluster_by_similarity
from halfstar.llm.minhash import Banding, UniversalMinHash
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.shingles import SHINGLE_WORDS, compute_shingle_sets
from halfstar.llm.texts import select_id_and_text, map_text_blocks

N_HASHES = 128
MIN_SIMILARITY_PERCENT = 80
COORDINATE_DTYPE = np.dtype(">u4")


def fingerprint(
    text_col: Column | str, n_hashes: int = N_HASHES, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the MinHash signature of a whole text's word shingles.

    The signature is ``n_hashes`` big-endian 32-bit integers. It depends only on the text, so it can
    be stored and compared across runs. Texts that are null or have no words get all bits set.
    """
    minhash = UniversalMinHash(n_hashes)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = minhash.signatures(
            compute_shingle_sets(texts, shingle_words)
        ).astype(COORDINATE_DTYPE)
        return pa.array(map(bytes, signatures), pa.binary())

    return map_text_blocks(compute_signatures, pa.binary(), text_col)


def estimate_jaccard(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching coordinates in two fingerprints.

    The result is null if either fingerprint is null or their lengths differ.
    """

    def compute_match_ratio(left: pa.Array, right: pa.Array) -> pa.Array:
        is_comparable = pc.equal(*map(pc.binary_length, (left, right))).fill_null(False)
        left_bytes, right_bytes = (
            RaggedArray.of_texts(arr.filter(is_comparable)) for arr in (left, right)
        )
        is_match = left_bytes.values.view(np.uint32) == right_bytes.values.view(
            np.uint32
        )
        matches_by_pair = RaggedArray(
            is_match.astype(np.int32), left_bytes.offsets // COORDINATE_DTYPE.itemsize
        )
        ratios = pa.array(
            matches_by_pair.reduce(np.add, 0) / np.maximum(1, matches_by_pair.lengths)
        )
        return pc.replace_with_mask(
            pa.nulls(len(left), pa.float64()), is_comparable, ratios
        )

    return F.arrow_udf(compute_match_ratio, "double")(left_col, right_col)


def cluster_by_fingerprint(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Cluster near-duplicates by joining on LSH bands and verifying Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) for
    every input row. Rows with no words or a null id are singletons, and rows with the same id
    share a cluster.
    """
    banding = Banding(min_percent)
    minhash = UniversalMinHash(banding.n_hashes)
    return cluster_by_similarity(
        select_id_and_text(docs, id_col, text_col), minhash, banding, shingle_words
    )

"""Word shingle sets, and parity sketches that give an upper bound on their Jaccard similarity."""

import numpy as np
import pyarrow as pa

from halfstar.llm.ragged import RaggedArray, concat_ranges
from halfstar.llm.texts import GOLDEN_GAMMA, build_byte_class_table, mix64, hash_words

SHINGLE_WORDS = 5
WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
SKETCH_BITS_PER_SHINGLE = 2


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    words = hash_words(texts, WORD_BYTES)
    padding = shingle_words - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(max(0, len(padded) - padding), np.uint64)
    for offset in range(shingle_words):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + padded[
            offset : offset + len(hashes)
        ]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    starts = concat_ranges(words.starts + padding * np.arange(len(words)), counts)
    return RaggedArray.of_lengths(mix64(hashes[starts]), counts).distinct()


def compute_parity_sketches(shingle_sets: RaggedArray) -> pa.Array:
    """Build one bitmap per set, scaled to the set's size, in which each shingle toggles one bit."""
    sketches = []
    for shingles in shingle_sets:
        n_bits = max(64, 1 << (SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
        bucket_counts = np.bincount(
            (shingles & (n_bits - 1)).view(np.int64), minlength=n_bits
        )
        sketches.append(np.packbits(bucket_counts & 1).tobytes())
    return pa.array(sketches, pa.binary())


def may_be_similar(
    sizes: np.ndarray, sketches: pa.Array, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity may reach ``min_percent``.

    Shared shingles cancel out, so the Hamming distance between two sketches is at most the size of
    the sets' symmetric difference. There are therefore no false negatives. A longer sketch is
    XOR-folded to the width of a shorter one before they are compared.
    """
    bitmaps = [np.frombuffer(sketch, np.uint64) for sketch in sketches.to_pylist()]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    is_candidate = np.zeros((len(sizes), len(sizes)), bool)
    for width in set(widths.tolist()):
        rows = np.flatnonzero(widths == width)
        cols = np.flatnonzero(
            (widths >= width) & (min_percent * sizes <= 100 * sizes[rows].max())
        )
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[col].reshape(-1, width)) for col in cols]
        )
        for row in rows:
            distances = np.bitwise_count(folded ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            total = sizes[row] + sizes[cols]
            is_candidate[row, cols] = 100 * (total - distances) >= min_percent * (
                total + distances
            )
    return is_candidate | is_candidate.T


def is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``min_percent``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )

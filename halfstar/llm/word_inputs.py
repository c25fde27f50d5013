"""Input vectors for words: a whole-word embedding and a character n-gram embedding."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.ragged import RaggedArray, factorize
from halfstar.llm.texts import GOLDEN_GAMMA, hash_spans

NGRAM_SIZES = (3, 4, 5)
CHARACTERS_AT_ONCE = 1 << 15
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
CHI_SQUARE_THRESHOLD = 10.83
# Log odds are scaled down so that they do not saturate the GRU gates.
LOG_ODDS_SCALE = 0.25


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenize texts and return each text's word IDs and the lowercased vocabulary.

    Words are delimited by non-alphanumeric ASCII characters.
    """
    data = RaggedArray.of_texts(texts)
    normalized = np.frombuffer(
        data.values.tobytes().translate(PUNCTUATION_TO_SPACE.lower()), np.uint8
    )
    token_lists = pc.ascii_split_whitespace(
        RaggedArray(normalized, data.offsets).to_binary().view("large_utf8")
    )
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    word_ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return word_ids.where(pc.binary_length(tokens).to_numpy() > 0), pc.utf8_lower(
        encoded.dictionary
    )


def extract_features(words: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each word's hash and the hashes of the character n-grams of ``<word>``."""
    chunks = []
    lengths = np.zeros(len(words), np.int64)
    for word_slice, ngrams in iter_ngram_chunks(words):
        chunks.append(ngrams.values)
        lengths[word_slice] += ngrams.lengths
    return extract_word_features(words), RaggedArray.of_lengths(
        np.concatenate(chunks), lengths
    )


def extract_word_features(words: pa.Array) -> RaggedArray:
    """Return a single feature per word: the hash of the whole word."""
    data = RaggedArray.of_texts(words)
    return RaggedArray(
        hash_spans(data.values, data.starts, data.lengths), np.arange(len(words) + 1)
    )


def iter_ngram_chunks(words: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
    """Yield the word slice and per-word n-gram hashes for each bounded chunk of characters.

    A long word can span several chunks. Each n-gram belongs to the chunk it starts in, so none are
    dropped at chunk boundaries.
    """
    delimited = f"<{'><'.join(words.to_pylist())}>{' ' * max(NGRAM_SIZES)}"
    ends = np.cumsum(pc.utf8_length(words).to_numpy() + 2, dtype=np.int64)
    for start in range(0, ends[-1], CHARACTERS_AT_ONCE):
        positions = np.arange(start, min(start + CHARACTERS_AT_ONCE, ends[-1]))
        first, last = np.searchsorted(ends, positions[[0, -1]], "right")
        word_ends = ends[first : last + 1]
        lengths = np.diff(np.minimum(word_ends, positions[-1] + 1), prepend=start)
        remaining_chars = np.repeat(word_ends, lengths) - positions

        text = delimited[start : positions[-1] + max(NGRAM_SIZES)]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = [np.zeros(len(positions), np.uint64)]
        for offset in range(max(NGRAM_SIZES)):
            hashes.append(
                hashes[-1] * GOLDEN_GAMMA
                + code_points[offset : offset + len(positions)]
            )
        ngrams = np.column_stack([hashes[size] for size in NGRAM_SIZES]).ravel()
        is_within_word = np.column_stack(
            [remaining_chars >= size for size in NGRAM_SIZES]
        ).ravel()
        ngrams_by_word = RaggedArray.of_lengths(ngrams, lengths * len(NGRAM_SIZES))
        yield slice(first, last + 1), ngrams_by_word.where(is_within_word)


@dataclass(frozen=True)
class Embedding:
    """Embedding table keyed by feature hash. A word's vector is the sum of its feature vectors."""

    hashes: np.ndarray
    vectors: np.ndarray

    @classmethod
    def initial(
        cls, features: RaggedArray, class_counts: np.ndarray, size: int, width: int
    ) -> Self:
        """Initialize embeddings for the ``size`` features that best separate two classes.

        ``class_counts`` has one row per class with the document frequency of each word.
        Each feature is initialized to its log odds, shrunk toward zero as its statistical
        significance decreases, which lets the network learn from few labels.
        """
        hashes, feature_ids = factorize(features.values)
        observed = np.zeros((2, len(hashes)), np.int32)
        for totals, counts in zip(observed, class_counts.astype(np.int32)):
            np.add.at(totals, feature_ids, np.repeat(counts, features.lengths))
        priors = class_counts.sum(axis=1, keepdims=True) / class_counts.sum()
        ratios = (observed + priors) / (priors * (observed.sum(axis=0) + 1))
        g_statistic = 2 * (observed * np.log(ratios)).sum(axis=0)
        shrinkage_factor = 1 - CHI_SQUARE_THRESHOLD / np.maximum(
            g_statistic, CHI_SQUARE_THRESHOLD
        )
        top_features = np.lexsort((hashes, -g_statistic))[:size]
        vectors = np.zeros((len(top_features), width), np.float32)
        vectors[:, 0] = (
            LOG_ODDS_SCALE
            * (shrinkage_factor * np.log(ratios[1] / ratios[0]))[top_features]
        )
        return cls(hashes[top_features], vectors)

    def rows_of(self, features: RaggedArray) -> RaggedArray:
        """Look up the row indices of each word's features, skipping out-of-vocabulary ones."""
        rows = (
            pc.index_in(features.values, pa.array(self.hashes)).fill_null(-1).to_numpy()
        )
        return RaggedArray(rows, features.offsets).where(rows >= 0)

    def embed(self, rows: RaggedArray) -> np.ndarray:
        return RaggedArray(self.vectors.take(rows.values, axis=0), rows.offsets).reduce(
            np.add, 0.0
        )

    def descend(self, rows: RaggedArray, updates: np.ndarray) -> None:
        """Subtract each word's gradient update from all of its feature vectors, in place."""
        np.subtract.at(self.vectors, rows.values, updates[rows.owners()])

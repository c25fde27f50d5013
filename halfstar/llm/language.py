"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, plus the cost of an escape from every longer context (method C,
with full exclusion). Counts are not updated during scoring. The predicted language is the one that
encodes the whole text in the fewest bits.

A byte string is packed into one integer: a leading 1, then its bytes. An n-gram is a context
followed by one byte, so shifting that byte out gives the context, and the empty context is 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.ragged import RaggedArray, factorize
from halfstar.llm.texts import (
    BLOCK_BYTES,
    to_valid_utf8,
    iter_block_slices,
    unpack_struct_fields,
    map_text_blocks,
)
from halfstar.llm.training_sample import sample_by_byte_budget, text_bytes

UNDETERMINED_LANG = "und"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)

MAX_ORDER = 4
SAMPLE_BYTES = 2 << 20
MIN_SCORE = 0.6
RAW_BITS_PER_BYTE = 8.0


@dataclass(frozen=True)
class ContextTreeLevel:
    """The sorted contexts and n-grams at one depth of a context tree."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of each context's symbols in its parent context, which excludes them on an escape.
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from counts of each position's longest n-gram."""

    def __init__(self, longest_ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        self.levels: list[ContextTreeLevel] = []
        while (
            has_order := _has_order(longest_ngrams, order := len(self.levels))
        ).any():
            ngrams, ngram_idx = np.unique(
                _truncate_context(longest_ngrams[has_order], order), return_inverse=True
            )
            counts = np.bincount(ngram_idx, occurrences[has_order])
            contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
            parent_counts = np.ones(len(ngrams))
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _truncate_context(ngrams, order - 1))
                ]
            context_sums = (
                np.bincount(context_idx, weights)
                for weights in (counts, None, parent_counts)
            )
            self.levels.append(
                ContextTreeLevel(ngrams, counts, contexts, *context_sums)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending & _has_order(ngrams, order))
            context_idx, has_context = _search_sorted(
                level.contexts, _truncate_context(ngrams[rows], order) >> 8
            )
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, is_seen = _search_sorted(
                level.grams, _truncate_context(ngrams[rows], order)
            )
            escape_counts = level.n_symbols[context_idx]
            total = level.totals[context_idx] - excluded[rows] + escape_counts
            probs[rows] *= (
                np.where(is_seen, level.counts[ngram_idx], escape_counts) / total
            )
            excluded[rows] = level.excluded[context_idx]
            is_pending[rows[is_seen]] = False
        probs[is_pending] /= 256 - excluded[is_pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """Context trees keyed by language, in alphabetical order."""

    trees: dict[str, ContextTree]
    max_order: int

    def code_lengths(
        self, texts: RaggedArray, stretch_bytes: int = BLOCK_BYTES
    ) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column).

        Code lengths are additive, so long texts are scored in chunks of ``stretch_bytes``, each
        with its preceding context.
        """
        totals = np.zeros((len(self.trees), len(texts)))
        for start in range(0, len(texts.values), stretch_bytes):
            overlap = min(start, self.max_order)
            end = start + stretch_bytes
            ngrams = _extract_longest_ngrams(
                texts.between(start - overlap, end), self.max_order
            )
            unique_ngrams, ngram_idx = factorize(ngrams[overlap:])
            sort_idx = np.argsort(unique_ngrams)
            offsets = texts.between(start, end).offsets
            bits = np.empty(len(unique_ngrams))
            for total, tree in zip(totals, self.trees.values()):
                bits[sort_idx] = tree.code_lengths(unique_ngrams[sort_idx])
                total += RaggedArray(bits.take(ngram_idx), offsets).reduce(np.add, 0.0)
        return totals.T

    def predict(self, texts: pa.Array) -> pa.Array:
        undetermined = pa.scalar((UNDETERMINED_LANG, 0.0, None), PREDICTION_TYPE)
        if not self.trees:
            return pa.repeat(undetermined, len(texts))
        lowercased = _lowercase_texts(texts)
        bits = self.code_lengths(lowercased)
        min_bits = bits.min(axis=1)
        columns = [
            pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            min_bits / np.maximum(1, lowercased.lengths),
        ]
        predictions = pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))
        return pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), predictions, undetermined
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_order: int = MAX_ORDER,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit contexts of up to ``max_order`` bytes on the lowercased texts of each language.

    Training uses at most ``sample_bytes`` of whole documents per language, which bounds the model
    size; ids are only used for sampling. If all of a language's documents exceed that budget, its
    shortest one is used. Rows with a null language or with null or empty text are ignored.
    """
    if not 0 <= max_order <= 5:
        raise ValueError("max_order must be from 0 to 5")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for block_slice in iter_block_slices(texts):
                    longest_ngrams = _extract_longest_ngrams(
                        _lowercase_texts(texts[block_slice]), max_order
                    )
                    ngrams, counts = np.unique(longest_ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    labelled_df = docs.select(
        F.col(id_col).alias("key"),
        F.col(lang_col).cast("string").alias("label"),
        to_valid_utf8(text_col).alias("text"),
        text_bytes(text_col).alias("n_bytes"),
    ).where("label IS NOT NULL AND text != ''")
    counts = (
        sample_by_byte_budget(labelled_df, sample_bytes)
        .mapInArrow(count_ngrams, "label STRING, gram BIGINT, n BIGINT")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.field("label") == label)
        trees[label] = ContextTree(
            label_counts["gram"].to_numpy(), label_counts["n"].to_numpy()
        )
    return LanguageModel(trees, max_order)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the ``bits_per_byte`` of the whole text.

    Ties are broken alphabetically by language. If a text is null or has no letters, or the model
    has no languages, the result is ``und`` with score 0 and null ``bits_per_byte``.
    """
    return docs.withColumns(
        unpack_struct_fields(
            map_text_blocks(model.predict, PREDICTION_TYPE, text_col), PREDICTION_TYPE
        )
    )


def filter_identified_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the documents that are confidently identified as one of the model's languages.

    A document is dropped if its language is undetermined, it scores below ``min_score``, or no
    language's context tree compresses it. If the model has no languages, all documents are kept.
    """
    if not model.trees:
        return docs
    prediction = map_text_blocks(model.predict, PREDICTION_TYPE, text_col)
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] < RAW_BITS_PER_BYTE)
    )


def _lowercase_texts(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_texts(pc.utf8_lower(texts))


def _extract_longest_ngrams(texts: RaggedArray, max_order: int) -> np.ndarray:
    """Pack each byte with up to ``max_order`` preceding bytes of the same text into an n-gram."""
    padded = np.concatenate([np.zeros(max_order, np.uint8), texts.values])
    ngrams = np.ones(len(texts.values), np.int64)
    for shift in range(max_order + 1):
        ngrams <<= 8
        ngrams |= padded[shift : shift + len(ngrams)]
    for order in range(max_order):
        prefix_positions = texts.starts[texts.lengths > order] + order
        ngrams[prefix_positions] = _truncate_context(ngrams[prefix_positions], order)
    return ngrams


def _has_order(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams >= 256 ** (order + 1)


def _truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Keep only the last ``order`` bytes of each context."""
    sentinel_bit = 256 ** (order + 1)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return indices, sorted_values[indices] == wanted

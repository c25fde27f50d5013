"""Toxicity scoring with a bidirectional recurrent network over sliding windows of words.

A text's score is the maximum over its windows, so abuse is detected at any position in a text of any
length. Labels are per text, and training backpropagates only through the highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from halfstar.llm.ragged import RaggedArray, factorize, concat_ranges
from halfstar.llm.texts import select_id_and_text, map_text_blocks
from halfstar.llm.training_sample import sample_by_byte_budget, text_bytes
from halfstar.llm.word_inputs import (
    Embedding,
    extract_features,
    iter_ngram_chunks,
    split_words,
    extract_word_features,
)

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 64
STRIDE_WORDS = 48
WINDOW_BATCH_SIZE = 256
PADDING_ID = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Training uses at most ``sample_bytes`` of distinct, untruncated texts per label. At most
    ``n_features`` words and ``n_features`` character n-grams get an embedding.
    """

    sample_bytes: int = 2 << 20
    n_features: int = 4_096
    embedding_width: int = 4
    n_hidden: int = 8
    n_steps: int = 250
    clean_per_step: int = 24
    toxic_per_step: int = 8
    network_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Word and character n-gram embeddings, and the network weights."""

    embeddings: list[Embedding]
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        word_ids, words = split_words(texts)
        windows = build_sliding_windows(word_ids)
        logits = self.logits(self.vectors_of(words), windows.values)
        max_logits = RaggedArray(logits.astype(float), windows.offsets).reduce(
            np.maximum, -np.inf
        )
        # Round because the last digits of float32 products depend on a window's batch position.
        return pa.array(sigmoid(max_logits).round(5))

    def table_rows(self, words: pa.Array) -> list[RaggedArray]:
        return [
            table.rows_of(features)
            for table, features in zip(self.embeddings, extract_features(words))
        ]

    def word_vectors(self, rows: list[RaggedArray]) -> np.ndarray:
        return _concat_embeddings(
            *(table.embed(indices) for table, indices in zip(self.embeddings, rows))
        )

    def vectors_of(self, words: pa.Array) -> np.ndarray:
        """Compute :meth:`word_vectors` for words of any length, chunking n-grams to bound memory."""
        word_table, ngram_table = self.embeddings
        word_vectors = word_table.embed(
            word_table.rows_of(extract_word_features(words))
        )
        ngram_vectors = np.zeros_like(word_vectors)
        for word_slice, ngrams in iter_ngram_chunks(words):
            ngram_vectors[word_slice] += ngram_table.embed(ngram_table.rows_of(ngrams))
        return _concat_embeddings(word_vectors, ngram_vectors)

    def read(self, vectors: np.ndarray, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(
            self.weights, vectors.take(windows.T, axis=0), windows.T != PADDING_ID
        )

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(WINDOW_BATCH_SIZE, len(windows), WINDOW_BATCH_SIZE)
        )
        return np.concatenate([self.read(vectors, batch).logits for batch in batches])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel | None:
    """Train a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Texts are deduplicated per label, and any other label, including null, is ignored. The model
    does not depend on row order or partitioning. Returns None unless the sample has at least one
    clean and one toxic text containing words.
    """
    texts_df = select_id_and_text(docs, doc_id, text).withColumn(
        "key", F.xxhash64("text")
    )
    labels_df = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")
    )
    labelled_df = (
        texts_df.select("doc_id", "key", text_bytes("text").alias("n_bytes"))
        .join(labels_df.where("label IN (0, 1)").distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sampled_keys_df = F.broadcast(
        sample_by_byte_budget(labelled_df, training.sample_bytes)
    )
    sample = (
        texts_df.join(sampled_keys_df, "key")
        .select("key", "label", "text")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    model = train(sample["text"].combine_chunks(), sample["label"].to_numpy(), training)
    # Arrow's memory pool would otherwise retain the training buffers until the application exits.
    pa.default_memory_pool().release_unused()
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. It is 0 without a model, and for null or wordless texts.

    Long texts and long words are never truncated, and need about ten times their size in memory.
    """
    return docs.withColumn("toxicity", _score_toxicity(model, text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | None,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the documents whose toxicity is below ``threshold``."""
    return docs.where(_score_toxicity(model, text) < threshold)


def build_sliding_windows(texts: RaggedArray) -> RaggedArray:
    """Split each text into windows. The last is right-aligned, so only short texts are padded."""
    last_starts = np.maximum(0, texts.lengths - WINDOW_WORDS)
    window_counts = (texts.lengths > 0) + (
        last_starts + STRIDE_WORDS - 1
    ) // STRIDE_WORDS
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    starts = texts.starts[text_ids] + np.minimum(
        concat_ranges(0, window_counts) * STRIDE_WORDS, last_starts[text_ids]
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    word_ids = texts.values.take(positions, mode="clip")
    word_ids[positions >= texts.offsets[text_ids + 1, None]] = PADDING_ID
    return RaggedArray.of_lengths(word_ids, window_counts)


def train(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> ToxicityModel | None:
    """Minimize the cross-entropy loss of the text scores with stochastic gradient descent."""
    word_ids, words = split_words(texts)
    clean_ids, toxic_ids = (
        np.flatnonzero((labels == label) & (word_ids.lengths > 0)) for label in (0, 1)
    )
    if not (len(clean_ids) and len(toxic_ids)):
        return None
    distinct_words = word_ids.distinct()
    doc_freqs = [
        np.bincount(distinct_words.take(ids).values, minlength=len(words))
        for ids in (clean_ids, toxic_ids)
    ]
    embeddings = [
        Embedding.initial(
            features, np.array(doc_freqs), training.n_features, training.embedding_width
        )
        for features in extract_features(words)
    ]
    rng = np.random.default_rng(training.seed)
    weights = init_weights(2 * training.embedding_width, training.n_hidden, rng)
    model = ToxicityModel(embeddings, weights)
    optimizer = Adam(weights)
    rows = model.table_rows(words)
    strata = (
        (clean_ids, training.clean_per_step),
        (toxic_ids, training.toxic_per_step),
    )
    for decay in np.linspace(1, 0, training.n_steps, endpoint=False).tolist():
        batch = np.concatenate([rng.choice(*stratum) for stratum in strata])
        active_word_ids, d_weights, d_vectors = _compute_gradients(
            model, rows, word_ids.take(batch), labels[batch]
        )
        optimizer.step(d_weights, decay * training.network_rate)
        for table, table_rows, d_embedding in zip(
            embeddings, rows, np.hsplit(d_vectors, 2)
        ):
            table.descend(
                table_rows.take(active_word_ids),
                decay * training.embedding_rate * d_embedding,
            )
    return model


def _compute_gradients(
    model: ToxicityModel,
    rows: list[RaggedArray],
    texts: RaggedArray,
    labels: np.ndarray,
) -> tuple[np.ndarray, Weights, np.ndarray]:
    """Return the top-scoring windows' word IDs, and loss gradients for the weights and those words."""
    word_ids, local_ids = factorize(texts.values)
    windows = build_sliding_windows(RaggedArray(local_ids, texts.offsets))
    vectors = model.word_vectors([table_rows.take(word_ids) for table_rows in rows])
    logits = RaggedArray(model.logits(vectors, windows.values), windows.offsets)
    top_windows = windows.values[logits.starts + [row.argmax() for row in logits]]
    forward = model.read(vectors, top_windows)
    errors = (sigmoid(forward.logits) - labels).astype(np.float32)
    d_weights, d_inputs = forward.gradients(errors / len(labels))
    is_word = top_windows.T != PADDING_ID
    return word_ids[top_windows.T[is_word]], d_weights, d_inputs[is_word]


def _concat_embeddings(*vectors: np.ndarray) -> np.ndarray:
    """Concatenate each word's embeddings and append a row of zeros for ``PADDING_ID``."""
    return np.pad(np.hstack(vectors), ((0, 1), (0, 0)))


def _score_toxicity(model: ToxicityModel | None, text: str) -> Column:
    return map_text_blocks(model.scores, pa.float64(), text) if model else F.lit(0.0)

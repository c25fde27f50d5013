"""Test the toxicity GRU's gradients, sliding windows and accuracy on held-out labels."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries, word_inputs
from halfstar.llm.gru import ForwardPass, init_weights
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.toxicity import (
    PADDING_ID,
    STRIDE_WORDS,
    WINDOW_WORDS,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    build_sliding_windows,
    with_toxicity,
)
from halfstar.session import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_input,
    make_documents_df,
    make_opaque_empty_df,
    generate_words,
)
from tests.support import assert_same_rows, rows_of, table_rows

# Made-up words used as placeholders for real insults.
INSULTS = ["snarfwit", "grumpus", "zorchface"]
FAST_TRAINING = TrainingConfig(n_steps=80)


def inject_insults(words: list[str], seed: int) -> str:
    positions = np.random.default_rng(seed).choice(
        len(words), len(INSULTS), replace=False
    )
    return " ".join(
        dict(zip(positions, INSULTS)).get(pos, word) for pos, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def lessons(spark):
    """Return training documents and labels, including duplicates, nulls and orphaned labels."""
    word_lists = enumerate(generate_words(90, seed) for seed in range(80))
    texts = [
        " ".join(words) if i % 4 else inject_insults(words, i)
        for i, words in word_lists
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(82)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs = make_documents_df(
        spark, [*enumerate([*texts, None]), (0, texts[0]), (None, texts[1])]
    )
    return docs, create_local_df(spark, labels, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(lessons):
    return fit_toxicity(*lessons, training=FAST_TRAINING)


def test_forward_pass_matches_reference_loop():
    rng = np.random.default_rng(1)
    shapes = {name: weight.shape for name, weight in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def compute_states(direction: int, words: np.ndarray) -> list[np.ndarray]:
        states = [np.zeros(2)]
        for word in words:
            input_proj = np.split(
                weights["input"][direction] @ word + weights["bias"][direction, :, 0], 3
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    inputs = rng.normal(size=(6, 4, 3))
    logits = ForwardPass(weights, inputs, np.ones((6, 4), bool)).logits
    for logit, words in zip(logits, inputs.swapaxes(0, 1), strict=True):
        outputs = np.hstack(
            [compute_states(0, words), compute_states(1, words[::-1])[::-1]]
        )
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        assert logit == pytest.approx(
            pooled @ weights["output"] + weights["output_bias"][0]
        )


def test_preserves_ngrams_across_chunk_boundaries(model, monkeypatch):
    words = pa.array(["", "a", "größe", "snarfwit" * 9, "grumpus"])
    expected_ngrams = word_inputs.extract_features(words)[1]
    expected_vectors = model.word_vectors(model.table_rows(words))
    monkeypatch.setattr(word_inputs, "CHARACTERS_AT_ONCE", 7)
    assert [*map(list, word_inputs.extract_features(words)[1])] == [
        *map(list, expected_ngrams)
    ]
    assert expected_ngrams.lengths.tolist() == [0, 1, 12, 213, 18]
    assert model.vectors_of(words) == pytest.approx(expected_vectors, abs=1e-3)


def test_scores_ten_megabyte_word_in_bounded_memory(model):
    hex_dump = pa.array([np.random.default_rng(0).bytes(5 << 20).hex()])
    tracemalloc.start()
    try:
        assert 0 <= model.scores(hex_dump)[0].as_py() <= 1
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: weight.shape for name, weight in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = np.array([0.7, -1.3])
    is_word = np.arange(5)[:, None] < [5, 3]
    d_weights, d_inputs = ForwardPass(weights, inputs, is_word).gradients(d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -1e-6):
                values[index] += step
                losses.append(ForwardPass(weights, inputs, is_word).logits @ d_logits)
                values[index] -= step
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1_000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = build_sliding_windows(
        RaggedArray.of_lengths(np.arange(n_words + 2), [0, n_words, 2])
    )
    doc_windows = windows.row(1)
    assert len(windows.row(0)) == 0
    assert set(doc_windows.ravel()) - {PADDING_ID} == set(range(n_words))
    assert (np.diff(doc_windows[:, 0]) <= STRIDE_WORDS).all()


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_spellings(spark, model):
    long_text = " ".join(generate_words(30_000, 100))
    short_text = " ".join(generate_words(30, 101))
    texts = [
        long_text,
        short_text,
        None,
        f"{long_text} {inject_insults(generate_words(20), 0)}",
        f"{short_text} SNARFWITS!! grumpuses, you zorchfaced",
    ]
    clean_df = drop_toxic(make_documents_df(spark, enumerate(texts)), model)
    assert_same_rows(clean_df.select("doc_id"), zip([0, 1, 2]))


def test_scores_are_independent_of_batching_and_partitioning(model, lessons):
    texts = pa.array(
        [inject_insults(generate_words(70, seed), seed) for seed in range(5)]
        + EDGE_CASE_TEXTS[1:8]
    )
    unbatched_scores = [
        model.scores(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert model.scores(texts).to_pylist() == pytest.approx(unbatched_scores, abs=2e-5)
    retrained_model = fit_toxicity(
        *(df.repartition(3) for df in lessons), training=FAST_TRAINING
    )
    assert retrained_model.scores(texts) == model.scores(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, model):
    scored = with_toxicity(odd_docs, model)
    assert_preserves_input(scored, odd_docs, "toxicity")
    assert set(rows_of(scored.where("doc_id < 3").select("toxicity"))) == {(0.0,)}
    assert rows_of(with_toxicity(make_opaque_empty_df(odd_docs), model)) == []


def test_skips_training_and_filtering_without_both_classes(lessons):
    docs, labels = lessons
    assert fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert fit_toxicity(make_opaque_empty_df(docs), labels) is None
    assert drop_toxic(docs, None).count() == docs.count()


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, monkeypatch):
    training_ids = []

    def fit_spy(docs, labels):
        training_ids.extend(row.doc_id for row in labels.collect())
        return fit_toxicity(docs, labels)

    monkeypatch.setattr(queries, "fit_toxicity", fit_spy)
    predictions = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert not predictions.held_out[predictions.doc_id.isin(training_ids)].any()
    assert (predictions.predicted == (predictions.score >= 0.5)).all()

    predictions["toxic"] = predictions.doc_id.map(
        {row[0]: row[2] for row in table_rows(corpus_dir, "labels")}
    )
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.75
    assert positive_rates[0] <= 0.03

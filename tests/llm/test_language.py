"""Test language identification against a byte-level reference coder and on held-out documents."""

import math
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.language import (
    fit_language_model,
    filter_identified_language,
    with_language,
)
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.training_sample import sample_by_byte_budget
from halfstar.session import create_local_df
from tests.llm.samples import (
    assert_preserves_input,
    make_documents_df,
    make_opaque_empty_df,
)
from tests.support import assert_same_rows, rows_of, table_rows

TRAINING_TEXTS = {
    "de": "der hund und die katze und der fuchs gehen über die brücke",
    "en": "the dog and the cat and the fox walk over the bridge",
    "en-copy": "the dog and the cat and the fox walk over the bridge",
}


def reference_bits(training_text: bytes, text: bytes, max_order: int) -> float:
    total = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for order in range(min(pos, max_order), -1, -1):
            context = text[pos - order : pos]
            positions = range(order, len(training_text))
            counts = Counter(
                training_text[i]
                for i in positions
                if training_text[i - order : i] == context
            )
            if counts:
                mass = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                total -= math.log2(counts.get(byte, len(counts)) / mass)
                excluded |= set(counts)
            if byte in counts:
                break
        else:
            total += math.log2(256 - len(excluded))
    return total


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [(doc_id, *example) for doc_id, example in enumerate(TRAINING_TEXTS.items())]
    rows += [(3, None, "no language"), (4, "fr", None), (None, "es", "")]
    return create_local_df(spark, rows, "doc_id BIGINT, lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(lessons):
    return fit_language_model(lessons)


@pytest.mark.parametrize("stretch_bytes", [1, 3, 7, 1_000])
def test_code_lengths_match_reference(model, stretch_bytes):
    texts = [
        "the fox and the hund",
        "über",
        "t",
        "",
        "qqq 数据 the the",
        *TRAINING_TEXTS.values(),
    ]
    actual = model.code_lengths(RaggedArray.of_texts(pa.array(texts)), stretch_bytes)
    assert list(model.trees) == list(TRAINING_TEXTS)
    for text, bits in zip(texts, actual):
        expected = [
            reference_bits(training_text.encode(), text.encode(), 4)
            for training_text in TRAINING_TEXTS.values()
        ]
        assert bits == pytest.approx(expected)


def test_code_lengths_peak_memory_is_below_input_size(model):
    text = RaggedArray.of_texts(pa.array([TRAINING_TEXTS["en"] * 100_000]))
    tracemalloc.start()
    try:
        model.code_lengths(text, stretch_bytes=1 << 16)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(text.values)


def test_handles_ties_and_texts_without_letters(spark, model):
    texts = ["DIE KATZE UND DER HUND", "the cat and the dog", "1 2", None]
    docs = make_documents_df(spark, enumerate(texts))
    actual = with_language(docs, model).select("doc_id", "lang_pred", "score")
    assert_same_rows(
        actual, [(0, "de", 1.0), (1, "en", 0.5), (2, "und", 0.0), (3, "und", 0.0)]
    )


def test_filter_drops_undetermined_ambiguous_and_unknown_languages(spark, model):
    texts = [
        "die katze und der hund",
        "the cat and the dog",
        "1 2",
        None,
        "совсем другой язык",
    ]
    assert rows_of(
        filter_identified_language(make_documents_df(spark, enumerate(texts)), model)[
            ["doc_id"]
        ]
    ) == [(0,)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, lessons, model):
    added_columns = ("lang_pred", "score", "bits_per_byte")
    assert_preserves_input(with_language(odd_docs, model), odd_docs, *added_columns)
    assert rows_of(with_language(make_opaque_empty_df(odd_docs), model)) == []
    empty_model = fit_language_model(make_opaque_empty_df(lessons))
    assert set(
        rows_of(with_language(odd_docs, empty_model).select(*added_columns))
    ) == {("und", 0.0, None)}
    assert filter_identified_language(odd_docs, empty_model).count() == odd_docs.count()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id AS key", "id < 10 AS label", "100L AS n_bytes"
    )
    sample = rows_of(sample_by_byte_budget(df, bytes_per_label=50_000))
    label_counts = Counter(label for _, label, _ in sample)
    assert label_counts[True] == 10
    assert 480 <= label_counts[False] <= 500
    assert_same_rows(
        sample_by_byte_budget(df.repartition(3), bytes_per_label=50_000), sample
    )


def test_language_is_learned_when_all_its_texts_exceed_byte_budget(spark):
    rows = [
        (1, TRAINING_TEXTS["de"] * 9, "de"),
        (2, TRAINING_TEXTS["de"] * 5, "de"),
        (3, TRAINING_TEXTS["en"], "en"),
    ]
    docs = create_local_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    assert list(fit_language_model(docs, sample_bytes=200).trees) == ["de", "en"]
    sizes_df = docs.selectExpr(
        "doc_id AS key", "lang AS label", "length(text) AS n_bytes"
    )
    assert_same_rows(
        sample_by_byte_budget(sizes_df, bytes_per_label=200).select("key"), [(2,), (3,)]
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    languages = {
        doc_id: lang for doc_id, _, lang, *_ in table_rows(corpus_dir, "documents")
    }
    predictions = queries.language_predictions(spark, corpus_dir).toPandas()
    assert sorted(predictions.doc_id) == sorted(languages)
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.doc_id.map(languages))[
        predictions.held_out
    ].mean() >= 0.98

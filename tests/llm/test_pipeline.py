"""Test each corpus pipeline stage on the output of the previous stage."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.llm.tables import read_documents
from halfstar.sources.workspace import materialize
from tests.llm.brute_force import brute_force_similarity_clusters
from tests.llm.samples import COLLIDING_COLUMNS
from tests.llm.test_pii import reference_base_spans
from tests.support import rows_of, table_rows


def write_corpus(output_dir, source_dir: str, row_slice: slice, extra_docs=()) -> str:
    """Write a slice of a sample corpus plus any extra documents, and return the output path."""
    for name, extra_rows in (("documents", list(extra_docs)), ("labels", [])):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()[row_slice] + extra_rows
        pq.write_table(
            table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def trace(spark, corpus_dir, tmp_path_factory):
    """Return each stage's input rows keyed by stage name, and the final output under ``pieces``."""
    edge_cases = [
        {},
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "1 2 3"},
    ]
    edge_cases += pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()[:5]
    input_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), corpus_dir, slice(None), edge_cases
    )
    captured_rows = {}

    def wrap_stage(name, stage):
        def stage_spy(spark, docs, sf_dir):
            assert docs.dtypes == read_documents(spark, sf_dir).dtypes
            captured_rows[name] = rows_of(docs)
            return stage(spark, docs, sf_dir)

        return name, stage_spy

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
        )
        captured_rows["pieces"] = rows_of(corpus_pipeline.run(spark, input_dir))
    return captured_rows


def test_drops_toxic_documents_and_keeps_clean_documents(trace, corpus_dir):
    retained_ids = {row[0] for row in trace["language_id"]}
    labels = table_rows(corpus_dir, "labels")
    assert set(trace["language_id"]) < set(trace["toxicity"])
    assert (
        np.mean([doc_id in retained_ids for doc_id, _, toxic in labels if toxic])
        <= 0.15
    )
    assert (
        np.mean([doc_id in retained_ids for doc_id, _, toxic in labels if not toxic])
        >= 0.98
    )


def test_drops_documents_with_unidentified_language(trace):
    dropped_ids = {
        row[0] for row in set(trace["language_id"]) - set(trace["near_dedup"])
    }
    assert {None, -1, -2, -3} <= dropped_ids
    assert len(dropped_ids) <= 0.01 * len(trace["language_id"])


def test_keeps_one_document_per_cluster(trace):
    clusters = brute_force_similarity_clusters(
        [row[:2] for row in trace["near_dedup"]], 80
    )
    assert sorted(row[0] for row in trace["pii"]) == sorted(
        {row[2] for row in clusters}
    )


def test_redacts_pii_and_leaves_other_texts_unchanged(trace):
    original_texts = {row[0]: row[1] for row in trace["pii"]}
    assert len(trace["packing"]) == len(original_texts)
    for doc_id, text, _, _, n_chars in trace["packing"]:
        assert (reference_base_spans(text), n_chars) == ([], len(text))
        assert (text != original_texts[doc_id]) == bool(
            reference_base_spans(original_texts[doc_id])
        )


def test_pieces_decode_to_redacted_texts(trace, library_tokenizer):
    tokens_by_doc = {}
    for doc_id, _, _, _, tokens, *_ in sorted(trace["pieces"]):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(tokens, "<u2").tolist()
        )
    texts = {
        doc_id: library_tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {row[0]: row[1] for row in trace["packing"]}


def test_stages_handle_column_name_collisions_and_long_texts(
    spark, sample_dir, tmp_path, library_tokenizer
):
    clean_ids = {
        doc_id
        for doc_id, *labels in table_rows(sample_dir, "labels")
        if labels == [1, 0]
    }
    passage = next(
        row[1] for row in table_rows(sample_dir, "documents") if row[0] in clean_ids
    )
    n_repeats = 300_000 // len(passage)
    long_text = f"{passage} " * n_repeats + "".join(filter(str.isalpha, passage)) * (
        n_repeats // 2
    )
    input_dir = write_corpus(
        tmp_path, sample_dir, slice(None), [{"doc_id": -1, "text": long_text}]
    )
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra"))
    docs = read_documents(spark, input_dir).withColumns(extra_columns)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == expected_dtypes
        assert {
            value for row in rows_of(docs.select(*COLLIDING_COLUMNS)) for value in row
        } == {"extra"}

    pieces = corpus_pipeline.pack_sequences(spark, docs, input_dir).where("doc_id = -1")
    expected = library_tokenizer.encode(docs.where("doc_id = -1").first().text).ids
    assert pieces.agg(F.sum("length")).first()[0] == len(expected) + 1 > 50_000


def test_empty_corpus_returns_no_sequences(spark, sample_dir, tmp_path):
    assert (
        rows_of(
            corpus_pipeline.run(spark, write_corpus(tmp_path, sample_dir, slice(0)))
        )
        == []
    )


def test_deletes_intermediate_output_after_next_stage_materializes(
    spark, sample_dir, monkeypatch
):
    input_files, exists_by_stage = [], []

    def record_input(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noted", record_input)] * 3)
    result = corpus_pipeline.run(spark, sample_dir)
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [file.exists() for file in input_files] == [True, False, False]
    assert result.count() == len(table_rows(sample_dir, "documents"))

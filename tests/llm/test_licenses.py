"""Test license detection against a word-by-word reference search."""

import random
import re

import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.license_templates import LicenseTemplate
from halfstar.llm.licenses import build_license_index, with_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_input,
    make_documents_df,
    make_opaque_empty_df,
)
from tests.support import assert_same_rows, rows_of, table_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)


def reference_license_mentions(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


@pytest.fixture(scope="module")
def index(odd_docs):
    return build_license_index(odd_docs)


def test_report_finds_all_license_mentions(spark, corpus_dir, tmp_path):
    fragments = (
        "MIT|mit-|License|license.|licenses|APACHE|general|Public|é|\n|_|K".split("|")
    )
    random_texts = [
        " ".join(random.Random(seed).choices(fragments, k=30)) for seed in range(200)
    ]
    corpus = [row[1] for row in table_rows(corpus_dir, "documents")]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{EDGE_CASE_TEXTS[-1]} mit",
                "license",
                *random_texts,
                *corpus,
            ]
        )
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.license_report(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        report.drop(["labels", "score"]),
        [reference_license_mentions(*row) for row in rows],
    )
    for base_labels, labels, score in rows_of(
        report.select(["base_labels", "labels", "score"])
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.7 <= score <= 1 if labels else score == 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"# {BSD_NOTICE.upper()}", [(0, "bsd", 1.0)]),
        ("Note: " + BSD_NOTICE.replace("without", "without any"), [(1, "bsd", 1.0)]),
        (BSD_NOTICE.replace("following", "next"), [(0, "bsd", 20 / 21)]),
        (BSD_NOTICE.replace("are permitted", "are not permitted"), []),
        ("Redistribution and use in source and binary forms are permitted", []),
        (" ".join(sorted(BSD_NOTICE.split())), []),
        (
            "the Apache License, Version 2.0",
            [(1, "apache", 1.0), (1, "apache-2.0", 1.0)],
        ),
    ],
    ids=["plain", "insert", "change", "key phrase", "too little", "jumbled", "version"],
)
def test_fuzzy_matching_requires_exact_key_phrases(index, text, expected):
    (result,) = index.scan(pa.array([text])).to_pylist()
    assert_same_rows(
        [
            (match["start"], match["label"], match["score"])
            for match in result["licenses"]
        ],
        expected,
    )


def test_indexes_only_rarest_words(spark):
    docs = make_documents_df(spark, enumerate(["use it as you like"] * 50))
    template = LicenseTemplate("free", "use it [frivolously gratis] as you like")
    index = build_license_index(docs, templates=[template])
    assert sorted(index.postings.values()) == [[(0, 2)], [(0, 3)]]


def test_rejects_template_without_key_phrase(odd_docs):
    with pytest.raises(ValueError, match="no key phrase"):
        build_license_index(
            make_opaque_empty_df(odd_docs),
            templates=[LicenseTemplate("vague", "do as you like")],
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, index):
    assert_preserves_input(
        with_licenses(odd_docs, index), odd_docs, "n_words", "licenses"
    )
    assert (
        rows_of(
            with_licenses(
                make_opaque_empty_df(odd_docs),
                build_license_index(make_opaque_empty_df(odd_docs)),
            )
        )
        == []
    )

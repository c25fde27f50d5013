"""Test PII detection and redaction. All addresses and numbers are synthetic test data."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.pii import BASE_KINDS, find_spans, redact_pii, with_pii_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_preserves_input,
    make_documents_df,
    make_opaque_empty_df,
)
from tests.support import assert_same_rows, rows_of, table_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+( 1\U0001f9ea٣",
    "b.c",
    "255.",
    "256.",
    "0.0",
    "+49 30 ",
    "4111 1111 ",
    "1111",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def find_text_spans(text: str) -> list[tuple]:
    return find_spans(pa.array([text]))[0]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_base_spans_match_reference_patterns(text):
    actual = [span[:3] for span in find_text_spans(text) if span[0] in BASE_KINDS]
    assert actual == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", 0.7)]),
        ("4111 1111 1111 1112", []),
        ("my Visa 4111 1111 1111 1111", [("card", 1.0)]),
        ("order 4111 1111 1111 1111", [("card", 0.4)]),
        ("4111 1111 1111 1111 2031", [("pan", 0.6)]),
        ("GB82 WEST 1234 5698 7654 32", [("iban", 0.85)]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("SSN 123-45-6789", [("ssn", 0.7)]),
        ("part 123-45-6789", []),
        ("routing 123456780", [("routing", 0.6)]),
        ("routing 123456781", []),
        ("call (202) 555-0100", [("tel", 0.8)]),
        ("call +1 (202) 555-0100", [("phone", 0.9)]),
        ("host 2001:db8::1", [("ipv6", 0.9)]),
    ],
)
def test_validates_matches_and_adjusts_scores_by_context(text, expected):
    assert [(kind, score) for kind, _, _, score in find_text_spans(text)] == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1(", "a@", "AB12"])
def test_repetitive_input_does_not_cause_quadratic_runtime(unit):
    start_time = time.process_time()
    find_text_spans(unit * 200_000 + " @ 1.2.3.4")
    assert time.process_time() - start_time < 10


def test_redaction_covers_full_text_and_merges_overlapping_spans(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    cases = {
        f"{long_text} ada@example.org.": f"{long_text} <EMAIL>.",
        "\U0001f9ea ada@192.0.2.1 or +1 202 555 0100": "\U0001f9ea <EMAIL> or <PHONE>",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = redact_pii(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(cases.values()))


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The leading byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT concat(string(X'FF'), ' ada@example.org') AS text")
    assert rows_of(with_pii_spans(docs).selectExpr("inline(pii)")) == [
        ("email", 2, 17, 0.85)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    assert_preserves_input(with_pii_spans(odd_docs), odd_docs, "pii")
    assert_preserves_input(redact_pii(odd_docs), odd_docs)
    assert rows_of(with_pii_spans(make_opaque_empty_df(odd_docs))) == []


def test_corpus_report_counts_and_hashes_base_spans(spark, corpus_dir):
    expected = []
    for doc_id, text, *_ in table_rows(corpus_dir, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_base_spans(text)
        )
        counts = map(serialized_spans.count, REFERENCE_PATTERNS)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(queries.pii_report(spark, corpus_dir).drop("spans"), expected)

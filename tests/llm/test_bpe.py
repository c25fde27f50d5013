"""Test the tokenization automaton against naive BPE and the tokenizers library."""

import os
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.automaton import START_STATE, TokenAutomaton
from halfstar.llm.bpe import (
    load_tokenizer,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from halfstar.llm.ragged import RaggedArray
from halfstar.session import create_local_df
from tests.llm.samples import assert_preserves_input, make_opaque_empty_df
from tests.support import assert_same_rows, rows_of, table_rows

LABELS = [b"a", b"b", b"aa", b"ab", b"aab", b"ba", b"abab"]
MERGES = [(0, 0, 2), (0, 1, 3), (2, 1, 4), (1, 0, 5), (3, 3, 6)]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'ll",
    "'",
    "the",
    "ing",
    "00",
    "é",
    "<|endoftext|>",
    "=",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


def merge_in_order(word: bytes) -> list[int]:
    tokens = [LABELS.index(bytes([byte])) for byte in word]
    for left, right, merged in MERGES:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def test_automaton_accepts_exactly_the_canonical_bpe_sequences():
    automaton = TokenAutomaton(LABELS, [0, 1], MERGES)
    for tokens in map(np.array, product(range(len(LABELS)), repeat=4)):
        states = np.append(START_STATE, automaton.targets[tokens[:-1]])
        word = b"".join(LABELS[token] for token in tokens)
        assert automaton.has_arc(states, tokens).all() == (
            merge_in_order(word) == tokens.tolist()
        )


def test_automaton_encoding_matches_naive_bpe():
    words = [bytes(letters) for letters in product(b"ab", repeat=9)]
    encoded = TokenAutomaton(LABELS, [0, 1], MERGES).encode(
        RaggedArray.of_texts(pa.array(words))
    )
    assert [tokens.tolist() for tokens in encoded] == list(map(merge_in_order, words))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in ids] == [encoding.ids for encoding in expected]
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("letters", ["0123456789", "ACGT", "ab"])
def test_encodes_long_word_without_per_token_array_operations(
    tokenizer, library_tokenizer, monkeypatch, letters
):
    monkeypatch.setattr(
        TokenAutomaton, "has_arc", lambda *_: pytest.fail("an array step")
    )
    word = "".join(np.random.default_rng(0).choice(list(letters), 100_000))
    actual = tokenizer.encode(pa.array([word])).values.tolist()
    assert actual == library_tokenizer.encode(word, add_special_tokens=False).ids


def test_edge_case_documents_round_trip(odd_docs, tokenizer, library_tokenizer):
    result_df = with_decoded_text(with_token_ids(odd_docs, tokenizer), tokenizer)
    for text, ids, decoded in rows_of(result_df.select("text", "ids", "decoded")):
        assert ids == library_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert_preserves_input(
        with_round_trip(odd_docs, tokenizer), odd_docs, "ids", "decoded"
    )
    assert rows_of(with_round_trip(make_opaque_empty_df(odd_docs), tokenizer)) == []


def test_decoding_skips_unknown_ids_and_replaces_truncated_characters(
    spark, tokenizer, library_tokenizer
):
    truncated_ids = library_tokenizer.encode(
        "a\U0001f9ea", add_special_tokens=False
    ).ids[:-1]
    df = create_local_df(
        spark, zip([None, [-1, 64, None, 10**6], truncated_ids]), "ids ARRAY<INT>"
    )
    expected = zip(["", "a", library_tokenizer.decode(truncated_ids)])
    assert_same_rows(with_decoded_text(df, tokenizer).select("decoded"), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_library(spark, sample_dir, library_tokenizer):
    expected = []
    for doc_id, text, *_ in table_rows(sample_dir, "documents"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            ",".join(map(str, ids)),
            library_tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)

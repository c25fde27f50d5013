"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
import tokenizers

from halfstar.llm.bpe import DEFAULT_TOKENIZER, load_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case documents, plus duplicates of the first five and a null document."""
    return make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS[:5]), (None, None)],
    )

"""Byte-level BPE encoding and decoding with a tokenization automaton."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.automaton import TokenAutomaton
from halfstar.llm.presplit import find_word_starts
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.texts import to_valid_utf8, iter_block_slices, unpack_struct_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.string()})

# Each distinct word is encoded once per block, so larger blocks trade memory for speed.
ENCODING_BLOCK_BYTES = 2 << 20

# Bytes that map to themselves in vocabulary files; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Tokenizer:
    """A compiled BPE vocabulary. ``added_tokens`` are matched anywhere in a text."""

    automaton: TokenAutomaton
    added_tokens: tuple[bytes, ...]

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_texts(texts)
        starts = find_word_starts(text_bytes, self.added_tokens)
        words = RaggedArray(
            text_bytes.values, np.append(starts, len(text_bytes.values))
        )
        dict_encoded = words.to_binary().dictionary_encode()
        tokens = self.automaton.encode(RaggedArray.of_texts(dict_encoded.dictionary))
        word_tokens = tokens.take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(starts, text_bytes.offsets)],
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        valid_idx = np.flatnonzero(
            (ids.values >= 0) & (ids.values < len(self.automaton.labels))
        )
        tokens = RaggedArray(
            ids.values[valid_idx].astype(np.int32),
            np.searchsorted(valid_idx, ids.offsets),
        )
        texts = [
            row.tobytes().decode(errors="replace")
            for row in self.automaton.decode(tokens)
        ]
        return pa.array(texts, pa.string())


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in the ``tokenizers`` library's JSON format.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. The file is read only on
    the driver. Its truncation, padding and post-processing settings are ignored, and any other
    setting that would change the token ids raises ``ValueError``.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = config["model"]["vocab"]
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    unicode_to_byte = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 0x100)
    )
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    labels = added_tokens | {
        token_id: token_text.translate(unicode_to_byte).encode("latin-1")
        for token_text, token_id in vocabulary.items()
        if token_id not in added_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    automaton = TokenAutomaton(
        labels=[labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
        atoms=[
            *(vocabulary[chr(code_point)] for code_point in unicode_to_byte),
            *added_tokens,
        ],
        merges=[(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
    )
    return Tokenizer(automaton, tuple(added_tokens.values()))


def with_token_ids(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the full text's token ids, empty for a null or empty text.

    Runs in time linear in the text length, even if the text is a single long word.
    """
    ids = map_encoding_blocks(
        lambda texts: tokenizer.encode(texts).to_lists(), TOKEN_IDS_TYPE, text_col
    )
    return docs.withColumn("ids", ids)


def with_decoded_text(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ids, including added tokens.

    A null array decodes to an empty string, and null and unknown ids are skipped. Invalid UTF-8,
    such as at the end of a truncated sequence, is replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(RaggedArray.of_lists(id_lists))

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def with_round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add the ``ids`` and ``decoded`` columns in a single pass.

    Equivalent to :func:`with_token_ids` followed by :func:`with_decoded_text`.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        columns = [ids.to_lists(), tokenizer.decode(ids)]
        return pa.StructArray.from_arrays(columns, fields=list(ROUND_TRIP_TYPE))

    result = map_encoding_blocks(round_trip, ROUND_TRIP_TYPE, text_col)
    return docs.withColumns(unpack_struct_fields(result, ROUND_TRIP_TYPE))


def map_encoding_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text_col: str
) -> Column:
    """Apply ``func`` to blocks of texts, yielding each result immediately to limit memory use."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_block_slices(texts, ENCODING_BLOCK_BYTES):
                yield func(texts[block_slice])

    return F.arrow_udf(apply, from_arrow_type(return_type))(to_valid_utf8(text_col))


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in settings["added_tokens"] for name in token_options
        )
    )

"""Vectorized text utilities: size-bounded blocks, tokenization and word hashing."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.ragged import RaggedArray, concat_ranges

BLOCK_BYTES = 1 << 20
# Fixed per-row cost added to the text size, so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def select_id_and_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), to_valid_utf8(text).alias("text")
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes``. An oversized text gets its own slice."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        dtype=np.int64,
    )
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + block_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], result_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column block by block, treating nulls as empty strings.

    A task's working memory scales with the block size or the longest text, not the batch size.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[block].fill_null("")) for block in iter_block_slices(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(to_valid_utf8(text))


def unpack_struct_fields(
    struct: Column, struct_type: pa.StructType
) -> dict[str, Column]:
    """Return a struct's fields as a name-to-column mapping for ``withColumns``."""
    return {field.name: struct[field.name] for field in struct_type}


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def find_words(
    texts: RaggedArray, word_byte_table: bytes
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets, grouped by text, and lengths of maximal runs of word bytes."""
    is_word_byte = np.frombuffer(
        texts.values.tobytes().translate(word_byte_table), bool
    )
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    lengths = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_words(texts: pa.Array, word_byte_table: bytes) -> RaggedArray:
    """Return a 64-bit hash for each word of each text, after ASCII lowercasing."""
    lowercased = RaggedArray.of_texts(pc.ascii_lower(texts))
    starts, lengths = find_words(lowercased, word_byte_table)
    return RaggedArray(
        hash_spans(lowercased.values, starts.values, lengths), starts.offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte span, processed in 8-byte chunks."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    chunks = read_bytes(
        data,
        np.repeat(starts, chunk_counts) + chunk_offsets,
        np.repeat(lengths, chunk_counts) - chunk_offsets,
    )
    mixed = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA)
    return mix64(
        RaggedArray.of_lengths(mixed, chunk_counts).reduce(np.add, 0)
        + lengths.view(np.uint64)
    )


def read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read ``lengths`` bytes (at least 1, capped at 8) at each start as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    return sliding_view[starts] << unused_bits >> unused_bits


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)

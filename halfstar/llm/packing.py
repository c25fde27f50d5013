"""Pack tokenized documents into training sequences with little padding and no unnecessary splits."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.bin_search import best_fit_decreasing, improve_packing
from halfstar.llm.bpe import Tokenizer, map_encoding_blocks
from halfstar.llm.ragged import RaggedArray, concat_ranges
from halfstar.sources.workspace import materialize_with_metrics

SEQUENCE_LENGTH = 1_024
END_OF_DOCUMENT_ID = 2
PIECES_PER_GROUP = 32_768
PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "tokens": pa.binary(),
    }
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int = END_OF_DOCUMENT_ID,
    sequence_length: int = SEQUENCE_LENGTH,
    text: str = "text",
    doc_id: str = "doc_id",
    token_bytes: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``sequence_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``tokens``, the token IDs
    as little-endian unsigned integers of ``token_bytes`` each. Every piece after a document's first
    fills a whole sequence. A null or empty text yields one piece containing only ``end_id``, and
    duplicate rows yield duplicate pieces.
    """
    if max(end_id + 1, len(tokenizer.automaton.labels)) > 256**token_bytes:
        raise ValueError(
            f"the ids of this vocabulary do not fit in {token_bytes} bytes"
        )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
            f"<u{token_bytes}"
        )
        n_full, first_lengths = np.divmod(encoded.lengths, sequence_length)
        piece_indices = RaggedArray.of_lengths(concat_ranges(0, n_full + 1), n_full + 1)
        ends = (
            first_lengths[piece_indices.owners()]
            + 1
            + piece_indices.values * sequence_length
        )
        lengths = np.minimum(ends, sequence_length)
        tokens = (
            RaggedArray.of_lengths(token_ids, lengths).to_binary().cast(pa.binary())
        )
        columns = [
            piece_indices.values.astype(np.int32),
            ends - lengths,
            lengths,
            tokens,
        ]
        pieces = pa.StructArray.from_arrays(columns, fields=list(PIECE_TYPE))
        return pa.ListArray.from_arrays(piece_indices.offsets, pieces)

    pieces = map_encoding_blocks(tokenize_and_split, pa.list_(PIECE_TYPE), text)
    return docs.select(F.col(doc_id).alias("doc_id"), F.inline_outer(pieces))


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    A full-length piece gets its own sequence, with a negative ID, without being shuffled. The rest
    are hash-partitioned evenly into one group per ``pieces_per_group`` pieces, so each group has
    the length distribution of the whole corpus, and each group is bin-packed independently by local
    search. Offsets are contiguous from 0. Other columns are passed through, and duplicate rows are
    packed like any others. A length outside 1 to ``sequence_length`` raises an error.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = group["length"].to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= sequence_length:
            raise ValueError(f"pieces must have 1 to {sequence_length} tokens")
        bins = improve_packing(
            best_fit_decreasing(lengths.tolist(), sequence_length), sequence_length
        )
        slots = RaggedArray.of_lengths(
            np.concatenate(bins), [len(items) for items in bins]
        )
        prefix_sums = np.cumsum(slots.values) - slots.values
        by_length = np.argsort(slots.values, kind="stable")
        bin_indices = slots.owners()[by_length]
        offsets = prefix_sums[by_length] - prefix_sums[slots.starts[bin_indices]]
        sequence_ids = group["sequence_id"].to_numpy() + bin_indices
        group = group.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return group.append_column("offset", [offsets])

    materialized, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), n="count(*)"
    )
    n_groups = max(1, math.ceil(metrics["n"] / pieces_per_group))
    # The materialized row index distinguishes duplicate rows and is stable across task retries.
    row_index = materialized.metadataColumn("_metadata").row_index
    group_id = F.pmod(F.xxhash64("doc_id", row_index), F.lit(n_groups))
    schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    is_full = F.col("length").eqNullSafe(sequence_length)
    full_pieces = materialized.where(is_full).selectExpr(
        "*", "-1 - monotonically_increasing_id()", "0L"
    )
    partial_pieces = materialized.where(~is_full).withColumn(
        "sequence_id", F.shiftleft(group_id, 32)
    )
    return (
        partial_pieces.groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
        .union(full_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["tokens"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )

"""Near-duplicate detection with SimHash (Charikar, 2002) and a binary trie self-join.

Texts are read once, and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated
before the search, so any number of exact duplicates maps to a single trie leaf.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.hamming_trie import N_BITS, Tries, compute_block_ends
from halfstar.llm.ragged import RaggedArray, concat_ranges
from halfstar.llm.shingles import WORD_BYTES
from halfstar.llm.texts import find_words, select_id_and_text, map_text_blocks
from halfstar.operators.joins import lookup
from halfstar.session import get_shuffle_partitions
from halfstar.sources.workspace import materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's ``xxhash64``, so the fingerprints can be reproduced in SQL.
HASH_SEED = 42

LEAVES_PER_PIECE = 1 << 16
LEAF_BATCH_SIZE = 1 << 18
# Small enough that the per-bit counts of a batch fit in uint16.
SHINGLE_BATCH_SIZE = 1 << 13


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a BIGINT: the bits set in over half of its XXH64 shingle hashes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Each shingle is its words
    joined by spaces, and is weighted by frequency. A text with fewer than ``shingle_words`` words
    produces one shingle. A text that is null or has no words has fingerprint 0.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64(), text
    )


def cluster_by_simhash(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    piece_leaves: int = LEAVES_PER_PIECE,
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``). The
    search is exact, so no matching pair is missed.

    Null and empty texts have fingerprint 0 and are clustered like any other text. Duplicate rows
    get the same result, and rows that share only an id are clustered by their own texts. Rows with
    a null id are clustered but cannot supply the ``component_id``, so it is null for a cluster of
    only such rows. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        select_id_and_text(docs, doc_id, text).select("doc_id", fingerprint)
    )
    with scratch_scope(docs.sparkSession) as retain:
        components = retain(
            _find_duplicate_components(hashed_docs, max_distance, piece_leaves)
        )
    return (
        lookup(hashed_docs, components, "fingerprint")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    piece_leaves: int = LEAVES_PER_PIECE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The input must be materialized and have distinct ``fingerprint`` values.

    The top levels of the tries are joined in Spark. The sorted leaves under each first-block prefix
    are split into pieces of at most ``piece_leaves``, regardless of skew, and pieces are paired
    into tiles when their constant bits are within the distance budget. A task then traverses each
    tile down to the leaves and emits at most one edge per leaf.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"the distance must lie from 0 to {N_BITS - 1}, not {max_distance}"
        )
    depths = compute_block_ends(max_distance)
    pieces = materialize(_partition_leaves(fingerprints, depths, piece_leaves))
    tile_keys = ["turn", "root", "tile"]
    tiles = (
        _find_candidate_piece_pairs(pieces, depths)
        .join(pieces, ["turn", "root", "piece"])
        .repartition(get_shuffle_partitions(pieces.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list("paths").alias("pieces"),
            F.sum(F.size("paths")).alias("n_leaves"),
        )
        .select("turn", "pieces", "n_leaves")
    )
    join_tiles = partial(_join_tiles, max_distance=max_distance)
    return tiles.mapInArrow(join_tiles, "one BIGINT, other BIGINT")


def _find_duplicate_components(
    hashed_docs: DataFrame, max_distance: int, piece_leaves: int
) -> DataFrame:
    """Return the ``component_id`` of each ``fingerprint`` that has exact or near duplicates."""
    distinct_df = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_hamming_links(distinct_df, max_distance, piece_leaves)
    )
    assignments = components.selectExpr(
        "doc_id AS fingerprint", "component_id AS leader"
    )
    linked = assignments.union(
        assignments.select("leader").distinct().select("leader", "leader")
    )
    members = materialize(
        distinct_df.join(linked, "fingerprint", "left")
        .where("n_rows > 1 OR leader IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(leader, fingerprint) AS leader"
        )
    )
    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(members, component_ids, "leader").select(
        "fingerprint", "component_id"
    )


def _partition_leaves(
    fingerprints: DataFrame, depths: list[int], piece_leaves: int
) -> DataFrame:
    """Split sorted leaves into pieces, with the AND (``all``) and OR (``any``) of their paths."""
    rotate_expr = f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {N_BITS} - turn)"
    return (
        fingerprints.withColumn("turn", F.explode(F.lit([0, *depths[:-1]])))
        .selectExpr("turn", f"{rotate_expr} AS path")
        .repartitionByRange("turn", "path")
        .sortWithinPartitions("turn", "path")
        .withColumn(
            "piece", F.expr(f"monotonically_increasing_id() div {piece_leaves}")
        )
        .groupBy(
            "turn",
            F.shiftrightunsigned("path", N_BITS - depths[0]).alias("root"),
            "piece",
        )
        .agg(
            F.bit_and("path").alias("all"),
            F.bit_or("path").alias("any"),
            F.sort_array(F.collect_list("path")).alias("paths"),
        )
    )


def _find_candidate_piece_pairs(pieces: DataFrame, depths: list[int]) -> DataFrame:
    """Return one row per ``piece`` (one or two) of each ``tile`` that may contain a match."""
    mismatched_bits = "(one.all & ~other.any) | (other.all & ~one.any)"
    within_budget = " AND ".join(
        f"bit_count(shiftrightunsigned({mismatched_bits}, {N_BITS - depth})) <= {budget}"
        for budget, depth in enumerate(depths)
    )
    return (
        pieces.alias("one")
        .join(pieces.alias("other"), ["turn", "root"])
        .where(f"one.piece <= other.piece AND {within_budget}")
        .selectExpr(
            "turn", "root", "array_distinct(array(one.piece, other.piece)) AS tile"
        )
        .withColumn("piece", F.explode("tile"))
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_leaves"].to_numpy()) // LEAF_BATCH_SIZE
        _, starts = np.unique(chunk_ids, return_index=True)
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield _tile_links(batch[start:stop], max_distance)


def _tile_links(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    signed_pieces = RaggedArray.of_lists(tiles["pieces"].flatten())
    pieces = RaggedArray(signed_pieces.values.view(np.uint64), signed_pieces.offsets)
    tile_ids = pc.list_parent_indices(tiles["pieces"]).to_numpy()
    tile_ids = tile_ids - tile_ids[0]
    is_self_join = np.bincount(tile_ids)[tile_ids] == 1

    tries = Tries.build(pieces)
    piece_ids = pieces.owners()
    root_pairs = tries.roots[~is_self_join].reshape(-1, 2).T
    labels = tries.join(
        np.hstack([tries.siblings(is_self_join[piece_ids]), root_pairs]), max_distance
    )

    rotations = tiles["turn"].to_numpy().astype(np.uint64)[tile_ids[piece_ids]]
    fingerprints = (
        pieces.values >> rotations | pieces.values << (N_BITS - rotations)
    ).view(np.int64)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch(
        {"one": fingerprints[linked], "other": fingerprints[labels[linked]]}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    buffer, starts, ends = _find_shingle_spans(texts, shingle_words)
    bit_counts = np.zeros((len(texts), N_BITS), np.int64)
    for offset in range(0, len(ends), SHINGLE_BATCH_SIZE):
        batch = starts.between(offset, offset + SHINGLE_BATCH_SIZE)
        spans = map(
            slice,
            batch.values.tolist(),
            ends[offset : offset + SHINGLE_BATCH_SIZE].tolist(),
        )
        digests = map(
            xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, "<u8", len(batch.values))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, N_BITS
        )
        nonempty_rows = np.flatnonzero(batch.lengths)
        bit_counts[nonempty_rows] += np.add.reduceat(
            bits, batch.starts[nonempty_rows], dtype=np.uint16
        )
    is_set = 2 * bit_counts > starts.lengths[:, np.newaxis]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _find_shingle_spans(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, RaggedArray, np.ndarray]:
    """Return a buffer of space-terminated words and each text's shingle starts and ends in it."""
    lowered = RaggedArray.of_texts(pc.ascii_lower(texts))
    words, lengths = find_words(lowered, WORD_BYTES)
    word_data = lowered.values[
        np.frombuffer(lowered.values.tobytes().translate(WORD_BYTES), bool)
    ]
    buffer = np.insert(word_data, np.cumsum(lengths), ord(" "))
    word_offsets = np.concatenate([[0], np.cumsum(lengths + 1)])

    widths = np.minimum(words.lengths, shingle_words)
    counts = words.lengths - widths + (words.lengths > 0)
    start_indices = concat_ranges(words.starts, counts)
    ends = word_offsets[start_indices + np.repeat(widths, counts)] - 1
    return (
        buffer.tobytes(),
        RaggedArray.of_lengths(word_offsets[start_indices], counts),
        ends,
    )

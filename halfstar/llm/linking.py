"""Cluster similar documents: MinHash LSH generates candidates and full shingle sets verify them.

The connected components are the same as those from an all-pairs comparison within every LSH
bucket, but those pairs are never materialized:

1. Documents with identical shingle sets are deduplicated by digest, leaving one representative.
2. Each remaining bucket member is compared with at most two candidates. This connects nearly all
   groups of duplicates, however large, at a cost linear in their size.
3. Skewed buckets with many components, such as pages generated from one template, are replaced by
   buckets keyed on their members' rarest shingles (prefix filtering). Similar sets always share
   one of these.
4. Buckets that still span several components are split into tiles of bounded size, in which members
   of different components are compared. A tile emits fewer edges than it has members.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.key_filter import join_sparse
from halfstar.llm.minhash import Banding, MinHash
from halfstar.llm.ragged import RaggedArray
from halfstar.llm.shingles import (
    is_similar,
    may_be_similar,
    compute_parity_sketches,
    compute_shingle_sets,
)
from halfstar.llm.texts import unpack_struct_fields, map_text_blocks
from halfstar.operators.joins import lookup
from halfstar.operators.vectors import matrix_to_lists
from halfstar.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

HASHES_TYPE = pa.list_(pa.int64())
SUMMARY_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": HASHES_TYPE}
)
SHINGLE_SET_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "sketch": pa.binary(), "shingles": HASHES_TYPE}
)
LINK_SCHEMA = "doc_id BIGINT, partner BIGINT"
DIGEST_BYTES = 16

# A document's weight is its shingle count plus this overhead, so a block holds about a thousand
# short documents or a million shingles.
DOCUMENT_WEIGHT = 1 << 10
BLOCK_WEIGHT = 1 << 20
# A bucket is skewed if the members outside its largest component fill more blocks than this.
CROWDED_BLOCKS = 2


def cluster_by_similarity(
    texts: DataFrame,
    minhash: MinHash,
    banding: Banding,
    shingle_words: int,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row."""
    with scratch_scope(texts.sparkSession) as keep:
        summaries = materialize(
            _compute_summaries(texts, minhash, banding, shingle_words)
        )
        eligible_docs = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = materialize(
            eligible_docs.groupBy(*SUMMARY_TYPE.names).agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
            )
        )
        duplicate_groups = representatives.where("n_rows > 1").selectExpr(
            "digest", "doc_id AS partner"
        )
        duplicate_edges = eligible_docs.join(duplicate_groups, "digest").select(
            "doc_id", "partner"
        )

        members = materialize(_get_bucket_members(representatives, block_weight))
        candidates = join_sparse(
            texts, members.select("doc_id").distinct(), "doc_id"
        ).distinct()
        sets = materialize(_compute_shingle_sets(candidates, shingle_words))
        sketched_members = members.join(sets.drop("shingles"), "doc_id")

        components = connected_components(
            duplicate_edges.union(
                _likely_links(sketched_members, sets, banding.percent)
            )
        )
        labeled_members = materialize(
            _with_component_id(sketched_members.drop("n_blocks"), components)
        )
        tiles = _build_candidate_tiles(
            labeled_members, sets, banding.percent, block_weight
        )
        components = connected_components(
            components.union(_tile_links(tiles, sets, banding.percent))
        )
        return keep(
            _with_component_id(summaries.select("doc_id", "n_shingles"), components)
        )


def _compute_summaries(
    texts: DataFrame, minhash: MinHash, banding: Banding, shingle_words: int
) -> DataFrame:
    def summarize_block(block: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(block, shingle_words)
        digests = [sha256(shingles).digest()[:DIGEST_BYTES] for shingles in sets]
        buckets = matrix_to_lists(banding.buckets(minhash.signatures(sets)))
        return pa.StructArray.from_arrays(
            [sets.lengths, digests, buckets], fields=list(SUMMARY_TYPE)
        )

    return texts.withColumns(
        unpack_struct_fields(
            map_text_blocks(summarize_block, SUMMARY_TYPE, "text"), SUMMARY_TYPE
        )
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(block, shingle_words)
        shingles = RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()
        columns = [sets.lengths, compute_parity_sketches(sets), shingles]
        return pa.StructArray.from_arrays(columns, fields=list(SHINGLE_SET_TYPE))

    return texts.withColumns(
        unpack_struct_fields(
            map_text_blocks(shingle_block, SHINGLE_SET_TYPE, "text"), SHINGLE_SET_TYPE
        )
    ).drop("text")


def _get_bucket_members(representatives: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical members."""
    entries = representatives.withColumn("bucket", F.explode("buckets"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("digest")).alias("roster"),
            _total_weight(),
        )
        .where("n > 1")
        .groupBy("roster", "weight")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("weight") / block_weight).alias("n_blocks"))
    )
    return join_sparse(
        entries.select("bucket", "doc_id"), materialize(shared_buckets), "bucket"
    )


def _likely_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return verified edges from each member to the min and max candidate IDs from its blocks."""
    blocks = members.withColumn("block", _assign_block("n_blocks")).groupBy(
        "bucket", "block"
    )
    candidate_pairs = (
        blocks.applyInArrow(
            lambda block: _find_first_candidates(percent, block), LINK_SCHEMA
        )
        .groupBy("doc_id")
        .agg(F.explode(F.array(F.min("partner"), F.max("partner"))).alias("partner"))
        .selectExpr(
            "greatest(doc_id, partner) AS doc_id", "least(doc_id, partner) AS partner"
        )
        .distinct()
    )
    intersection_size = F.size(F.array_intersect("shingles", "partner_shingles")).cast(
        "long"
    )
    return (
        candidate_pairs.join(sets.drop("sketch"), "doc_id")
        .join(
            sets.drop("sketch").toDF("partner", "n_partner", "partner_shingles"),
            "partner",
        )
        .where(
            (100 + percent) * intersection_size
            >= percent * (F.col("n_shingles") + F.col("n_partner"))
        )
        .select("doc_id", "partner")
    )


def _build_candidate_tiles(
    members: DataFrame, sets: DataFrame, percent: int, block_weight: int
) -> DataFrame:
    """Build tiles that cover every edge between the components of the materialized ``members``."""
    is_skewed = f"n_minor > {CROWDED_BLOCKS}"
    mixed, metrics = materialize_with_metrics(
        _find_mixed_buckets(members, block_weight), n_crowded=f"count_if({is_skewed})"
    )
    tiles = _replicate_to_tiles(members, mixed.where(f"NOT {is_skewed}"))
    if not metrics["n_crowded"]:
        return tiles
    skewed_members = join_sparse(members, mixed.where(is_skewed), "bucket").select(
        "doc_id", "component_id"
    )
    skewed_sets = materialize(sets.join(skewed_members.distinct(), "doc_id"))
    rebucketed = _get_bucket_members(
        materialize(_build_prefix_filter_buckets(skewed_sets, percent)), block_weight
    )
    prefix_members = materialize(
        rebucketed.join(skewed_sets.drop("shingles"), "doc_id")
    )
    return tiles.union(
        _replicate_to_tiles(
            prefix_members,
            materialize(_find_mixed_buckets(prefix_members, block_weight)),
        )
    )


def _build_prefix_filter_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Use each set's rarest shingles as its ``buckets``, enough that any similar set shares one.

    Under a global shingle ordering, the first shingle shared by two similar sets is in both of
    their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Shingles that occur only once count toward
    the prefix length but need no bucket.
    """
    keys = ["doc_id", "n_shingles", "digest"]
    sets_with_digest = sets.withColumn("digest", F.xxhash64("doc_id", "shingles"))
    entries = sets_with_digest.select(*keys, F.explode("shingles").alias("shingle"))
    repeated_shingles = materialize(
        entries.groupBy("shingle").count().where("count > 1")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    suffix_length = F.expr(f"({percent} * n_shingles - 1) div 100")
    prefix_length = F.greatest(F.count("*") - suffix_length, F.lit(0)).cast("int")
    shared_entries = lookup(entries, repeated_shingles, "shingle").where(
        "count IS NOT NULL"
    )
    return shared_entries.groupBy(*keys).agg(
        F.slice(by_rarity, 1, prefix_length).alias("buckets")
    )


def _find_mixed_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Find multi-component buckets, with the largest component and block counts for it and the rest."""
    largest = F.max(F.struct("weight", "component_id"))
    return (
        members.groupBy("bucket", "component_id")
        .agg(_total_weight())
        .groupBy("bucket")
        .agg(
            largest["component_id"].alias("major"),
            F.ceil(largest["weight"] / block_weight).alias("n_major"),
            F.ceil((F.sum("weight") - largest["weight"]) / block_weight).alias(
                "n_minor"
            ),
        )
        .where("n_minor > 0")
    )


def _replicate_to_tiles(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Replicate the members of the materialized ``mixed`` buckets to each ``tile`` (pair of blocks).

    A bucket's largest component gets its own blocks, which need not be compared with each other.
    """
    is_major = F.col("component_id") == F.col("major")
    n_minor = F.col("n_minor")
    block = F.when(is_major, n_minor + _assign_block("n_major")).otherwise(
        _assign_block("n_minor")
    )
    n_blocks_to_compare = F.when(is_major, n_minor).otherwise(
        n_minor + F.col("n_major")
    )
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return (
        join_sparse(members, mixed, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1)))
        .where("other != block")
        .select(tile.alias("tile"), "doc_id", "component_id", "n_shingles", "sketch")
    )


def _tile_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find edges between components, shuffling full sets only for rows that pass the sketch filter."""
    candidate_schema = tiles.select("tile", "doc_id", "component_id").schema
    get_candidate_mask = partial(_candidate_pair_mask, percent, "component_id")

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select(candidate_schema.names).filter(
            get_candidate_mask(tile).any(axis=1)
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        components = tile["component_id"].to_numpy().copy()
        shingles = RaggedArray.of_lists(tile["shingles"].combine_chunks())
        endpoints = []
        for row, is_candidate in enumerate(np.tril(get_candidate_mask(tile))):
            for other in np.flatnonzero(is_candidate & (components != components[row])):
                is_disconnected = components[other] != components[row]
                if is_disconnected and is_similar(
                    shingles.row(row), shingles.row(other), percent
                ):
                    components[components == components[other]] = components[row]
                    endpoints += [row, other]
        return pa.table(
            {"doc_id": ids[endpoints[::2]], "partner": ids[endpoints[1::2]]}
        )

    candidates = tiles.groupBy("tile").applyInArrow(filter_candidates, candidate_schema)
    return (
        candidates.join(sets, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_candidates, LINK_SCHEMA)
    )


def _find_first_candidates(percent: int, block: pa.Table) -> pa.Table:
    """Pair each member with the lowest other ID that passes the sketch filter."""
    ids = block["doc_id"].to_numpy()
    order = np.argsort(ids)
    candidate_mask = _candidate_pair_mask(percent, "doc_id", block)[:, order]
    rows = np.flatnonzero(candidate_mask.any(axis=1))
    return pa.table(
        {
            "doc_id": ids[rows],
            "partner": ids[order[candidate_mask.argmax(axis=1)[rows]]],
        }
    )


def _candidate_pair_mask(percent: int, apart_by: str, members: pa.Table) -> np.ndarray:
    labels = members[apart_by].to_numpy()
    sketches = members["sketch"]
    sketch_mask = may_be_similar(members["n_shingles"].to_numpy(), sketches, percent)
    return sketch_mask & (labels[:, None] != labels)


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(n_blocks_col))

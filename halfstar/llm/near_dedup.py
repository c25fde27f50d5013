"""Near-duplicate removal with circulant MinHash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.key_filter import split_by_key_filter
from halfstar.llm.linking import BLOCK_WEIGHT, cluster_by_similarity
from halfstar.llm.minhash import Banding, CirculantMinHash
from halfstar.llm.shingles import SHINGLE_WORDS
from halfstar.llm.texts import select_id_and_text
from halfstar.sources.workspace import materialize

MIN_SIMILARITY_PERCENT = 80


def cluster_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in the connected component) and ``kept`` (whether that is the row's own ID). Every edge is
    verified on the full shingle sets, and each is missed with probability at most one in a million.

    Texts that are null or have no words never match. Neither do rows with a null ID, which get a
    null ``component_id``. Rows with the same ID are in the same component, regardless of text.
    """
    banding = Banding(min_percent)
    texts = select_id_and_text(docs, doc_id, text)
    minhash = CirculantMinHash(banding.n_hashes)
    components = cluster_by_similarity(
        texts, minhash, banding, shingle_words, block_weight
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the documents that :func:`cluster_near_duplicates` marks ``kept``, with all columns.

    Rows with the same ID and text are deduplicated. Most unique documents are not shuffled.
    """
    components = cluster_near_duplicates(docs, min_percent, shingle_words, text, doc_id)
    id_col = F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id")
    affected_ids = materialize(
        components.groupBy(id_col, "kept").count().where("NOT kept OR count > 1")
    )
    candidates, unaffected_docs = split_by_key_filter(
        docs, doc_id, affected_ids.select("doc_id")
    )
    ids_to_drop = affected_ids.where("NOT kept").select(F.col("doc_id").alias(doc_id))
    return unaffected_docs.unionByName(
        candidates.join(ids_to_drop, doc_id, "anti").dropDuplicates([doc_id, text])
    )

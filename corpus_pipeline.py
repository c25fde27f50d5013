"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is checkpointed as Parquet in ``spark.checkpoint.dir`` before the next stage starts and
deleted when that stage finishes, so at most two copies of the corpus are stored at a time.

Null and empty texts pass the toxicity filter but have no language, so the second stage drops them;
later stages keep any they receive. The third stage deduplicates identical rows. Nulls in other
columns and extra columns pass through to the last stage, and empty input gives empty output. No
stage truncates very long texts or words.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bpe import load_tokenizer
from halfstar.llm.language import fit_language_model, filter_identified_language
from halfstar.llm.near_dedup import drop_near_duplicates
from halfstar.llm.packing import split_into_pieces, pack_pieces
from halfstar.llm.pii import redact_pii
from halfstar.llm.tables import read_documents, read_labels, configure_arrow_batch_size
from halfstar.llm.toxicity import drop_toxic, fit_toxicity
from halfstar.sources.workspace import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir)))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    configure_arrow_batch_size(spark)
    return filter_identified_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, min_percent=80, shingle_words=5)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    configure_arrow_batch_size(spark)
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into training sequences."""
    configure_arrow_batch_size(spark)
    return pack_pieces(split_into_pieces(docs, load_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_pipeline_stages(len(STAGES), spark, sf_dir)


def _run_pipeline_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages.

    Each stage's input is built inside that stage's scratch scope, so only its output is retained.
    """
    if n_stages == 0:
        return read_documents(spark, sf_dir)
    _, stage = STAGES[n_stages - 1]
    with scratch_scope(spark) as checkpoint:
        return checkpoint(
            stage(spark, _run_pipeline_stages(n_stages - 1, spark, sf_dir), sf_dir)
        )

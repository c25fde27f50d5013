"""Readers for the corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import get_table_path

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch is buffered several times off-heap, so Spark's default costs a few hundred megabytes
    per executor. The setting is not restored, because the returned plans are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, with small Arrow batches."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` (0 or 1) for the annotated documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))

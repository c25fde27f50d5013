"""SparkSession setup and utilities."""

import gc
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8
OBSERVATION_TIMEOUT_SECONDS = 60


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession for the CLI or tests.

    Jobs can run in any session and leave its configuration unchanged.
    """
    builder = SparkSession.builder.appName("halfstar")
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A study runs hundreds of short stages; caching generated code keeps it JIT-compiled.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Jobs hash and parse every row, so even files of a few MB benefit from multiple tasks.
        "spark.sql.files.openCostInBytes": "1m",
        **(conf or {}),
    }
    return builder.config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark will not coalesce automatically.

    Uses the session setting if set, otherwise the default parallelism (one task per core).
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark only detects them during GC, which may run rarely on a mostly idle JVM.
    """
    gc.collect()
    spark._jvm.System.gc()


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored data."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with its exact size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return the observed DataFrame and a function that fetches its metrics after it is written.

    Metrics are collected during the write and delivered through Spark's listener bus. If a busy
    bus drops them, they are computed with a separate query.
    """
    observation, metrics = Observation(), {}

    def get_metrics() -> dict[str, Any]:
        thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
        thread.start()
        thread.join(OBSERVATION_TIMEOUT_SECONDS)
        return metrics or df.agg(*aggregates).first().asDict()

    return df.observe(observation, *aggregates), get_metrics


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

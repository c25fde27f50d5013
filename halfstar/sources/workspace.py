"""Intermediate tables and default output folders under the cluster's checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import run_concurrently, observe_metrics
from halfstar.sources.folder import OutputFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[OutputFolder | None] = ContextVar("open_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root path of the storage shared by all executors.

    Only a local-mode session may fall back to a local temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_root()


def resolve_output_folder(
    spark: SparkSession, path: str | None, *purpose: object
) -> OutputFolder:
    """Return the folder at ``path``, or a new one under the shared root if ``path`` is None.

    Passing a ``purpose``, such as a job's name and inputs, reserves ``path`` for that purpose.
    """
    if path is None:
        return OutputFolder(spark, get_shared_root(spark)).new_subfolder(
            "halfstar-output"
        )
    return (
        OutputFolder(spark, path).claim(*purpose)
        if purpose
        else OutputFolder(spark, path)
    )


def materialize(table: DataFrame, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    The copy survives executor loss, truncates the lineage, and has accurate size statistics,
    which determine whether a later join can broadcast it. It is retained until the enclosing
    :func:`scratch_scope` exits, or otherwise until the application ends. Filters on
    ``partition_by`` columns use partition pruning; those columns move to the end of the schema.
    """
    return _write_to_scratch(
        _get_current_scratch(table.sparkSession), table, *partition_by
    )


def materialize_with_metrics(
    table: DataFrame,
    *partition_by: str,
    store: Callable[..., DataFrame] = materialize,
    **figures: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named SQL aggregates in the same pass."""
    aggregates = [F.expr(expr).alias(name) for name, expr in figures.items()]
    observed_df, get_metrics = observe_metrics(table, *aggregates)
    return store(observed_df, *partition_by), get_metrics()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block when it exits.

    Yields a function that materializes a result in the parent scope, so it outlives the block.
    """
    parent_folder = _get_current_scratch(spark)
    with parent_folder.temporary_subfolder("scope") as scope_folder:
        token = _active_scope.set(scope_folder)
        try:
            yield partial(_write_to_scratch, parent_folder)
        finally:
            _active_scope.reset(token)


@contextmanager
def scratch_shelf(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a folder that is deleted on exit.

    Unlike :func:`scratch_scope`, these contexts may exit in any order, so a loop can delete one
    iteration's tables as soon as the next iteration has materialized its own.
    """
    with _get_current_scratch(spark).temporary_subfolder("shelf") as temp_folder:
        yield partial(_write_to_scratch, temp_folder)


def create_scratch_folder(spark: SparkSession) -> OutputFolder:
    """Create a folder with the same lifetime as tables materialized in the current scope."""
    return _get_current_scratch(spark).new_subfolder("folder")


def _write_to_scratch(
    scratch: OutputFolder, table: DataFrame, *partition_by: str
) -> DataFrame:
    path = scratch.new_subfolder("table").path
    table.write.mode("append").parquet(path, partitionBy=list(partition_by))
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _get_current_scratch(spark: SparkSession) -> OutputFolder:
    return _active_scope.get() or _get_session_scratch(spark, get_shared_root(spark))


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="halfstar-")).as_uri()


@cache
def _get_session_scratch(spark: SparkSession, root: str) -> OutputFolder:
    return OutputFolder(spark, root).new_subfolder("halfstar-scratch", until_exit=True)

"""Distributed file listing: executors build and process a DataFrame of the files under a folder.

File names are never collected to the driver. New and changed files are detected with joins, and
each task opens the files in its partition. The exception is Hadoop-only file systems, such as
``viewfs``, where the listing comes from Spark's own file index and omits empty files.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.ordering import with_position
from halfstar.sources.folder import OutputFolder
from halfstar.sources.storage import Storage, supports_range_reads, iter_records
from halfstar.sources.workspace import materialize_with_metrics

# Path relative to the folder, size in bytes, and modification time in epoch nanoseconds.
FILE_SCHEMA = "file_name STRING, size BIGINT, modified BIGINT"

# After listing this many folders, a task returns the pending ones to be redistributed.
FOLDERS_PER_TASK = 256
# Target bytes read per task, and the estimated cost of opening a file, in bytes.
TASK_BYTES = 32 << 20
OPEN_COST_BYTES = 16 << 10

# Names that Spark's built-in readers skip: hidden files, marker files and in-progress copies.
HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)

# Hadoop uses its own framing for LZ4 and Snappy, which only Spark's readers can decode.
FRAMED_FILE_GLOB = "*.{lz4,snappy}"
IS_FRAMED = "file_name LIKE ANY ('%.lz4', '%.snappy')"

_SUMMARY_AGGREGATES = {
    "n_files": "count(size)",
    "n_framed": f"count_if(size > 0 AND {IS_FRAMED})",
    "n_bytes": "coalesce(sum(size), 0)",
    "checksum": "coalesce(sum(CAST(nvl2(size, xxhash64(file_name, size, modified), 0)"
    " AS DECIMAL(28, 0))), 0)",
}


@dataclass(frozen=True)
class FileListing:
    """A materialized listing of the ``files`` under ``uri``, with summary metrics."""

    uri: str
    files: DataFrame
    n_files: int
    n_framed: int
    n_bytes: int
    checksum: int

    @property
    def fingerprint(self) -> str:
        """A short string that changes when a file is added, modified or removed."""
        return f"{self.n_files} files, {self.n_bytes} bytes, {int(self.checksum) % 2**64:016x}"

    def narrowed(self, files: DataFrame) -> Self:
        """Return a new listing for a subset of these files."""
        subset_df, totals = materialize_with_metrics(
            files.select(*self.files.columns), **_SUMMARY_AGGREGATES
        )
        return type(self)(self.uri, subset_df, **totals)

    def in_batches(self, files_per_batch: int, bytes_per_batch: int) -> Iterator[Self]:
        """Yield equal-count batches in file name order, sized to meet both limits on average."""
        n_batches = math.ceil(
            max(self.n_files / files_per_batch, self.n_bytes / bytes_per_batch)
        )
        if n_batches == 1:
            yield self
        elif n_batches > 1:
            indexed_df = with_position(self.files, ["file_name"], "position")
            batch_size = math.ceil(self.n_files / n_batches)
            for start in range(0, self.n_files, batch_size):
                is_in_batch = F.col("position").between(start, start + batch_size - 1)
                yield self.narrowed(indexed_df.where(is_in_batch))


def list_files(spark: SparkSession, path: str) -> FileListing:
    """Recursively list the non-hidden files under a folder, or list a single file.

    Each pass traverses, in parallel, the folders left pending by the previous one. A small tree
    takes one pass, and a tree with millions of folders takes a few.
    """
    location = OutputFolder(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{path} does not exist")
    uri, start = (
        location.uri().rsplit("/", 1) if location.is_file() else (location.uri(), "")
    )
    if not supports_range_reads(uri):
        files_df, totals = materialize_with_metrics(
            list_indexed_files(spark, uri, start), **_SUMMARY_AGGREGATES
        )
        return FileListing(uri, files_df, **totals)
    walk = partial(_walk, uri=uri)
    pending_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(unquote(start)).alias("file_name")
    )
    file_dfs, totals, n_pending = [], Counter(), 1
    while n_pending:
        entries_df, metrics = materialize_with_metrics(
            pending_df.mapInArrow(walk, FILE_SCHEMA),
            n_unopened="count_if(size IS NULL)",
            **_SUMMARY_AGGREGATES,
        )
        n_pending = metrics.pop("n_unopened")
        file_dfs.append(entries_df.where("size IS NOT NULL"))
        totals.update(metrics)
        folders_df = entries_df.where("size IS NULL").select("file_name")
        pending_df = repartition_work(
            folders_df, n_pending, n_pending * TASK_BYTES // FOLDERS_PER_TASK
        )
    return FileListing(uri, reduce(DataFrame.union, file_dfs), **totals)


def scan_folder(
    spark: SparkSession, file_format: str, uri: str, start: str = "", names: str = "*"
) -> DataFrame:
    """Read files matching the ``names`` glob with Spark, adding ``file_name`` relative to ``uri``."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(f"{uri}/{start}"))
    df = spark.read.load(
        escaped_path, file_format, recursiveFileLookup=True, pathGlobFilter=names
    )
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    folder = unquote(urlsplit(uri).path).rstrip("/")
    return df.select(
        "*", "_metadata", F.substr(path, F.lit(len(folder) + 2)).alias("file_name")
    )


def list_indexed_files(spark: SparkSession, uri: str, start: str = "") -> DataFrame:
    """List the files at or under ``start`` using Spark's file index, without opening them."""
    return scan_folder(spark, "binaryFile", uri, start).selectExpr(
        "file_name",
        "length AS size",
        "1000 * unix_micros(modificationTime) AS modified",
    )


def repartition_work(work_df: DataFrame, n_rows: int, n_bytes: int) -> DataFrame:
    """Evenly repartition ``n_rows`` work items across enough tasks to read ``n_bytes`` in total."""
    n_partitions_by_size = math.ceil((n_bytes + n_rows * OPEN_COST_BYTES) / TASK_BYTES)
    parallelism = work_df.sparkSession.sparkContext.defaultParallelism
    return work_df.repartition(
        max(1, min(n_rows, max(n_partitions_by_size, parallelism)))
    )


def detect_file_changes(
    before: DataFrame, after: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``keys`` of changed files, with ``change`` as 'added', 'rewritten' or 'removed'.

    Both inputs have a content ``digest`` per file. If either digest is null, the file counts as
    rewritten when its size or modification time differs.
    """
    change_expr = """CASE
        WHEN old.size IS NULL THEN 'added'
        WHEN new.size IS NULL THEN 'removed'
        WHEN old.size != new.size
            OR coalesce(old.digest != new.digest, old.modified != new.modified) THEN 'rewritten'
        END AS change"""
    joined_df = before.alias("old").join(after.alias("new"), keys, "full")
    return joined_df.selectExpr(*keys, change_expr).dropna(subset="change")


def _walk(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Yield the files at or under the given paths, then any unvisited folders with a null size."""
    storage, pending_folders = Storage(uri), deque()

    def to_record_batch(entries: list[pyarrow.fs.FileInfo]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file_name": pa.array(
                    [storage.name_of(e) for e in entries], pa.string()
                ),
                "size": pa.array(
                    [e.size if e.is_file else None for e in entries], pa.int64()
                ),
                "modified": pa.array([e.mtime_ns for e in entries], pa.int64()),
            }
        )

    def visit_entries(entries: list[pyarrow.fs.FileInfo]) -> Iterator[pa.RecordBatch]:
        pending_folders.extend(
            e for e in entries if e.type == pyarrow.fs.FileType.Directory
        )
        if files := [e for e in entries if e.is_file]:
            yield to_record_batch(files)

    yield from visit_entries(
        [storage.entry(row["file_name"]) for row in iter_records(batches)]
    )
    for _ in range(len(pending_folders) + FOLDERS_PER_TASK):
        if not pending_folders:
            return
        children = storage.children(pending_folders.popleft())
        yield from visit_entries(
            [e for e in children if not HIDDEN_NAME_PATTERN.fullmatch(e.base_name)]
        )
    yield to_record_batch(list(pending_folders))

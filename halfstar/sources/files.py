"""Read raw text files, either a whole folder with Spark's reader or only the files in a listing.

Spark's reader needs the list of paths on the driver. Files in a listing are instead opened by the
tasks that process their rows. Both approaches return the same lines: they end at LF, CRLF or CR,
a leading byte order mark is stripped, and compression is inferred from the file extension.
"""

import codecs
import hashlib
import io
import math
import re
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import PurePosixPath
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.integrity import content_digest
from halfstar.operators.joins import lookup
from halfstar.sources.listing import (
    FRAMED_FILE_GLOB,
    IS_FRAMED,
    FileListing,
    list_indexed_files,
    scan_folder,
    repartition_work,
)
from halfstar.sources.storage import (
    Storage,
    StorageError,
    supports_range_reads,
    iter_line_blocks,
    iter_records,
    require_range_reads,
    split_lines,
)

RANGE_BYTES = 32 << 20

# Arrow codec for each file extension.
CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}
LINE_END = re.compile(rb"[\r\n]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at ``path`` into a ``line`` column, including blank lines."""
    return spark.read.schema("line STRING").text(str(path), recursiveFileLookup=True)


def compute_input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a digest of the names, sizes and modification times of the files Spark reads."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return content_digest(reader.load([str(path) for path in paths]).drop("content"))


def read_listed_lines(listing: FileListing) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line of the listed files.

    Large files are split across tasks, each reading the lines that start in its byte range.
    Compressed files are not splittable, so each is read by a single task. File systems and codecs
    that only Hadoop supports fall back to Spark's reader.
    """
    if not supports_range_reads(listing.uri):
        return _read_lines_with_spark(listing.files, listing.uri)
    read_ranges = partial(_read_ranges, uri=listing.uri)
    ranges_df = _ranges(listing).where(~F.expr(IS_FRAMED))
    lines_df = ranges_df.mapInArrow(read_ranges, "file_name STRING, line STRING")
    if not listing.n_framed:
        return lines_df
    return lines_df.union(
        _read_lines_with_spark(
            listing.files.where(IS_FRAMED), listing.uri, FRAMED_FILE_GLOB
        )
    )


def add_file_digests(listing: FileListing) -> DataFrame:
    """Return the listed files with a 64-bit content ``digest`` combined from per-range hashes."""
    require_range_reads(listing.uri, "files are compared by content")
    hash_ranges = partial(_hash_ranges, uri=listing.uri)
    ranges_df = _ranges(listing)
    hashed_df = ranges_df.mapInArrow(
        hash_ranges, f"{ranges_df.schema.toNullable().toDDL()}, digest BINARY"
    )
    file_digest = F.bit_xor(F.xxhash64("start", "digest")).alias("digest")
    return hashed_df.groupBy(*listing.files.columns).agg(file_digest)


def _read_lines_with_spark(files: DataFrame, uri: str, names: str = "*") -> DataFrame:
    """Read the listed files with Spark's reader, pruning files older than the oldest listed."""
    spark = files.sparkSession
    lines_df = scan_folder(spark, "text", uri, names=names)
    indexed_df = list_indexed_files(spark, uri)
    # Hadoop modification times have only millisecond precision.
    version_exprs = ("file_name", "size", "modified div 1000000")
    changed_df = (
        files.where("size > 0")
        .selectExpr(*version_exprs)
        .subtract(indexed_df.selectExpr(*version_exprs))
    )
    if file := changed_df.first():
        raise StorageError(f"{file.file_name} has changed since it was listed")
    min_modified_ms = files.selectExpr(
        "coalesce(min(modified) div 1000000, 0)"
    ).first()[0]
    is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_millis(
        F.lit(min_modified_ms)
    )
    joined_df = lookup(
        lines_df.where(is_recent).select("file_name", "value"), files, "file_name"
    )
    return joined_df.where("size IS NOT NULL").selectExpr(
        "file_name", "make_valid_utf8(value) line"
    )


def _ranges(listing: FileListing) -> DataFrame:
    """Split the files into (``start``, ``length``) byte ranges and distribute them across tasks."""
    start_expr = f"explode(sequence(0L, greatest(size - 1, 0), {RANGE_BYTES})) AS start"
    ranges_df = listing.files.selectExpr("*", start_expr, f"{RANGE_BYTES} AS length")
    return repartition_work(
        ranges_df, listing.n_files + listing.n_bytes // RANGE_BYTES, listing.n_bytes
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)
    for file_range in iter_records(batches):
        with storage.open(file_range) as file:
            for block_no, block in enumerate(_iter_range_blocks(file, file_range)):
                if block_no == file_range["start"] == 0:
                    block = block.removeprefix(codecs.BOM_UTF8)
                if block:
                    lines = split_lines(
                        block.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
                    )
                    file_names = pa.repeat(file_range["file_name"], len(lines))
                    yield pa.record_batch({"file_name": file_names, "line": lines})


def _iter_range_blocks(file: BinaryIO, file_range: Mapping) -> Iterator[bytes]:
    start = file_range["start"]
    extension = PurePosixPath(file_range["file_name"]).suffix
    if extension not in CODECS:
        if start > 0:
            file.seek(start - 1)
            _read_to_line_end(file, file.read(1), file_range["length"])
        yield from iter_line_blocks(
            file, start + file_range["length"] - file.tell(), _read_to_line_end
        )
    elif start == 0:
        decompressed = io.BufferedReader(
            pa.CompressedInputStream(file, CODECS[extension])
        )
        yield from iter_line_blocks(decompressed, rest_of_line=_read_to_line_end)


def _read_to_line_end(
    stream: io.BufferedReader, last: bytes, limit: float = math.inf
) -> bytes:
    """Continue from the byte ``last`` through LF, CRLF or CR, stopping if ``limit`` is exceeded."""
    buffer = bytearray(last)
    while (
        not LINE_END.match(buffer[-1:])
        and len(buffer) <= limit
        and (lookahead := stream.peek())
    ):
        line_end = LINE_END.search(lookahead)
        buffer += stream.read(line_end.end() if line_end else len(lookahead))
    if buffer.endswith(b"\r") and stream.peek().startswith(b"\n"):
        buffer += stream.read(1)
    return bytes(buffer[1:])


def _hash_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)

    def hash_range(file_range: Mapping) -> bytes:
        with storage.open(file_range) as file:
            file.seek(file_range["start"])
            return hashlib.sha256(
                file.read(min(file_range["length"], file_range["size"]))
            ).digest()

    for batch in batches:
        yield batch.append_column(
            "digest", pa.array(map(hash_range, batch.to_pylist()), pa.binary())
        )

"""Validate and extract zipped exports of any size, one member at a time.

Spark has no zip reader, so tasks open the archives with ``zipfile`` using range reads:

1. Tasks read only the central directory at the end of each archive to build a table of members.
2. Members are distributed across tasks and read once to verify checksums, count lines and find
   slice boundaries. A large uncompressed member is read by many tasks, and Spark combines their
   partial CRCs. A large compressed member can only be decompressed sequentially, so its task
   writes a copy of each slice to the shared scratch folder.
3. Slices are distributed across any number of tasks and converted to numbered lines.

A task holds at most one slice in memory, never an archive or a large member, and ZIP64 removes
their size limits. A storage error fails the task and is never reported as archive corruption.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.sources.checksums import compute_partial_crc
from halfstar.sources.listing import FileListing, repartition_work
from halfstar.sources.recovery import RecoveredArchive
from halfstar.sources.storage import (
    Storage,
    StorageError,
    supports_range_reads,
    iter_line_blocks,
    iter_records,
    require_range_reads,
    split_lines,
)
from halfstar.sources.workspace import materialize_with_metrics, create_scratch_folder

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)

OK = "ok"
INCOMPLETE = "incomplete"
DAMAGED = "damaged"

ARCHIVE_LINE_SCHEMA = "file_name STRING, member STRING, line_no BIGINT, line STRING"

SLICE_BYTES = 32 << 20
COPY_CODEC = "lz4"

# A ``type`` statement would require the executors to import this package.
Archive = zipfile.ZipFile | RecoveredArchive

_MEMBER_FIELDS = {
    "file_name": pa.string(),
    "size": pa.int64(),
    "modified": pa.int64(),
    "member": pa.string(),
    "is_recovered": pa.bool_(),
}
_STATS_FIELDS = {"n_bytes": pa.int64(), "n_lines": pa.int64(), "damage": pa.string()}
# A slice contains the lines that begin within ``length`` bytes from its ``start``.
_BYTE_RANGE_FIELDS = {"start": pa.int64(), "length": pa.int64()}
_SLICE_TYPE = pa.struct(
    {**_BYTE_RANGE_FIELDS, "first_line_no": pa.int64(), "copy": pa.string()}
)
_MEMBER_SCHEMA = pa.schema(
    {
        **_MEMBER_FIELDS,
        "packed_bytes": pa.int64(),
        **_STATS_FIELDS,
        "slices": pa.list_(_SLICE_TYPE),
    }
)
_RANGE_SCHEMA = pa.schema(
    {
        **_MEMBER_FIELDS,
        **_STATS_FIELDS,
        **_BYTE_RANGE_FIELDS,
        "offset": pa.int64(),
        "crc": pa.int64(),
    }
)

_NEEDS_RANGE_VALIDATION = "n_bytes IS NOT NULL AND slices IS NULL"
_SUMMARY_AGGREGATES = {
    "n_slices": "coalesce(sum(array_size(slices)), 0)",
    "n_bytes": "coalesce(sum(n_bytes), 0)",
}


class MemberNames(NamedTuple):
    """Full names of the archive members that contain ratings and the movie catalogue."""

    ratings: tuple[str, ...] = (RATINGS_MEMBER,)
    movies: tuple[str, ...] = (MOVIES_MEMBER,)

    def found_in(self, archive: Archive) -> list[str]:
        return sorted({*self.ratings, *self.movies}.intersection(archive.namelist()))


@dataclass(frozen=True)
class ValidatedArchives:
    """Validation results for listed zip files, with one materialized row per requested member.

    Each row of ``members`` has either ``packed_bytes``, ``n_bytes`` and ``n_lines``, or an error in
    ``damage``. An archive with no readable central directory or no requested members has a row with
    a null ``member``. ``is_recovered`` marks members found without the central directory.
    """

    listing: FileListing
    wanted: MemberNames
    members: DataFrame
    copies_uri: str | None
    n_slices: int
    n_bytes: int

    def report(self) -> DataFrame:
        """Return one row per file with ``damage`` and the :func:`inspect_archives` columns."""
        error = F.min("damage")
        counts = (
            F.sum(F.when(F.col("member").isin(*names), F.col("n_lines")))
            for names in self.wanted
        )
        summary = _build_summary_columns(F.when(error.isNull(), F.array(*counts))) | {
            "damage": error
        }
        by_file = self.members.groupBy(*self.listing.files.columns)
        return by_file.agg(*(column.alias(name) for name, column in summary.items()))

    def lines(self) -> DataFrame:
        """Return one row per line of the requested members, skipping damaged archives.

        Lines end at LF or CRLF, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return self._lines_where("n_damaged = 0")

    def salvaged_lines(self) -> DataFrame:
        """Return the lines of complete, checksum-verified members of damaged archives."""
        return self._lines_where("n_damaged > 0")

    def _lines_where(self, condition: str) -> DataFrame:
        n_damaged = F.count("damage").over(Window.partitionBy("file_name"))
        filtered_df = self.members.withColumn("n_damaged", n_damaged).where(condition)
        slices_df = repartition_work(
            filtered_df.select(*_MEMBER_FIELDS, F.inline("slices")),
            self.n_slices,
            self.n_bytes,
        )
        extract_fn = partial(
            _extract_lines, uri=self.listing.uri, copies_uri=self.copies_uri
        )
        return slices_df.mapInArrow(extract_fn, ARCHIVE_LINE_SCHEMA)


def validate_archives(
    listing: FileListing,
    wanted: MemberNames = MemberNames(),
    *,
    recover: bool = False,
    copy: bool = True,
) -> ValidatedArchives:
    """Find the requested members of the listed zip files and verify their checksums.

    With ``recover``, also scan archives whose central directory is unreadable. With ``copy``, write
    the slices of large compressed members to scratch storage; otherwise each compressed member is
    extracted by a single task. The copies are not needed if only a report is required.
    """
    require_range_reads(listing.uri, "zip files are read")
    scratch_uri = create_scratch_folder(listing.files.sparkSession).uri()
    copies_uri = scratch_uri if copy and supports_range_reads(scratch_uri) else None
    schema = from_arrow_schema(_MEMBER_SCHEMA)
    find_fn = partial(_find_members, uri=listing.uri, wanted=wanted, recover=recover)
    discovered_df = repartition_work(listing.files, listing.n_files, 0).mapInArrow(
        find_fn, schema
    )
    max_members = listing.n_files * sum(map(len, wanted))
    validate_fn = partial(_validate_members, uri=listing.uri, copies_uri=copies_uri)
    members, metrics = materialize_with_metrics(
        repartition_work(discovered_df, max_members, listing.n_bytes).mapInArrow(
            validate_fn, schema
        ),
        n_ranges=f"sum(IF({_NEEDS_RANGE_VALIDATION}, ceil(n_bytes / {SLICE_BYTES}), 0))",
        **_SUMMARY_AGGREGATES,
    )
    if n_ranges := metrics.pop("n_ranges"):
        range_validated_df = _validate_members_by_range(
            members.where(_NEEDS_RANGE_VALIDATION), n_ranges, listing.uri
        )
        validated_df = members.where(f"NOT ({_NEEDS_RANGE_VALIDATION})").unionByName(
            range_validated_df
        )
        members, metrics = materialize_with_metrics(validated_df, **_SUMMARY_AGGREGATES)
    return ValidatedArchives(listing, wanted, members, copies_uri, **metrics)


def inspect_archives(
    archives: DataFrame, wanted: MemberNames = MemberNames()
) -> DataFrame:
    """Add ``status``, ``n_rating_lines`` and ``n_movie_lines`` to rows with zip ``content``.

    An archive is damaged if it is not a complete zip file or a requested member fails to extract,
    and incomplete if it lacks ratings or the catalogue. A count is null if the archive is damaged
    or the corresponding members are missing.
    """

    def count_lines_by_type(archive: zipfile.ZipFile) -> list[int | None]:
        counts = {
            name: _compute_member_stats(archive, name)["n_lines"]
            for name in wanted.found_in(archive)
        }
        names_by_type = (counts.keys() & names for names in wanted)
        return [
            sum(counts[name] for name in names) if names else None
            for names in names_by_type
        ]

    def count_lines(contents: pa.Array) -> pa.Array:
        counts = [
            try_read_zip(io.BytesIO(content.as_py()), count_lines_by_type)[0]
            for content in contents
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    counts_df = archives.withColumn(
        "_counts", F.arrow_udf(count_lines, "array<bigint>")("content")
    )
    return counts_df.withColumns(_build_summary_columns(F.col("_counts"))).drop(
        "_counts"
    )


def to_line_batches(
    member: Mapping, blocks: Iterator[bytes], next_line_no: int = 1
) -> Iterator[pa.RecordBatch]:
    """Convert a member's blocks of complete lines to ``ARCHIVE_LINE_SCHEMA`` record batches."""
    for lines in map(split_lines, blocks):
        name_columns = {
            key: pa.repeat(member[key], len(lines)) for key in ("file_name", "member")
        }
        line_numbers = np.arange(next_line_no, next_line_no + len(lines))
        yield pa.record_batch({**name_columns, "line_no": line_numbers, "line": lines})
        next_line_no += len(lines)


def try_read_zip(
    file: BinaryIO, read_fn: Callable[[Archive], Any], is_recovered: bool = False
) -> tuple[Any, str | None]:
    """Apply ``read_fn`` to a zip file; return ``(result, None)``, or ``(None, error)`` if corrupt."""
    try:
        with _open_archive(file, is_recovered) as archive:
            return read_fn(archive), None
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        # Corrupt headers and streams raise many unrelated exception types.
        return None, ascii(error)


def _build_summary_columns(counts: Column) -> dict[str, Column]:
    """Build status and line count columns from a [ratings, movies] count array (null if damaged)."""
    status = (
        F.when(counts.isNull(), DAMAGED)
        .when(counts[0].isNull() | counts[1].isNull(), INCOMPLETE)
        .otherwise(OK)
    )
    return {"status": status, "n_rating_lines": counts[0], "n_movie_lines": counts[1]}


def _validate_members_by_range(
    members: DataFrame, n_ranges: int, uri: str
) -> DataFrame:
    """Validate large uncompressed members in parallel byte ranges and assign slice line numbers."""
    offsets_expr = f"explode(sequence(0L, n_bytes - 1, {SLICE_BYTES})) AS offset"
    ranges_df = repartition_work(
        members.selectExpr(*_MEMBER_FIELDS, offsets_expr),
        n_ranges,
        n_ranges * SLICE_BYTES,
    )
    validated_df = ranges_df.mapInArrow(
        partial(_validate_ranges, uri=uri), from_arrow_schema(_RANGE_SCHEMA)
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy(*_MEMBER_FIELDS).orderBy("offset")
    )
    numbered_df = validated_df.withColumn(
        "first_line_no", cumulative_lines - F.col("n_lines") + 1
    )

    slice_struct = F.struct(
        *_BYTE_RANGE_FIELDS, "first_line_no", F.lit(None).cast("string").alias("copy")
    )
    error = F.coalesce(F.min("damage"), F.when(F.bit_xor("crc") != 0, "Bad CRC-32"))
    aggregates = {
        "packed_bytes": F.sum("n_bytes"),
        "n_bytes": F.sum("n_bytes"),
        "n_lines": F.sum("n_lines"),
        "slices": F.sort_array(
            F.collect_list(F.when(F.col("n_lines") > 0, slice_struct))
        ),
    }
    stats_if_valid = (
        F.when(error.isNull(), column).alias(name)
        for name, column in aggregates.items()
    )
    return numbered_df.groupBy(*_MEMBER_FIELDS).agg(
        error.alias("damage"), *stats_if_valid
    )


def _find_members(
    batches: Iterator[pa.RecordBatch], uri: str, wanted: MemberNames, recover: bool
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)

    def iter_member_rows(file_row: Mapping) -> Iterator[dict]:
        with storage.open(file_row) as file:
            names, error = try_read_zip(file, wanted.found_in)
            recovered_names = (
                wanted.found_in(RecoveredArchive(file)) if error and recover else []
            )
        for name in names or [None]:
            yield {**file_row, "member": name, "is_recovered": False, "damage": error}
        for name in recovered_names:
            yield {**file_row, "member": name, "is_recovered": True}

    for batch in batches:
        rows = [
            row for file_row in batch.to_pylist() for row in iter_member_rows(file_row)
        ]
        yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)


def _validate_members(
    batches: Iterator[pa.RecordBatch], uri: str, copies_uri: str | None
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)
    scratch_storage = copies_uri and Storage(copies_uri)

    def compute_stats(archive: Archive, row: Mapping) -> dict:
        info = archive.getinfo(row["member"])
        is_large = SLICE_BYTES < info.file_size == info.compress_size <= row["size"]
        if is_large and info.compress_type == zipfile.ZIP_STORED:
            return {"n_bytes": info.file_size}
        return _compute_member_stats(archive, row["member"], scratch_storage)

    for batch in batches:
        rows = [
            _add_member_stats(storage, row, compute_stats) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)


def _validate_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)
    for batch in batches:
        rows = [
            _add_member_stats(storage, row, _compute_range_stats)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _RANGE_SCHEMA)


def _add_member_stats(
    storage: Storage, row: Mapping, stats_fn: Callable[[Archive, Mapping], dict]
) -> Mapping:
    """Return a member's row with the statistics from ``stats_fn``, or with the error if corrupt."""
    if row["member"] is None:
        return row
    with storage.open(row) as file:
        stats, error = try_read_zip(
            file, partial(stats_fn, row=row), row["is_recovered"]
        )
    return {**row, **(stats or {}), "damage": error}


def _extract_lines(
    batches: Iterator[pa.RecordBatch], uri: str, copies_uri: str | None
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)
    scratch_storage = copies_uri and Storage(copies_uri)

    def iter_slice_blocks(slice_row: Mapping) -> Iterator[bytes]:
        if slice_row["copy"]:
            compressed = scratch_storage.read(slice_row["copy"])
            yield from iter_line_blocks(
                io.BytesIO(pa.decompress(compressed, slice_row["length"], COPY_CODEC))
            )
            return
        with storage.open(slice_row) as file:
            stream = _open_archive(file, slice_row["is_recovered"]).open(
                slice_row["member"]
            )
            stream.seek(slice_row["start"])
            yield from iter_line_blocks(stream, slice_row["length"])

    for slice_row in iter_records(batches):
        yield from to_line_batches(
            slice_row, iter_slice_blocks(slice_row), slice_row["first_line_no"]
        )


def _compute_member_stats(
    archive: Archive, member: str, scratch_storage: Storage | None = None
) -> dict:
    """Verify a member's checksum and count its lines; if large, optionally copy its slices to scratch."""
    info = archive.getinfo(member)
    n_bytes, n_lines, slices = 0, 0, []
    with archive.open(member) as stream:
        while data := b"".join(iter_line_blocks(stream, SLICE_BYTES)):
            if scratch_storage and info.file_size > SLICE_BYTES:
                byte_range, copy_name = {
                    "start": n_bytes,
                    "length": len(data),
                }, uuid4().hex
                scratch_storage.write(copy_name, pa.compress(data, COPY_CODEC))
                slices.append(
                    {**byte_range, "first_line_no": n_lines + 1, "copy": copy_name}
                )
            n_bytes += len(data)
            n_lines += data.count(b"\n") + (not data.endswith(b"\n"))
    single_slice = (
        [{"start": 0, "length": n_bytes, "first_line_no": 1}] if n_bytes else []
    )
    sizes = {"packed_bytes": info.compress_size, "n_bytes": n_bytes}
    return {**sizes, "n_lines": n_lines, "slices": slices or single_slice}


def _compute_range_stats(archive: Archive, row: Mapping) -> dict:
    """Compute a byte range's partial CRC and count the lines that start after its line feeds.

    The first range also counts the first line and XORs in the expected checksum, so the partial
    CRCs of a valid member XOR to zero.
    """
    info = archive.getinfo(row["member"])
    offset = row["offset"]
    end = min(offset + SLICE_BYTES, info.file_size)
    with archive.open(row["member"]) as stream:
        stream.seek(offset)
        data = stream.read(end - offset)
    is_first = offset == 0
    is_last = end == info.file_size
    start = 0 if is_first else offset + data.find(b"\n") + 1
    return {
        "n_bytes": len(data),
        "n_lines": is_first + data.count(b"\n") - (is_last and data.endswith(b"\n")),
        "start": start,
        "length": end + 1 - start,
        "crc": compute_partial_crc(data, info.file_size - end)
        ^ (info.CRC if is_first else 0),
    }


def _open_archive(file: BinaryIO, is_recovered: bool) -> Archive:
    return RecoveredArchive(file) if is_recovered else zipfile.ZipFile(file)

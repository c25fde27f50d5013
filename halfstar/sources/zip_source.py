"""A Spark data source for querying zip members in place, from the DataFrame API or SQL.

    spark.dataSource.register(ZipLinesDataSource)
    spark.sql("CREATE TEMP VIEW tags USING zip_lines OPTIONS (path '/in', members '*/tags.dat')")

Planning fetches only each archive's central directory, using range reads. Large members get their
own partition and small ones are packed together. Tasks stream members a few megabytes at a time.
Nothing is extracted or stored, unselected members are not read, and ZIP64 lifts the size limits.

As with Spark's built-in file sources, planning runs on the driver. For millions of archives, or to
split one large member across tasks, use :func:`halfstar.sources.archives.validate_archives`.
"""

import zipfile
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from halfstar.sources.archives import ARCHIVE_LINE_SCHEMA, to_line_batches, try_read_zip
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import HIDDEN_NAME_PATTERN, OPEN_COST_BYTES, TASK_BYTES
from halfstar.sources.storage import (
    BLOCK_BYTES,
    Storage,
    iter_line_blocks,
    require_range_reads,
)


class ZipLinesDataSource(DataSource):
    """Reads zip files at or under a path as ``file_name``, ``member``, ``line_no`` and ``line``.

    Lines end at LF or CRLF, and invalid UTF-8 is replaced with U+FFFD. The options are:

    - ``path``: an absolute path or a URI.
    - ``members``: a glob such as ``*.dat``, matched against full member names. Defaults to all.
    - ``pathGlobFilter``: a glob matched against archive base names. Defaults to all.
    - ``ignoreCorruptFiles``: if true, skip archives with an unreadable central directory and
      members that fail their CRC check, which requires reading each member twice. By default,
      either error fails the query.
    - ``minPartitions``: the target number of partitions to spread small members across.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return ARCHIVE_LINE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ZipMemberReader(self.options)


def read_zip_lines(
    spark: SparkSession,
    path: str,
    member_glob: str = "*",
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Register :class:`ZipLinesDataSource` and read the members that match ``member_glob``."""
    spark.dataSource.register(ZipLinesDataSource)
    return spark.read.load(
        OutputFolder(spark, path).uri(),
        ZipLinesDataSource.name(),
        members=member_glob,
        ignoreCorruptFiles=skip_damaged,
        minPartitions=spark.sparkContext.defaultParallelism,
    )


class _ZipMemberReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        path = options["path"]
        uri = Path(path).as_uri() if path.startswith("/") else path.rstrip("/")
        require_range_reads(uri, "zip files are read")
        is_folder = Storage(uri).entry("").type == pyarrow.fs.FileType.Directory
        self._uri, self._start = (uri, "") if is_folder else uri.rsplit("/", 1)
        self._members = options.get("members", "*")
        self._files = options.get("pathGlobFilter", "*")
        self._skips_damaged = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._min_partitions = int(options.get("minPartitions", 1))

    def partitions(self) -> list[InputPartition]:
        storage = Storage(self._uri)
        files = self._files_below(storage, storage.entry(unquote(self._start)))
        with ThreadPoolExecutor() as pool:
            members = list(
                chain.from_iterable(pool.map(partial(self._listed, storage), files))
            )
        return [
            InputPartition(group)
            for group in _partition_members(members, self._min_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        storage = Storage(self._uri)
        for row in partition.value:
            with storage.open(row) as file:
                if (
                    self._skips_damaged
                    and try_read_zip(
                        file, partial(_verify_member_crc, member=row["member"])
                    )[1]
                ):
                    continue
                try:
                    stream = zipfile.ZipFile(file).open(row["member"])
                    yield from to_line_batches(row, iter_line_blocks(stream))
                except Exception as error:
                    error.add_note(
                        f"while reading {row['member']} of {row['file_name']}"
                    )
                    raise

    def _files_below(
        self, storage: Storage, entry: pyarrow.fs.FileInfo
    ) -> Iterator[dict]:
        if not entry.is_file:
            for child in storage.children(entry):
                if not HIDDEN_NAME_PATTERN.fullmatch(child.base_name):
                    yield from self._files_below(storage, child)
        elif fnmatchcase(entry.base_name, self._files):
            name = storage.name_of(entry)
            yield {"file_name": name, "size": entry.size, "modified": entry.mtime_ns}

    def _listed(self, storage: Storage, archive: dict) -> list[dict]:
        """List matching members from the central directory, keeping the last entry per name."""
        with storage.open(archive) as file:
            entries, error = try_read_zip(file, zipfile.ZipFile.infolist)
        if error and not self._skips_damaged:
            raise zipfile.BadZipFile(f"{archive['file_name']} is damaged: {error}")
        sizes = {entry.filename: entry.file_size for entry in entries or []}
        matching_names = (name for name in sizes if fnmatchcase(name, self._members))
        return [
            {**archive, "member": name, "n_bytes": sizes[name]}
            for name in matching_names
        ]


def _partition_members(members: list[dict], min_partitions: int) -> list[list[dict]]:
    """Bin-pack members into partitions, largest first to avoid straggler tasks."""
    total_bytes = sum(member["n_bytes"] + OPEN_COST_BYTES for member in members)
    partitions, partition_bytes = [[]], 0
    for member in sorted(members, key=lambda m: -m["n_bytes"]):
        if partition_bytes >= min(TASK_BYTES, total_bytes / min_partitions):
            partitions.append([])
            partition_bytes = 0
        partitions[-1].append(member)
        partition_bytes += member["n_bytes"] + OPEN_COST_BYTES
    return partitions


def _verify_member_crc(archive: zipfile.ZipFile, member: str) -> None:
    with archive.open(member) as stream:
        while stream.read(BLOCK_BYTES):
            pass

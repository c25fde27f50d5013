"""Executor-side file access using Arrow file systems and range reads."""

import io
import math
import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs

BLOCK_BYTES = 4 << 20
# Small reads, such as header reads, are served from a single request of this size.
READ_AHEAD_BYTES = 1 << 16
# URI schemes that can be accessed through Arrow.
RANGE_READ_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")


class StorageError(RuntimeError):
    """A file is inaccessible or has changed since listing. This does not imply corrupt content."""


def supports_range_reads(uri: str) -> bool:
    """Return whether tasks can open files at ``uri`` directly, without Spark's readers."""
    return uri.partition(":")[0] in RANGE_READ_SCHEMES


def require_range_reads(uri: str, operation: str) -> None:
    if not supports_range_reads(uri):
        raise ValueError(
            f"{operation} only in stores of the kinds {RANGE_READ_SCHEMES}, not in {uri}"
        )


class Storage:
    """Provides access to the files under a base URI by relative path."""

    def __init__(self, uri: str) -> None:
        self._files, root = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
        self._prefix = f"{root.rstrip('/')}/"

    def name_of(self, entry: pyarrow.fs.FileInfo) -> str:
        return entry.path.removeprefix(self._prefix)

    def entry(self, name: str) -> pyarrow.fs.FileInfo:
        return self._files.get_file_info(self._prefix + name)

    def children(self, folder: pyarrow.fs.FileInfo) -> list[pyarrow.fs.FileInfo]:
        return self._files.get_file_info(pyarrow.fs.FileSelector(folder.path))

    def open(self, file_record: Mapping) -> BinaryIO:
        """Open ``file_name`` after checking that ``size`` and ``modified`` still match the file."""
        try:
            entry = self.entry(file_record["file_name"])
            if (entry.size, entry.mtime_ns) != (
                file_record["size"],
                file_record["modified"],
            ):
                raise StorageError(f"{entry.path} has changed since it was listed")
            source = self._files.open_input_file(entry.path)
        except OSError as error:
            raise StorageError(f"could not open {file_record['file_name']}") from error
        return io.BufferedReader(_RangedFile(source, entry.size), READ_AHEAD_BYTES)

    def write(self, name: str, content: bytes | pa.Buffer) -> None:
        """Write to a hidden temporary file and rename it when complete, so task retries are safe."""
        temp_path = f"{self._prefix}.{uuid4().hex}"
        try:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            self._files.move(temp_path, self._prefix + name)
        except OSError as error:
            raise StorageError(f"could not write {name}") from error

    def read(self, name: str) -> pa.Buffer:
        """Read the full contents of a file written by a task."""
        with self._files.open_input_file(self._prefix + name) as file:
            return file.read_buffer()


class _RangedFile(io.RawIOBase):
    """Fetches only the requested bytes. Seeking does no I/O, even to a corrupt header's offset."""

    def __init__(self, source: pa.NativeFile, size: int) -> None:
        self._source = source
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(f"cannot seek to {position}")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        try:
            data = self._source.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(
                f"could not read {n_bytes} bytes at {self._position}"
            ) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._source.close()
        super().close()


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a partition's Arrow batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def up_to_line_feed(stream: BinaryIO, last: bytes) -> bytes:
    """Read the rest of the current line, given the ``last`` byte read from the stream."""
    return b"" if last == b"\n" else stream.readline()


def iter_line_blocks(
    stream: BinaryIO,
    n_bytes: float = math.inf,
    rest_of_line: Callable[[BinaryIO, bytes], bytes] = up_to_line_feed,
) -> Iterator[bytes]:
    """Yield the lines starting within the next ``n_bytes``, in line-aligned blocks of a few MB."""
    while n_bytes > 0 and (block := stream.read(min(BLOCK_BYTES, n_bytes))):
        block += rest_of_line(stream, block[-1:])
        n_bytes -= len(block)
        yield block


def split_lines(block: bytes) -> pa.Array:
    """Split a block into lines, dropping LF or CRLF. Invalid UTF-8 is replaced with U+FFFD."""
    text = block.decode(errors="replace").replace("\r\n", "\n").removesuffix("\n")
    return pc.split_pattern(pa.array([text]), "\n").flatten()

"""Recover members from a zip file with no central directory, such as a truncated download.

Each member is preceded by a local header with its name, sizes and CRC, so a task can seek from
header to header without reading the data in between. The exception is a streamed member, which
stores its sizes and CRC in a trailing data descriptor and must be decompressed to locate it.
"""

import os
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, suppress
from typing import BinaryIO

# Zip format signatures, struct formats and flags.
HEADER_MARK = b"PK\x03\x04"
TRAILER_MARK = b"PK\x07\x08"
LOCAL_HEADER_FORMAT = "<2x2H4x3L2H"
IS_STREAMED, HAS_UTF8_NAME = 1 << 3, 1 << 11
ZIP64_FIELD, ZIP64_SIZE = 1, 2**32 - 1

# Deflate's maximum ratio is about 1000:1, so one chunk decompresses to at most about 16 MB.
INFLATE_CHUNK_BYTES = 1 << 14


class RecoveredArchive(AbstractContextManager):
    """A ``ZipFile``-like reader for the members that precede the first corrupt header.

    A listed member may still be truncated or fail its CRC check when read.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._members = file, {}
        with suppress(struct.error, zlib.error, EOFError):
            for info, data_offset in _walk(file):
                self._members[info.filename] = info, data_offset

    def namelist(self) -> list[str]:
        return list(self._members)

    def getinfo(self, name: str) -> zipfile.ZipInfo:
        return self._members[name][0]

    def open(self, name: str) -> BinaryIO:
        info, data_offset = self._members[name]
        self._file.seek(data_offset)
        return zipfile.ZipExtFile(self._file, "r", info)

    def __exit__(self, *exc_info: object) -> None:
        """Leave the file open, since the caller owns it."""


def _walk(file: BinaryIO) -> Iterator[tuple[zipfile.ZipInfo, int]]:
    """Yield each member's ``ZipInfo`` and data offset by scanning the local headers."""
    archive_size = file.seek(0, os.SEEK_END)
    file.seek(0)
    while file.read(len(HEADER_MARK)) == HEADER_MARK:
        flags, method, crc, compress_size, file_size, name_len, extra_len = (
            _read_struct(file, LOCAL_HEADER_FORMAT)
        )
        name = file.read(name_len).decode(
            "utf-8" if flags & HAS_UTF8_NAME else "cp437", "replace"
        )
        zip64_sizes = _find_extra_field(file.read(extra_len), ZIP64_FIELD)
        data_offset = file.tell()
        if zip64_sizes and ZIP64_SIZE in (file_size, compress_size):
            file_size, compress_size = struct.unpack_from("<2Q", zip64_sizes)
        # Even an empty member deflates to a few bytes, so zero means the header omits the sizes.
        if flags & IS_STREAMED or (method, compress_size) == (zipfile.ZIP_DEFLATED, 0):
            if method != zipfile.ZIP_DEFLATED:
                return
            file_size = _skip_deflate_stream(file)
            compress_size = file.tell() - data_offset
            crc = _read_data_descriptor_crc(
                file, bool(zip64_sizes) or max(file_size, compress_size) >= ZIP64_SIZE
            )
        else:
            compress_size = (
                file.seek(min(data_offset + compress_size, archive_size)) - data_offset
            )
        info = zipfile.ZipInfo(name)
        info.compress_type, info.CRC = method, crc
        info.file_size, info.compress_size = file_size, compress_size
        yield info, data_offset


def _find_extra_field(extra: bytes, wanted: int) -> bytes:
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<2H", extra)
        if header_id == wanted:
            return extra[4 : 4 + length]
        extra = extra[4 + length :]
    return b""


def _skip_deflate_stream(file: BinaryIO) -> int:
    """Advance to the end of a deflate stream and return its uncompressed size."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    n_bytes = 0
    while not decompressor.eof:
        if not (chunk := file.read(INFLATE_CHUNK_BYTES)):
            raise EOFError("the file ends inside a member")
        n_bytes += len(decompressor.decompress(chunk))
    file.seek(-len(decompressor.unused_data), os.SEEK_CUR)
    return n_bytes


def _read_data_descriptor_crc(file: BinaryIO, is_zip64: bool) -> int:
    """Read a streamed member's data descriptor and return its CRC. The signature is optional."""
    if (signature := file.read(len(TRAILER_MARK))) != TRAILER_MARK:
        file.seek(-len(signature), os.SEEK_CUR)
    return _read_struct(file, "<L2Q" if is_zip64 else "<3L")[0]


def _read_struct(file: BinaryIO, fmt: str) -> tuple[int, ...]:
    return struct.unpack(fmt, file.read(struct.calcsize(fmt)))

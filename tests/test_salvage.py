"""Tests for recovering intact members from corrupt archives. All corruption here is synthetic."""

import io
import re
import struct
import zipfile
import zlib

import pytest

from halfstar.plans import ingest
from halfstar.sources import archives
from halfstar.sources.archives import MEMBERS, MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.recovery import RecoveredArchive
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    table_rows,
    write_tables,
    make_zip_bytes,
)

CONTENTS = {
    "notes é.txt": b"PK\x03\x04 is no header here",
    RATINGS_MEMBER: b"".join(b"%d::2::3::4\r\n" % user_id for user_id in range(30)),
    MOVIES_MEMBER: b"2::A::B\n\n3::C::D",
}


class UnseekableStream(io.BytesIO):
    """A stream that forces zipfile to write sizes and CRCs in trailing data descriptors."""

    def seek(self, *args: int) -> int:
        raise OSError("a pipe cannot seek")


def build_archive(
    target: io.BytesIO, compression: int, is_zip64: bool
) -> tuple[bytes, dict[str, int]]:
    """Zip ``CONTENTS`` and return the archive bytes and each member's end offset."""
    end_offsets = {}
    with zipfile.ZipFile(target, "w", compression) as archive:
        for name, content in CONTENTS.items():
            with archive.open(name, "w", force_zip64=is_zip64) as member:
                member.write(content)
            end_offsets[name] = target.tell()
    return target.getvalue(), end_offsets


def recover_members(content: bytes) -> dict[str, bytes]:
    def read_member(name: str) -> bytes | None:
        return archives.try_read_zip(
            io.BytesIO(content), lambda zf: zf.open(name).read(), True
        )[0]

    names = RecoveredArchive(io.BytesIO(content)).namelist()
    return {name: data for name in names if (data := read_member(name)) is not None}


def to_numbered_lines(member: str, data: bytes) -> list[tuple]:
    lines = (re.sub(rb"\r?\n", b"", line) for line in io.BytesIO(data))
    return [
        (member, line_no, line.decode(errors="replace"))
        for line_no, line in enumerate(lines, 1)
    ]


def brute_force_salvage(content: bytes) -> list[tuple]:
    """Scan a corrupt archive for local headers and return the lines of members with a valid CRC."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for name in set(MEMBERS).intersection(archive.namelist()):
            archive.read(name)
        return []
    except (zipfile.BadZipFile, zlib.error):
        rows = []
    for header in re.finditer(rb"PK\x03\x04.{26}", content, re.DOTALL):
        method, crc, compressed_size, _, name_len, extra_len = struct.unpack(
            "<8xH4x3L2H", header[0]
        )
        name = content[header.end() :][:name_len].decode(errors="replace")
        data = content[header.end() + name_len + extra_len :][:compressed_size]
        try:
            data = zlib.decompress(data, -15) if method else data
        except zlib.error:
            continue
        if name in MEMBERS and zlib.crc32(data) == crc:
            rows += to_numbered_lines(name, data)
    return rows


parametrize_zip_layouts = pytest.mark.parametrize(
    ("target", "compression"),
    [
        (io.BytesIO, zipfile.ZIP_STORED),
        (io.BytesIO, zipfile.ZIP_DEFLATED),
        (UnseekableStream, zlib.DEFLATED),
    ],
    ids=["stored", "deflated", "streamed"],
)


@parametrize_zip_layouts
@pytest.mark.parametrize("is_zip64", [False, True])
def test_truncation_at_any_offset_preserves_earlier_members(
    target, compression, is_zip64
):
    content, end_offsets = build_archive(target(), compression, is_zip64)
    for offset in range(len(content)):
        recovered = recover_members(content[:offset])
        assert recovered.items() <= CONTENTS.items()
        assert recovered.keys() >= {
            name for name, end in end_offsets.items() if end <= offset
        }


@parametrize_zip_layouts
@pytest.mark.parametrize("is_zip64", [False, True])
def test_flipped_byte_never_yields_corrupt_content(target, compression, is_zip64):
    content, end_offsets = build_archive(target(), compression, is_zip64)
    for offset, byte in enumerate(content):
        recovered = recover_members(
            content[:offset] + bytes([255 - byte]) + content[offset + 1 :]
        )
        assert all(
            recovered[name] == CONTENTS[name]
            for name in recovered.keys() & CONTENTS.keys()
        )
        assert recovered.keys() >= {
            name for name, end in end_offsets.items() if end <= offset
        }


def test_salvage_matches_brute_force_header_scan(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    downloads = table_rows(data_dir, "rating_archives")
    expected = [
        (zip_id, *row)
        for zip_id, _, content in downloads
        for row in brute_force_salvage(content)
    ]
    assert expected
    assert_same_rows(ingest.salvage_archives(spark, data_dir), expected)


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_large_members_are_salvaged_in_slices(
    spark, tmp_path, output, monkeypatch, compression
):
    monkeypatch.setattr(archives, "SLICE_BYTES", 50)
    intact, end_offsets = build_archive(io.BytesIO(), compression, is_zip64=False)
    pos = end_offsets[RATINGS_MEMBER] - 9
    contents = [
        intact,
        intact[: pos + 20],
        intact[:pos] + b"??" + intact[pos + 2 :],
        intact[:pos],
        b"",
    ]
    downloads = [
        (zip_id, "export.zip", content) for zip_id, content in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path / "tables", rating_archives=downloads)
    expected = [
        (i, *row)
        for i, name in enumerate(MEMBERS, 1)
        for row in to_numbered_lines(name, CONTENTS[name])
    ]
    assert_same_rows(ingest.salvage_archives(spark, data_dir, output.path), expected)

    mtimes_before = get_file_mtimes(output.path)
    assert_same_rows(ingest.salvage_archives(spark, data_dir, output.path), expected)
    assert get_file_mtimes(output.path) == mtimes_before


@pytest.mark.parametrize(
    "downloads", [[], [(1, "a", make_zip_bytes(CONTENTS))]], ids=["none", "sound"]
)
def test_salvage_returns_no_rows_without_corrupt_archives(spark, tmp_path, downloads):
    data_dir = write_tables(tmp_path, rating_archives=downloads)
    assert_same_rows(ingest.salvage_archives(spark, data_dir), [])

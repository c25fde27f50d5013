"""Tests for validating and extracting zip archives with ranged reads, by member and by slice."""

import io
import os
import subprocess
import sys
import zipfile
import zlib
from functools import reduce
from operator import xor
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from halfstar.plans import ingest
from halfstar.sources import archives, listing, storage
from halfstar.sources.archives import (
    MEMBERS,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    validate_archives,
)
from halfstar.sources.checksums import compute_partial_crc
from halfstar.sources.listing import list_files
from halfstar.sources.storage import StorageError
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    rows_of,
    table_rows,
    make_zip_bytes,
)


class ReadTrackingFile:
    """In-memory file that records read sizes and optionally fails after a given number of reads."""

    def __init__(self, content: bytes, n_good_requests: float = float("inf")) -> None:
        self._file = pa.BufferReader(content)
        self._n_good_requests = n_good_requests
        self.requests, self.close = [], self._file.close

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        self.requests.append(n_bytes)
        if len(self.requests) > self._n_good_requests:
            raise OSError("connection reset")
        return self._file.read_at(n_bytes, offset)

    def opened(self) -> io.BufferedReader:
        ranged_file = storage._RangedFile(self, self._file.size())
        return io.BufferedReader(ranged_file, storage.READ_AHEAD_BYTES)


def reference_members(content: bytes) -> list[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return [(None, None, None, None, True)]
    rows = []
    for name in set(MEMBERS).intersection(archive.namelist()):
        try:
            data = archive.read(name)
        except zipfile.BadZipFile:
            rows.append((name, None, None, None, True))
        else:
            n_lines = len(io.BytesIO(data).readlines())
            rows.append(
                (name, archive.getinfo(name).compress_size, len(data), n_lines, False)
            )
    return rows or [(None, None, None, None, False)]


def test_validates_each_member_independently(spark, any_dir):
    archive_rows = table_rows(any_dir, "rating_archives")
    expected = [
        (archive_id, *row)
        for archive_id, _, content in archive_rows
        for row in reference_members(content)
    ]
    assert_same_rows(ingest.archive_members(spark, any_dir), expected)


def test_corrupt_archives_do_not_raise_or_yield_corrupt_lines(spark, tmp_path):
    # Synthetic data: one archive, with a byte flip and a truncation at every offset.
    valid_zip = make_zip_bytes(
        {RATINGS_MEMBER: "1::2::3::4\n" * 20, MOVIES_MEMBER: "2::A::B"}
    )
    for i, byte in enumerate(valid_zip):
        (tmp_path / f"flipped-{i}").write_bytes(
            valid_zip[:i] + bytes([255 - byte]) + valid_zip[i + 1 :]
        )
        (tmp_path / f"cut-{i}").write_bytes(valid_zip[:i])
    validated = validate_archives(list_files(spark, str(tmp_path)))
    report = validated.report().toPandas().set_index("file_name")
    assert len(report) == 2 * len(valid_zip)
    assert set(report.status[report.index.str.startswith("cut")]) == {"damaged"}
    assert (report.damage.notna() == (report.status == "damaged")).all()

    lines = validated.lines().toPandas()
    assert set(lines.line) == {"1::2::3::4", "2::A::B"}
    reported_counts = report[["n_rating_lines", "n_movie_lines"]].sum(axis=1)
    assert (
        lines.groupby("file_name").size().to_dict()
        == reported_counts[reported_counts > 0].to_dict()
    )
    assert set(reported_counts) == {0, 1, 20, 21}


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_large_member_is_split_across_partitions(
    spark, tmp_path, monkeypatch, compression
):
    monkeypatch.setattr(storage, "BLOCK_BYTES", 100)
    monkeypatch.setattr(archives, "SLICE_BYTES", 1_000)
    monkeypatch.setattr(listing, "TASK_BYTES", 1_000)
    lines = [f"{i:09d}" for i in range(2_000)]
    (tmp_path / "a.zip").write_bytes(
        make_zip_bytes({RATINGS_MEMBER: "\n".join(lines)}, compression)
    )
    lines_df = validate_archives(list_files(spark, str(tmp_path))).lines()
    rows = rows_of(lines_df.select("line_no", "line", F.spark_partition_id()))
    assert_same_rows([row[:2] for row in rows], enumerate(lines, 1))
    assert len({row[2] for row in rows}) == 20


def test_large_member_is_decompressed_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SLICE_BYTES", 1_000)
    lines = [f"{i:09d}" for i in range(500)]
    zip_path = tmp_path / "a.zip"
    zip_path.write_bytes(make_zip_bytes({RATINGS_MEMBER: "\n".join(lines)}))
    files = list_files(spark, str(tmp_path))
    no_copy_df = validate_archives(files, copy=False).lines()
    assert_same_rows(no_copy_df.select("line_no", "line"), enumerate(lines, 1))

    validated = validate_archives(files)
    zip_path.write_bytes(b"")
    assert_same_rows(validated.lines().select("line_no", "line"), enumerate(lines, 1))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.binary(max_size=300), max_size=6))
def test_partial_crcs_combine_to_full_crc(chunks):
    partial_crcs = (
        compute_partial_crc(chunk, sum(map(len, chunks[i + 1 :])))
        for i, chunk in enumerate(chunks)
    )
    assert reduce(xor, partial_crcs, 0) == zlib.crc32(b"".join(chunks))


def test_ranged_validation_matches_whole_member_validation(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: members with line endings on and around the range boundaries, plus one
    # archive with a bit flip at every offset.
    text = "ab\n\n\ncdef\r\n" + "x" * 23 + "\ng\nhijk\n\n"
    for length in range(len(text) + 1):
        content = make_zip_bytes({RATINGS_MEMBER: text[:length]}, zipfile.ZIP_STORED)
        (tmp_path / f"first-{length}").write_bytes(content)
    for i, byte in enumerate(content):
        (tmp_path / f"flip-{i}").write_bytes(
            content[:i] + bytes([byte ^ 1]) + content[i + 1 :]
        )

    def run_validation() -> tuple[int, list[tuple], list[tuple]]:
        validated = validate_archives(list_files(spark, str(tmp_path)))
        members_df = validated.members.withColumn("damage", F.isnotnull("damage")).drop(
            "slices"
        )
        return validated.n_slices, rows_of(members_df), rows_of(validated.lines())

    n_whole_slices, *whole_results = run_validation()
    monkeypatch.setattr(archives, "SLICE_BYTES", 5)
    n_ranged_slices, *ranged_results = run_validation()
    assert n_ranged_slices > 2 * n_whole_slices
    for actual, expected in zip(ranged_results, whole_results):
        assert_same_rows(actual, expected)


def test_task_functions_unpickle_without_halfstar_installed():
    validators = [archives._validate_members, archives._validate_ranges]
    tasks = [archives._find_members, *validators, archives._extract_lines]
    script = "import pickle, sys; sys.modules['halfstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tasks), check=True
    )


def test_scratch_dir_failure_is_not_reported_as_corruption(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SLICE_BYTES", 5)
    scratch_storage = storage.Storage((tmp_path / "missing").as_uri())
    file = io.BytesIO(make_zip_bytes({RATINGS_MEMBER: "1::2::3::4\n"}))
    with pytest.raises(StorageError):
        archives.try_read_zip(
            file,
            lambda archive: archives._compute_member_stats(
                archive, RATINGS_MEMBER, scratch_storage
            ),
        )


def test_truncated_archive_is_extracted_after_redownload(spark, tmp_path, output):
    input_dir = tmp_path / "in"
    valid_zip = make_zip_bytes({RATINGS_MEMBER: "1::2::3::4", MOVIES_MEMBER: ""})
    input_dir.mkdir()

    def write_archives(**contents: bytes) -> None:
        for name, content in contents.items():
            (input_dir / name).write_bytes(content)

    def run_extraction() -> list[str]:
        lines_df = ingest.extract_archives(spark, str(input_dir), output.path)
        return sorted(row[0] for row in rows_of(lines_df))

    def get_states() -> dict[str, str]:
        status_df = ingest.staging_status(spark, str(input_dir), output.path)
        return dict(rows_of(status_df.select("file_name", "state")))

    write_archives(a=valid_zip, b=valid_zip[:-9], c=valid_zip[:-9], d=valid_zip)
    assert set(get_states().values()) == {"open"}
    assert run_extraction() == ["a", "d"]

    write_archives(a=make_zip_bytes({RATINGS_MEMBER: "5::6::3::4\n" * 2}), b=valid_zip)
    (input_dir / "d").unlink()
    assert get_states() == {"a": "changed", "b": "open", "c": "damaged", "d": "gone"}
    assert run_extraction() == ["a", "b", "d"]

    mtimes_before = get_file_mtimes(output.path)
    assert (run_extraction(), get_states()["b"]) == (["a", "b", "d"], "staged")
    assert get_file_mtimes(output.path) == mtimes_before


def test_block_boundaries_preserve_multibyte_characters_and_line_endings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "BLOCK_BYTES", 3)
    monkeypatch.setattr(archives, "SLICE_BYTES", 5)
    lines = ["ab", "", "é\U0001f39e", "a\rb", "x" * 50, "last\r"]
    (tmp_path / "a.zip").write_bytes(
        make_zip_bytes({RATINGS_MEMBER: "\r\n".join(lines)})
    )
    lines_df = (
        validate_archives(list_files(spark, str(tmp_path)))
        .lines()
        .select("line_no", "line")
    )
    assert_same_rows(lines_df, enumerate(lines, 1))


def test_loads_5gb_zip64_archive(spark, tmp_path, output):
    """The archive is a sparse file, so the gap between its two members uses no disk space."""
    zip_path = Path(tmp_path, "in", "huge.zip")
    zip_path.parent.mkdir()
    with zip_path.open("wb") as file, zipfile.ZipFile(
        file, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr(MOVIES_MEMBER, "2::A::B\n")
        archive.start_dir = file.seek(5 << 30, os.SEEK_CUR)
        with archive.open(RATINGS_MEMBER, "w", force_zip64=True) as member:
            member.write(b"1::2::3::4\n5::2::4::6")
    assert zip_path.stat().st_size > 5 << 30
    lines_df = ingest.extract_archives(spark, str(zip_path.parent), output.path).drop(
        "file_name"
    )
    ratings = [(RATINGS_MEMBER, 1, "1::2::3::4"), (RATINGS_MEMBER, 2, "5::2::4::6")]
    assert_same_rows(lines_df, [*ratings, (MOVIES_MEMBER, 1, "2::A::B")])
    report_df = ingest.check_archive_files(spark, str(zip_path)).drop(
        "size", "modified"
    )
    assert rows_of(report_df) == [("huge.zip", "ok", 2, 1, None)]


def test_reads_only_central_directory_and_requested_member_in_blocks():
    members = {
        "posters.bin": bytes(30 << 20),
        RATINGS_MEMBER: b"1::2::3::4\n" * 2_000_000,
    }
    content = make_zip_bytes(members, zipfile.ZIP_STORED)
    source = ReadTrackingFile(content)
    with zipfile.ZipFile(source.opened()) as archive:
        assert sum(source.requests) < 1_000
        assert (
            archives._compute_member_stats(archive, RATINGS_MEMBER)["n_lines"]
            == 2_000_000
        )
    assert sum(source.requests) < 1.01 * len(members[RATINGS_MEMBER])
    assert max(source.requests) <= storage.BLOCK_BYTES


@pytest.mark.parametrize("n_good_requests", range(4))
def test_storage_failure_is_not_reported_as_corruption(n_good_requests):
    content = make_zip_bytes(
        {RATINGS_MEMBER: b"1::2::3::4\n" * 100_000}, zipfile.ZIP_STORED
    )
    file = ReadTrackingFile(content, n_good_requests).opened()
    with pytest.raises(StorageError):
        archives.try_read_zip(
            file,
            lambda archive: archives._compute_member_stats(archive, RATINGS_MEMBER),
        )

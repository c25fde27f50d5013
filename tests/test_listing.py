"""Tests for distributed file listing and byte-range reads of the listed text files."""

import bz2
import gzip
import os
import tracemalloc
import zlib
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from halfstar.plans import ingest
from halfstar.sources import files, listing, storage
from halfstar.sources.files import read_lines, read_listed_lines, add_file_digests
from halfstar.sources.listing import detect_file_changes, list_files
from tests.support import assert_same_rows, measured, rows_of


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def mounted(spark, tmp_path) -> tuple[Path, str]:
    """Return a local folder and its ViewFs URI, which only Hadoop can resolve."""
    folder, table = tmp_path / "mounted", uuid4().hex
    folder.mkdir()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{table}.link./in", folder.as_uri()
    )
    return folder, f"viewfs://{table}/in"


def test_lists_all_visible_files_with_size_and_mtime(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    nested = [
        f"{year}/{month}/{day}/part" for year in "ab" for month in "cde" for day in "fg"
    ]
    visible = [*nested, "empty", "a+b %41 é*?:[x].dat", "_day=1/kept"]
    hidden = [
        ".part.crc",
        "_SUCCESS",
        "_temporary/part",
        "a/.git/config",
        "late._COPYING_",
    ]
    root = tmp_path / "in box %41"
    write_files(root, {name: name.encode()[5:] for name in visible + hidden})
    (root / "nothing here").mkdir()

    actual = list_files(spark, str(root))
    stats = {name: (root / name).stat() for name in visible}
    expected = [(name, stat.st_size, stat.st_mtime_ns) for name, stat in stats.items()]
    assert_same_rows(actual.files, expected)
    assert (actual.n_files, actual.n_bytes) == (
        15,
        sum(stat.st_size for stat in stats.values()),
    )


def test_listing_handles_single_file_empty_folder_and_missing_path(spark, tmp_path):
    assert list_files(spark, str(tmp_path)).n_files == 0
    assert rows_of(read_listed_lines(list_files(spark, str(tmp_path)))) == []
    write_files(tmp_path, {"one file": b"a\n", "another": b"b\n"})
    assert rows_of(read_listed_lines(list_files(spark, f"{tmp_path}/one file"))) == [
        ("one file", "a")
    ]
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/missing")


@pytest.mark.parametrize("range_bytes", [1, 5, 1 << 20])
def test_read_listed_lines_matches_spark_text_reader(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(files, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(storage, "BLOCK_BYTES", 3)
    text = f"﻿ab\r\n\n﻿é\U0001f39e\ra\r\r\n{'x' * 50}\n\nlast".encode()
    contents = {
        "plain": text,
        "ended": text + b"\r",
        "empty": b"",
        "blank": b"\n",
        "twice.gz": gzip.compress(text) * 2,
        "packed.bz2": bz2.compress(text),
        "packed.deflate": zlib.compress(text),
    }
    folder = write_files(tmp_path, contents)
    expected = read_lines(spark, folder).select("_metadata.file_name", "line")
    assert_same_rows(read_listed_lines(list_files(spark, folder)), expected)


@pytest.mark.parametrize("line", [b"line\n", b"line\r", b"lin\r\n"])
def test_large_file_is_split_across_tasks(spark, tmp_path, monkeypatch, line):
    monkeypatch.setattr(files, "RANGE_BYTES", 1_000)
    monkeypatch.setattr(listing, "TASK_BYTES", 1_000)
    lines = read_listed_lines(
        list_files(spark, write_files(tmp_path, {"large": line * 2_000}))
    )
    assert (
        rows_of(lines.groupBy(F.spark_partition_id()).count().select("count"))
        == [(200,)] * 10
    )


def test_read_raises_if_file_changed_after_listing(spark, tmp_path):
    file_listing = list_files(spark, write_files(tmp_path, {"growing": b"1::2"}))
    write_files(tmp_path, {"growing": b"1::2::3::4"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        read_listed_lines(file_listing).count()


def test_reads_hadoop_codec_files_alongside_uncompressed_files(spark, tmp_path):
    folder = write_files(tmp_path / "in +%41 é", {"plain": b"7\n"})
    for codec in ("lz4", "snappy"):
        numbers = spark.range(0, 3, 1, 1).selectExpr("string(id)")
        numbers.write.text(f"{folder}/{codec}", compression=codec)
    full_listing = list_files(spark, folder)

    def read_lines_by_codec(file_listing: listing.FileListing):
        return read_listed_lines(file_listing).select(
            F.substring_index("file_name", "/", 1), "line"
        )

    expected = [
        ("plain", "7"),
        *((codec, line) for codec in ("lz4", "snappy") for line in "012"),
    ]
    assert_same_rows(read_lines_by_codec(full_listing), expected)
    filtered_listing = full_listing.narrowed(
        full_listing.files.where("file_name NOT LIKE 'snappy%'")
    )
    assert_same_rows(read_lines_by_codec(filtered_listing), expected[:4])


def test_hadoop_only_filesystem_is_staged_incrementally(spark, mounted, output):
    folder, path = mounted

    def run_staging() -> list[tuple]:
        return sorted(rows_of(ingest.load_new_rating_files(spark, path, output.path)))

    write_files(folder, {"day 1/a+b é": b"1::2::3::4\r\nbad"})
    assert run_staging() == [("day 1/a+b é", 2, 1, 3.0)]
    write_files(folder, {"backfill": b"1::2::5::4\n"})
    os.utime(folder / "backfill", (1_000, 1_000))
    assert run_staging() == [("backfill", 1, 1, 5.0), ("day 1/a+b é", 2, 1, 3.0)]
    with pytest.raises(ValueError, match="zip files are read only in"):
        ingest.check_archive_files(spark, path)


def test_hadoop_only_filesystem_skips_older_files_and_detects_changes(spark, mounted):
    folder, path = mounted
    write_files(folder, {"old": b"line\n" * 5_000, "new": b"a\n"})
    os.utime(folder / "old", (1_000, 1_000))
    file_listing = list_files(spark, f"{path}/new")
    with measured(spark) as metrics:
        assert rows_of(read_listed_lines(file_listing)) == [("new", "a")]
    assert metrics["read"] < 100

    write_files(folder, {"new": b"a\nb\n"})
    with pytest.raises(
        storage.StorageError, match="new has changed since it was listed"
    ):
        read_listed_lines(file_listing)


def test_change_detection_uses_digest_and_falls_back_to_size_and_mtime(spark, tmp_path):
    names = ("same", "touched", "disguised", "longer", "gone")
    before = list_files(spark, write_files(tmp_path, dict.fromkeys(names, b"old")))
    snapshot = add_file_digests(before).toArrow()
    original_mtime = (tmp_path / "disguised").stat().st_mtime_ns
    write_files(tmp_path, {"disguised": b"new", "longer": b"older", "empty": b""})
    os.utime(tmp_path / "disguised", ns=(original_mtime, original_mtime))
    os.utime(tmp_path / "touched", ns=(1, 1))
    (tmp_path / "gone").unlink()

    after = list_files(spark, str(tmp_path))
    assert after.fingerprint != before.fingerprint
    common_changes = [("longer", "rewritten"), ("gone", "removed"), ("empty", "added")]
    by_digest = detect_file_changes(
        spark.createDataFrame(snapshot), add_file_digests(after), ["file_name"]
    )
    assert_same_rows(by_digest, [*common_changes, ("disguised", "rewritten")])
    without_digests = after.files.selectExpr("*", "bigint(NULL) AS digest")
    by_metadata = detect_file_changes(
        spark.createDataFrame(snapshot), without_digests, ["file_name"]
    )
    assert_same_rows(by_metadata, [*common_changes, ("touched", "rewritten")])


def test_stages_100k_files_without_collecting_names_to_driver(spark, tmp_path, output):
    """The file names alone total 20 MB, so collecting them would exceed the memory limit."""
    landing = tmp_path / "landing"
    for day in range(400):
        (landing / str(day)).mkdir(parents=True)
        for i in range(250):
            (landing / f"{day}/{i:0200d}").write_bytes(
                b"1::2::3::4\n" if i == 0 else b""
            )

    def run_staging() -> tuple:
        staged = ingest.load_new_rating_files(spark, str(landing), output.path)
        return staged.agg(F.count("*"), F.sum("rating_sum")).first()

    assert list_files(spark, f"{landing}/0").n_files == 250
    tracemalloc.start()
    try:
        assert run_staging() == (400, 1_200.0)
        write_files(landing, {"late": b"1::2::5::4\n"})
        with measured(spark) as rerun_metrics:
            assert run_staging() == (401, 1_205.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 << 20
    assert output.read("staged/batch-*/ledger").distinct().count() == 100_001
    assert rerun_metrics["jobs"] < 20

"""Tests for the ZIP data source, using ``zipfile`` as a reference. All corruption is synthetic."""

import io
import subprocess
import sys
import zipfile
from statistics import fmean

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from halfstar.plans import ingest
from halfstar.sources.archives import RATINGS_MEMBER
from halfstar.sources.zip_source import ZipLinesDataSource, read_zip_lines
from tests.support import (
    assert_same_rows,
    measured,
    rows_of,
    table_rows,
    write_tables,
    make_zip_bytes,
)


def make_zip_with_corrupt_member(
    valid_members: dict[str, str], corrupt_member: str
) -> bytes:
    """Build a ZIP archive with one member's last line altered so that it fails the CRC check."""
    content = make_zip_bytes(
        {**valid_members, corrupt_member: "1::1::4::1\n" * 500_000 + "whole\n"},
        zipfile.ZIP_STORED,
    )
    return content.replace(b"whole", b"wrong")


def test_reads_matching_members_in_place_via_dataframe_api_and_sql(spark, tmp_path):
    input_dir = tmp_path / "down loads 100%"
    (input_dir / "2024").mkdir(parents=True)
    first_zip_members = {
        "a/": "",
        "a/tags.dat": b"x\r\n\n\xffy",
        "a/empty.dat": "",
        "README": "skip",
    }
    (input_dir / "one #1.zip").write_bytes(make_zip_bytes(first_zip_members))
    (input_dir / "2024/two.zip").write_bytes(
        make_zip_bytes({"b.dat": "z\n"}, zipfile.ZIP_LZMA)
    )
    for name in ("_SUCCESS", ".partial.zip", "notes.txt"):
        (input_dir / name).write_text("no archive")
    first_zip_rows = [
        ("one #1.zip", "a/tags.dat", *numbered_line)
        for numbered_line in enumerate(["x", "", "�y"], 1)
    ]
    assert_same_rows(
        read_zip_lines(spark, str(input_dir / "one #1.zip"), "*.dat"), first_zip_rows
    )

    spark.dataSource.register(ZipLinesDataSource)
    options = f"path '{input_dir}', members '*.dat', pathGlobFilter '*.zip'"
    spark.sql(f"CREATE TEMP VIEW zipped USING zip_lines OPTIONS ({options})")
    lines_df = spark.sql("SELECT * FROM zipped")
    spark.catalog.dropTempView("zipped")
    assert_same_rows(lines_df.where("member != 'b.dat'"), first_zip_rows)
    assert_same_rows(lines_df, [*first_zip_rows, ("2024/two.zip", "b.dat", 1, "z")])


def test_large_members_get_separate_partitions_and_small_members_share_one(
    spark, tmp_path
):
    large_members = {
        f"large{i}": "".join(f"{line_no:0999}\n" for line_no in range(1, 35_001))
        for i in range(2)
    }
    (tmp_path / "all.zip").write_bytes(
        make_zip_bytes(large_members | {f"small{i}": "1" for i in range(30)})
    )
    by_partition = read_zip_lines(spark, str(tmp_path)).groupBy(
        F.spark_partition_id().alias("task")
    )
    with measured(spark) as metrics:
        partition_stats_df = by_partition.agg(
            F.count_distinct("member"), F.expr("count_if(int(line) = line_no)")
        )
        assert_same_rows(
            partition_stats_df.drop("task"), [(1, 35_000), (1, 35_000), (30, 30)]
        )
    assert metrics["written"] == 0


def test_seeks_to_member_beyond_4gb_offset(spark, tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", "away")
    assert rows_of(read_zip_lines(spark, str(tmp_path))) == [
        ("sparse.zip", "far", 1, "away")
    ]


def test_corrupt_members_and_archives_raise_or_are_skipped_entirely(spark, tmp_path):
    (tmp_path / "flipped.zip").write_bytes(
        make_zip_with_corrupt_member({"sound": "kept"}, "broken")
    )
    with pytest.raises(Exception, match="while reading broken of flipped.zip"):
        read_zip_lines(spark, str(tmp_path)).count()
    (tmp_path / "cut.zip").write_bytes(make_zip_bytes({"sound": "lost"})[:-10])
    with pytest.raises(Exception, match="cut.zip is damaged"):
        read_zip_lines(spark, str(tmp_path)).count()
    valid_df = read_zip_lines(spark, str(tmp_path), skip_damaged=True)
    assert rows_of(valid_df) == [("flipped.zip", "sound", 1, "kept")]


def test_data_source_unpickles_without_halfstar_installed():
    script = "import pickle, sys; sys.modules['halfstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(ZipLinesDataSource),
        check=True,
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert rows_of(ingest.preview_archives(spark, write_tables(tmp_path))) == []
    with pytest.raises(Exception, match="FileNotFoundError"):
        read_zip_lines(spark, str(tmp_path / "missing"), skip_damaged=True).count()


def test_preview_aggregates_valid_ratings_per_archive(spark, tmp_path):
    contents = [
        make_zip_bytes(
            {RATINGS_MEMBER: "1::2::4::30\n1::3::2.5::10\n1::4::9::99\nnoise\n"}
        ),
        make_zip_bytes({RATINGS_MEMBER: "noise"}),
        make_zip_bytes({"other.dat": "1::2::4::30"}),
        make_zip_with_corrupt_member({}, RATINGS_MEMBER),
    ]
    archive_rows = [
        (archive_id, "export.zip", content)
        for archive_id, content in enumerate(contents)
    ]
    preview_df = ingest.preview_archives(
        spark, write_tables(tmp_path, rating_archives=archive_rows)
    )
    assert_same_rows(
        preview_df, [(0, 4, 2, fmean([4, 2.5]), 10, 30), (1, 1, 0, None, None, None)]
    )


def test_preview_line_counts_match_zipfile(spark, any_dir):
    expected = []
    for archive_id, _, content in table_rows(any_dir, "rating_archives"):
        try:
            lines = (
                zipfile.ZipFile(io.BytesIO(content)).open(RATINGS_MEMBER).readlines()
            )
        except Exception:
            continue
        expected += [(archive_id, len(lines))] if lines else []
    assert expected
    assert_same_rows(
        ingest.preview_archives(spark, any_dir)["archive_id", "n_lines"], expected
    )

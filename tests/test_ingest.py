"""Tests for zip extraction, incremental staging and idempotent batch loads."""

import gzip

import pytest

from halfstar.plans import ingest, streams, upkeep
from halfstar.session import create_local_df
from halfstar.sources import archives
from halfstar.sources.archives import MEMBERS, RATINGS_MEMBER
from halfstar.sources.delimited import read_delimited
from halfstar.sources.files import read_listed_lines
from halfstar.sources.listing import list_files
from halfstar.sources.staging import stage_files
from tests.brute_force import unzip_in_memory
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    rows_of,
    table_rows,
    write_tables,
    make_zip_bytes,
)


def test_unpack_extracts_each_line_of_valid_archives_once(spark, any_dir, output):
    archive_rows = table_rows(any_dir, "rating_archives")
    extracted = {
        archive_id: unzip_in_memory(content) for archive_id, _, content in archive_rows
    }
    expected = [
        (archive_id, member, line_no, line)
        for archive_id, members in extracted.items()
        for member, lines in (members or {}).items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(ingest.unpack_archives(spark, any_dir, output.path), expected)
    corrupt = [
        (f"{archive_id}.zip",)
        for archive_id, members in extracted.items()
        if members is None
    ]
    assert_same_rows(output.read("extracted/batch-*/damaged"), corrupt)

    mtimes_before = get_file_mtimes(output.path)
    assert_same_rows(ingest.unpack_archives(spark, any_dir, output.path), expected)
    assert get_file_mtimes(output.path) == mtimes_before


def test_audit_reports_corrupt_incomplete_and_duplicate_archives(spark, any_dir):
    archive_rows = table_rows(any_dir, "rating_archives")
    expected = []
    for archive_id, _, content in archive_rows:
        members = unzip_in_memory(content)
        status = (
            "damaged"
            if members is None
            else "ok" if len(members) == 2 else "incomplete"
        )
        line_counts = [
            len(members[name]) if name in (members or {}) else None for name in MEMBERS
        ]
        canonical_id = min(
            other_id for other_id, _, payload in archive_rows if payload == content
        )
        expected.append((archive_id, status, *line_counts, canonical_id))
    assert_same_rows(ingest.audit_archives(spark, any_dir), expected)


def test_audit_does_not_raise_on_corrupt_archives(spark):
    # Synthetic data: one archive, corrupted at each offset by a byte flip or by truncation.
    valid = make_zip_bytes({RATINGS_MEMBER: "1::2::3::4\n" * 20})
    flipped = [
        valid[:i] + bytes([valid[i] ^ 0xFF]) + valid[i + 1 :] for i in range(len(valid))
    ]
    truncated = [valid[:i] for i in range(len(valid))]
    archives_df = create_local_df(spark, zip(flipped + truncated), "content BINARY")
    for content, status, n_lines, _ in rows_of(archives.inspect_archives(archives_df)):
        assert n_lines in (None, 20)
        assert status == "damaged" or len(content) == len(valid)


def test_read_delimited_supports_literal_delimiters_and_compressed_files(
    spark, tmp_path
):
    (tmp_path / "tags.gz").write_bytes(
        gzip.compress(b'1|.|"a|b|.|2.5|.|extra\n\nx|.|\n')
    )
    df = read_delimited(
        spark, str(tmp_path), "id BIGINT, tag STRING, weight DOUBLE", "|.|"
    )
    assert_same_rows(df, [(1, '"a|b', 2.5), (None, None, None), (None, "", None)])


def test_only_new_files_are_staged(spark, tmp_path):
    landing = tmp_path / "in box"
    target = tmp_path / "out"
    (landing / "2024").mkdir(parents=True)
    (landing / "a+b %41.dat").write_text("1::2::3::4\n\n1::2::9::4\n")
    (landing / "empty.dat").write_text("")
    initial = [("a+b %41.dat", 3, 1, 3.0)]
    assert_same_rows(
        ingest.load_new_rating_files(spark, str(landing), str(target)), initial
    )

    mtimes_before = get_file_mtimes(target)
    assert_same_rows(
        ingest.load_new_rating_files(spark, str(landing), str(target)), initial
    )
    assert get_file_mtimes(target) == mtimes_before

    (landing / "2024" / "b.dat").write_text("5::6::4.5::7\r\n5::6::4.5::7")
    combined = [*initial, ("2024/b.dat", 2, 2, 9.0)]
    assert_same_rows(
        ingest.load_new_rating_files(spark, str(landing), str(target)), combined
    )
    assert mtimes_before.items() <= get_file_mtimes(target).items()


@pytest.mark.parametrize(
    "job",
    [ingest.stage_rating_files, ingest.unpack_archives, streams.stream_ingest_ratings],
    ids=lambda job: job.__name__,
)
def test_incremental_run_matches_full_load(spark, tmp_path, output, job):
    lines = [(1, "a", "1::2::3::4"), (2, "b", "5::6::4::8"), (3, "a", "1::2::3::4")]
    archive_rows = [
        (i, "export.zip", make_zip_bytes({RATINGS_MEMBER: line}))
        for i, _, line in lines
    ]
    data_dir = write_tables(
        tmp_path, rating_lines=lines[:1], rating_archives=archive_rows[:1]
    )
    assert job(spark, data_dir, output.path).count() == 1
    mtimes_before = get_file_mtimes(output.path)

    write_tables(tmp_path, rating_lines=lines, rating_archives=archive_rows)
    assert_same_rows(job(spark, data_dir, output.path), job(spark, data_dir))
    assert mtimes_before.items() <= get_file_mtimes(output.path).items()


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_ratings,
        ingest.ingest_movies,
        ingest.build_rating_facts,
        ingest.quarantine_rating_lines,
    ],
    ids=lambda job: job.__name__,
)
def test_one_time_load_resumes_on_same_input_and_rejects_changes(
    spark, tmp_path, output, job
):
    lines = [(1, "a", "1::2"), (2, "b", "5::6")]
    data_dir = write_tables(tmp_path, rating_lines=lines[:1], movie_lines=lines[:1])
    assert [job(spark, data_dir, output.path).count() for _ in range(2)] == [1, 1]
    write_tables(tmp_path, rating_lines=lines, movie_lines=lines)
    with pytest.raises(ValueError, match="holds the outputs of"):
        job(spark, data_dir, output.path)


def test_id_with_byte_order_mark_parses_as_null_on_any_line(spark, tmp_path):
    bom_line = "\ufeff1::2::3::4"
    plain_line = "1::2::3::4"
    lines = [
        (1, "a", bom_line),
        (2, "a", bom_line),
        (3, "b", plain_line),
        (4, "b", bom_line),
    ]
    actual = ingest.ingest_ratings(spark, write_tables(tmp_path, rating_lines=lines))
    assert_same_rows(actual, [(1, 2, 3.0, 4), *[(None, 2, 3.0, 4)] * 3])


def test_extracts_custom_archive_member(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(
        make_zip_bytes({"v2/stars": "new", RATINGS_MEMBER: "old"})
    )
    actual = ingest.extract_archives(
        spark, str(tmp_path / "in"), output.path, "v2/stars"
    )
    assert_same_rows(actual, [("a.zip", "v2/stars", 1, "new")])


def test_partially_written_batch_is_restaged(spark, tmp_path, output):
    landing, attempted_files = tmp_path / "in", []
    landing.mkdir()
    for name in "abc":
        (landing / name).write_text(f"line of {name}\n")

    def run_staging(fail_on: str | None):
        def write_batch(file_listing, batch):
            attempted_files.append(file_listing.files.first().file_name)
            batch.write("rows", read_listed_lines(file_listing))
            if attempted_files[-1] == fail_on:
                raise InterruptedError
            batch.write("ledger", file_listing.files)

        files = list_files(spark, str(landing))
        schema = "file_name STRING, line STRING"
        return stage_files(files, write_batch, output, schema, files_per_batch=1)

    with pytest.raises(InterruptedError):
        run_staging(fail_on="b")
    assert_same_rows(
        run_staging(fail_on=None), [(name, f"line of {name}") for name in "abc"]
    )
    assert attempted_files == ["a", "b", "b", "c"]


def test_load_facts_reports_duplicate_ids_and_nulls(spark, tmp_path, output):
    (tmp_path / "ratings.dat").write_text("1::10::4::0\n1::11::x::0\n")
    (tmp_path / "movies.dat").write_text(
        '10::"Zed (1990)::B\n10::"Abe (1990)\n10\n12::Only::C\n'
    )
    paths = (str(tmp_path / name) for name in ("ratings.dat", "movies.dat"))
    facts = ingest.load_facts(spark, *paths, output.path)
    assert_same_rows(
        facts, [(1, 10, 4.0, 0, '"Abe (1990)', None), (1, 11, None, 0, None, None)]
    )
    assert_same_rows(
        output.read("repeated_movie_ids").select("movie_id", "n_entries"), [(10, 3)]
    )
    null_counts = output.read("facts_null_counts").where("n_null > 0")
    assert_same_rows(null_counts, [("rating", 1, 2), ("title", 1, 2), ("genres", 2, 2)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            upkeep.append_new_ratings,
            [(1, 1, 3.0, 5, "history"), (1, 1, 4.0, 5, "feed"), (1, 1, 5.0, 4, "feed")],
        ),
        (upkeep.upsert_latest_ratings, [(1, 1, 4.0, 5, "updated")]),
    ],
    ids=["append", "upsert"],
)
def test_batches_accumulate_and_replay_is_idempotent(
    spark, tmp_path, output, job, expected
):
    history = (1, 1, 3.0, 5)
    newer = (1, 1, 4.0, 5)
    older = (1, 1, 5.0, 4)
    first_dir = write_tables(
        tmp_path / "first", ratings=[history], rating_feed=[(1, *newer, 9)] * 2
    )
    second_dir = write_tables(
        tmp_path / "second", rating_feed=[(2, *older, 9), (3, *history, 9)]
    )
    job(spark, first_dir, output.path)
    assert_same_rows(job(spark, second_dir, output.path), expected)

    mtimes_before = get_file_mtimes(output.path)
    assert_same_rows(job(spark, first_dir, output.path), expected)
    assert get_file_mtimes(output.path) == mtimes_before

"""Tests that compare incremental fact table refreshes with a full load of the same files."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from halfstar.plans import ingest
from halfstar.sources.fact_store import FactStore
from tests.support import assert_same_rows, get_file_mtimes, rows_of
from tests.test_listing import write_files

INITIAL_FILES = {
    **{f"ratings/{i}.dat": f"{i}::{10 + i}::4::0\n".encode() * 2 for i in range(8)},
    "ratings/odd.dat": b"\nuser::movie\n1::99::3::0\n",
    "movies/a.dat": b"10::Ten (1990)::A\n11::Eleven::B\n12::Twelve::C\n",
    "movies/b.dat": b"12::A Dozen::C\n13::Thirteen\n",
}


@pytest.fixture
def landing(tmp_path) -> Path:
    return Path(write_files(tmp_path / "landing", INITIAL_FILES))


@pytest.fixture
def refresh(spark, landing, output):
    input_dirs = [f"{landing}/ratings", f"{landing}/movies"]
    return lambda **options: ingest.refresh_facts(
        spark, *input_dirs, output.path, **options
    )


def run_full_load(spark, landing: Path):
    input_dirs = [f"{landing}/ratings", f"{landing}/movies"]
    return ingest.load_facts(spark, *input_dirs, f"{landing.parent}/{uuid4().hex}")


def test_refresh_handles_added_rewritten_and_removed_files(
    spark, landing, output, refresh, no_broadcast
):
    assert_same_rows(refresh(), run_full_load(spark, landing))
    assert (
        ingest.last_fact_changes(spark, output.path).where("change = 'added'").count()
        == 11
    )

    original_mtime = (landing / "ratings/4.dat").stat().st_mtime_ns
    changed_files = {
        "ratings/4.dat": b"4::14::1::0\n" * 2,
        "ratings/5.dat": b"",
        "ratings/2024/copy.dat": INITIAL_FILES["ratings/0.dat"],
        "movies/a.dat": b"10::Ten (1990)::A\n12::Twelve::C\n99::Listed Late::D\n",
    }
    write_files(landing, changed_files)
    os.utime(landing / "ratings/4.dat", ns=(original_mtime, original_mtime))
    for name in ("ratings/6.dat", "movies/b.dat"):
        (landing / name).unlink()
    assert_same_rows(refresh(), run_full_load(spark, landing))
    assert_same_rows(
        ingest.last_fact_changes(spark, output.path),
        [
            *(("ratings", name, "rewritten") for name in ("4.dat", "5.dat")),
            *[("ratings", "2024/copy.dat", "added"), ("ratings", "6.dat", "removed")],
            *[("movies", "a.dat", "rewritten"), ("movies", "b.dat", "removed")],
        ],
    )

    mtimes_before = get_file_mtimes(output.path)
    assert refresh().count() == refresh(compare="time").count() == 17
    assert get_file_mtimes(output.path) == mtimes_before


def test_refresh_rewrites_only_affected_parts(spark, landing, output, refresh):
    def refresh_and_get_replaced_files() -> set[str]:
        previous_table = FactStore(output / "facts").table
        refresh(compare="time")
        replaced_parts = set(previous_table.parts) - set(
            FactStore(output / "facts").table.parts
        )
        return {
            name
            for (name,) in rows_of(
                previous_table.read(replaced_parts).select("file_name")
            )
        }

    refresh(compare="time", n_buckets=10_000)
    write_files(
        landing,
        {"ratings/new.dat": b"9::10::5::0\n", "movies/c.dat": b"500::Unrated::E"},
    )
    assert refresh_and_get_replaced_files() == set()
    write_files(
        landing, {"ratings/7.dat": b"7::10::5::0\n", "movies/c.dat": b"14::Fourteen::E"}
    )
    assert refresh_and_get_replaced_files() == {"7.dat", "4.dat"}
    assert_same_rows(FactStore(output / "facts").facts(), run_full_load(spark, landing))

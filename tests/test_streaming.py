"""Streams that get their input in several deliveries and are stopped along the way."""

import os
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.operators.deliveries import deduplicate_events
from halfstar.plans import ingest_sql, streams, streams_sql
from halfstar.sources.incremental import AppendTable
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.runner import STATE_STORE_DEFAULTS, FileStream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    measured,
    rows_of,
    run_sql,
    table_rows,
)

SQL_BY_STREAM = {
    streams.stream_rating_features: streams_sql.EVENT_FEATURES,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_weekly_ratings: streams_sql.WEEKLY_RATINGS,
    streams.stream_top_titles: streams_sql.FEED_TOP_TITLES,
    streams.stream_movie_effects: streams_sql.CURRENT_MOVIE_EFFECTS,
    streams.stream_user_effects: streams_sql.CURRENT_USER_EFFECTS,
    streams.stream_score_requests: streams_sql.SCORED_REQUESTS,
    streams.stream_rmse_monitor: streams_sql.DAILY_ERRORS,
}


def backdate_file(file: Path, years: int) -> None:
    """Make a file look like a backfill that was copied with its old modification time."""
    os.utime(file, (time.time() - years * 365 * 86_400,) * 2)


def fail_next_batch(monkeypatch, run, *, after_storing: bool) -> None:
    """Run a stream and break it before the batch is committed, with its output stored or not."""
    real_run = FileStream.run

    def run_and_stop(stream, rows, store, mode="append"):
        def store_and_stop(batch_no, batch):
            if after_storing:
                store(batch_no, batch)
            raise InterruptedError

        real_run(stream, rows, store_and_stop, mode)

    with monkeypatch.context() as patch:
        patch.setattr(FileStream, "run", run_and_stop)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run()


@pytest.mark.parametrize("job", SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_deliveries_and_stops_do_not_change_the_result(
    spark, awkward_dir, tmp_path, output, monkeypatch, job
):
    live = tmp_path / "live"
    live.mkdir()
    for name in ("ratings.parquet", "movies.parquet"):
        (live / name).write_bytes(Path(awkward_dir, name).read_bytes())

    def deliver(third: int) -> None:
        for name in ("rating_feed.parquet", "score_requests.parquet"):
            rows = pq.read_table(Path(awkward_dir, name))
            (live / name).mkdir(exist_ok=True)
            pq.write_table(rows[third::3], live / name / f"delivery-{third}.parquet")
            backdate_file(live / name / f"delivery-{third}.parquet", years=third)

    def run():
        return job(spark, str(live), output.path)

    deliver(0)
    fail_next_batch(monkeypatch, run, after_storing=False)
    run()
    deliver(1)
    fail_next_batch(monkeypatch, run, after_storing=True)
    deliver(2)
    assert_matches_sql(run(), SQL_BY_STREAM[job], awkward_dir)
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_DEFAULTS
    )


def test_every_landed_line_is_loaded_or_quarantined_once(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = [f"{line}\n" for _, _, line in table_rows(awkward_dir, "rating_lines")]

    def run():
        return streams.watch_rating_files(spark, str(landing), output.path)

    assert run().isEmpty()
    (landing / "first.dat").write_bytes("".join(lines[0::2]).encode())
    fail_next_batch(monkeypatch, run, after_storing=True)
    (landing / "second.dat").write_bytes("".join(lines[1::2]).encode())
    backdate_file(landing / "second.dat", years=1)
    assert_matches_sql(run(), ingest_sql.VALID_TYPED_RATINGS, awkward_dir)
    rejected = run_sql(ingest_sql.REJECTED_LINES, awkward_dir).select(
        ["line", "reason"]
    )
    assert_same_rows(output.read("quarantine").select("line", "reason"), rejected)


@pytest.mark.parametrize(
    "job", [streams.stream_movie_effects, streams.stream_user_effects]
)
def test_a_batch_writes_only_the_keys_that_it_changed(spark, tmp_path, output, job):
    history = [(no, no, 3.0, 0) for no in range(50)]
    pq.write_table(make_arrow_table("ratings", history), tmp_path / "ratings.parquet")
    (tmp_path / "rating_feed.parquet").mkdir()
    for age, ids in enumerate([[50], range(50)]):
        file = tmp_path / "rating_feed.parquet" / f"{age}.parquet"
        pq.write_table(
            make_arrow_table("rating_feed", [(no, *history[no % 50], 9) for no in ids]),
            file,
        )
        backdate_file(file, years=age)
    assert job(spark, str(tmp_path), output.path, batch_mb=1 / 1024).count() == 50
    parts = output / "feed_totals/parts"
    assert [parts.read(write).count() for write in parts.names()] == [50, 1]


def test_a_storm_of_one_event_is_thinned_before_the_shuffle(spark, tmp_path, output):
    events = [(no, no, 1, 3.0, 0, 9) for no in range(100)] + [(None,) * 6]
    pq.write_table(
        make_arrow_table("rating_feed", events[:1] * 50_000 + events),
        tmp_path / "a.parquet",
    )
    seen = {}

    def note(batch, _):
        with measured(spark) as work:
            seen["events"] = rows_of(batch)
        seen.update(work)

    feed = FileStream(str(tmp_path / "*.parquet"), output).read(FEED_SCHEMA)
    writer = (
        deduplicate_events(feed)
        .writeStream.foreachBatch(note)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=output.path).awaitTermination()
    assert_same_rows(seen["events"], events)
    assert len(events) <= seen["shuffled"] < 2 * len(events)


def test_a_backlog_is_cut_into_batches(tmp_path, output):
    for name in "abc":
        (tmp_path / f"{name}.txt").write_text(f"{name}\n")
    stream = FileStream(str(tmp_path / "*.txt"), output, bytes_per_batch=2)
    table = AppendTable(output / "lines", "line STRING")
    stream.run(stream.read("line STRING", "text"), table.write)
    assert table.batches() == [0, 1, 2]
    assert_same_rows(table.read(), zip("abc"))


def test_with_an_interval_a_stream_keeps_watching(spark, tmp_path, output):
    stream = FileStream(str(tmp_path / "*.txt"), output, interval="100 milliseconds")
    arrived = threading.Semaphore(0)
    lines = stream.read("line STRING", "text")
    watcher = threading.Thread(
        target=stream.run, args=(lines, lambda *_: arrived.release())
    )
    watcher.start()
    try:
        for name in "ab":
            (tmp_path / name).write_text("line\n")
            (tmp_path / name).rename(tmp_path / f"{name}.txt")
            assert arrived.acquire(timeout=120)
        assert watcher.is_alive()
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        watcher.join()

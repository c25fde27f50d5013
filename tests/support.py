"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import json
import math
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the Spark jobs run inside the ``with`` block.

    On exit, the yielded counter holds the number of ``jobs``, the records ``read``, ``shuffled``
    and ``written``, total ``shuffled_bytes``, ``largest_shuffle`` (most shuffle bytes written by a
    stage) and ``largest_task`` (most shuffle records read by a task).

    Metrics come from task events because Spark's status store evicts stages in long sessions.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with _capture_event_log(spark) as events:
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids, bytes_by_stage = set(), Counter()
    for event in events:
        if (
            "Stage IDs" in event
            and event["Properties"].get("spark.jobGroup.id") == job_group
        ):
            stage_ids.update(event["Stage IDs"])
            metrics["jobs"] += 1
        elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
            task_metrics = event["Task Metrics"]
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            bytes_by_stage[event["Stage ID"]] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["largest_task"] = max(metrics["largest_task"], shuffle_records_read)
    metrics.update(
        shuffled_bytes=bytes_by_stage.total(),
        largest_shuffle=max(bytes_by_stage.values(), default=0),
    )


@contextmanager
def _capture_event_log(spark: SparkSession) -> Iterator[list[dict]]:
    """Record Spark events to a temporary event log and load them into the yielded list on exit."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = jvm.org.apache.spark.SparkConf(False)
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        scala_sc.addSparkListener(listener)
        try:
            yield events
            scala_sc.listenerBus().waitUntilEmpty()
        finally:
            scala_sc.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_bytes().splitlines())


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir: str, name: str) -> list[tuple]:
    return rows_of(pq.read_table(f"{data_dir}/{name}.parquet"))


def make_zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables are equal, ignoring row order and allowing a tolerance for floats."""
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(actual, wanted, tolerance: float) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return actual == wanted

"""Restore archived deliveries as files, so backfills use the same loaders as live data."""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.folder import OutputFolder
from halfstar.sources.storage import Storage
from halfstar.sources.tables import read_table

# Each batch records its restored row IDs under a hidden path that file readers skip.
LEDGER_PATH = "_restored/ids"
BYTE_ORDER_MARK = "\ufeff"
BOM_LINES_PER_PART = 10_000


def extract_file_digest(file_name: Column | str) -> Column:
    """Extract the SHA-256 of a restored text file's original name from its path.

    Names are hashed because they may contain arbitrary characters.
    """
    return F.regexp_extract(file_name, "/file=([0-9a-f]+)/", 1)


def extract_archive_id(file_name: Column | str) -> Column:
    """Extract the ``archive_id`` from a restored zip file's name."""
    return F.substring_index(file_name, ".", 1).cast("bigint")


def restore_text_files(data_dir: str, table: str, output: OutputFolder) -> str:
    """Write unrestored raw lines back to text files and return the landing folder path.

    Each original file becomes a folder of part files, so large files are written in parallel.
    """
    landing, lines_df = _find_unrestored_rows(data_dir, table, "line_id", output)
    if lines_df is not None:
        with landing.publishing(f"batch-{uuid4().hex}") as batch:
            _assign_text_parts(lines_df).write.mode("append").partitionBy(
                "file", "part"
            ).text(batch.path)
            lines_df.select("line_id").write.parquet((batch / LEDGER_PATH).path)
    return landing.path


def restore_archives(data_dir: str, output: OutputFolder) -> str:
    """Write unrestored archives as ``<archive_id>.zip`` and return the landing folder path."""
    landing, archives_df = _find_unrestored_rows(
        data_dir, "rating_archives", "archive_id", output
    )
    if archives_df is not None:
        with landing.publishing(f"batch-{uuid4().hex}") as batch:
            write_files = partial(_write_files, uri=landing.uri())
            ids_df = archives_df.drop("file_name").mapInArrow(
                write_files, "archive_id BIGINT"
            )
            ids_df.write.parquet((batch / LEDGER_PATH).path)
    return landing.path


def _find_unrestored_rows(
    data_dir: str, table: str, key: str, output: OutputFolder
) -> tuple[OutputFolder, DataFrame | None]:
    """Return the landing folder and the rows still to restore (None if it is up to date)."""
    landing = (output / f"landing/{table}").claim(data_dir) / "files"
    df = read_table(output.spark, data_dir, table)
    if not landing.has_match("batch-*"):
        return landing, df
    pending_df = df.join(
        landing.read(f"batch-*/{LEDGER_PATH}", f"{key} BIGINT"), key, "anti"
    )
    return landing, None if pending_df.isEmpty() else pending_df


def _assign_text_parts(lines_df: DataFrame) -> DataFrame:
    """Assign the ``file`` and ``part`` partition columns to each ``line``.

    Text readers strip a byte order mark (BOM) at the start of a file. Lines that begin with one
    therefore go into separate parts, each prefixed with an extra BOM.
    """
    file_digest = F.sha2("file_name", 256)
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    plain_df = lines_df.where(~has_bom).select(file_digest, F.lit("plain"), "line")
    bom_df = (
        lines_df.where(has_bom)
        .groupBy(file_digest, F.expr(f"string(line_id div {BOM_LINES_PER_PART})"))
        .agg(
            F.concat(F.lit(BYTE_ORDER_MARK), F.array_join(F.collect_list("line"), "\n"))
        )
    )
    return plain_df.union(bom_df).toDF("file", "part", "line")


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    storage = Storage(uri)
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["content"]
        ):
            if not storage.entry(f"{archive_id}.zip").is_file:
                storage.write(f"{archive_id}.zip", content.as_buffer())
        yield batch.select(["archive_id"])

"""Incremental ingestion of raw files: each file is staged exactly once across job runs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.archives import (
    ARCHIVE_LINE_SCHEMA,
    DAMAGED,
    MemberNames,
    validate_archives,
)
from halfstar.sources.delimited import parse_lines
from halfstar.sources.files import read_listed_lines
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import FILE_SCHEMA, FileListing
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.sources.workspace import scratch_scope

# Batch size limits, which bound the work lost when a job is interrupted.
FILES_PER_BATCH = 1_000_000
BYTES_PER_BATCH = 1 << 40
# One task writes each slice of a large member. Splitting its output allows parallel parsing.
LINES_PER_FILE = 2_000_000
FILE_NAME_SCHEMA = "file_name STRING"
LEDGER_SCHEMA = f"{FILE_SCHEMA}, status STRING"

# Takes a file listing and a batch folder, and writes the converted ``rows``, a ``ledger`` with one
# row per file, and any additional reports to that folder. A file whose ledger ``status`` is
# 'damaged' must not produce any rows.
type BatchWriter = Callable[[FileListing, OutputFolder], None]


def stage_files(
    listing: FileListing,
    write_batch: BatchWriter,
    target: OutputFolder,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stage the files that are not yet in ``target`` and return all staged rows.

    Files are staged in batches. A single rename commits a batch's rows together with the ledger
    of their source files. An interruption loses at most the in-progress batch, whose files are in
    no ledger and are staged again. :func:`get_file_states` finds pending files by joining the
    listing with the ledgers, so already staged files are not opened.
    """
    if target.names():
        listing = listing.narrowed(
            get_file_states(listing, target).where("state = 'open'")
        )
    for batch_listing in listing.in_batches(files_per_batch, bytes_per_batch):
        with (
            scratch_scope(target.spark),
            target.publishing(f"batch-{uuid4().hex}") as batch,
        ):
            write_batch(batch_listing, batch)
    if not target.names():
        return create_local_df(target.spark, [], schema)
    return target.read("batch-*/rows", schema)


def get_file_states(listing: FileListing, target: OutputFolder) -> DataFrame:
    """Return the ``state`` of every file in the listing or in the ledgers of ``target``.

    The states are 'staged', 'changed' (modified since staging), 'gone' (no longer listed),
    'damaged' (known to be corrupt) and 'open' (pending). A corrupt file produced no rows, so it
    returns to 'open' when its size or modification time changes, e.g. after a retried download.
    """
    ledger_df = create_local_df(target.spark, [], LEDGER_SCHEMA)
    if target.names():
        ledger_df = target.read("batch-*/ledger", LEDGER_SCHEMA)
    version = F.struct("size", "modified")
    is_damaged = F.col("status").eqNullSafe(DAMAGED)
    versions_df = ledger_df.groupBy("file_name").agg(
        F.collect_set(F.when(~is_damaged, version)).alias("staged"),
        F.collect_set(F.when(is_damaged, version)).alias("damaged"),
    )
    state = (
        F.when(F.isnull("size"), "gone")
        .when(F.array_contains("staged", version), "staged")
        .when(F.array_size("staged") > 0, "changed")
        .when(F.array_contains("damaged", version), DAMAGED)
        .otherwise("open")
    )
    files_df = listing.files
    return files_df.join(versions_df, "file_name", "full").select(
        *files_df.columns, state.alias("state")
    )


def stage_ratings(listing: FileListing, target: OutputFolder) -> DataFrame:
    """Stage rating files as typed rows with their ``file_name``."""

    def write_batch(batch_listing: FileListing, batch: OutputFolder) -> None:
        parsed_df = parse_lines(
            read_listed_lines(batch_listing), RATING_SCHEMA, keep=["file_name"]
        )
        batch.write_all({"rows": parsed_df, "ledger": batch_listing.files})

    return stage_files(
        listing, write_batch, target, f"{FILE_NAME_SCHEMA}, {RATING_SCHEMA}"
    )


def stage_archives(
    listing: FileListing, target: OutputFolder, members: MemberNames = MemberNames()
) -> DataFrame:
    """Stage the lines of the selected zip ``members`` and record corrupt archives in ``damaged``.

    The ledger holds each archive's status, line counts and any corruption details.
    """

    def write_batch(batch_listing: FileListing, batch: OutputFolder) -> None:
        archives = validate_archives(batch_listing, members)

        def write_rows() -> None:
            batch.write("rows", archives.lines(), maxRecordsPerFile=LINES_PER_FILE)

        def write_reports() -> None:
            ledger_df = batch.write("ledger", archives.report())
            batch.write(
                "damaged",
                ledger_df.where(F.col("status") == DAMAGED).select("file_name"),
            )

        run_concurrently(target.spark, [write_rows, write_reports])

    return stage_files(listing, write_batch, target, ARCHIVE_LINE_SCHEMA)

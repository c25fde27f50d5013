"""Ingestion jobs for raw text files and zip archives.

Jobs that take input directories read files directly. The others run those loaders on the deliveries
archived in the service's tables. Each loader either processes changes incrementally or rejects an
output folder built from different inputs. Staging and extraction keep the first valid version of
each file; ``staging_status`` reports which files have changed since.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.features import deduplicate_catalogue
from halfstar.operators.joins import lookup
from halfstar.operators.profile import null_counts
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    ARCHIVE_LINE_SCHEMA,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    MemberNames,
    validate_archives,
    inspect_archives,
)
from halfstar.sources.delimited import (
    get_accepted_ratings,
    validate_rating_lines,
    parse_lines,
    read_movie_files,
    read_rating_files,
    get_rejected_lines,
)
from halfstar.sources.fact_store import FactStore
from halfstar.sources.files import compute_input_fingerprint
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import list_files
from halfstar.sources.manifest import N_BUCKETS
from halfstar.sources.replay import (
    restore_archives,
    restore_text_files,
    extract_archive_id,
    extract_file_digest,
)
from halfstar.sources.staging import get_file_states, stage_archives, stage_ratings
from halfstar.sources.tables import RATING_SCHEMA, read_table, get_table_path
from halfstar.sources.workspace import materialize, resolve_output_folder, scratch_scope
from halfstar.sources.zip_source import read_zip_lines


def load_ratings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load rating files into a typed table; malformed values become null without failing the job.

    Writes ``ratings`` and ``ratings_null_counts``.
    """
    output = _reserve_output_folder(spark, output_dir, "load_ratings", input_dir)
    return _write_with_profile(output, "ratings", read_rating_files(spark, input_dir))


def load_movies(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load catalogue files into a typed table, preserving titles verbatim.

    Writes ``movies`` and ``movies_null_counts``.
    """
    output = _reserve_output_folder(spark, output_dir, "load_movies", input_dir)
    return _write_with_profile(output, "movies", read_movie_files(spark, input_dir))


def load_facts(
    spark: SparkSession, ratings_dir: str, movies_dir: str, output_dir: str
) -> DataFrame:
    """Build the fact table by enriching every rating line with its movie's title and genres.

    The catalogue is deduplicated on ``movie_id`` to prevent join fan-out.
    Writes ``facts``, ``facts_null_counts`` and ``repeated_movie_ids``.
    """
    output = _reserve_output_folder(
        spark, output_dir, "load_facts", ratings_dir, movies_dir
    )
    catalogue = materialize(deduplicate_catalogue(read_movie_files(spark, movies_dir)))
    facts = lookup(
        read_rating_files(spark, ratings_dir), catalogue.drop("n_entries"), "movie_id"
    )
    output.write("repeated_movie_ids", catalogue.where("n_entries > 1"))
    return _write_with_profile(output, "facts", facts)


def refresh_facts(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    compare: str = "content",
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Load the fact table, or refresh it incrementally for added, modified and deleted files.

    The result always matches ``load_facts`` on the current files. ``compare`` controls change
    detection: 'content' reads every file once, while 'time' relies on file sizes and modification
    times and opens only changed files. Maintains ``facts``; ``last_fact_changes`` reports the
    changed files.
    """
    if compare not in ("content", "time"):
        raise ValueError(
            f"files are compared by 'content' or by 'time', not by {compare!r}"
        )
    output = resolve_output_folder(
        spark, output_dir, "refresh_facts", ratings_dir, movies_dir
    )
    listing_tasks = [
        partial(list_files, spark, folder) for folder in (ratings_dir, movies_dir)
    ]
    store = FactStore(output / "facts", n_buckets)
    store.refresh(
        *run_concurrently(spark, listing_tasks), by_content=compare == "content"
    )
    return store.facts()


def last_fact_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the files added, rewritten or removed in the last refresh that changed the facts."""
    return FactStore(OutputFolder(spark, output_dir) / "facts").changes()


def load_new_rating_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Stage new rating files and summarize all staged data per file.

    Writes batches of typed rows to ``staged``. Nothing is written if there are no new files.
    """
    output = resolve_output_folder(
        spark, output_dir, "load_new_rating_files", input_dir
    )
    staged_ratings = stage_ratings(list_files(spark, input_dir), output / "staged")
    return staged_ratings.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid_rating()).alias("n_valid"),
        F.sum(F.when(is_valid_rating(), F.col("rating")).otherwise(0.0)).alias(
            "rating_sum"
        ),
    )


def extract_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Incrementally extract rating and catalogue lines from new zip files.

    Writes batches to ``extracted``; each contains the lines, every archive's status, and a list of
    corrupt archives. A corrupt archive is retried after it is downloaded again. Returns all lines
    extracted so far.
    """
    members = MemberNames((ratings_member,), (movies_member,))
    output = resolve_output_folder(
        spark, output_dir, "extract_archives", input_dir, members
    )
    return stage_archives(list_files(spark, input_dir), output / "extracted", members)


def check_archive_files(
    spark: SparkSession,
    input_dir: str,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Report each zip file's status, line counts and any corruption without extracting it."""
    members = MemberNames((ratings_member,), (movies_member,))
    return validate_archives(list_files(spark, input_dir), members, copy=False).report()


def preview_archive_files(
    spark: SparkSession, input_dir: str, members: str = RATINGS_MEMBER
) -> DataFrame:
    """Summarize the ratings in each zip file without extracting or writing anything.

    Reads the members whose names match the ``members`` pattern. For each file, returns ``n_lines``
    along with ``n_valid``, ``mean_rating``, ``first_ts`` and ``last_ts`` for its valid ratings.
    Corrupt members are skipped, and files with no readable lines are omitted.
    """
    lines = read_zip_lines(spark, input_dir, members, skip_damaged=True)
    rating, ts = (F.when(is_valid_rating(), F.col(name)) for name in ("rating", "ts"))
    by_file = parse_lines(lines, RATING_SCHEMA, keep=["file_name"]).groupBy("file_name")
    return by_file.agg(
        F.count("*").alias("n_lines"),
        F.count(rating).alias("n_valid"),
        F.avg(rating).alias("mean_rating"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def salvage_archive_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Recover lines from members that extraction skips but that pass checksum validation.

    These are the complete members of truncated downloads and the intact members of partly corrupt
    archives. No data from a corrupt member is returned. Writes ``salvaged``.
    """
    members = MemberNames((ratings_member,), (movies_member,))
    archives = list_files(spark, input_dir)
    output = resolve_output_folder(
        spark, output_dir, "salvage", archives.fingerprint, members
    )
    if output.has_table("salvaged"):
        return output.read("salvaged", ARCHIVE_LINE_SCHEMA)
    with scratch_scope(spark):
        validation_result = validate_archives(archives, members, recover=True)
        return output.write("salvaged", validation_result.salvaged_lines())


def staging_status(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Report which files are staged, pending, corrupt, modified since staging, or deleted.

    Takes the same folders as ``load_new_rating_files`` or ``extract_archives``. Does not open input
    files or modify the output.
    """
    output = OutputFolder(spark, output_dir)
    staging_folder = output / (
        "extracted" if (output / "extracted").exists() else "staged"
    )
    return get_file_states(list_files(spark, input_dir), staging_folder)


def ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived rating files into a typed table, one row per line."""
    output = resolve_output_folder(spark, output_dir)
    return load_ratings(
        spark, restore_text_files(data_dir, "rating_lines", output), output.path
    )


def ingest_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived catalogue files into a typed table, one row per line."""
    output = resolve_output_folder(spark, output_dir)
    return load_movies(
        spark, restore_text_files(data_dir, "movie_lines", output), output.path
    )


def build_rating_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table from the archived rating and catalogue files."""
    output = resolve_output_folder(spark, output_dir)
    ratings_dir, movies_dir = run_concurrently(
        spark,
        [
            lambda: restore_text_files(data_dir, "rating_lines", output),
            lambda: restore_text_files(data_dir, "movie_lines", output),
        ],
    )
    return load_facts(spark, ratings_dir, movies_dir, output.path)


def stage_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage archived rating files and return each file's row count, valid count and rating sum."""
    output = resolve_output_folder(spark, output_dir)
    landing_dir = restore_text_files(data_dir, "rating_lines", output)
    part_stats = load_new_rating_files(spark, landing_dir, output.path)
    file_stats = part_stats.groupBy(
        extract_file_digest("file_name").alias("digest")
    ).agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_valid", "rating_sum")))
    file_names = (
        read_table(spark, data_dir, "rating_lines").select("file_name").distinct()
    )
    return file_names.join(
        file_stats, F.sha2("file_name", 256) == F.col("digest")
    ).drop("digest")


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every line of the ratings and catalogue members of the archived downloads."""
    output = resolve_output_folder(spark, output_dir)
    lines = extract_archives(spark, restore_archives(data_dir, output), output.path)
    archive_id = extract_archive_id("file_name").alias("archive_id")
    return lines.select(archive_id, "member", "line_no", "line")


def salvage_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover intact members from the corrupt downloads that ``unpack_archives`` skips."""
    output = resolve_output_folder(spark, output_dir)
    lines = salvage_archive_files(
        spark, restore_archives(data_dir, output), output.path
    )
    archive_id = extract_archive_id("file_name").alias("archive_id")
    return lines.select(archive_id, "member", "line_no", "line")


def archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List and individually validate the ratings and catalogue members of the archived downloads.

    This shows what can be recovered from a corrupt archive. ``n_bytes`` and ``n_lines`` are null
    when ``is_damaged`` is true. An archive with an unreadable directory, or with neither member,
    produces one row with a null ``member``.
    """
    archives = list_files(
        spark, restore_archives(data_dir, resolve_output_folder(spark, output_dir))
    )
    return validate_archives(archives, copy=False).members.select(
        extract_archive_id("file_name").alias("archive_id"),
        *("member", "packed_bytes", "n_bytes", "n_lines"),
        F.isnotnull("damage").alias("is_damaged"),
    )


def preview_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rating count, mean rating and timestamp range for each archived download."""
    archives_dir = restore_archives(data_dir, resolve_output_folder(spark, output_dir))
    stats = preview_archive_files(spark, archives_dir)
    return stats.select(
        extract_archive_id("file_name").alias("archive_id"), *stats.columns[1:]
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's status, line counts and first identical copy before loading."""
    inspected = inspect_archives(read_table(spark, data_dir, "rating_archives"))
    report = materialize(
        inspected.withColumn("digest", F.sha2("content", 256)).drop(
            "file_name", "content"
        )
    )
    first_copies = report.groupBy("digest").agg(
        F.min("archive_id").alias("first_copy_id")
    )
    return lookup(report, first_copies, "digest").drop("digest")


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw rating lines and return the rejected lines with their rejection reasons.

    Writes ``accepted`` and ``quarantine``.
    """
    lines_path = get_table_path(data_dir, "rating_lines")
    output = _reserve_output_folder(
        spark, output_dir, "quarantine_rating_lines", lines_path
    )
    validated = validate_rating_lines(read_table(spark, data_dir, "rating_lines"))
    tables = {
        "accepted": get_accepted_ratings(validated),
        "quarantine": get_rejected_lines(validated),
    }
    return output.write_all(tables)["quarantine"]


def _reserve_output_folder(
    spark: SparkSession, output_dir: str | None, job: str, *inputs: str
) -> OutputFolder:
    """Return an output folder reserved for the job and the current fingerprint of its inputs."""
    return resolve_output_folder(
        spark, output_dir, job, *inputs, compute_input_fingerprint(spark, *inputs)
    )


def _write_with_profile(
    output: OutputFolder, table_name: str, table: DataFrame
) -> DataFrame:
    written = output.write(table_name, table)
    output.write(f"{table_name}_null_counts", null_counts(written))
    return written

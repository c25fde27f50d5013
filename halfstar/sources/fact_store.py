"""A fact table refreshed incrementally as raw rating and movie files are added, rewritten or removed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.features import deduplicate_catalogue
from halfstar.operators.joins import lookup, semi_join, anti_join_on_shared_columns
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.delimited import parse_lines
from halfstar.sources.files import read_listed_lines, add_file_digests
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import FILE_SCHEMA, FileListing, detect_file_changes
from halfstar.sources.manifest import N_BUCKETS, PLACE_COLUMNS, ManifestTable, Part
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from halfstar.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

FACT_SCHEMA = f"file_name STRING, {RATING_SCHEMA}, title STRING, genres STRING"

# Metadata tables for each version of the fact table. A file's kind is 'ratings' or 'movies'.
METADATA_SCHEMAS = {
    "files": f"kind STRING, {FILE_SCHEMA}, digest BIGINT",
    "changes": "kind STRING, file_name STRING, change STRING",
    "catalogue": f"{MOVIE_SCHEMA}, n_entries BIGINT",
}


class FactStore:
    """All rating lines enriched with movie title and genres, bucketed by source file.

    A refresh parses only new or rewritten rating files. It rewrites the buckets that contained a
    rewritten or removed file and the parts that contain a movie whose catalogue entry changed;
    other parts are left unchanged. A single manifest atomically commits the facts with their
    source listing and catalogue, so an interrupted refresh leaves the previous version intact.
    """

    def __init__(self, folder: OutputFolder, n_buckets: int = N_BUCKETS) -> None:
        self.table = ManifestTable(folder, FACT_SCHEMA, ["file_name"], n_buckets)
        self._spark = folder.spark
        self._loads = folder / "loads"

    def facts(self) -> DataFrame:
        return self.table.read().drop("file_name")

    def changes(self) -> DataFrame:
        """Return the files that were 'added', 'rewritten' or 'removed' in the current version."""
        return self._companion("changes")

    def refresh(
        self, ratings: FileListing, movies: FileListing, by_content: bool = True
    ) -> bool:
        """Sync the table with the listed files and return whether anything changed.

        If ``by_content`` is false, files are compared only by size and modification time.
        """
        with scratch_scope(self._spark):
            files_df = materialize(
                _build_file_metadata(ratings, "ratings", by_content).unionByName(
                    _build_file_metadata(movies, "movies", by_content)
                )
            )
            changes_df, counts = materialize_with_metrics(
                detect_file_changes(
                    self._companion("files"), files_df, ["kind", "file_name"]
                ),
                n_files="count(*)",
                n_catalogue_files="count_if(kind = 'movies')",
            )
            if not counts["n_files"]:
                return False

            metadata_tables = {"files": files_df, "changes": changes_df}
            if counts["n_catalogue_files"]:
                entries_df = parse_lines(read_listed_lines(movies), MOVIE_SCHEMA)
                metadata_tables["catalogue"] = deduplicate_catalogue(entries_df)
            load_folder = self._loads.new_subfolder("load")
            catalogue_df = load_folder.write_all(metadata_tables).get("catalogue")
            parts = self._refreshed_parts(
                ratings, changes_df.where("kind = 'ratings'"), catalogue_df
            )
            metadata_locations = dict.fromkeys(
                metadata_tables, load_folder.path.rpartition("/")[2]
            )
            self.table.commit(parts, **{**self.table.notes, **metadata_locations})
        return True

    def _refreshed_parts(
        self,
        ratings: FileListing,
        changes_df: DataFrame,
        new_catalogue_df: DataFrame | None,
    ) -> set[Part]:
        stale_files_df = changes_df.where("change != 'added'").select("file_name")
        files_to_load_df = ratings.files.join(
            changes_df.where("change != 'removed'"), "file_name", "semi"
        )
        ratings_df = parse_lines(
            read_listed_lines(ratings.narrowed(files_to_load_df)),
            RATING_SCHEMA,
            keep=["file_name"],
        )

        parts_to_rewrite = self.table.due_for_compaction(self.table.parts)
        if self.table.parts:
            part_queries = [partial(self._parts_of_files, stale_files_df)]
            if new_catalogue_df is not None:
                part_queries.append(
                    partial(self._parts_of_changed_movies, new_catalogue_df)
                )
            parts_to_rewrite.update(*run_concurrently(self._spark, part_queries))
        if parts_to_rewrite:
            existing_df = self.table.read(parts_to_rewrite).select(*ratings_df.columns)
            ratings_df = ratings_df.unionByName(
                anti_join_on_shared_columns(existing_df, stale_files_df)
            )

        catalogue_df = (
            self._companion("catalogue")
            if new_catalogue_df is None
            else new_catalogue_df
        )
        new_parts = self.table.store(
            lookup(ratings_df, catalogue_df.drop("n_entries"), "movie_id")
        )
        return set(self.table.parts).difference(parts_to_rewrite).union(new_parts)

    def _parts_of_files(self, file_names_df: DataFrame) -> list[Part]:
        buckets = {
            bucket_no
            for (bucket_no,) in file_names_df.select(self.table.bucket)
            .distinct()
            .collect()
        }
        return [part for part in self.table.parts if part.bucket_no in buckets]

    def _parts_of_changed_movies(self, catalogue_df: DataFrame) -> list[Part]:
        """Return the parts with ratings for movies added, updated or deleted in the catalogue."""
        entries_df = (
            self._companion("catalogue").unionByName(catalogue_df).drop("n_entries")
        )
        changed_movies_df = (
            entries_df.groupBy(*entries_df.columns)
            .count()
            .where("count = 1")
            .select("movie_id")
        )
        ratings_df = self.table.read_placed(self.table.parts).select(
            "movie_id", *PLACE_COLUMNS
        )
        affected_parts_df = (
            semi_join(ratings_df, changed_movies_df, distinct=True)
            .select(*PLACE_COLUMNS)
            .distinct()
        )
        part_keys = set(map(tuple, affected_parts_df.collect()))
        return [
            part
            for part in self.table.parts
            if (part.write_id, part.bucket_no) in part_keys
        ]

    def _companion(self, name: str) -> DataFrame:
        if name not in self.table.notes:
            return create_local_df(self._spark, [], METADATA_SCHEMAS[name])
        return self._loads.read(
            f"{self.table.notes[name]}/{name}", METADATA_SCHEMAS[name]
        )


def _build_file_metadata(
    listing: FileListing, kind: str, by_content: bool
) -> DataFrame:
    null_digest_df = listing.files.selectExpr("*", "bigint(NULL) AS digest")
    files_df = add_file_digests(listing) if by_content else null_digest_df
    return files_df.select(F.lit(kind).alias("kind"), "*")

"""Parquet tables that are updated incrementally, with an atomic commit per batch."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import semi_join, anti_join
from halfstar.session import create_local_df
from halfstar.sources.folder import OutputFolder
from halfstar.sources.manifest import (
    KEPT_VERSIONS,
    N_BUCKETS,
    ManifestTable,
    Part,
    by_bucket,
    lies_in,
)

# Low estimate of a stored row's size, used only to size a Bloom filter.
ROW_BYTES = 6


class AppendTable:
    """An append-only table that writes each batch once, to its own ``batch=N`` folder."""

    def __init__(self, folder: OutputFolder, schema: str) -> None:
        self.folder = folder
        self.schema = schema

    def batches(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. Repeating a batch ID is a no-op, so replays are idempotent."""
        self.folder.write(f"batch={batch_id}", df)

    def read(self) -> DataFrame:
        if not self.batches():
            return create_local_df(self.folder.spark, [], self.schema)
        return self.folder.read("batch=*", self.schema)


class VersionedTable(AppendTable):
    """A table where each batch is a full snapshot that replaces the previous one.

    A writer expires its own older versions, retaining a few for in-flight readers.
    """

    def write(self, batch_id: int, df: DataFrame) -> None:
        super().write(batch_id, df)
        self.folder.retire_own_outputs(keep=KEPT_VERSIONS)

    def read(self) -> DataFrame:
        batches = self.batches()
        return (
            self.folder.read(f"batch={batches[-1]}", self.schema)
            if batches
            else super().read()
        )


class UpsertTable:
    """A merge-on-read table whose batches contain only inserted and updated rows, one per key.

    Write cost scales with the size of the change rather than the table. Reads return the latest
    row per key. To keep reads cheap, each batch also compacts the small parts of a few fragmented
    buckets. A bucket's large base part is rewritten only once its deltas reach a comparable size.
    Each batch is one version of a :class:`ManifestTable`, and earlier versions can be opened too.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: str,
        keys: Sequence[str],
        n_buckets: int = N_BUCKETS,
        version: int | None = None,
    ) -> None:
        self.stored = ManifestTable(folder, schema, keys, n_buckets, version)
        self.keys = list(keys)

    def next_batch(self) -> int:
        return self.stored.notes.get("batch_no", -1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch. Repeating a batch ID is a no-op, so replays are idempotent."""
        if batch_id < self.next_batch():
            return
        parts = {*self.stored.parts, *self.stored.store(df)}
        if to_compact := self.stored.due_for_compaction(parts):
            parts = (parts - to_compact).union(
                self.stored.store(self._newest(to_compact))
            )
        self.stored.commit(parts, batch_no=batch_id)

    def read(self) -> DataFrame:
        """Return the latest row per key. Almost all unchanged rows avoid the shuffle."""
        buckets = by_bucket(self.stored.parts).values()
        base_df = self.stored.read([parts[0] for parts in buckets])
        if not (deltas := [part for parts in buckets for part in parts[1:]]):
            return base_df
        changed_keys = self.stored.read(deltas).select(*self.keys)
        unchanged_df = anti_join(
            base_df, changed_keys, sum(p.n_bytes for p in deltas) // ROW_BYTES
        )
        return unchanged_df.unionByName(self._newest(deltas))

    def changes_since(self, version: int) -> DataFrame:
        """Return the keys that changed since ``version``, with their ``old`` and ``new`` values.

        A struct is null if the key is absent from that version. A key can only have changed if it
        is in a part that the two versions do not share, so other buckets are pruned, shared parts
        are read once, and only rows for these candidate keys are shuffled.
        """
        previous = set(self.stored.parts_of(version))
        current = set(self.stored.parts)
        buckets = {part.bucket_no for part in previous ^ current}
        df = self.stored.read_placed(
            [p for p in previous | current if p.bucket_no in buckets]
        )
        candidate_keys = self.stored.read(previous ^ current).select(*self.keys)

        def get_latest_excluding(parts: Collection[Part]) -> Column:
            return F.max_by(
                F.struct(*self._values()), F.when(~lies_in(parts), _get_part_version())
            )

        by_key = semi_join(df, candidate_keys, match_nulls=True).groupBy(*self.keys)
        old = get_latest_excluding(current - previous)
        new = get_latest_excluding(previous - current)
        return by_key.agg(old.alias("old"), new.alias("new")).where("NOT old <=> new")

    def _newest(self, parts: Collection[Part]) -> DataFrame:
        by_key = self.stored.read_placed(parts).groupBy(*self.keys)
        return by_key.agg(
            *(
                F.max_by(name, _get_part_version()).alias(name)
                for name in self._values()
            )
        )

    def _values(self) -> list[str]:
        return [name for name in self.stored.read([]).columns if name not in self.keys]


def _get_part_version() -> Column:
    """Return the table version for which a row's part was written."""
    return F.substring_index("write_id", "-", 1).cast("bigint")

"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.joins import laid_out
from halfstar.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from halfstar.sources.folder import OutputFolder

# Events can arrive years late, so state is never evicted and must be stored on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_MEGABYTES = 256
# By default Spark ignores files over a week older than the newest one, which can skip backfills.
UNLIMITED_FILE_AGE = f"{2**62}ms"

# Start queries one at a time, because each temporarily modifies the session config.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class FileStream:
    """A streaming file source with its output folder and trigger settings.

    Without a trigger ``interval`` such as '1 minute', a run processes available files and returns.
    With one, it keeps polling. In both cases the next run resumes from the checkpoint.
    ``bytes_per_batch`` splits a backlog into micro-batches, which bounds the input of any one task.
    """

    input_path: str
    output: OutputFolder
    interval: str | None = None
    bytes_per_batch: int = BATCH_MEGABYTES << 20

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        reader = self.output.spark.readStream.schema(schema).format(file_format)
        return reader.load(
            self.input_path,
            maxBytesPerTrigger=self.bytes_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )

    def run(
        self,
        df: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Run the query, calling ``write_batch`` with each micro-batch's id and DataFrame.

        After a restart, the last batch may be replayed with the same id and rows. ``write_batch``
        must be idempotent, which the tables in :mod:`halfstar.sources.incremental` guarantee.
        """

        def process_batch(input_df: DataFrame, batch_id: int) -> None:
            # Coalesce so that many small input files don't produce as many output files. This also
            # hides the batch's sort order, which would prevent Spark 4.1 from caching it.
            batch_df = input_df.coalesce(
                get_shuffle_partitions(input_df.sparkSession)
            ).persist()
            try:
                # Materialize the batch to commit its state, even if its output was already written.
                batch_df.write.format("noop").mode("append").save()
                write_batch(batch_id, batch_df)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _apply_state_store_conf(df.sparkSession):
            query = writer.start(checkpointLocation=(self.output / "checkpoint").path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def cache_for_join(df: DataFrame, join_key: str) -> AbstractContextManager[DataFrame]:
    """Cache a static table partitioned by ``join_key`` to avoid shuffling it every micro-batch."""
    return laid_out(df, get_shuffle_partitions(df.sparkSession), join_key)


@contextmanager
def _apply_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Override the session config only during query startup, when the query copies it."""
    overrides = {
        key: spark.conf.get(key, None) or default
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    overrides[SHUFFLE_PARTITIONS_KEY] = str(get_shuffle_partitions(spark))
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

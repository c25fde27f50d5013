"""Tables bucketed by a join key, so that later lookups on that key do not shuffle them.

A plain bucketed table would put all rows of a hot key into one bucket. These tables are bucketed
by the key and a salt, which spreads the hot keys and is 0 for all others. The hot keys are saved
with the table, so :func:`halfstar.operators.joins.lookup_all` can replicate only their lookup rows
without sampling. The layout is persisted in files, so it outlives executors and applications.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.joins import (
    BUCKET_SALT_COLUMN,
    SaltingSpec,
    get_join_partition_count,
)
from halfstar.session import run_concurrently
from halfstar.sources.folder import OutputFolder
from halfstar.sources.workspace import create_scratch_folder

LAYOUT_FILE = "_layout.json"


def get_or_create_bucketed_table(
    df: DataFrame,
    key: str,
    extra_skew_columns: Sequence[str] = (),
    folder: OutputFolder | None = None,
    name: str = "buckets",
    n_buckets: int | None = None,
) -> DataFrame:
    """Write ``df`` bucketed by ``key`` unless ``name`` already exists, then read the table back.

    The hot keys of ``extra_skew_columns`` are saved too. Without a ``folder`` the table is written
    to scratch storage. ``n_buckets`` defaults to the session's shuffle partition count.
    """
    folder = folder or create_scratch_folder(df.sparkSession)
    if not (folder / name).exists():
        df, n_buckets = df.drop(
            BUCKET_SALT_COLUMN
        ), n_buckets or get_join_partition_count(df)
        salting_jobs = [
            partial(SaltingSpec.of, df, [column], n_buckets)
            for column in (key, *extra_skew_columns)
        ]
        saltings = run_concurrently(folder.spark, salting_jobs)
        # Repartitioning uses the same hash as bucketing, so each task writes one file.
        partitioned_df = (
            saltings[0]
            .salted(df, BUCKET_SALT_COLUMN)
            .repartition(n_buckets, key, BUCKET_SALT_COLUMN)
        )
        layout = {
            "columns": partitioned_df.schema.toNullable().toDDL(),
            "n_buckets": n_buckets,
            "saltings": [asdict(salting) for salting in saltings],
        }
        with folder.publishing(name) as staging_folder, _temp_table_name(
            folder.spark
        ) as table_name:
            writer = partitioned_df.write.bucketBy(
                n_buckets, key, BUCKET_SALT_COLUMN
            ).sortBy(key, BUCKET_SALT_COLUMN)
            writer.saveAsTable(
                table_name, format="parquet", path=staging_folder.qualified_path()
            )
            staging_folder.write_json(LAYOUT_FILE, layout)
    return read_bucketed_table(folder / name)


def read_bucketed_table(table_folder: OutputFolder) -> DataFrame:
    """Read a table written by :func:`get_or_create_bucketed_table`.

    Bucketing is preserved as long as the :func:`bucket_columns` are kept. Their salts are valid
    only for this table's keys, so drop them before changing the key or adding rows.
    """
    spark = table_folder.spark
    layout = table_folder.read_json(LAYOUT_FILE)
    (key,) = layout["saltings"][0]["keys"]
    location = table_folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY (`{key}`, {BUCKET_SALT_COLUMN}) INTO {layout['n_buckets']} BUCKETS"
        )
        df = spark.table(table_name)
    return df.withMetadata(
        BUCKET_SALT_COLUMN, {"saltings": json.dumps(layout["saltings"])}
    )


def bucket_columns(df: DataFrame) -> list[str]:
    """Return the columns, besides the key, that a projection must keep to preserve bucketing."""
    return [name for name in df.columns if name == BUCKET_SALT_COLUMN]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    name = f"halfstar_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

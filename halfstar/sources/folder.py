"""Output folders with atomic writes on any Hadoop file system."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently


class OutputFolder:
    """A folder of named outputs.

    Each output is written to a hidden staging folder and renamed on success, so visible outputs
    are always complete. They are never overwritten: writing the same name again returns the
    existing output, which lets an interrupted job resume in the same folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: list[Self] = []
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of completed entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._location))

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def n_bytes(self) -> int:
        """Return the total size of the files in the folder, excluding subfolders."""
        return sum(status.getLen() for status in self._files.listStatus(self._location))

    def qualified_path(self) -> str:
        """Return the folder's absolute path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the folder's absolute URI, for use inside tasks."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def new_subfolder(self, prefix: str, *, until_exit: bool = False) -> Self:
        """Create a uniquely named subfolder, deleted on application exit if ``until_exit`` is set."""
        name = f"{prefix}-{uuid4().hex}"
        folder = self / name
        self._files.mkdirs(folder._location)
        self._made.add(name)
        if until_exit:
            self._files.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Self]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self.new_subfolder(prefix)
        try:
            yield folder
        finally:
            self._files.delete(folder._location, True)

    def claim(self, *purpose: object) -> Self:
        """Record the folder's purpose, or verify that it matches the one already recorded.

        This prevents resuming from outputs produced by a different job or input.
        """
        expected = [str(part) for part in purpose]
        if not (self / "_claim").exists():
            with self.publishing("_claim") as staging:
                staging.write_json("purpose.json", expected)
        elif (recorded := self.read_json("_claim/purpose.json")) != expected:
            raise ValueError(
                f"{self.path} holds the outputs of {recorded}, not of {expected}"
            )
        return self

    @contextmanager
    def publishing(self, name: str) -> Iterator[Self]:
        """Yield a hidden staging folder and publish it as ``name`` if the block succeeds."""
        staging = self.new_subfolder("_attempt")
        yield staging
        self._publish(staging, name)

    def _publish(self, staging: Self, name: str) -> None:
        target = self / name
        if target.exists():
            raise FileExistsError(
                f"{target.path} already exists; outputs are never replaced"
            )
        if not self._files.rename(staging._location, target._location):
            raise OSError(f"could not rename {staging.path} to {target.path}")
        self._published.append(target)

    def retire_own_outputs(self, keep: int) -> None:
        """Delete all but the latest ``keep`` outputs published by this instance."""
        while len(self._published) > keep:
            self._files.delete(self._published.pop(0)._location, True)

    def remove_if_own(self, name: str) -> bool:
        """Delete an entry only if this instance created it or the subfolder containing it."""
        is_owned = name.partition("/")[0] in self._made
        if is_owned:
            self._files.delete((self / name)._location, True)
            self._made.discard(name)
        return is_owned

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table. Passing a schema avoids inferring it from the file footers."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame, **options: int | str) -> DataFrame:
        """Write a DataFrame as Parquet unless the table already exists, then read it back."""
        if not self.has_table(name):
            with self.publishing(name) as staging:
                df.write.mode("append").options(**options).parquet(staging.path)
                self._files.createNewFile((staging / "_SUCCESS")._location)
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_parts(self, df: DataFrame, column: str, names: Sequence[str]) -> None:
        """Partition by ``column`` and write one table per value in ``names``, in a single pass."""
        filtered_df = df.where(df[column].isin(*names)).withColumn("part", df[column])
        with self.temporary_subfolder("_attempt") as staging:
            filtered_df.write.mode("append").partitionBy("part").parquet(staging.path)
            for name in names:
                if (partition := staging / f"part={name}").exists():
                    self._files.createNewFile((partition / "_SUCCESS")._location)
                    self._publish(partition, name)
                else:
                    self.write(name, df.limit(0))

    def has_table(self, name: str) -> bool:
        """Return whether a completed table exists under this name."""
        table_folder = self / name
        if not table_folder.exists():
            return False
        if not (table_folder / "_SUCCESS").exists():
            raise FileExistsError(
                f"{table_folder.path} exists but is not a finished table"
            )
        return True

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        self._made.add(name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

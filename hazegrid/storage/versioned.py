"""Versioned Parquet tables, with one directory per version.

A ``version=N`` directory is visible only after it is committed, so readers never see a partial write. Rewriting a
committed version is a no-op, which makes micro-batch replays idempotent when the batch ID is used as the version.
Each table has a single writer, which commits each version before starting a higher one.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazegrid.storage.folders import Folder


class VersionedTable:
    """A directory of numbered versions that share a schema. Subclasses define which versions make up the table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions in ascending order, optionally only those below ``before``."""
        all_versions = sorted(
            int(version) for version in self.folder.partition_values("version")
        )
        candidates = [
            version for version in all_versions if before is None or version < before
        ]
        return (
            candidates
            if candidates and self._version(candidates[-1]).is_finished()
            else candidates[:-1]
        )

    def next_version(self) -> int:
        """Return the next version number to write. The number of an interrupted write is reused."""
        return max(self._latest(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._scan(self._contributing(before)).select(*self.columns)

    def _contributing(self, before: int | None) -> Collection[int]:
        """Return the versions to scan when reading the table."""
        return self.versions(before)

    def _latest(self, before: int | None = None) -> list[int]:
        """Return the latest committed version, if any. Skip the directory listing if ``before - 1`` is committed."""
        if before and self._version(before - 1).is_finished():
            return [before - 1]
        return self.versions(before)[-1:]

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def _store(self, version: int, df: DataFrame) -> None:
        """Write and commit a version, unless it is already committed."""
        if not self._version(version).is_finished():
            df.to(self.schema).write.parquet(
                self._version(version).path, mode="overwrite"
            )
            self._version(version).mark_finished()

    def _scan(self, versions: Collection[int]) -> DataFrame:
        if not versions:
            return self.spark.range(0).drop("id").to(self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(self._version(version).path for version in versions)
        )


class AppendTable(VersionedTable):
    """An append-only table, read as the union of all its versions."""

    def append(self, version: int, df: DataFrame) -> None:
        """Append the rows as the given version."""
        self._store(version, df)


class SnapshotTable(VersionedTable):
    """A table of full snapshots, read as its latest version. Only a replay reads the previous snapshot."""

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot."""
        self._store(version, df)

    def _contributing(self, before: int | None) -> Collection[int]:
        return self._latest(before)

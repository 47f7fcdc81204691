"""Versioned Parquet tables that failed or retried writes cannot corrupt.

Each write goes to a new directory, ``<table>/version=<n>``, and is committed by creating its
``_schema.json`` last. Writes never modify or delete existing data, so readers never see partial
writes, a job can read the table it overwrites, and a DataFrame stays valid after later writes.
Each table supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from bilanlake.session import run_concurrently
from bilanlake.sources.location import Location

_SCHEMA_FILE = "_schema.json"


def _parse_version(path: str) -> int:
    return int(path.split("/")[0].removeprefix("version="))


class VersionedTable:
    """A table stored as numbered version directories. Subclasses decide which are current."""

    def __init__(self, location: Location):
        self.location = location

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted(
            map(_parse_version, self.location.glob(f"version=*/{_SCHEMA_FILE}"))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def schema(self, version: int | None = None) -> StructType:
        """Return the schema as of ``version`` (default: latest)."""
        schema_file = self._folder(version or self._last_version()) / _SCHEMA_FILE
        return StructType.fromJson(json.loads(schema_file.read_text()))

    def _last_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written at {self.location.uri}")
        return versions[-1]

    def _folder(self, version: int) -> Location:
        return self.location / f"version={version:06d}"

    def _next_folder(self) -> Location:
        return self._folder(max(self._begun(), default=0) + 1).claim()

    def _begun(self) -> list[int]:
        return sorted(map(_parse_version, self.location.glob("version=*")))

    def _finish(self, folder: Location, schema: StructType) -> None:
        (folder / _SCHEMA_FILE).create_text(schema.json())

    def _scan(self, folders: Iterable[Location], version: int) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema(version))
        return reader.parquet(*(folder.pattern for folder in folders))


class Table(VersionedTable):
    """A table that is fully overwritten on each write."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        Table.replace_together({self: rows})

    @staticmethod
    def replace_together(df_by_table: Mapping["Table", DataFrame]) -> None:
        """Overwrite several tables, committing only after all of them have been written."""
        folders = {table: table._next_folder() for table in df_by_table}
        spark = next(iter(folders.values())).spark
        run_concurrently(
            spark, lambda t: df_by_table[t].write.parquet(folders[t].uri), folders
        )
        for table, folder in folders.items():
            table._finish(folder, df_by_table[table].schema)

    def current_folder(self) -> Location:
        """Return the latest version's plain Parquet directory, for tools other than Spark."""
        return self._folder(self._last_version())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self._last_version()
        return self._scan([self._folder(version)], version)


class PartitionedTable(VersionedTable):
    """A table where each write overwrites some partitions without reading the others."""

    def __init__(self, location: Location, partition_name: str):
        super().__init__(location)
        self._partition_name = partition_name

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._finish(self._next_folder(), schema)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Column,
        *,
        also: Iterable[str] = (),
        regroup: bool = False,
    ) -> None:
        """Overwrite the partitions given by ``partition_by``, plus those in ``also`` even if empty.

        ``regroup`` avoids small files when every task holds rows for every partition. Spark then
        rebalances rows by partition value, while still splitting large partitions across tasks.
        """
        folder = self._next_folder()
        output_df = rows.select("*", partition_by.alias(self._partition_name))
        if regroup:
            output_df = output_df.hint("rebalance", self._partition_name)
        output_df.write.partitionBy(self._partition_name).parquet(folder.uri)
        for value in also:
            (folder / f"{self._partition_name}={value}").make_folder()
        self._finish(folder, rows.schema)

    def revisions(self, version: int | None = None) -> dict[str, int]:
        """Map each partition to the version that stores it as of ``version`` (default: latest)."""
        committed = {v for v in self.versions() if version is None or v <= version}
        partition_paths = self.location.glob(f"version=*/{self._partition_name}=*")
        return {
            path.rpartition("=")[2]: _parse_version(path)
            for path in sorted(partition_paths, key=_parse_version)
            if _parse_version(path) in committed
        }

    def partitions(self, version: int | None = None) -> dict[str, Location]:
        """Map each partition to its directory as of ``version`` (default: latest)."""
        return {
            value: self._folder(revision) / f"{self._partition_name}={value}"
            for value, revision in self.revisions(version).items()
        }

    def superseded(self, pinned: Iterable[int] = ()) -> list[Location]:
        """List older, unpinned version directories with no current partition, committed or not."""
        latest = max(self.versions(), default=0)
        referenced = {*self.revisions().values(), *pinned}
        return [
            self._folder(v) for v in self._begun() if v < latest and v not in referenced
        ]

    def read(
        self, only: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all partitions, or those in ``only``, as of ``version`` (default: latest)."""
        version = version or self._last_version()
        folders = self.partitions(version)
        selected = folders.keys() if only is None else folders.keys() & set(only)
        return self._scan([folders[value] for value in sorted(selected)], version)

"""The warehouse: one history table per source, and the tables derived from them."""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from bilanlake.functions.instants import (
    timestamp_to_batch_id,
    format_batch_id,
    parse_batch_id,
)
from bilanlake.operators.columns import conform_to_schema
from bilanlake.operators.lineage import add_lineage, drop_null_snapshots
from bilanlake.operators.reports import union_by_name
from bilanlake.schemas import (
    SNAPSHOT,
    SNAPSHOT_DAY,
    clean_table_name,
    history_table_name,
    history_schema,
)
from bilanlake.sources.location import Location
from bilanlake.sources.tables import PartitionedTable, Table

BATCH_PARTITION = "load_batch"
UNSTAMPED = "unstamped"
_ADOPTION_FILE = "_adopted.json"


@dataclass(frozen=True)
class NamingConfig:
    """Table name patterns and stored lineage column names for a warehouse.

    Jobs always see the lineage columns under their standard names.
    """

    history_table: str = history_table_name("{source}")
    clean_table: str = clean_table_name("{source}")
    timestamp_column: str = SNAPSHOT
    date_column: str = SNAPSHOT_DAY

    def __post_init__(self):
        patterns = {self.history_table, self.clean_table}
        if len(patterns) < 2 or not all("{source}" in pattern for pattern in patterns):
            raise ValueError(
                "The two table names must differ, and each must contain {source}"
            )

    def stored(self, df: DataFrame) -> DataFrame:
        """Rename the lineage columns from their standard names to their stored names."""
        column_mapping = {
            SNAPSHOT: self.timestamp_column,
            SNAPSHOT_DAY: self.date_column,
        }
        return df.withColumnsRenamed(column_mapping)

    def standard(self, df: DataFrame) -> DataFrame:
        """Rename the lineage columns from their stored names to their standard names."""
        column_mapping = {
            self.timestamp_column: SNAPSHOT,
            self.date_column: SNAPSHOT_DAY,
        }
        return df.withColumnsRenamed(column_mapping)


def batch_partition(timestamp_col: str = SNAPSHOT) -> Column:
    """Return a row's history partition value: its batch ID, or ``UNSTAMPED`` if it has none."""
    return coalesce(timestamp_to_batch_id(timestamp_col), lit(UNSTAMPED))


def _in_partitions(partitions: Collection[str]) -> Column:
    """Express ``batch_partition().isin(partitions)`` so it can be pushed down to Parquet scans."""
    timestamps = [
        parse_batch_id(name) for name in sorted(partitions) if name != UNSTAMPED
    ]
    matches = col(SNAPSHOT).isin(timestamps)
    return (
        isnull(SNAPSHOT) | matches
        if UNSTAMPED in partitions
        else isnotnull(SNAPSHOT) & matches
    )


class History:
    """History table holding every loaded snapshot of one source, partitioned by batch.

    Loading or reading a snapshot touches only its own files. The schema evolves by column name:
    new columns are added and read as null in earlier snapshots, and existing ones keep their type.
    """

    def __init__(
        self,
        table: PartitionedTable,
        source: str,
        naming: NamingConfig = NamingConfig(),
    ):
        self.table = table
        self.source = source
        self.naming = naming

    def version(self) -> int:
        """Return the latest committed table version, or 0 before the first write."""
        return max(self.table.versions(), default=0)

    def adopt(self, external_location: Location) -> None:
        """Register an existing raw table as the initial history, without copying it.

        The external table must not change afterwards. It is never written to: reloading one of its
        batches shadows the original rows. Adopting the same table again is a no-op.
        """
        if self._adopted().get("uri") == external_location.qualified():
            return
        if self._adopted() or self.table.partitions():
            raise FileExistsError(f"{self.table.location.uri} already has a history")
        external_df = external_location.spark.read.parquet(external_location.pattern)
        conformed_df = conform_to_schema(
            self.naming.standard(external_df), self._schema()
        )
        batch_ids_df = (
            drop_null_snapshots(conformed_df)
            .select(SNAPSHOT)
            .distinct()
            .select(timestamp_to_batch_id(SNAPSHOT))
        )
        metadata = {
            "uri": external_location.qualified(),
            "schema": external_df.schema.jsonValue(),
            "batch_ids": [row[0] for row in batch_ids_df.collect()],
        }
        self.table.create(self.naming.stored(conformed_df).schema)
        (self.table.location / _ADOPTION_FILE).create_text(json.dumps(metadata))

    def snapshots(self) -> list[datetime]:
        """Return the timestamps of non-empty snapshots, oldest first, without scanning any rows."""
        has_rows = dict.fromkeys(self._adopted().get("batch_ids", ()), True)
        has_rows |= {
            name: not folder.is_empty()
            for name, folder in self.table.partitions().items()
        }
        return sorted(
            parse_batch_id(name)
            for name in has_rows
            if has_rows[name] and name != UNSTAMPED
        )

    def revisions(self) -> dict[str, int]:
        """Map each partition, even if empty, to the version that last wrote it (0 if adopted)."""
        adopted_revisions = dict.fromkeys(
            [UNSTAMPED, *self._adopted().get("batch_ids", ())], 0
        )
        return adopted_revisions | self.table.revisions()

    def read(
        self, snapshot: datetime | None = None, version: int | None = None
    ) -> DataFrame:
        """Read one snapshot or the full history as of ``version``. Empty before the first load."""
        partitions = None if snapshot is None else [format_batch_id(snapshot)]
        return self.read_partitions(partitions, version)

    def read_partitions(
        self, partitions: list[str] | None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all if None) as of ``version``."""
        spark = self.table.location.spark
        version = self.version() if version is None else version
        if not version:
            return conform_to_schema(
                spark.range(0).drop("id"), history_schema(self.source)
            )
        loaded_df = self.naming.standard(self.table.read(partitions, version))
        metadata = self._adopted()
        overwritten = self.table.revisions(version).keys()
        visible = {UNSTAMPED, *metadata.get("batch_ids", ())} - overwritten
        selected = visible if partitions is None else visible & set(partitions)
        if not metadata or not selected:
            return loaded_df
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        external_df = reader.parquet(Location(spark, metadata["uri"]).pattern)
        predicate = (
            ~_in_partitions(overwritten)
            if partitions is None
            else _in_partitions(selected)
        )
        adopted_df = conform_to_schema(
            self.naming.standard(external_df), loaded_df.schema
        )
        return adopted_df.filter(predicate).unionByName(loaded_df)

    def load(self, delivery: DataFrame, batch: datetime) -> None:
        """Write ``delivery`` as the snapshot for ``batch``, overwriting any previous load of it."""
        self.load_all({batch: delivery})

    def load_all(self, deliveries: Mapping[datetime, DataFrame]) -> None:
        """Load several batches in one write, with the same result as loading them sequentially."""
        schema, snapshot_dfs = self._schema(), []
        for batch, delivery in deliveries.items():
            snapshot_dfs.append(
                conform_to_schema(
                    add_lineage(self.naming.standard(delivery), batch), schema
                )
            )
            schema = snapshot_dfs[-1].schema
        batch_ids = list(map(format_batch_id, deliveries))
        if len(batch_ids) > 1:
            self.load_stamped(union_by_name(snapshot_dfs), also=batch_ids)
        else:
            output_df = self.naming.stored(*snapshot_dfs)
            self.table.replace_partitions(output_df, lit(*batch_ids), also=batch_ids)

    def load_stamped(
        self, df: DataFrame, *, also: Iterable[str] = (), regroup: bool = False
    ) -> None:
        """Write rows that already have lineage columns, overwriting their partitions and those in
        ``also``. Set ``regroup`` if a shuffle has mixed rows from different partitions.
        """
        output_df = self.naming.stored(conform_to_schema(df, self._schema()))
        partition_expr = batch_partition(self.naming.timestamp_column)
        self.table.replace_partitions(
            output_df, partition_expr, also=also, regroup=regroup
        )

    def _adopted(self) -> dict:
        metadata_file = self.table.location / _ADOPTION_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def _schema(self) -> StructType:
        if not self.table.exists():
            return history_schema(self.source)
        return self.naming.standard(self.table.read(only=[])).schema


class Warehouse:
    """A directory of named tables, each created on first write."""

    def __init__(self, root: Location, naming: NamingConfig = NamingConfig()):
        self.root = root
        self.naming = naming
        self.spark = root.spark

    def location(self, name: str) -> Location:
        """Return a table's directory. Names come from landed files, so they are URL-encoded."""
        return self.root / quote(name, safe="")

    def history(self, source: str) -> History:
        """Return the snapshot history of a source."""
        table_dir = self.location(self.naming.history_table.format(source=source))
        return History(
            PartitionedTable(table_dir, BATCH_PARTITION), source, self.naming
        )

    def clean(self, source: str) -> Table:
        """Return the clean table of a source."""
        return self.table(self.naming.clean_table.format(source=source))

    def table(self, name: str) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.location(name))

    def progress(self, table_name: str) -> Location:
        """Return the streaming checkpoint location for a table, inside that table's directory."""
        return self.location(table_name) / "_progress"

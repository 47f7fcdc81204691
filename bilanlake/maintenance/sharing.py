"""Export the history and published tables to stable paths for any Parquet reader.

New data is written to a staging directory and then renamed into place, so a failed write changes
nothing. The three published tables share a parent directory and are replaced together. Previous
versions are archived in ``_earlier``. A swap is not atomic: it takes two renames, and the target
path is briefly missing between them.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bilanlake.maintenance.exports import MART_TABLE
from bilanlake.operators.columns import select_allowed_columns
from bilanlake.plans.mart import build_mart
from bilanlake.plans.publishing import COMPANIES_VIEW, MART_VIEW, STATEMENTS_VIEW
from bilanlake.schemas import REGISTER_SOURCE, SOURCES, STATEMENTS_SOURCE
from bilanlake.session import run_concurrently
from bilanlake.sources.location import Location
from bilanlake.sources.warehouse import BATCH_PARTITION, Warehouse, batch_partition

_ORIGIN_MARKER = "_origin"


class SharedTables:
    """Manage the tables in a warehouse's ``shared`` directory.

    ``mart_columns`` is an allow-list of mart columns to export; None exports all of them.
    """

    def __init__(self, warehouse: Warehouse, mart_columns: Iterable[str] | None = None):
        self.warehouse = warehouse
        self.root = warehouse.location("shared")
        self._mart_columns = mart_columns
        self._table_names = {
            STATEMENTS_VIEW: warehouse.naming.clean_table.format(
                source=STATEMENTS_SOURCE
            ),
            COMPANIES_VIEW: warehouse.naming.clean_table.format(source=REGISTER_SOURCE),
            MART_VIEW: MART_TABLE,
        }

    def history(self, source: str) -> Location:
        """Return the location of a source's history (one ``load_batch`` partition per snapshot)."""
        return self.root / self.warehouse.naming.history_table.format(source=source)

    def published(self, view: str) -> Location:
        """Return the location of a published view's table."""
        return self.root / "published" / self._table_names[view]

    def update_histories(self) -> None:
        """Copy the snapshots that changed. A new column triggers a rewrite of all snapshots, since
        a reader without schema merging infers the schema from an arbitrary file."""
        run_concurrently(self.warehouse.spark, self._update_history, SOURCES)

    def store_views(self, views: Mapping[str, DataFrame]) -> None:
        """Replace all three published tables, or none of them if any write fails.

        The mart is written last so it can read the staged statements instead of recomputing them.
        """
        with self.root.scratch_child("_draft") as scratch_dir:
            staging_dir = scratch_dir / "published"
            table_paths = {
                view: staging_dir / name for view, name in self._table_names.items()
            }

            def write_view(view: str) -> None:
                views[view].write.parquet(table_paths[view].uri)

            run_concurrently(
                self.warehouse.spark, write_view, (STATEMENTS_VIEW, COMPANIES_VIEW)
            )
            mart = _mart_from_written_statements(views, table_paths[STATEMENTS_VIEW])
            if self._mart_columns is not None:
                mart = select_allowed_columns(mart, self._mart_columns)
            mart.write.parquet(table_paths[MART_VIEW].uri)
            self._swap(staging_dir, self.root / "published")

    def _update_history(self, source: str) -> None:
        history = self.warehouse.history(source)
        target_dir = self.history(source)
        history_df = history.naming.stored(history.read())
        fingerprints = {
            batch: f"{revision} {history_df.schema.simpleString()}"
            for batch, revision in history.revisions().items()
        }

        def is_stale(batch: str) -> bool:
            marker = target_dir / f"{BATCH_PARTITION}={batch}" / _ORIGIN_MARKER
            return not marker.exists() or marker.read_text() != fingerprints[batch]

        stale_batches = list(filter(is_stale, fingerprints))
        if not stale_batches:
            return
        df = history.read_partitions(stale_batches).withColumn(
            BATCH_PARTITION, batch_partition()
        )
        with self.root.scratch_child("_draft") as scratch_dir:
            staging_dir = scratch_dir / "history"
            history.naming.stored(df).write.partitionBy(BATCH_PARTITION).parquet(
                staging_dir.uri
            )
            for batch in stale_batches:
                staged_partition = staging_dir / f"{BATCH_PARTITION}={batch}"
                if not staged_partition.exists():
                    history_df.filter(lit(False)).write.parquet(staged_partition.uri)
                (staged_partition / _ORIGIN_MARKER).create_text(fingerprints[batch])
                self._swap(staged_partition, target_dir / f"{BATCH_PARTITION}={batch}")

    def _swap(self, staging_dir: Location, target_dir: Location) -> None:
        backup_dir = self.root / "_earlier" / uuid.uuid4().hex
        if target_dir.exists():
            target_dir.move_to(backup_dir)
        try:
            staging_dir.move_to(target_dir)
        except Exception:
            if backup_dir.exists():
                backup_dir.move_to(target_dir)
            raise


def _mart_from_written_statements(
    views: Mapping[str, DataFrame], table: Location
) -> DataFrame:
    """Rebuild the mart from the clean statements stored at ``table``. A mart that the caller has
    customized is returned unchanged.

    Companies are not read back because their labels cost more to shuffle and sort than raw codes.
    """
    statements = views[STATEMENTS_VIEW]
    companies = views[COMPANIES_VIEW]
    mart = views[MART_VIEW]
    default_mart = build_mart(statements, companies)
    # sameSemantics ignores column names.
    if mart.schema != default_mart.schema or not mart.sameSemantics(default_mart):
        return mart
    return build_mart(
        table.spark.read.schema(statements.schema).parquet(table.pattern), companies
    )

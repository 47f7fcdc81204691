"""Merge a publisher's new snapshot into a stored table of current records.

A snapshot contains the full dataset, so each merge performs one join on the record key and writes
one new table version. Readers see the previous version until the new one is committed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit

from bilanlake.operators.changes import diff_by_key
from bilanlake.operators.columns import conform_to_schema
from bilanlake.operators.lineage import (
    filter_by_snapshot,
    add_lineage,
    drop_null_snapshots,
)
from bilanlake.operators.versions import latest_per_key
from bilanlake.plans.cleaning import clean_ratios, clean_statements
from bilanlake.plans.snapshots import latest_snapshot
from bilanlake.schemas import (
    REGISTER_SCHEMA,
    REGISTER_SOURCE,
    SIREN,
    STATEMENT_KEY,
    STATEMENTS_SOURCE,
)
from bilanlake.sources.datasets import DELIVERY_TIMESTAMP, read_register, read_table
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.tables import PartitionedTable, Table
from bilanlake.sources.warehouse import Warehouse


def merge_statements(
    table: Table, delivery_df: DataFrame, batch_timestamp: datetime
) -> None:
    """Upsert a delivery's statements into the table. No rows are deleted.

    The ``outcome`` column records the merge result for each row: ``inserted``, ``updated``,
    ``unchanged``, or ``kept`` if it is missing from the delivery. Only inserted and updated rows
    get the new lineage.
    """
    target_df = table.read().drop("outcome")
    source_df = clean_statements(
        conform_to_schema(add_lineage(delivery_df, batch_timestamp), target_df.schema)
    )
    diff_df = diff_by_key(
        conform_to_schema(target_df, source_df.schema),
        source_df,
        STATEMENT_KEY,
        only_new="inserted",
        only_old="kept",
        different="updated",
        same="unchanged",
    )
    merged_df = diff_df.withColumn(
        "row", expr("IF(outcome IN ('inserted', 'updated'), new, old)")
    )
    table.replace(merged_df.select(*STATEMENT_KEY, "row.*", "outcome"))


def deduplicate_companies(snapshot_df: DataFrame) -> DataFrame:
    """Select the register schema's columns and keep one row per SIREN, even if it is incomplete."""
    companies_df = conform_to_schema(snapshot_df, REGISTER_SCHEMA).select(
        REGISTER_SCHEMA.names
    )
    return latest_per_key(companies_df.filter(isnotnull(SIREN)), [SIREN])


class CurrentRegister:
    """The most recently published register, with a change log for each sync."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(f"{REGISTER_SOURCE}_current")
        self.changes = PartitionedTable(
            warehouse.location(f"{REGISTER_SOURCE}_changes"), "from_version"
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the table from the latest register snapshot, or as empty if there is none."""
        latest_df = filter_by_snapshot(
            drop_null_snapshots(history_df), latest_snapshot(history_df)
        )
        self.table.replace(deduplicate_companies(latest_df))

    def synchronise(self, delivery_df: DataFrame) -> DataFrame:
        """Sync the table to a delivery and return the logged inserts, updates and deletes.

        The change log is written first and partitioned by the table version being replaced, so
        retrying a run that failed between the two writes does not duplicate log entries.
        """
        source_df = deduplicate_companies(delivery_df)
        from_version = str(self.table.versions()[-1])
        diff_df = diff_by_key(
            self.table.read(),
            source_df,
            [SIREN],
            only_new="inserted",
            only_old="deleted",
            different="updated",
        )
        changes_df = diff_df.withColumn("row", coalesce("new", "old")).select(
            SIREN, "row.*", "outcome"
        )
        self.changes.replace_partitions(
            changes_df, lit(from_version), also=[from_version]
        )
        self.table.replace(source_df)
        return self.changes.read([from_version])


def upsert_statements(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_timestamp: datetime = DELIVERY_TIMESTAMP,
) -> DataFrame:
    """Upsert the pending statements into the clean table, building it first if it is missing."""
    table = Warehouse(work_folder(spark, work_dir)).clean(STATEMENTS_SOURCE)
    if not table.exists():
        table.replace(clean_ratios(spark, data_dir))
    merge_statements(
        table, read_table(spark, data_dir, STATEMENTS_SOURCE), batch_timestamp
    )
    return table.read()


def sync_register(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the stored register to the pending delivery and return the change log."""
    register = CurrentRegister(Warehouse(work_folder(spark, work_dir)))
    if not register.table.exists():
        register.start_from(read_register(spark, data_dir))
    return register.synchronise(read_table(spark, data_dir, REGISTER_SOURCE))

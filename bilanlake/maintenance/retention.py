"""Retention policies: keep every loaded version of a record, or only the latest."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from bilanlake.functions.instants import format_batch_id, from_unix_micros
from bilanlake.functions.nulls import all_not_null
from bilanlake.operators.reports import create_report_df
from bilanlake.operators.versions import latest_per_key
from bilanlake.plans.publishing import Publication, last_publication
from bilanlake.schemas import (
    RECORD_KEYS,
    REGISTER_SOURCE,
    SNAPSHOT,
    SOURCES,
    STATEMENTS_SOURCE,
    history_schema,
)
from bilanlake.session import run_concurrently
from bilanlake.sources.datasets import read_whole_history
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.tables import Table
from bilanlake.sources.warehouse import UNSTAMPED, History, Warehouse, batch_partition

_COUNTS_SCHEMA = (
    f"table_name string, {SNAPSHOT} timestamp, rows_before bigint, rows_after bigint"
)


@dataclass(frozen=True)
class RetentionResult:
    """Row counts per snapshot before and after retention, plus any directories left to delete.

    ``leftovers`` lists superseded directories written by earlier runs. They are no longer read,
    but the library only deletes what it wrote in the current run, so the operator must remove them.
    """

    counts: DataFrame
    leftovers: Sequence[str]


def get_latest_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest loaded row per key, even if incomplete. Rows with null keys are dropped."""
    return latest_per_key(history_df.filter(all_not_null(keys)), keys)


def apply_retention(
    warehouse: Warehouse, source: str, history_df: DataFrame, *, keep_all: bool = False
) -> Table:
    """Write the retained rows to ``<source>_retained`` without modifying the history."""
    table = warehouse.table(f"{source}_retained")
    table.replace(
        history_df if keep_all else get_latest_versions(history_df, RECORD_KEYS[source])
    )
    return table


def reclaim(warehouse: Warehouse, *, keep_all: bool = False) -> RetentionResult:
    """Prune both live history tables, unless ``keep_all``, and vacuum their superseded versions.

    The published snapshot is kept in full; other snapshots keep only each record's latest version.
    Each history is pruned in a single write before anything is deleted, so an interrupted run is
    safe to retry. Adopted tables, landed files and data read by the current publication are never
    modified.
    """
    publication = last_publication(warehouse)

    def prune_source(source: str) -> list[tuple]:
        history = warehouse.history(source)
        counts_before = _snapshot_row_counts(history.read())
        if not keep_all:
            _prune_history(history, counts_before, publication and publication.snapshot)
        counts_after = _snapshot_row_counts(history.read())
        table_name = warehouse.naming.history_table.format(source=source)
        return [
            (table_name, snapshot, count, counts_after.get(snapshot, 0))
            for snapshot, count in counts_before.items()
        ]

    counts = [
        row
        for rows in run_concurrently(warehouse.spark, prune_source, SOURCES)
        for row in rows
    ]
    superseded_dirs = [
        directory
        for history in map(warehouse.history, SOURCES)
        for directory in history.table.superseded(
            _published_versions(history, publication)
        )
    ]
    undeleted_uris = [
        directory.uri for directory in superseded_dirs if not directory.remove_if_own()
    ]
    return RetentionResult(
        create_report_df(warehouse.spark, _COUNTS_SCHEMA, counts), undeleted_uris
    )


def _prune_history(
    history: History,
    row_counts: dict[datetime | None, int],
    published_snapshot: datetime | None,
) -> None:
    """Rewrite only the snapshots that have rows to prune, identified from the record keys alone."""
    keys = RECORD_KEYS[history.source]
    history_df = history.read()
    last_seen_df = (
        history_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(SNAPSHOT).alias(SNAPSHOT))
    )
    retained_counts = _snapshot_row_counts(last_seen_df)
    partitions_to_rewrite = [
        format_batch_id(snapshot) if snapshot else UNSTAMPED
        for snapshot, count in row_counts.items()
        if retained_counts.get(snapshot, 0) < count
        and (snapshot is None or snapshot != published_snapshot)
    ]
    if partitions_to_rewrite:
        retained_df = get_latest_versions(history_df, keys).filter(
            batch_partition().isin(partitions_to_rewrite)
        )
        history.load_stamped(retained_df, also=partitions_to_rewrite, regroup=True)


def _snapshot_row_counts(df: DataFrame) -> dict[datetime | None, int]:
    row_counts = df.groupBy(unix_micros(SNAPSHOT)).count().collect()
    return {from_unix_micros(micros): count for micros, count in row_counts}


def _published_versions(history: History, publication: Publication | None) -> list[int]:
    """Return the table version a publication is pinned to and the versions containing its rows."""
    if publication is None:
        return []
    pinned_version = publication.versions[history.source]
    published_batch_id = publication.snapshot and format_batch_id(publication.snapshot)
    partition_versions = history.table.revisions(pinned_version)
    return [
        pinned_version,
        *(
            version
            for partition, version in partition_versions.items()
            if published_batch_id in (None, partition)
        ),
    ]


def retain_latest_ratios(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the latest loaded version of each statement in the history."""
    retained_df = _retain(spark, data_dir, work_dir, STATEMENTS_SOURCE)
    return retained_df.select(history_schema(STATEMENTS_SOURCE).names)


def retain_latest_companies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the latest loaded record for each company in the register history."""
    return _retain(spark, data_dir, work_dir, REGISTER_SOURCE)


def _retain(
    spark: SparkSession, data_dir: str, work_dir: str | None, source: str
) -> DataFrame:
    warehouse = Warehouse(work_folder(spark, work_dir))
    return apply_retention(
        warehouse, source, read_whole_history(spark, data_dir, source)
    ).read()

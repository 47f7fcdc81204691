"""Load a landed batch into the history tables.

Lineage columns are added during the load. Loads are idempotent: each overwrites any earlier load
of the same batch, so a run can safely be retried or repeated.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from bilanlake.functions.instants import parse_batch_id, to_utc_date
from bilanlake.operators.columns import conform_to_schema, alias_columns
from bilanlake.operators.lineage import fill_missing_lineage
from bilanlake.operators.reports import create_report_df, union_by_name
from bilanlake.schemas import (
    LINEAGE,
    REGISTER_SOURCE,
    REVENUE,
    SIREN,
    SNAPSHOT,
    SNAPSHOT_DAY,
    SOURCES,
    STATEMENT_KEY,
    STATEMENTS_SOURCE,
    history_table_name,
    required_columns,
    source_schema,
)
from bilanlake.session import run_concurrently
from bilanlake.sources.datasets import (
    DELIVERY_TIMESTAMP,
    read_statements,
    read_table,
    table_location,
)
from bilanlake.sources.formats import MissingColumns
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceLoadResult:
    """The result of loading one source. ``rows_loaded`` is read back from the history table."""

    source: str
    rows_loaded: int
    error: str | None = None


@dataclass(frozen=True)
class BatchLoadResult:
    """The result of a batch load. ``batch_id`` is None if no landed batch matched the request."""

    batch_id: str | None
    sources: Sequence[SourceLoadResult] = ()

    @property
    def succeeded(self) -> bool:
        """Whether at least one source was loaded and none failed."""
        return bool(self.sources) and all(
            source.error is None for source in self.sources
        )


def load_batch(
    zone: LandingZone,
    warehouse: Warehouse,
    *,
    batch_id: str | None = None,
    date: str | None = None,
    only: str | None = None,
) -> BatchLoadResult:
    """Load ``batch_id`` if given, else the latest batch for ``date`` (a day or month) or overall.

    A request that matches nothing fails; it never falls back to another batch. Sources load
    concurrently and one failure does not stop the rest. ``only`` restricts the load to one source.
    """
    selected_id, paths = _find_batch(zone, batch_id, date, only)
    if selected_id is None:
        log.error(
            "No landed batch matches %s",
            batch_id or date or "the request for the newest",
        )
        return BatchLoadResult(batch_id=None)

    def load_source(source: str) -> SourceLoadResult:
        history = warehouse.history(source)
        batch = parse_batch_id(selected_id)
        try:
            history.load(read_landed(zone, source, paths[source]), batch)
            row_count = history.read(batch).count()
        except Exception as error:
            log.error("Could not load %s of batch %s: %s", source, selected_id, error)
            return SourceLoadResult(source, rows_loaded=0, error=str(error))
        log.info("Loaded %d rows of %s as batch %s", row_count, source, selected_id)
        return SourceLoadResult(source, row_count)

    sources = sorted(source for source in paths if only in (None, source))
    return BatchLoadResult(
        selected_id, run_concurrently(zone.spark, load_source, sources)
    )


def _find_batch(
    zone: LandingZone, batch_id: str | None, date: str | None, only: str | None
) -> tuple[str | None, dict[str, list[str]]]:
    """Return the id of the latest matching batch and its file paths by source."""
    month = re.match(r"[0-9]{4}-[0-9]{2}", batch_id or date or "")
    batches = zone.batches(month and month.group())

    def matches_request(candidate_id: str) -> bool:
        id_matches = (
            candidate_id == batch_id
            if batch_id
            else candidate_id.startswith(date or "")
        )
        return id_matches and (only is None or only in batches[candidate_id])

    selected_id = max(filter(matches_request, batches), default=None)
    return selected_id, batches.get(selected_id, {})


def read_landed(zone: LandingZone, source: str, paths: Iterable[str]) -> DataFrame:
    """Read a source's files for one batch, each in its own format, and cast to the source schema.

    A missing required column raises ``MissingColumns``, since none of that file's rows could reach
    the mart.
    """

    def read_file(path: str) -> DataFrame:
        df = zone.read(path)
        columns = {name.lower() for name in df.columns}
        missing = [name for name in required_columns(source) if name not in columns]
        if missing or not columns:
            raise MissingColumns(f"{path} lacks {', '.join(missing) or 'any column'}")
        return conform_to_schema(df, source_schema(source))

    return union_by_name(map(read_file, sorted(paths)))


def build_load_report(warehouse: Warehouse, load: BatchLoadResult) -> DataFrame:
    """Return one row per source, with the batch's current row count in its history table.

    A request that matched no batch produces a single failed row.
    """
    if load.batch_id is None:
        schema = "source string, batch_id string, rows_loaded long, files_loaded long"
        unmatched_df = create_report_df(warehouse.spark, schema, [(None, None, 0, 0)])
        return unmatched_df.withColumn("succeeded", lit(False))

    def summarise_source(source: str) -> DataFrame:
        report_columns = alias_columns(
            source=lit(source),
            batch_id=lit(load.batch_id),
            rows_loaded=count("*"),
            files_loaded=lit(sum(result.error is None for result in load.sources)).cast(
                "long"
            ),
            succeeded=lit(load.succeeded),
        )
        return (
            warehouse.history(source)
            .read(parse_batch_id(load.batch_id))
            .agg(*report_columns)
        )

    return union_by_name(summarise_source(result.source) for result in load.sources)


def count_rows_and_companies(
    df: DataFrame, *group_by: str, **extra_aggs: Column
) -> DataFrame:
    """Count rows and distinct companies per group, along with any extra aggregates."""
    return df.groupBy(*group_by).agg(
        *alias_columns(
            row_count=count("*"), company_count=count_distinct(SIREN), **extra_aggs
        )
    )


def summarise_histories(warehouse: Warehouse) -> DataFrame:
    """Count rows, companies and correctly dated rows per history table and snapshot."""
    history_df = union_by_name(
        warehouse.history(source)
        .read()
        .select(lit(history_table_name(source)).alias("table_name"), SIREN, *LINEAGE)
        for source in SOURCES
    )
    valid_date_count = count_if(col(SNAPSHOT_DAY) == to_utc_date(SNAPSHOT))
    return count_rows_and_companies(
        history_df, "table_name", SNAPSHOT, dated_rows=valid_date_count
    )


def bootstrap_warehouse(
    warehouse: Warehouse, data_dir: str, sources: Sequence[str] = SOURCES
) -> None:
    """Initialise a warehouse from a data folder's raw tables without copying or modifying them."""

    def register_raw_table(source: str) -> None:
        warehouse.history(source).adopt(
            table_location(warehouse.spark, data_dir, history_table_name(source))
        )

    run_concurrently(warehouse.spark, register_raw_table, sources)


def load_added_column(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: datetime = DELIVERY_TIMESTAMP,
) -> DataFrame:
    """Load a register delivery that has new columns, and count their values in every snapshot."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    bootstrap_warehouse(warehouse, data_dir, [REGISTER_SOURCE])
    warehouse.history(REGISTER_SOURCE).load(
        read_table(spark, data_dir, REGISTER_SOURCE), batch
    )
    history_df = warehouse.history(REGISTER_SOURCE).read()
    added_columns = history_df.drop(
        *source_schema(REGISTER_SOURCE).names, *LINEAGE
    ).columns
    return count_rows_and_companies(history_df, SNAPSHOT, *added_columns)


def stamp_lineage(
    spark: SparkSession, data_dir: str, batch: datetime = DELIVERY_TIMESTAMP
) -> DataFrame:
    """Union the statement history and pending delivery, filling missing lineage from the batch."""
    dfs_by_origin = {
        "history": read_statements(spark, data_dir),
        "delivery": read_table(spark, data_dir, STATEMENTS_SOURCE),
    }
    return union_by_name(
        fill_missing_lineage(df, batch).select(
            lit(origin).alias("origin"), *STATEMENT_KEY, REVENUE, *LINEAGE
        )
        for origin, df in dfs_by_origin.items()
    )

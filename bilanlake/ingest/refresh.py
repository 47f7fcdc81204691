"""Run the pipeline end to end: land a batch, load it and publish the views."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bilanlake.functions.instants import resolve_batch_instant, format_batch_id
from bilanlake.ingest.landing import LandingResult, land_sources
from bilanlake.ingest.loading import BatchLoadResult, bootstrap_warehouse, load_batch
from bilanlake.maintenance.sharing import SharedTables
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.reports import union_by_name
from bilanlake.plans.mart import HEADLINE_COLUMNS
from bilanlake.plans.publishing import (
    COMPANIES_VIEW,
    MART_VIEW,
    STATEMENTS_VIEW,
    Publication,
    publish,
)
from bilanlake.schemas import SOURCES
from bilanlake.sources.datasets import DELIVERY_TIMESTAMP, table_location
from bilanlake.sources.formats import Source
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("land", "load", "publish")


class StageStatus(StrEnum):
    """The execution status of a refresh stage."""

    NOT_REACHED = "not reached"
    SKIPPED = "skipped"
    SUCCEEDED = "succeeded"
    FAILED = "failed"


class RefreshFailed(RuntimeError):
    """Raised when a refresh stage fails or only partially completes."""


@dataclass
class RefreshReport:
    """The status and result of each stage, and the error that stopped the run, if any."""

    stages: dict[str, StageStatus] = field(
        default_factory=lambda: dict.fromkeys(STAGES, StageStatus.NOT_REACHED)
    )
    landings: Sequence[LandingResult] = ()
    load: BatchLoadResult | None = None
    publication: Publication | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the run published the views."""
        return self.publication is not None

    def raise_on_failure(self) -> None:
        """Raise ``RefreshFailed`` if the run failed, for callers that require the views."""
        if not self.succeeded:
            raise RefreshFailed(f"The refresh stopped: {self.error}") from self.error


def refresh(
    zone: LandingZone,
    warehouse: Warehouse,
    sources: Sequence[Source] = (),
    *,
    batch: datetime | None = None,
    only: str | None = None,
    snapshot: str | None = None,
    skip_landing: bool = False,
    skip_load: bool = False,
    to_parquet: bool = False,
    shared: SharedTables | None = None,
) -> RefreshReport:
    """Land the sources with timestamp ``batch`` (default: now), load them and publish the views.

    ``only`` restricts landing and loading to one source. ``skip_landing`` loads the latest landed
    batch; use it to resume an interrupted run. ``snapshot`` is an ISO 8601 timestamp that pins the
    views and does not affect what is loaded. A failed stage aborts the run, so the views never
    expose a partially loaded batch. If ``shared`` is given, the publish stage updates those tables
    first and fails if they cannot be written.
    """
    batch = resolve_batch_instant(batch)
    report = RefreshReport()

    def run_land() -> None:
        report.landings = land_sources(
            zone, sources, batch, only=only, to_parquet=to_parquet
        )
        failed = [result.source for result in report.landings if not result.succeeded]
        if failed or not report.landings:
            raise RefreshFailed(
                f"Could not land {', '.join(failed) or 'any active source'}"
            )

    def run_load() -> None:
        batch_id = None if skip_landing else format_batch_id(batch)
        report.load = load_batch(zone, warehouse, batch_id=batch_id, only=only)
        requested = {
            source.name
            for source in sources
            if source.is_active and only in (None, source.name)
        }
        expected = requested | {result.source for result in report.load.sources}
        missing = expected - {
            result.source for result in report.load.sources if result.error is None
        }
        if missing or not expected:
            raise RefreshFailed(
                f"Could not load {', '.join(sorted(missing)) or 'any batch'}"
            )

    def run_publish() -> None:
        if shared:
            shared.update_histories()
        report.publication = publish(
            warehouse, snapshot, store=shared and shared.store_views
        )

    for stage, run, skipped in zip(
        STAGES, (run_land, run_load, run_publish), (skip_landing, skip_load, False)
    ):
        if skipped:
            report.stages[stage] = StageStatus.SKIPPED
            continue
        try:
            run()
        except Exception as error:
            log.error("The %s stage failed: %s", stage, error)
            report.stages[stage], report.error = StageStatus.FAILED, error
            break
        report.stages[stage] = StageStatus.SUCCEEDED
    return report


def get_pending_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    """Return both sources, configured to read the pending deliveries in a data folder."""
    return [
        Source(name, table_location(spark, data_dir, name).uri, format="parquet")
        for name in SOURCES
    ]


def dry_run_refresh(
    folder: Location, data_dir: str, batch: datetime, only: str | None = None
) -> Publication:
    """Refresh a data folder's history from its pending deliveries, writing only to ``folder``."""
    warehouse = Warehouse(folder / "warehouse")
    bootstrap_warehouse(warehouse, data_dir)
    sources = get_pending_sources(folder.spark, data_dir)
    report = refresh(
        LandingZone(folder / "landing"), warehouse, sources, batch=batch, only=only
    )
    report.raise_on_failure()
    return report.publication


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: datetime = DELIVERY_TIMESTAMP,
) -> DataFrame:
    """Land, load and publish both pending deliveries, then return the mart's headline columns."""
    dry_run_refresh(work_folder(spark, work_dir), data_dir, batch)
    return spark.table(MART_VIEW).select(*HEADLINE_COLUMNS)


def refresh_one_source(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: datetime = DELIVERY_TIMESTAMP,
) -> DataFrame:
    """Refresh each source in isolation and return the row counts of the three views.

    The views are pinned to the statements snapshot. Refreshing only the statements therefore
    empties the companies and mart views, whereas a register-only batch is stored but not visible.
    """
    folder = work_folder(spark, work_dir)
    views = {"ratios": STATEMENTS_VIEW, "companies": COMPANIES_VIEW, "mart": MART_VIEW}
    view_counts = []
    for source in SOURCES:
        pinned_at = lit(
            dry_run_refresh(folder / source, data_dir, batch, only=source).snapshot
        )
        for name, view in views.items():
            report_columns = alias_columns(
                source=lit(source),
                view_name=lit(name),
                pinned_at=pinned_at.cast("timestamp"),
                row_count=count("*"),
            )
            view_counts.append(spark.table(view).agg(*report_columns))
    return union_by_name(view_counts)

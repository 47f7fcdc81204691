"""Publishing the clean statements, the clean register and the mart as SQL views.

All three are pinned to one snapshot and to the files that exist at publish time, so later loads
are not visible until the views are republished.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bilanlake.functions.instants import parse_instant
from bilanlake.operators.lineage import filter_by_snapshot
from bilanlake.plans.cleaning import clean_register, clean_statements
from bilanlake.plans.mart import HEADLINE_COLUMNS, build_mart
from bilanlake.plans.snapshots import choose_snapshot, find_snapshot
from bilanlake.schemas import SOURCES, STATEMENTS_SOURCE
from bilanlake.sources.datasets import read_register, read_statements
from bilanlake.sources.location import Location
from bilanlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATEMENTS_VIEW = "v_ratios_cleaned"
COMPANIES_VIEW = "v_stock_cleaned"
MART_VIEW = "v_company_mart"

# Default snapshot for the publish_views job; callers can pass another snapshot or None.
YEAR_END_SNAPSHOT = "2025-12-03T14:30:15"

Views = dict[str, DataFrame]


@dataclass(frozen=True)
class Publication:
    """The snapshot (None for all rows) and source history versions that the views are pinned to."""

    snapshot: datetime | None
    versions: dict[str, int]


def create_views(
    statements_raw: DataFrame,
    register_raw: DataFrame,
    snapshot: datetime | None,
    store: Callable[[Views], None] | None = None,
) -> None:
    """Create or replace the three temp views, after passing them to ``store``. If any view cannot
    be built or stored, none is replaced."""
    statements = clean_statements(statements_raw, snapshot)
    companies = clean_register(register_raw, snapshot)
    mart = build_mart(statements, companies)
    if filter_by_snapshot(register_raw, snapshot).isEmpty():
        log.warning(
            "The register lacks snapshot %s, so the companies and the mart are empty",
            snapshot,
        )
    views = {STATEMENTS_VIEW: statements, COMPANIES_VIEW: companies, MART_VIEW: mart}
    if store:
        store(views)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish(
    warehouse: Warehouse,
    requested: str | None = None,
    *,
    strict: bool = False,
    all_history: bool = False,
    store: Callable[[Views], None] | None = None,
) -> Publication:
    """Publish a warehouse at the requested ISO 8601 timestamp, defaulting to its latest snapshot.

    With ``all_history``, the views contain the latest valid version of every statement and company.
    After ``store`` has exported the views, the publication is recorded in the warehouse so that
    other sessions can load it with ``attach_published_views``.
    """
    versions = {source: warehouse.history(source).version() for source in SOURCES}
    if not any(versions.values()):
        raise FileNotFoundError(f"Nothing has been loaded into {warehouse.root.uri}")
    loaded_snapshots = warehouse.history(STATEMENTS_SOURCE).snapshots()
    snapshot = (
        None
        if all_history
        else choose_snapshot(loaded_snapshots, requested, strict=strict)
    )
    publication = Publication(snapshot, versions)
    _create_publication_views(warehouse, publication, store)
    record = {"snapshot": snapshot and snapshot.isoformat(), "versions": versions}
    _record(warehouse, _last_record_number(warehouse) + 1).create_text(
        json.dumps(record)
    )
    return publication


def attach_published_views(
    warehouse: Warehouse, store: Callable[[Views], None] | None = None
) -> Publication:
    """Recreate the latest published views in this session, whichever session published them."""
    publication = last_publication(warehouse)
    if publication is None:
        raise FileNotFoundError(f"Nothing has been published in {warehouse.root.uri}")
    _create_publication_views(warehouse, publication, store)
    return publication


def last_publication(warehouse: Warehouse) -> Publication | None:
    """Return the latest publication, or None if nothing has been published."""
    record_number = _last_record_number(warehouse)
    if not record_number:
        return None
    record = json.loads(_record(warehouse, record_number).read_text())
    return Publication(parse_instant(record["snapshot"]), record["versions"])


def _create_publication_views(
    warehouse: Warehouse,
    publication: Publication,
    store: Callable[[Views], None] | None,
) -> None:
    statements_raw, register_raw = (
        warehouse.history(source).read(
            publication.snapshot, publication.versions[source]
        )
        for source in SOURCES
    )
    create_views(statements_raw, register_raw, publication.snapshot, store)


def _record(warehouse: Warehouse, record_number: int) -> Location:
    return warehouse.location("publications") / f"{record_number:06d}.json"


def _last_record_number(warehouse: Warehouse) -> int:
    file_names = warehouse.location("publications").glob("*.json")
    return max((int(name.removesuffix(".json")) for name in file_names), default=0)


def publish_views(
    spark: SparkSession, data_dir: str, requested: str | None = YEAR_END_SNAPSHOT
) -> DataFrame:
    """Publish views over ``data_dir`` as of a snapshot, and read the mart back from its view."""
    raw = read_statements(spark, data_dir)
    create_views(raw, read_register(spark, data_dir), find_snapshot(raw, requested))
    return spark.table(MART_VIEW).select(*HEADLINE_COLUMNS)

"""Materialize the clean datasets and the mart so that readers do not have to recompute them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from bilanlake.operators.columns import select_allowed_columns
from bilanlake.plans.cleaning import clean_register, clean_statements, filing_totals
from bilanlake.plans.mart import HEADLINE_COLUMNS, INDICATOR_COLUMNS, full_mart
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    LABELS,
    NET_INCOME_GROWTH,
    PREVIOUS_NET_INCOME,
    PREVIOUS_REVENUE,
    REGISTER_SOURCE,
    REQUIRED_IN_REGISTER,
    REVENUE_GROWTH,
    SECTOR,
    SEX,
    SIREN,
    SNAPSHOT,
    SNAPSHOT_DAY,
    STATE,
    STATEMENTS_SCHEMA,
    STATEMENTS_SOURCE,
    SURNAME,
)
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.tables import Table
from bilanlake.sources.warehouse import Warehouse

MART_TABLE = "company_mart"

# Allowlist of columns exposed to the dashboard, in the order it expects. The raw register codes
# are also allowed, although the mart contains only their labels.
DASHBOARD_COLUMNS = (
    SIREN,
    SURNAME,
    *REQUIRED_IN_REGISTER,
    *STATEMENTS_SCHEMA.names,
    SNAPSHOT,
    *LABELS,
    SNAPSHOT_DAY,
    *INDICATOR_COLUMNS,
    SEX,
    REVENUE_GROWTH,
    PREVIOUS_REVENUE,
    PREVIOUS_NET_INCOME,
    NET_INCOME_GROWTH,
)


def store_clean(
    warehouse: Warehouse, statements: DataFrame, companies: DataFrame
) -> None:
    """Overwrite both clean tables. If either write fails, neither table is replaced."""
    Table.replace_together(
        {
            warehouse.clean(STATEMENTS_SOURCE): statements,
            warehouse.clean(REGISTER_SOURCE): companies,
        }
    )


def store_mart(
    warehouse: Warehouse, mart_df: DataFrame, allowed: Iterable[str] = DASHBOARD_COLUMNS
) -> Table:
    """Overwrite the exported mart table with the allowed columns of ``mart_df``."""
    table = warehouse.table(MART_TABLE)
    table.replace(select_allowed_columns(mart_df, allowed))
    return table


def store_clean_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both clean tables from the latest snapshot and return a per-company summary."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    raw_statements, raw_register, snapshot = latest_inputs(spark, data_dir)
    store_clean(
        warehouse,
        clean_statements(raw_statements, snapshot),
        clean_register(raw_register, snapshot),
    )

    filings = filing_totals(warehouse.clean(STATEMENTS_SOURCE).read())
    companies = warehouse.clean(REGISTER_SOURCE).read().select(SIREN, SECTOR, STATE)
    return filings.join(companies, SIREN, "full").withColumn(
        "statement_count", zeroifnull("statement_count")
    )


def export_mart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    allowed: Iterable[str] = DASHBOARD_COLUMNS,
) -> DataFrame:
    """Export the latest mart for the dashboard and return the exported headline columns."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    exported_df = store_mart(warehouse, full_mart(spark, data_dir), allowed).read()
    return exported_df.select(
        [name for name in exported_df.columns if name in HEADLINE_COLUMNS]
    )

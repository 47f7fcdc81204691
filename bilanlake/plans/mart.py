"""The mart: one row per company and closing date, with indicators, growth and register labels.

Statements are deliberately shuffled twice. The first shuffle deduplicates by company *and* closing
date, which spreads a hot key, such as a filing agent's SIREN, across the cluster. The second
partitions by company, once even the most skewed SIREN has at most one row per calendar day. Growth,
the join to the register and every later per-company step reuse that second partitioning.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from bilanlake.functions.nulls import quoted
from bilanlake.functions.numeric import percent_change
from bilanlake.plans.cleaning import (
    COMPANY_ATTRIBUTES,
    clean_ratios,
    clean_register,
    clean_statements,
)
from bilanlake.plans.enrichment import ALERT_COUNT, with_indicators
from bilanlake.plans.snapshots import latest_inputs, latest_snapshot
from bilanlake.schemas import (
    ACCOUNT_TYPE,
    CASH_CYCLE_DAYS,
    CLOSING_DATE,
    GROWTH,
    LINEAGE,
    NET_INCOME,
    NET_INCOME_GROWTH,
    PREVIOUS_NET_INCOME,
    PREVIOUS_REVENUE,
    RATIOS,
    REVENUE,
    REVENUE_GROWTH,
    RISK_CLASS,
    SCORE,
    SIGNAL,
    SIREN,
    STATEMENT_KEY,
    STATEMENTS_SOURCE,
)
from bilanlake.sources.datasets import (
    read_register,
    read_statements,
    read_whole_history,
)

Period = tuple[date, date]

# The first and last closing dates that the mart reports on by default.
REPORTING_PERIOD: Period = (date(2000, 1, 1), date(2025, 12, 31))

# Derived columns, in mart output order.
INDICATOR_COLUMNS = (
    "marge_brute_sur_ca",
    "resultat_net_sur_ca",
    "classe_marge_ebe",
    "zone_solvabilite",
    "alerte_endettement_flag",
    "alerte_autonomie_flag",
    "alerte_solvabilite",
    "zone_liquidite",
    "alerte_liquidite_flag",
    "classe_caf_sur_ca",
    "zone_capacite_remboursement",
    CASH_CYCLE_DAYS,
    "zone_bfr_jours",
    "alerte_bfr",
    "classe_bfr_jours",
    "zone_rotation_stocks",
    "zone_credit_clients",
    "zone_credit_fournisseurs",
    "alerte_resultat_net_negatif",
    "alerte_remboursement_flag",
    ALERT_COUNT,
    SCORE,
    RISK_CLASS,
    SIGNAL,
)

# The subset of mart columns that jobs return for display.
HEADLINE_COLUMNS = (
    *STATEMENT_KEY,
    REVENUE,
    NET_INCOME,
    ACCOUNT_TYPE,
    *LINEAGE,
    "marge_brute_sur_ca",
    "zone_solvabilite",
    "alerte_solvabilite",
    "zone_liquidite",
    CASH_CYCLE_DAYS,
    SCORE,
    SIGNAL,
    *GROWTH,
    *COMPANY_ATTRIBUTES,
)


def with_growth(statements: DataFrame, company: Sequence[str] = (SIREN,)) -> DataFrame:
    """Add growth since the company's previous clean statement, regardless of the time gap."""
    window = Window.partitionBy(*company).orderBy(CLOSING_DATE)
    lag_columns = {
        PREVIOUS_REVENUE: lag(REVENUE).over(window),
        PREVIOUS_NET_INCOME: lag(NET_INCOME).over(window),
    }
    growth_columns = {
        REVENUE_GROWTH: percent_change(col(REVENUE), col(PREVIOUS_REVENUE)),
        NET_INCOME_GROWTH: percent_change(col(NET_INCOME), col(PREVIOUS_NET_INCOME)),
    }
    return statements.withColumns(lag_columns).withColumns(growth_columns)


def closes_in(period: Period = REPORTING_PERIOD) -> Column:
    """Return whether the closing date falls within the period, bounds included."""
    return col(CLOSING_DATE).between(*period)


def has_nonnegative_revenue() -> Column:
    """Return whether a statement's revenue is zero or positive."""
    return col(REVENUE) >= 0


def reported_statements(
    statements: DataFrame,
    companies: DataFrame,
    period: Period = REPORTING_PERIOD,
    company: Sequence[str] = (SIREN,),
) -> DataFrame:
    """Return the mart's rows with growth and labels, but without indicators.

    Growth is computed before filtering: a statement outside the period or with negative revenue
    is excluded from the output, but is still the baseline for the next statement.
    """
    filtered = with_growth(statements, company).filter(
        closes_in(period) & has_nonnegative_revenue()
    )
    return filtered.join(companies.select(*company, *COMPANY_ATTRIBUTES), list(company))


def build_mart(
    statements: DataFrame, companies: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the mart from clean statements and companies: 61 columns, plus any the source added.

    Indicators are computed last, so that their 24 columns are never shuffled.
    """
    mart = with_indicators(reported_statements(statements, companies, period))
    statement_columns = map(quoted, statements.columns)
    return mart.select(
        *statement_columns, *INDICATOR_COLUMNS, *GROWTH, *COMPANY_ATTRIBUTES
    )


def mart_at(
    statements_raw: DataFrame, register_raw: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Build the full mart for ``snapshot``, or from each record's latest valid version if None."""
    return build_mart(
        clean_statements(statements_raw, snapshot),
        clean_register(register_raw, snapshot),
    )


def ratios_mart_at(
    statements_raw: DataFrame, register_raw: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Return the rows of ``mart_at`` without the statements' text columns, which no report uses."""
    statements = clean_statements(statements_raw, snapshot, through=RATIOS[-1])
    return build_mart(statements, clean_register(register_raw, snapshot))


def amounts_mart_at(
    statements_raw: DataFrame, register_raw: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Return the rows of ``mart_at`` with only amounts, growth and labels.

    This shuffles a third as much data as the full mart.
    """
    statements = clean_statements(statements_raw, snapshot, through=NET_INCOME)
    return reported_statements(statements, clean_register(register_raw, snapshot))


def full_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's mart, with all 61 columns and any extra statement columns."""
    raw = read_whole_history(spark, data_dir, STATEMENTS_SOURCE)
    return mart_at(raw, read_register(spark, data_dir), latest_snapshot(raw))


def company_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline columns of the latest snapshot's mart."""
    return mart_at(*latest_inputs(spark, data_dir)).select(*HEADLINE_COLUMNS)


def company_mart_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline columns of a mart built from the latest valid version of every statement
    and company, which retains withdrawn statements and purged companies."""
    mart = mart_at(
        read_statements(spark, data_dir), read_register(spark, data_dir), snapshot=None
    )
    return mart.select(*HEADLINE_COLUMNS)


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean statement's revenue and net income growth since the previous statement."""
    statements = with_growth(clean_ratios(spark, data_dir, through=NET_INCOME))
    return statements.select(*STATEMENT_KEY, REVENUE, NET_INCOME, *GROWTH)

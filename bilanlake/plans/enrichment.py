"""Row-level indicators and labels, computed without a shuffle.

Each job applies one group of rules to every raw row, including incomplete ones, so that analysts
can inspect how the rules handle edge cases that cleaning would remove.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bilanlake.functions import indicators
from bilanlake.functions.labels import company_labels
from bilanlake.operators.columns import alias_columns
from bilanlake.plans.cleaning import drop_unassigned_activity
from bilanlake.schemas import (
    ACTIVITY_CODE,
    HEADCOUNT,
    LEGAL_CODE,
    LEGAL_FORM,
    RISK_CLASS,
    SCORE,
    SECTOR,
    SIGNAL,
    SIREN,
    SIZE,
    SNAPSHOT,
    SOCIAL_ECONOMY,
    STATE,
    STATEMENT_KEY,
)
from bilanlake.sources.datasets import read_register, read_statements

ALERT_COUNT = "nb_alertes_dures"


def with_risk(statements: DataFrame) -> DataFrame:
    """Add the hard alert count and the risk score, class and signal derived from it."""
    score = col(SCORE)
    return (
        statements.withColumn(ALERT_COUNT, indicators.hard_alert_count())
        .withColumn(SCORE, col(ALERT_COUNT) * indicators.POINTS_PER_ALERT)
        .withColumns(
            {
                RISK_CLASS: indicators.RISK_CLASSES.label(score),
                SIGNAL: indicators.RISK_SIGNALS.label(score),
            }
        )
    )


def with_indicators(statements: DataFrame) -> DataFrame:
    """Add all 24 margin, band, alert and risk columns."""
    kpi_columns = {
        **indicators.profitability(),
        **indicators.solvency(),
        **indicators.liquidity(),
        **indicators.working_capital(),
    }
    return with_risk(statements.withColumns(kpi_columns))


def profitability_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw statement's margins, margin and self-financing bands, and loss alert."""
    return _select_statement_kpis(
        read_statements(spark, data_dir), indicators.profitability()
    )


def solvency_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw statement's solvency zone and its debt and equity alerts."""
    return _select_statement_kpis(
        read_statements(spark, data_dir), indicators.solvency()
    )


def liquidity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw statement's liquidity and repayment zones and their alerts."""
    return _select_statement_kpis(
        read_statements(spark, data_dir), indicators.liquidity()
    )


def working_capital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw statement's cash cycle and working-capital, stock and payment-term bands."""
    return _select_statement_kpis(
        read_statements(spark, data_dir), indicators.working_capital()
    )


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw statement's hard alert count and its risk score, class and signal."""
    scored = with_risk(read_statements(spark, data_dir))
    return scored.select(
        *STATEMENT_KEY, SNAPSHOT, ALERT_COUNT, SCORE, RISK_CLASS, SIGNAL
    )


def legal_form_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw register row's legal category code and legal form label."""
    return read_register(spark, data_dir).select(
        SIREN, SNAPSHOT, LEGAL_CODE, *_label_columns(LEGAL_FORM)
    )


def sector_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity code and sector of each raw register row with an assigned activity."""
    register = drop_unassigned_activity(read_register(spark, data_dir))
    return register.select(SIREN, SNAPSHOT, ACTIVITY_CODE, *_label_columns(SECTOR))


def register_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw register row's headcount, size, social-economy and state labels."""
    labels = _label_columns(HEADCOUNT, SIZE, SOCIAL_ECONOMY, STATE)
    return read_register(spark, data_dir).select(SIREN, SNAPSHOT, *labels)


def _select_statement_kpis(
    raw: DataFrame, kpi_columns: Mapping[str, Column]
) -> DataFrame:
    return raw.select(*STATEMENT_KEY, SNAPSHOT, *alias_columns(kpi_columns))


def _label_columns(*names: str) -> list[Column]:
    return [company_labels()[name].alias(name) for name in names]

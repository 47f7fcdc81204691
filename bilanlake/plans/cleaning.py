"""Validation and deduplication of statements and companies.

Invalid rows are dropped before deduplication, so across snapshots the latest *valid* version is
kept. SIRENs and codes are compared exactly; strings are never trimmed or case-folded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bilanlake.functions.labels import company_labels, has_assigned_activity
from bilanlake.functions.nulls import all_not_null
from bilanlake.operators.lineage import filter_by_snapshot, drop_null_snapshots
from bilanlake.operators.versions import latest_per_key
from bilanlake.plans.snapshots import latest_inputs, latest_snapshot
from bilanlake.schemas import (
    ACTIVITY_CODE,
    CLOSING_DATE,
    HEADCOUNT,
    HEADCOUNT_CODE,
    LEGAL_FORM,
    LINEAGE,
    REGISTER_SCHEMA,
    REQUIRED_IN_REGISTER,
    REQUIRED_IN_STATEMENTS,
    REVENUE,
    SECTOR,
    SEX,
    SIREN,
    SIZE,
    SNAPSHOT,
    SOCIAL_ECONOMY,
    STATE,
    STATEMENT_KEY,
    STATEMENTS_SCHEMA,
    SURNAME,
)
from bilanlake.sources.datasets import read_statements

COMPANY_ATTRIBUTES = (
    SURNAME,
    LEGAL_FORM,
    SEX,
    SECTOR,
    HEADCOUNT,
    SIZE,
    SOCIAL_ECONOMY,
    STATE,
)


def complete_statements(raw: DataFrame) -> DataFrame:
    """Drop statement rows with a null in any required column."""
    return raw.filter(all_not_null(REQUIRED_IN_STATEMENTS))


def clean_statements(
    raw: DataFrame, snapshot: datetime | None = None, *, through: str | None = None
) -> DataFrame:
    """Return one complete row per company and closing date in ``snapshot`` (all rows if None).

    ``through`` names the last column that the caller needs. Ties are broken from left to right, so
    later columns cannot change the earlier ones and are pruned before the shuffle.
    """
    statements = _select_through(
        complete_statements(filter_by_snapshot(raw, snapshot)), through
    )
    return latest_per_key(statements, STATEMENT_KEY)


def clean_statements_per_snapshot(
    raw: DataFrame, *, through: str | None = None
) -> DataFrame:
    """Clean each snapshot independently, using the same rules as ``clean_statements``."""
    statements = _select_through(complete_statements(drop_null_snapshots(raw)), through)
    return latest_per_key(statements, (*STATEMENT_KEY, SNAPSHOT))


def _select_through(statements: DataFrame, last_column: str | None) -> DataFrame:
    if last_column is None:
        return statements
    return statements.select(
        *_names_through(STATEMENTS_SCHEMA.names, last_column), SNAPSHOT
    )


def _names_through(names: Sequence[str], last_column: str) -> Sequence[str]:
    return names[: names.index(last_column) + 1]


def filing_totals(statements: DataFrame) -> DataFrame:
    """Return each company's clean statement count, latest closing date and total revenue."""
    return statements.groupBy(SIREN).agg(
        count("*").alias("statement_count"),
        F.max(CLOSING_DATE).alias("last_closing"),
        F.sum(REVENUE).alias("total_revenue"),
    )


def complete_companies(raw: DataFrame) -> DataFrame:
    """Drop register rows with a null in any required column."""
    return raw.filter(all_not_null(REQUIRED_IN_REGISTER))


def drop_unassigned_activity(raw: DataFrame) -> DataFrame:
    """Drop register rows without an assigned activity code."""
    return raw.filter(has_assigned_activity(col(ACTIVITY_CODE)))


def valid_companies(raw: DataFrame) -> DataFrame:
    """Return the register rows that can be labelled, with only the columns needed for cleaning."""
    valid = drop_unassigned_activity(complete_companies(raw))
    return valid.select(
        *_names_through(REGISTER_SCHEMA.names, HEADCOUNT_CODE), *LINEAGE
    )


def label_companies(companies: DataFrame) -> DataFrame:
    """Replace the codes in valid register rows with labels."""
    return companies.withColumns(dict(company_labels())).select(
        SIREN, *COMPANY_ATTRIBUTES, *LINEAGE
    )


def clean_register(raw: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Return one labelled row per company in ``snapshot`` (all rows if None)."""
    return label_companies(
        latest_per_key(valid_companies(filter_by_snapshot(raw, snapshot)), [SIREN])
    )


def clean_register_per_snapshot(
    raw: DataFrame, *, by_company: bool = False
) -> DataFrame:
    """Clean each snapshot independently, using the same rules as ``clean_register``.

    Set ``by_company`` when tracking companies over time. It repartitions and sorts by company
    after deduplication but before labelling, while the rows still hold short codes.
    """
    companies = latest_per_key(
        valid_companies(drop_null_snapshots(raw)), [SIREN, SNAPSHOT]
    )
    if by_company:
        # Codes compress so well that coalescing partitions by byte size would enlarge each sort.
        num_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        companies = companies.repartition(num_partitions, SIREN).sortWithinPartitions(
            SIREN, SNAPSHOT
        )
    return label_companies(companies)


def clean_ratios(
    spark: SparkSession, data_dir: str, *, through: str | None = None
) -> DataFrame:
    """Return the latest snapshot's complete statements, one per company and closing date."""
    raw = read_statements(spark, data_dir)
    return clean_statements(raw, latest_snapshot(raw), through=through)


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled register as of the latest statements snapshot, one row per company."""
    _, register_raw, snapshot = latest_inputs(spark, data_dir)
    return clean_register(register_raw, snapshot)

"""Change tracking for statements, companies and the mart across snapshots.

Snapshots are cleaned independently in a single pass. Each record then has at most one row per
snapshot, which bounds the size of its window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from bilanlake.functions.indicators import CRITICAL
from bilanlake.functions.instants import to_utc_date
from bilanlake.functions.nulls import names_where
from bilanlake.operators.changes import diff_by_key
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.joins import join_as_of
from bilanlake.operators.reports import union_by_name
from bilanlake.plans.cleaning import (
    clean_register_per_snapshot,
    clean_statements,
    clean_statements_per_snapshot,
)
from bilanlake.plans.enrichment import with_risk
from bilanlake.plans.mart import reported_statements
from bilanlake.plans.snapshots import list_snapshots, newest_snapshots
from bilanlake.schemas import (
    AMOUNTS,
    CLOSING_DATE,
    HEADCOUNT,
    LABELS,
    NET_INCOME,
    REVENUE,
    REVENUE_GROWTH,
    SCORE,
    SECTOR,
    SIGNAL,
    SIREN,
    SNAPSHOT,
    STATE,
    STATEMENT_KEY,
    STATEMENTS_SCHEMA,
    WORKING_CAPITAL_DAYS,
)
from bilanlake.sources.datasets import read_register, read_statements


def diff_statements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` statements, with the changed columns."""
    value_columns = [
        name for name in STATEMENTS_SCHEMA.names if name not in STATEMENT_KEY
    ]
    old_df, new_df = (
        with_risk(df).select(*STATEMENT_KEY, *value_columns, SIGNAL)
        for df in (old_df, new_df)
    )
    diff_df = diff_by_key(
        old_df,
        new_df,
        STATEMENT_KEY,
        only_new="added",
        only_old="removed",
        different="changed",
    )
    change_conditions = {
        name: expr(f"outcome = 'changed' AND NOT old.{name} <=> new.{name}")
        for name in value_columns
    }
    return diff_df.select(
        *STATEMENT_KEY,
        "outcome",
        *alias_columns(
            changed_columns=names_where(change_conditions),
            old_revenue=col(f"old.{REVENUE}"),
            new_revenue=col(f"new.{REVENUE}"),
            old_signal=col(f"old.{SIGNAL}"),
            new_signal=col(f"new.{SIGNAL}"),
        ),
    )


def summarise_revisions(statements_raw: DataFrame) -> DataFrame:
    """Return each statement's first and last snapshot, publication delay and restatement count."""
    amounts = struct(*AMOUNTS)
    statement_window = Window.partitionBy(*STATEMENT_KEY).orderBy(SNAPSHOT)
    return (
        clean_statements_per_snapshot(statements_raw, through=NET_INCOME)
        .withColumn("restated", amounts != lag(amounts).over(statement_window))
        .groupBy(*STATEMENT_KEY)
        .agg(
            *alias_columns(
                first_seen=F.min(SNAPSHOT),
                last_seen=F.max(SNAPSHOT),
                snapshot_count=count("*"),
                delay_days=datediff(to_utc_date(F.min(SNAPSHOT)), CLOSING_DATE),
                revision_count=count_if("restated"),
                first_revenue=min_by(REVENUE, SNAPSHOT),
                last_revenue=max_by(REVENUE, SNAPSHOT),
            )
        )
    )


def build_label_history(register_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's labels.

    A version stays open when the company is missing from a snapshot. The current version has a
    null ``valid_to``.
    """
    labels = struct(*LABELS)
    company_window = Window.partitionBy(SIREN).orderBy(SNAPSHOT)
    full_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = clean_register_per_snapshot(register_raw, by_company=True).withColumns(
        {
            "is_change": ~labels.eqNullSafe(lag(labels).over(company_window)),
            "sighting": row_number().over(company_window),
            "sightings": count("*").over(full_window),
        }
    )
    next_change_row = coalesce(
        lead("sighting").over(company_window), col("sightings") + 1
    )
    return flagged_df.filter("is_change").select(
        SIREN,
        *alias_columns(
            version_no=row_number().over(company_window),
            valid_from=col(SNAPSHOT),
            valid_to=lead(SNAPSHOT).over(company_window),
            snapshot_count=next_change_row - col("sighting"),
        ),
        *LABELS,
    )


def join_register_as_of(
    statements_raw: DataFrame, register_raw: DataFrame
) -> DataFrame:
    """Join each statement to the company's latest register entry at or before its snapshot."""
    label_columns = (SECTOR, HEADCOUNT, STATE)
    register_df = clean_register_per_snapshot(register_raw).select(
        SIREN, SNAPSHOT, col(SNAPSHOT).alias("register_timestamp"), *label_columns
    )
    statements_df = clean_statements_per_snapshot(statements_raw, through=REVENUE)
    return join_as_of(statements_df, register_df, SIREN, SNAPSHOT).select(
        SNAPSHOT, *STATEMENT_KEY, REVENUE, "register_timestamp", *label_columns
    )


def compute_mart_history(
    statements_raw: DataFrame, register_raw: DataFrame
) -> DataFrame:
    """Compute the mart's KPIs at each snapshot, with zero counts and totals where it was empty."""
    company_key = (SIREN, SNAPSHOT)
    mart_df = reported_statements(
        with_risk(
            clean_statements_per_snapshot(statements_raw, through=WORKING_CAPITAL_DAYS)
        ),
        clean_register_per_snapshot(register_raw),
        company=company_key,
    )
    company_totals = mart_df.groupBy(*company_key).agg(
        *alias_columns(
            statements=count("*"),
            critical=count_if(col(SIGNAL) == CRITICAL),
            growing=count_if(col(REVENUE_GROWTH) > 0),
            revenue=F.sum(REVENUE),
            points=F.sum(SCORE),
        )
    )
    return (
        union_by_name([company_totals, list_snapshots(statements_raw)])
        .groupBy(SNAPSHOT)
        .agg(
            *alias_columns(
                statement_count=zeroifnull(F.sum("statements")),
                company_count=count(SIREN),
                critical_count=zeroifnull(F.sum("critical")),
                growing_count=zeroifnull(F.sum("growing")),
                total_revenue=zeroifnull(F.sum("revenue")),
                mean_score=F.sum("points") / F.sum("statements"),
            )
        )
    )


def ratios_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements added, removed or restated between the two latest snapshots."""
    raw_df = read_statements(spark, data_dir)
    latest, *earlier = newest_snapshots(raw_df, 2) or [None]
    new_df = clean_statements(raw_df, latest)
    return diff_statements(
        clean_statements(raw_df, earlier[0]) if earlier else new_df.filter("false"),
        new_df,
    )


def statement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each statement's publication delay and restatements over the full history."""
    return summarise_revisions(read_statements(spark, data_dir))


def register_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the register snapshots into an SCD Type 2 history of each company."""
    return build_label_history(read_register(spark, data_dir))


def statements_with_register_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time register labels to statements, even if their batch had no register."""
    return join_register_as_of(
        read_statements(spark, data_dir), read_register(spark, data_dir)
    )


def mart_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's KPIs for each loaded snapshot."""
    return compute_mart_history(
        read_statements(spark, data_dir), read_register(spark, data_dir)
    )

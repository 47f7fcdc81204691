"""Data quality checks on the raw data: null values, duplicates and conflicting versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
)

from bilanlake.functions.indicators import score
from bilanlake.functions.nulls import all_not_null, null_bitmask, null_column_names
from bilanlake.functions.numeric import sum_if
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.lineage import filter_by_snapshot, drop_null_snapshots
from bilanlake.operators.reports import union_by_name
from bilanlake.operators.versions import superseded_per_key
from bilanlake.plans.cleaning import complete_statements
from bilanlake.plans.snapshots import latest_snapshot
from bilanlake.schemas import (
    ACCOUNT_TYPE,
    REGISTER_SOURCE,
    REQUIRED_IN_REGISTER,
    REQUIRED_IN_STATEMENTS,
    REVENUE,
    SCORE,
    SNAPSHOT,
    STATEMENT_KEY,
    STATEMENTS_SOURCE,
    history_table_name,
)
from bilanlake.sources.datasets import read_history, read_statements
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.warehouse import Warehouse

QUARANTINE_TABLE = f"{STATEMENTS_SOURCE}_quarantine"


def count_missing(history_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count total rows and nulls for each snapshot and required column.

    ``sole_null_count`` counts the rows where no other required column is null. Rows are
    pre-aggregated by null bitmask, so only the distinct masks are exploded per column.
    """
    mask_counts = history_df.groupBy(
        SNAPSHOT, null_bitmask(required_columns).alias("mask")
    ).count()
    exploded_df = mask_counts.select(
        "*", posexplode(lit(list(required_columns))).alias("bit", "column_name")
    )
    row_count = col("count")
    return exploded_df.groupBy(SNAPSHOT, "column_name").agg(
        *alias_columns(
            row_count=F.sum(row_count),
            null_count=sum_if(expr("getbit(mask, bit) = 1"), row_count),
            sole_null_count=sum_if(expr("mask = shiftleft(1L, bit)"), row_count),
        )
    )


def find_discarded_statements(
    raw_df: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Return the rows dropped by cleaning, tagged as ``incomplete`` or ``duplicate``.

    Incomplete rows also list their missing columns.
    """
    snapshot_df = filter_by_snapshot(raw_df, snapshot)
    incomplete_df = snapshot_df.filter(
        ~all_not_null(REQUIRED_IN_STATEMENTS)
    ).withColumns(
        {
            "reason": lit("incomplete"),
            "missing_columns": null_column_names(REQUIRED_IN_STATEMENTS),
        }
    )
    duplicates_df = superseded_per_key(
        complete_statements(snapshot_df), STATEMENT_KEY
    ).withColumns(
        {"reason": lit("duplicate"), "missing_columns": array().cast("array<string>")}
    )
    return incomplete_df.unionByName(duplicates_df)


def find_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return statements with conflicting versions in a snapshot, with revenue and score ranges.

    Rows are pre-aggregated by version, which spreads a skewed statement key over many tasks.
    """
    versions = (
        complete_statements(drop_null_snapshots(raw_df))
        .groupBy(SNAPSHOT, *REQUIRED_IN_STATEMENTS)
        .count()
    )
    metrics = alias_columns(
        row_count=F.sum("count"),
        version_count=count("*"),
        account_types=sort_array(collect_set(ACCOUNT_TYPE)),
        min_revenue=F.min(REVENUE),
        max_revenue=F.max(REVENUE),
        min_score=F.min(SCORE),
        max_score=F.max(SCORE),
    )
    statements = (
        versions.withColumn(SCORE, score())
        .groupBy(SNAPSHOT, *STATEMENT_KEY)
        .agg(*metrics)
    )
    return statements.filter("version_count > 1")


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that exclude rows from the mart, by table, snapshot and required column."""
    required_by_source = {
        STATEMENTS_SOURCE: REQUIRED_IN_STATEMENTS,
        REGISTER_SOURCE: REQUIRED_IN_REGISTER,
    }
    return union_by_name(
        count_missing(read_history(spark, data_dir, source), columns).select(
            lit(history_table_name(source)).alias("table_name"), "*"
        )
        for source, columns in required_by_source.items()
    )


def quarantine_statements(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the latest snapshot's rejected statements and list them with the reason.

    The quarantine table stores the full rows; the result has only a subset of the columns.
    """
    raw_df = read_statements(spark, data_dir)
    table = Warehouse(work_folder(spark, work_dir)).table(QUARANTINE_TABLE)
    table.replace(find_discarded_statements(raw_df, latest_snapshot(raw_df)))
    return table.read().select(
        *STATEMENT_KEY, REVENUE, ACCOUNT_TYPE, "reason", "missing_columns"
    )


def conflicting_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue and risk score vary across conflicting versions of a statement."""
    return find_conflicts(read_statements(spark, data_dir))

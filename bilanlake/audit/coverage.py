"""Coverage audits: which statements and companies are excluded from the mart, and why."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    when,
    year,
    zeroifnull,
)

from bilanlake.functions.labels import ACTIVE, has_assigned_activity
from bilanlake.functions.nulls import all_not_null
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.lineage import filter_by_snapshot
from bilanlake.operators.reports import over_global_window, combine_summaries
from bilanlake.plans.cleaning import (
    clean_register,
    clean_statements,
    filing_totals,
    valid_companies,
)
from bilanlake.plans.mart import closes_in, has_nonnegative_revenue
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    ACTIVITY_CODE,
    CLOSING_DATE,
    HEADCOUNT,
    REQUIRED_IN_REGISTER,
    REQUIRED_IN_STATEMENTS,
    REVENUE,
    SECTOR,
    SIREN,
    SNAPSHOT,
    STATE,
)

FUNNEL_STAGES = (
    "raw",
    "snapshot",
    "complete",
    "deduplicated",
    "registered",
    "in_period",
    "mart",
)

# Reasons a company has no valid register entry, ordered from fewest to most checks passed.
ORPHAN_REASONS = ("unknown", "other_snapshot", "incomplete", "unassigned_activity")


def funnel(
    statements_raw: DataFrame, register_raw: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Count the statement rows kept and dropped at each stage from the raw history to the mart."""
    companies = (
        valid_companies(filter_by_snapshot(register_raw, snapshot))
        .select(SIREN)
        .distinct()
    )
    statements = clean_statements(statements_raw, snapshot, through=REVENUE)
    counts_per_company = statements.groupBy(SIREN).agg(
        *alias_columns(
            clean=count("*"),
            timely=count_if(closes_in()),
            shown=count_if(closes_in() & has_nonnegative_revenue()),
        )
    )
    counts = combine_summaries(
        statements_raw.agg(count("*").alias("raw")),
        filter_by_snapshot(statements_raw, snapshot).agg(
            *alias_columns(
                snapshot=count("*"),
                complete=count_if(all_not_null(REQUIRED_IN_STATEMENTS)),
            )
        ),
        counts_per_company.join(
            companies.withColumn("known", lit(True)), SIREN, "left"
        ).selectExpr(
            "sum(clean) AS deduplicated",
            "sum(clean) FILTER (WHERE known) AS registered",
            "sum(timely) FILTER (WHERE known) AS in_period",
            "sum(shown) FILTER (WHERE known) AS mart",
        ),
    )
    stages = counts.select(
        array(*map(zeroifnull, FUNNEL_STAGES)).alias("counts"),
        posexplode(lit(list(FUNNEL_STAGES))).alias("position", "stage"),
    )
    return stages.selectExpr(
        "position + 1 AS stage_no",
        "stage",
        "counts[position] AS rows_left",
        "counts[greatest(position - 1, 0)] - counts[position] AS rows_lost",
    )


def find_orphans(
    statements_raw: DataFrame, register_raw: DataFrame, snapshot: datetime | None
) -> DataFrame:
    """Return the companies with clean statements but no valid register entry.

    ``reason`` comes from the company's register entry that gets furthest through validation.
    """
    in_snapshot = lit(True) if snapshot is None else col(SNAPSHOT).eqNullSafe(snapshot)
    validation_stage = (
        when(~in_snapshot, ORPHAN_REASONS.index("other_snapshot"))
        .when(~all_not_null(REQUIRED_IN_REGISTER), ORPHAN_REASONS.index("incomplete"))
        .when(
            ~has_assigned_activity(col(ACTIVITY_CODE)),
            ORPHAN_REASONS.index("unassigned_activity"),
        )
        .otherwise(len(ORPHAN_REASONS))
    )
    best_entries = register_raw.groupBy(SIREN).agg(
        F.max(validation_stage).alias("closeness")
    )
    filers = filing_totals(clean_statements(statements_raw, snapshot, through=REVENUE))
    reason = get(lit(list(ORPHAN_REASONS)), zeroifnull("closeness"))
    return (
        filers.join(best_entries, SIREN, "left")
        .select(SIREN, reason.alias("reason"), *filers.columns[1:])
        .filter("reason IS NOT NULL")
    )


def suggest_siren_repairs(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Suggest repairs for SIRENs that are not nine digits and check them against the register.

    The repair removes separators and restores leading zeros. It is only reported, never applied.
    """
    digits = regexp_replace(SIREN, r"[ \t\xA0.-]", "")
    repaired_siren = when(digits.rlike(r"\A[0-9]{1,9}\z"), lpad(digits, 9, "0"))
    filers = (
        statements.filter(~col(SIREN).rlike(r"\A[0-9]{9}\z"))
        .groupBy(SIREN)
        .agg(count("*").alias("statement_count"))
        .withColumn("repaired_siren", repaired_siren)
    )
    registered_sirens = companies.select(col(SIREN).alias("known"))
    joined = filers.join(
        registered_sirens, col("repaired_siren") == col("known"), "left"
    )
    return joined.select(*filers.columns, isnotnull("known").alias("registered"))


def measure_coverage(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Count active companies, filers and filers in the last two years, per sector and headcount."""
    eligible_statements = statements.filter(closes_in() & has_nonnegative_revenue())
    last_filings = eligible_statements.groupBy(SIREN).agg(
        year(F.max(CLOSING_DATE)).alias("last_year")
    )
    active_counts = (
        companies.join(last_filings, SIREN, "left")
        .groupBy(SECTOR, HEADCOUNT, "last_year")
        .agg(count_if(col(STATE) == ACTIVE).alias("active"))
        .withColumn("mart_year", over_global_window(F.max("last_year")))
        .filter("active > 0")
    )
    counts = active_counts.groupBy(SECTOR, HEADCOUNT).agg(
        expr("sum(active) AS company_count"),
        expr("sum(IF(last_year IS NOT NULL, active, 0)) AS filer_count"),
        expr("sum(IF(last_year >= mart_year - 1, active, 0)) AS recent_filer_count"),
    )
    return counts.withColumn("coverage", expr("filer_count / company_count"))


def mart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest mart's row count, explained stage by stage."""
    return funnel(*latest_inputs(spark, data_dir))


def orphan_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filers excluded from the latest mart because they have no valid register entry."""
    return find_orphans(*latest_inputs(spark, data_dir))


def malformed_sirens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed SIRENs in the latest snapshot, for reporting to the publisher."""
    return suggest_siren_repairs(*_load_statements_and_companies(spark, data_dir))


def filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mart's coverage of active companies, by sector and headcount."""
    return measure_coverage(*_load_statements_and_companies(spark, data_dir))


def _load_statements_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    statements_raw, register_raw, snapshot = latest_inputs(spark, data_dir)
    statements = clean_statements(statements_raw, snapshot, through=REVENUE)
    return statements, clean_register(register_raw, snapshot)

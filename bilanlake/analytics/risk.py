"""Risk reports: critical companies, risk distribution and year-over-year migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    grouping,
    lag,
    lead,
    when,
)

from bilanlake.analytics.grains import (
    company_window,
    get_latest_per_company,
    get_latest_per_company_year,
    with_next_year_value,
    with_year,
)
from bilanlake.functions.indicators import CRITICAL
from bilanlake.functions.numeric import sum_if
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.reports import over_global_window
from bilanlake.plans.mart import INDICATOR_COLUMNS, ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    HEADCOUNT,
    LEGAL_FORM,
    PREVIOUS_REVENUE,
    REVENUE,
    REVENUE_GROWTH,
    RISK_CLASS,
    SCORE,
    SECTOR,
    SIGNAL,
    SIZE,
    SOCIAL_ECONOMY,
    STATE,
    STATEMENT_KEY,
    SURNAME,
    YEAR,
)

ALERT_COLUMNS = [name for name in INDICATOR_COLUMNS if name.startswith("alerte_")]
BAND_COLUMNS = [
    name
    for name in INDICATOR_COLUMNS
    if name.startswith(("classe_", "zone_", "signal_"))
]


def find_critical_companies(mart: DataFrame) -> DataFrame:
    """Return companies whose latest statement is critical, with their critical statement count."""
    is_critical = col(SIGNAL) == CRITICAL
    with_counts = mart.withColumn(
        "critical_statements", count_if(is_critical).over(company_window())
    )
    company_cols = (SURNAME, SECTOR, HEADCOUNT, STATE)
    metric_cols = (
        SCORE,
        REVENUE,
        PREVIOUS_REVENUE,
        REVENUE_GROWTH,
        "critical_statements",
    )
    return (
        get_latest_per_company(with_counts)
        .filter(is_critical)
        .select(*STATEMENT_KEY, *company_cols, *metric_cols)
    )


def build_risk_cube(mart: DataFrame) -> DataFrame:
    """Aggregate risk metrics over the 16 grouping sets of year, sector, size and social economy.

    A null dimension means all values. Rows are pre-aggregated at the finest grain before the cube
    expands them. Distinct company counts stay exact because company attributes are constant within
    a mart: each company is counted once per year, and on its first statement for all-year totals.
    """
    dimensions = [YEAR, SECTOR, SIZE, SOCIAL_ECONOMY]
    is_critical = col(SIGNAL) == CRITICAL
    previous_filing_year = col("year_before")
    statements = with_year(mart).withColumn(
        "year_before", lag(YEAR).over(company_window())
    )
    pre_aggregated = statements.groupBy(dimensions).agg(
        *alias_columns(
            statements=count("*"),
            companies=count_if(~previous_filing_year.eqNullSafe(col(YEAR))),
            newcomers=count_if(previous_filing_year.isNull()),
            points=F.sum(SCORE),
            critical=count_if(is_critical),
            critical_revenue=sum_if(is_critical, col(REVENUE)),
            revenue=F.sum(REVENUE),
        )
    )
    return pre_aggregated.cube(dimensions).agg(
        *alias_columns(
            statement_count=F.sum("statements"),
            company_count=when(grouping(YEAR) == 1, F.sum("newcomers")).otherwise(
                F.sum("companies")
            ),
            mean_score=F.sum("points") / F.sum("statements"),
            critical_count=F.sum("critical"),
            critical_revenue=F.sum("critical_revenue"),
            total_revenue=F.sum("revenue"),
        )
    )


def compute_band_distribution(mart: DataFrame) -> DataFrame:
    """Compute the count and share of statements in each band, per year and banded indicator."""
    counts = (
        with_year(mart)
        .unpivot([YEAR], BAND_COLUMNS, "indicator", "band")
        .groupBy(YEAR, "indicator", "band")
        .agg(count("*").alias("statement_count"))
    )
    yearly_total = F.sum("statement_count").over(Window.partitionBy(YEAR, "indicator"))
    return counts.withColumn("share", col("statement_count") / yearly_total)


def compute_alert_rates(mart: DataFrame) -> DataFrame:
    """Compute alert rates on each company's latest statement, by legal form and headcount.

    ``flagged_but_ok`` counts the companies that trigger the alert but whose overall signal is OK.
    """
    group_cols = [LEGAL_FORM, HEADCOUNT]
    is_flagged = col("raised")
    alerts = get_latest_per_company(mart).unpivot(
        [*group_cols, REVENUE, SIGNAL], ALERT_COLUMNS, "alert", "raised"
    )
    return alerts.groupBy(*group_cols, "alert").agg(
        *alias_columns(
            company_count=count("*"),
            flagged_count=count_if(is_flagged),
            flagged_share=count_if(is_flagged) / count("*"),
            flagged_revenue=sum_if(is_flagged, col(REVENUE)),
            flagged_but_ok=count_if(is_flagged & (col(SIGNAL) == "OK")),
        )
    )


def count_risk_migrations(mart: DataFrame) -> DataFrame:
    """Count yearly risk class transitions, using ``ABSENT`` if the next year has no statement."""
    transitions = with_next_year_value(
        get_latest_per_company_year(mart), RISK_CLASS, "next_class"
    ).selectExpr(
        f"{YEAR} AS from_year",
        f"{RISK_CLASS} AS from_class",
        "coalesce(next_class, 'ABSENT') AS to_class",
    )
    transition_counts = transitions.groupBy(transitions.columns).agg(
        count("*").alias("company_count")
    )
    from_class_total = F.sum("company_count").over(
        Window.partitionBy("from_year", "from_class")
    )
    return (
        transition_counts.withColumn(
            "final_year", over_global_window(F.max("from_year"))
        )
        .filter("from_year < final_year")
        .select(
            *transition_counts.columns,
            (col("company_count") / from_class_total).alias("share"),
        )
    )


def compute_cohort_retention(mart: DataFrame) -> DataFrame:
    """Compute retention for company cohorts defined by first year and initial risk class.

    At each cohort age up to the mart's last year, ``filing_count`` counts the companies that file
    in that year, and ``surviving_count`` those that file in that year or later.
    """
    cohort_cols = ["cohort_year", "first_class"]
    window = company_window()
    statements = with_year(mart).withColumns(
        {
            "cohort_year": first(YEAR).over(window),
            "first_class": first(RISK_CLASS).over(window),
            "next_year": lead(YEAR).over(window),
        }
    )
    cohort_years = statements.groupBy(*cohort_cols, YEAR).agg(
        expr(f"count_if(NOT next_year <=> {YEAR}) AS filing"),
        expr("count_if(next_year IS NULL) AS stopping"),
    )
    cohort_ages = cohort_years.withColumn(
        "final_year", over_global_window(F.max(YEAR))
    ).withColumn("age", expr("explode(sequence(0, final_year - cohort_year))"))
    year_at_age = col("cohort_year") + col("age")
    counts = cohort_ages.groupBy(*cohort_cols, "age").agg(
        *alias_columns(
            cohort_size=F.sum("stopping"),
            filing_count=sum_if(col(YEAR) == year_at_age, col("filing")),
            surviving_count=sum_if(col(YEAR) >= year_at_age, col("stopping")),
        )
    )
    return counts.withColumn("survival_share", expr("surviving_count / cohort_size"))


def critical_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mart's critical companies, with their sector and revenue trend."""
    return find_critical_companies(ratios_mart_at(*latest_inputs(spark, data_dir)))


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mart's risk metrics, precomputed for every dashboard filter combination."""
    return build_risk_cube(ratios_mart_at(*latest_inputs(spark, data_dir)))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly distribution of statements across bands and zones for the latest mart."""
    return compute_band_distribution(ratios_mart_at(*latest_inputs(spark, data_dir)))


def alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and affected revenue of each alert in the latest mart."""
    return compute_alert_rates(ratios_mart_at(*latest_inputs(spark, data_dir)))


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly risk class transition matrices for the latest mart."""
    return count_risk_migrations(ratios_mart_at(*latest_inputs(spark, data_dir)))


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filer retention by cohort year and initial risk class for the latest mart."""
    return compute_cohort_retention(ratios_mart_at(*latest_inputs(spark, data_dir)))

"""Per-company time series metrics.

These transformations reuse the mart's partitioning by SIREN, so they add no shuffle. Rows per
company, and therefore collected array sizes, are bounded by the days in the reporting period.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    year,
    zeroifnull,
)

from bilanlake.analytics.grains import (
    company_window,
    get_latest_per_company_year,
    with_year,
)
from bilanlake.functions.numeric import float_sum, percent
from bilanlake.operators.columns import alias_columns
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    CLOSING_DATE,
    NET_INCOME,
    REVENUE,
    SCORE,
    SECTOR,
    SIREN,
    STATEMENT_KEY,
    YEAR,
)


def profile_companies(mart: DataFrame) -> DataFrame:
    """Summarise each company's filing period, missing years, scores and compound annual growth."""
    companies = mart.groupBy(SIREN, SECTOR).agg(
        sort_array(collect_list(struct(CLOSING_DATE, SCORE, REVENUE))).alias("filings")
    )
    filings = col("filings")
    first_filing = element_at(filings, 1)
    last_filing = element_at(filings, -1)
    first_year = year(first_filing[CLOSING_DATE])
    last_year = year(last_filing[CLOSING_DATE])
    filed_years = transform(filings[CLOSING_DATE], year)
    annual_growth_factor = F.pow(
        try_divide(last_filing[REVENUE], first_filing[REVENUE]),
        try_divide(lit(1), last_year - first_year),
    )
    return companies.select(
        SIREN,
        SECTOR,
        *alias_columns(
            statement_count=size(filings).cast("long"),
            first_closing=first_filing[CLOSING_DATE],
            last_closing=last_filing[CLOSING_DATE],
            missing_years=array_except(sequence(first_year, last_year), filed_years),
            scores=filings[SCORE],
            last_revenue=last_filing[REVENUE],
            annual_growth_pct=(annual_growth_factor - 1) * 100,
        ),
    )


def find_loss_streaks(mart: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of at least ``min_years`` consecutive loss-making years.

    ``recovered`` is true if the company has a statement for the year after the streak.
    """
    window = company_window()
    losses = (
        get_latest_per_company_year(mart)
        .withColumn("next_year", lead(YEAR).over(window))
        .filter(col(NET_INCOME) < 0)
        .withColumn("streak", col(YEAR) - row_number().over(window))
    )
    streaks = losses.groupBy(SIREN, "streak").agg(
        *alias_columns(
            first_year=F.min(YEAR),
            last_year=F.max(YEAR),
            year_count=count("*").cast("int"),
            total_loss=F.sum(NET_INCOME),
            worst_score=F.max(SCORE),
            recovered=F.max("next_year").eqNullSafe(F.max(YEAR) + 1),
        )
    )
    return streaks.filter(col("year_count") >= min_years).drop("streak")


def compute_rolling_metrics(mart: DataFrame, window_years: int = 3) -> DataFrame:
    """Compute rolling revenue, net margin and score for each statement of a company.

    The window covers the previous ``window_years - 1`` full calendar years plus the current year
    up to the statement's closing date, so later statements in the same year never leak in.
    """
    if window_years < 2:
        raise ValueError("Smoothing needs at least two years")
    prior_years_window = (
        Window.partitionBy(SIREN).orderBy(YEAR).rangeBetween(1 - window_years, -1)
    )
    ytd_window = Window.partitionBy(SIREN, YEAR).orderBy(CLOSING_DATE)

    def compute_rolling_total(agg_func: Callable[[str], Column], column: str) -> Column:
        return zeroifnull(agg_func(column).over(prior_years_window)) + agg_func(
            column
        ).over(ytd_window)

    rolling_metrics = with_year(mart).withColumns(
        {
            "statement_count": compute_rolling_total(count, CLOSING_DATE),
            "revenue": compute_rolling_total(float_sum, REVENUE),
            "income": compute_rolling_total(float_sum, NET_INCOME),
            "points": compute_rolling_total(F.sum, SCORE),
            "worst_score": greatest(
                F.max(SCORE).over(prior_years_window), F.max(SCORE).over(ytd_window)
            ),
        }
    )
    return rolling_metrics.select(
        *STATEMENT_KEY,
        "statement_count",
        expr("revenue / statement_count AS mean_revenue"),
        percent("income", "revenue").alias("net_margin_pct"),
        expr("points / statement_count AS mean_score"),
        "worst_score",
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per company in the latest mart."""
    return profile_companies(ratios_mart_at(*latest_inputs(spark, data_dir)))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-year loss streaks of companies in the latest mart."""
    return find_loss_streaks(ratios_mart_at(*latest_inputs(spark, data_dir)))


def rolling_company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-year rolling revenue, net margin and risk score for the latest mart."""
    return compute_rolling_metrics(ratios_mart_at(*latest_inputs(spark, data_dir)))

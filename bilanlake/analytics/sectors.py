"""Yearly sector metrics. No task has to hold all rows of a sector, even when the data is skewed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from bilanlake.analytics.grains import (
    company_window,
    get_latest_per_company_year,
    with_year,
)
from bilanlake.functions.numeric import clamp, float_sum, is_finite, percent, sum_if
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.ranking import rank_values
from bilanlake.operators.reports import over_global_window
from bilanlake.plans.mart import amounts_mart_at, ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    CASH_CYCLE_DAYS,
    CUSTOMER_DAYS,
    NET_INCOME,
    PREVIOUS_REVENUE,
    REVENUE,
    REVENUE_GROWTH,
    SECTOR,
    SIGNAL,
    SIREN,
    STOCK_DAYS,
    SUPPLIER_DAYS,
    YEAR,
)
from bilanlake.sources.scratch import materialize

SECTOR_YEAR = [SECTOR, YEAR]


def summarise_results(mart: DataFrame) -> DataFrame:
    """Aggregate revenue, margins, share of loss-making statements and growth per sector and year.

    Margins are ratios of sums. Growth includes only statements whose previous revenue is positive.
    """
    revenue = col(REVENUE)
    previous_revenue = col(PREVIOUS_REVENUE)
    baseline_revenue = when(previous_revenue > 0, previous_revenue)
    total_revenue = F.sum(revenue)
    metrics = alias_columns(
        statement_count=count("*"),
        company_count=count_distinct(SIREN),
        total_revenue=total_revenue,
        total_net_income=F.sum(NET_INCOME),
        gross_margin_pct=percent(float_sum("marge_brute"), total_revenue),
        ebe_margin_pct=percent(float_sum("ebe"), total_revenue),
        net_margin_pct=percent(F.sum(NET_INCOME), total_revenue),
        loss_share=count_if(col(NET_INCOME) < 0) / count("*"),
        growth_pct=percent(
            float_sum(revenue - baseline_revenue), float_sum(baseline_revenue)
        ),
    )
    return with_year(mart).groupBy(SECTOR_YEAR).agg(*metrics)


def summarise_cash_cycle(mart: DataFrame) -> DataFrame:
    """Compute revenue-weighted mean stock, customer credit, supplier credit and cash cycle days."""
    valid_statements = mart.filter(
        (col(REVENUE) > 0)
        & is_finite(STOCK_DAYS)
        & is_finite(CUSTOMER_DAYS)
        & is_finite(SUPPLIER_DAYS)
    )
    duration_cols = {
        "stock_days": STOCK_DAYS,
        "customer_days": CUSTOMER_DAYS,
        "supplier_days": SUPPLIER_DAYS,
        "cash_cycle_days": CASH_CYCLE_DAYS,
    }
    weighted_means = {
        name: F.sum(col(column) * col(REVENUE)) / float_sum(REVENUE)
        for name, column in duration_cols.items()
    }
    slow_payer_count = count_if(col("zone_credit_fournisseurs") == "LONG")
    return (
        with_year(valid_statements)
        .groupBy(SECTOR_YEAR)
        .agg(
            count("*").alias("statement_count"),
            *alias_columns(
                weighted_means, slow_payer_share=slow_payer_count / count("*")
            ),
        )
    )


def rank_largest_companies(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top companies by revenue per sector and year, with their share of sector revenue.

    Each task keeps only its local ``top_n`` rows per sector and year before the shuffle.
    """
    columns = [*SECTOR_YEAR, SIREN, REVENUE, REVENUE_GROWTH, SIGNAL]
    company_years = materialize(
        get_latest_per_company_year(mart).select(columns), "company-years"
    )
    revenue_window = Window.partitionBy(SECTOR_YEAR).orderBy(desc(REVENUE), SIREN)
    ranked = company_years.withColumn("revenue_rank", row_number().over(revenue_window))
    totals = company_years.groupBy(SECTOR_YEAR).agg(float_sum(REVENUE).alias("total"))
    share = try_divide(REVENUE, "total").alias("revenue_share")
    return (
        ranked.filter(col("revenue_rank") <= top_n)
        .join(totals, SECTOR_YEAR)
        .select(
            *SECTOR_YEAR, "revenue_rank", SIREN, REVENUE, share, REVENUE_GROWTH, SIGNAL
        )
    )


def measure_concentration(mart: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-four share and Gini coefficient per sector and year.

    The pairwise Gini sum is derived from exact ranks, which avoids a self-join: each revenue is
    added once per smaller value and subtracted once per larger value.
    """
    revenue_counts = (
        get_latest_per_company_year(mart).groupBy(*SECTOR_YEAR, REVENUE).count()
    )
    ranked = rank_values(revenue_counts, REVENUE, SECTOR_YEAR)
    revenue = col(REVENUE).cast("double")
    company_count = col("count")
    count_below = col("below")
    count_above = expr("total - below - count")
    total = F.sum(revenue * company_count)
    return ranked.groupBy(SECTOR_YEAR).agg(
        *alias_columns(
            company_count=F.sum(company_count),
            total_revenue=F.sum(col(REVENUE) * company_count),
            hhi=try_divide(F.sum(revenue * revenue * company_count), total * total),
            top4_share=try_divide(
                F.sum(revenue * clamp(4 - count_above, 0, company_count)), total
            ),
            gini=try_divide(
                F.sum(revenue * company_count * (count_below - count_above)),
                total * F.sum(company_count),
            ),
        )
    )


def compute_revenue_bridge(mart: DataFrame) -> DataFrame:
    """Break down each sector's yearly revenue change into entrants, leavers, gains and losses.

    To avoid a self-join, each company-year is exploded into two rows: one for its own year, to
    compare with the previous year, and one for the next year, as retained or churned revenue.
    """
    window = company_window()
    year = col(YEAR)
    revenue = col(REVENUE)
    adjacent_year_cols = {
        "before": when(lag(year).over(window) == year - 1, lag(revenue).over(window)),
        "stays": lead(year).over(window).eqNullSafe(year + 1),
    }
    exploded = (
        get_latest_per_company_year(mart)
        .withColumns(adjacent_year_cols)
        .withColumn("shift", explode(lit([0, 1])))
    )
    is_current_year = col("shift") == 0
    previous_revenue = col("before")
    bridge = exploded.groupBy(SECTOR, (year + col("shift")).alias(YEAR)).agg(
        *alias_columns(
            previous_revenue=sum_if(~is_current_year, revenue),
            entrant_revenue=sum_if(
                is_current_year & previous_revenue.isNull(), revenue
            ),
            leaver_revenue=sum_if(~is_current_year & ~col("stays"), revenue),
            revenue_gained=sum_if(
                is_current_year & (revenue > previous_revenue),
                revenue - previous_revenue,
            ),
            revenue_lost=sum_if(
                is_current_year & (revenue < previous_revenue),
                previous_revenue - revenue,
            ),
            current_revenue=sum_if(is_current_year, revenue),
        )
    )
    bridge = bridge.withColumn("unreported_year", over_global_window(F.max(YEAR)))
    return bridge.filter(year < col("unreported_year")).drop("unreported_year")


def sector_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margins, losses and growth per sector and year for the latest mart."""
    return summarise_results(amounts_mart_at(*latest_inputs(spark, data_dir)))


def cash_cycle_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash conversion cycle metrics per sector and year for the latest mart."""
    return summarise_cash_cycle(ratios_mart_at(*latest_inputs(spark, data_dir)))


def top_companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by revenue per sector and year for the latest mart."""
    return rank_largest_companies(ratios_mart_at(*latest_inputs(spark, data_dir)))


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue concentration metrics per sector and year for the latest mart."""
    return measure_concentration(amounts_mart_at(*latest_inputs(spark, data_dir)))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of year-over-year revenue change per sector for the latest mart."""
    return compute_revenue_bridge(amounts_mart_at(*latest_inputs(spark, data_dir)))

"""Dashboard chart metrics, aggregated into one small table in a single pass over the mart."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from bilanlake.analytics.grains import with_year
from bilanlake.analytics.risk import ALERT_COLUMNS
from bilanlake.functions.indicators import CRITICAL
from bilanlake.functions.numeric import finite_or_null, float_sum, percent
from bilanlake.operators.columns import alias_columns
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    CASH_CYCLE_DAYS,
    HEADCOUNT,
    LEGAL_FORM,
    NET_INCOME,
    NET_INCOME_GROWTH,
    REVENUE,
    REVENUE_GROWTH,
    RISK_CLASS,
    SCORE,
    SECTOR,
    SIGNAL,
    SIREN,
    SIZE,
    SOCIAL_ECONOMY,
    STATE,
    YEAR,
)

# Grouping columns per chart: the category axis, then an optional series. Empty for headline tiles.
CHARTS: Mapping[str, tuple[str, ...]] = {
    "headline": (),
    "yearly_trend": (YEAR,),
    "sectors": (SECTOR,),
    "sector_trends": (YEAR, SECTOR),
    "company_sizes": (SIZE,),
    "headcounts": (HEADCOUNT,),
    "legal_forms": (LEGAL_FORM,),
    "social_economy": (SOCIAL_ECONOMY,),
    "company_states": (STATE,),
    "operating_margins": ("classe_marge_ebe",),
    "self_financing": ("classe_caf_sur_ca",),
    "solvency": (SECTOR, "zone_solvabilite"),
    "liquidity": (SECTOR, "zone_liquidite"),
    "debt_repayment": (SECTOR, "zone_capacite_remboursement"),
    "working_capital": (SECTOR, "zone_bfr_jours"),
    "working_capital_days": ("classe_bfr_jours",),
    "stock_turnover": (SECTOR, "zone_rotation_stocks"),
    "payment_terms": ("zone_credit_clients", "zone_credit_fournisseurs"),
    "risk_classes": (SECTOR, RISK_CLASS),
    "risk_signals": (YEAR, SIGNAL),
}


def compute_chart_metrics(
    mart: DataFrame, charts: Mapping[str, tuple[str, ...]] = CHARTS
) -> DataFrame:
    """Compute the same metrics for each chart, category and series. Unused axes are null.

    Each company is counted only on its first row for a data point, so a task keeps one aggregation
    buffer per point; a distinct count would need one per point and company. It does not matter
    which row comes first, so the window is unordered, which avoids re-sorting the mart.
    """
    preceding_window = Window.partitionBy(SIREN).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_chart_point(chart: str, columns: tuple[str, ...]) -> Column:
        category, series = (*columns, "NULL", "NULL")[:2]
        axes = expr(f"string({category}) AS category"), expr(
            f"string({series}) AS series"
        )
        point_key = array(*axes)
        already_counted = array_contains(
            collect_set(point_key).over(preceding_window), point_key
        )
        return struct(
            lit(chart).alias("chart"), *axes, already_counted.alias("_counted")
        )

    chart_points = array(
        *(build_chart_point(chart, columns) for chart, columns in charts.items())
    )
    total_revenue = F.sum(REVENUE)
    return (
        with_year(mart)
        .withColumn("_points", chart_points)
        .select("*", inline("_points"))
        .groupBy("chart", "category", "series")
        .agg(
            *alias_columns(
                statement_count=count("*"),
                company_count=count_if(isnotnull(SIREN) & ~col("_counted")),
                total_revenue=total_revenue,
                total_net_income=F.sum(NET_INCOME),
                ebe_margin_pct=percent(float_sum("ebe"), total_revenue),
                net_margin_pct=percent(F.sum(NET_INCOME), total_revenue),
                mean_cash_cycle_days=avg(finite_or_null(CASH_CYCLE_DAYS)),
                mean_score=avg(SCORE),
                critical_share=count_if(col(SIGNAL) == CRITICAL) / count("*"),
                mean_revenue_growth_pct=avg(REVENUE_GROWTH),
                mean_net_income_growth_pct=avg(NET_INCOME_GROWTH),
                **{
                    f"{alert}_share": count_if(alert) / count("*")
                    for alert in ALERT_COLUMNS
                },
            )
        )
    )


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mart's chart metrics for profitability, solvency, liquidity, working
    capital and risk."""
    return compute_chart_metrics(ratios_mart_at(*latest_inputs(spark, data_dir)))

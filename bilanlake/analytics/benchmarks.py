"""Exact order statistics for benchmarking companies against their peers.

Ratios contain NaN, infinities and unit errors, so comparisons use ranks of the finite values
rather than means. The ranking operators handle skew by splitting large sectors across tasks.
"""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, floor, inline, when

from bilanlake.analytics.grains import with_year
from bilanlake.functions.numeric import clamp, finite_or_null, is_finite
from bilanlake.operators.clipping import clip_outliers
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.ranking import rank_values, with_ranks
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    DEBT,
    EQUITY,
    HEADCOUNT,
    LIQUIDITY,
    OPERATING_MARGIN,
    REVENUE,
    REVENUE_GROWTH,
    SECTOR,
    STATEMENT_KEY,
    WORKING_CAPITAL_DAYS,
    YEAR,
)

MAIN_RATIOS = (OPERATING_MARGIN, DEBT, EQUITY, LIQUIDITY, WORKING_CAPITAL_DAYS)
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def filter_finite_main_ratios(statements: DataFrame) -> DataFrame:
    """Keep the statements whose five main ratios are all finite."""
    return statements.filter(reduce(and_, map(is_finite, MAIN_RATIOS)))


def compute_quartiles(mart: DataFrame) -> DataFrame:
    """Compute interpolated quartiles of revenue growth and the main ratios per sector and year."""
    group_cols = [SECTOR, YEAR, "measure_name"]
    value_counts = (
        with_year(mart)
        .unpivot(
            [SECTOR, YEAR], [REVENUE_GROWTH, *MAIN_RATIOS], "measure_name", "value"
        )
        .filter(is_finite("value"))
        .groupBy(*group_cols, "value")
        .count()
    )
    quartiles = {
        name: _interpolated_quantile(fraction) for name, fraction in QUARTILES.items()
    }
    ranked = rank_values(value_counts, "value", group_cols)
    return ranked.groupBy(group_cols).agg(
        F.sum("count").alias("value_count"), *alias_columns(quartiles)
    )


def _interpolated_quantile(fraction: float) -> Column:
    """Build a quantile aggregate that interpolates linearly between adjacent ranked values."""
    value = col("value")
    count_below = col("below")
    position = (col("total") - 1) * fraction
    low = F.max(when(count_below <= floor(position), value))
    high = F.max(when(count_below <= ceil(position), value))
    weight = F.max(position % 1)
    return clamp(low * (1 - weight) + high * weight, low, high)


def compute_peer_percentiles(mart: DataFrame) -> DataFrame:
    """Compute each statement's mid-rank percentiles within its sector, headcount and year."""
    peer_group_cols = [SECTOR, HEADCOUNT, YEAR]
    measures = {
        "revenue": col(REVENUE),
        "margin": finite_or_null(OPERATING_MARGIN),
        "debt": finite_or_null(DEBT),
    }
    statements = with_year(mart).select(
        *STATEMENT_KEY, *peer_group_cols, *alias_columns(measures)
    )
    percentiles = [
        f"({name}_rank.below + {name}_rank.equal / 2) / {name}_rank.total AS {name}_percentile"
        for name in measures
    ]
    ranked = with_ranks(
        statements, list(measures), peer_group_cols, row_key=STATEMENT_KEY
    )
    return ranked.selectExpr(
        *STATEMENT_KEY, "revenue_rank.total AS peer_count", *percentiles
    )


def correlate_ratios(mart: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each pair of main ratios per sector.

    The correlation is null if either ratio is constant.
    """
    statements = filter_finite_main_ratios(mart).select(
        *STATEMENT_KEY, SECTOR, *MAIN_RATIOS
    )
    ranked = with_ranks(statements, MAIN_RATIOS, [SECTOR], row_key=STATEMENT_KEY)
    # Centred mid-ranks have zero mean per sector, so the correlation needs only sums of products.
    centred_ranks = [
        f"{name}_rank.below + ({name}_rank.equal - {name}_rank.total) / 2 AS {name}"
        for name in MAIN_RATIOS
    ]
    correlation_exprs = [
        expr(
            f"""struct('{a}' AS ratio_a, '{b}' AS ratio_b, count(*) AS statement_count,
                try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS correlation)"""
        )
        for a, b in combinations(sorted(MAIN_RATIOS), 2)
    ]
    sector_correlations = (
        ranked.selectExpr(SECTOR, *centred_ranks)
        .groupBy(SECTOR)
        .agg(array(*correlation_exprs).alias("pairs"))
    )
    return sector_correlations.select(SECTOR, inline("pairs"))


def compute_clipped_margins(mart: DataFrame) -> DataFrame:
    """Summarise operating margins per sector and year after iterative three-sigma clipping."""
    margins = with_year(mart).filter(is_finite(OPERATING_MARGIN))
    return clip_outliers(margins, OPERATING_MARGIN, [SECTOR, YEAR]).withColumnsRenamed(
        {
            "passes": "round_count",
            "mean": "mean_margin",
            "low": "min_margin",
            "high": "max_margin",
        }
    )


def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact benchmark quartiles per sector and year for the latest mart."""
    return compute_quartiles(ratios_mart_at(*latest_inputs(spark, data_dir)))


def peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peer percentiles of revenue, margin and debt for each statement in the latest mart."""
    return compute_peer_percentiles(ratios_mart_at(*latest_inputs(spark, data_dir)))


def ratio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise ratio correlations per sector for the latest mart."""
    return correlate_ratios(ratios_mart_at(*latest_inputs(spark, data_dir)))


def clipped_sector_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise operating margins per sector and year, excluding outliers such as unit errors."""
    return compute_clipped_margins(ratios_mart_at(*latest_inputs(spark, data_dir)))

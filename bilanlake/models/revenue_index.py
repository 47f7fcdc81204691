"""A yearly revenue index per sector that controls for companies entering and leaving the data.

Log revenue is fitted by least squares with company and year fixed effects. Demeaning by company
removes the company effects and leaves one equation per year, whose terms are sums over companies.
Spark aggregates those sums; only the small linear system of year effects is solved locally.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_list, count, expr, log

from bilanlake.analytics.grains import get_latest_per_company_year
from bilanlake.plans.mart import REPORTING_PERIOD, Period, amounts_mart_at, closes_in
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import REVENUE, SECTOR, SIREN, YEAR
from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def estimate_revenue_index(
    mart: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the revenue index and the count of companies with revenue per sector and year.

    Each sector's last year is its base year (100). The index is null for years that are not
    connected to the base year by a chain of shared companies.
    """
    first_year, last_year = (day.year for day in period)
    window = Window.partitionBy(SIREN)
    observations = (
        get_latest_per_company_year(mart.where(closes_in(period)))
        .where(col(REVENUE) > 0)
        .withColumns(
            {
                "deviation": log(REVENUE) - avg(log(REVENUE)).over(window),
                "years": collect_list(YEAR).over(window),
            }
        )
    )
    overlaps = [
        expr(f"sum(IF(array_contains(years, {year}), 1 / size(years), 0))")
        for year in range(first_year, last_year + 1)
    ]
    equations = observations.groupBy(SECTOR, YEAR).agg(
        count("*").alias("company_count"),
        F.sum("deviation").alias("deviation"),
        array(*overlaps).alias("overlaps"),
    )

    def compute_sector_index(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(YEAR)
        overlap = np.stack(pdf.overlaps)[:, pdf[YEAR] - first_year]
        effects = _solve_year_effects(overlap, pdf.deviation.to_numpy())
        return pdf[[SECTOR, YEAR, "company_count"]].assign(
            revenue_index=100 * np.exp(effects)
        )

    output_schema = (
        f"{SECTOR} string, {YEAR} int, company_count bigint, revenue_index double"
    )
    return equations.groupBy(SECTOR).applyInPandas(compute_sector_index, output_schema)


def _solve_year_effects(overlap: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Solve the normal equations with the last year fixed at 0. Disconnected years get NaN."""
    base_idx = len(deviation) - 1
    is_connected = np.arange(len(deviation)) == base_idx
    for _ in range(base_idx):
        is_connected = overlap[is_connected].any(axis=0)
    free_idx = np.flatnonzero(is_connected[:base_idx])
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], deviation[free_idx]
    )
    return effects


def like_for_like_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's like-for-like revenue index from the latest mart."""
    return estimate_revenue_index(amounts_mart_at(*latest_inputs(spark, data_dir)))

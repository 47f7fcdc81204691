"""Anomaly scoring that flags likely filing errors for review.

Three categories of measure are checked: each ratio's level, the change from the company's recent
statements, and discrepancies between values that should match. A measure's deviation is its
distance from the sector median, scaled so that 1 is the sector's 2.5th or 97.5th percentile,
depending on the side. This gives volatile ratios a wider tolerance than stable ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    when,
    zip_with,
)

from bilanlake.analytics.benchmarks import MAIN_RATIOS
from bilanlake.analytics.grains import company_window
from bilanlake.functions.numeric import finite_or_null, percent
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.histograms import approx_quantiles
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import (
    DEBT,
    OPERATING_MARGIN,
    RATIOS,
    REPAYMENT_YEARS,
    REVENUE,
    SECTOR,
    STATEMENT_KEY,
    WORKING_CAPITAL_DAYS,
)
from bilanlake.sources.scratch import materialize

REVIEW_THRESHOLD = 8.0

# Cap on all deviations, and the deviation assigned to NaN and infinite values.
MAX_DEVIATION = 1000.0

# Floor on the median-to-percentile range, so rounding differences are not flagged as anomalies.
MIN_HALF_RANGE = 0.1

DAYS_PER_PERCENT_OF_REVENUE = 3.6
UNBOUNDED_RATIOS = (DEBT, "couverture_des_interets", REPAYMENT_YEARS)


def score_anomalies(mart: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return each statement's maximum deviation per category and overall, the measure with the
    highest deviation, and a review flag."""
    categories = {
        "sector": _ratio_levels(),
        "history": _changes(),
        "consistency": _ratio_discrepancies(),
    }
    measures = {
        name: measure
        for category in categories.values()
        for name, measure in category.items()
    }
    measures_df = materialize(
        mart.select(*STATEMENT_KEY, SECTOR, *alias_columns(measures)), "measures"
    )

    # Safe to broadcast: there is one row per sector, and the list of sectors is fixed.
    quantiles_df = broadcast(
        approx_quantiles(measures_df, list(measures), [0.025, 0.5, 0.975], [SECTOR])
    )
    deviations = zip_with(array(*measures), "quantiles", _deviation)

    names = list(measures)
    max_score = array_max("deviations")
    category_scores = {
        f"{category}_score": greatest(
            *(get("deviations", names.index(name)) for name in members)
        )
        for category, members in categories.items()
    }
    top_measure = element_at(
        lit(names), array_position("deviations", max_score).cast("int")
    )
    result_cols = alias_columns(
        category_scores,
        unusual_score=max_score,
        main_reason=top_measure,
        needs_review=max_score >= threshold,
    )
    scored_df = measures_df.join(quantiles_df, SECTOR).withColumn(
        "deviations", deviations
    )
    return scored_df.select(*STATEMENT_KEY, SECTOR, *result_cols)


def _ratio_levels() -> dict[str, Column]:
    """Return each ratio, damping those that diverge near a zero denominator with a signed sqrt."""
    return {
        name: (
            signum(name) * sqrt(F.abs(name)) if name in UNBOUNDED_RATIOS else col(name)
        )
        for name in RATIOS
    }


def _changes() -> dict[str, Column]:
    """Return each main metric's absolute change from the closer of its two previous values.

    Using the closer value avoids flagging the return to normal after an error as a second anomaly.
    """
    metrics = {
        REVENUE: log1p(REVENUE),
        **{name: finite_or_null(name) for name in MAIN_RATIOS},
    }
    changes = {}
    for name, metric in metrics.items():
        lag1_diff, lag2_diff = (
            metric - F.lag(metric, lag).over(company_window()) for lag in (1, 2)
        )
        changes[f"{name}_change"] = least(F.abs(lag1_diff), F.abs(lag2_diff))
    return changes


def _ratio_discrepancies() -> dict[str, Column]:
    """Return the differences between reported ratios and the values implied by other columns."""
    implied_days = (
        finite_or_null("poids_bfr_exploitation_sur_ca") * DAYS_PER_PERCENT_OF_REVENUE
    )
    return {
        f"{OPERATING_MARGIN}_mismatch": finite_or_null(OPERATING_MARGIN)
        - percent("ebe", REVENUE),
        f"{WORKING_CAPITAL_DAYS}_mismatch": finite_or_null(WORKING_CAPITAL_DAYS)
        - implied_days,
    }


def _deviation(measure: Column, usual: Column) -> Column:
    low, median, high = usual[0], usual[1], usual[2]
    half_range = when(measure < median, median - low).otherwise(high - median)
    deviation = F.abs(measure - median) / greatest(half_range, lit(MIN_HALF_RANGE))
    return when(measure.isNull(), 0.0).otherwise(least(deviation, lit(MAX_DEVIATION)))


def detect_unusual_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each statement in the latest mart against its sector and its company's history."""
    return score_anomalies(ratios_mart_at(*latest_inputs(spark, data_dir)))

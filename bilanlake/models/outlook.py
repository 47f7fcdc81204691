"""Project each sector's critical risk probability with a Markov chain of yearly score changes."""

from operator import add, mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    transform,
    zip_with,
)

from bilanlake.analytics.grains import get_latest_per_company_year, with_next_year_value
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import SCORE, SECTOR

START_SCORES = (0, 20, 40, 60)
CRITICAL_SCORE = 80


def project_critical_risk(mart: DataFrame, years: int = 10) -> DataFrame:
    """Return the cumulative probability of a critical score per sector, start score and horizon.

    A single aggregation builds each sector's transition count matrix, with all critical scores
    merged into one absorbing state. A score with no observed transitions is assumed not to change.
    """
    transitions = with_next_year_value(
        get_latest_per_company_year(mart), SCORE, "next_score"
    )
    matrices = transitions.groupBy(SECTOR).agg(
        array(*map(_transition_row, START_SCORES)).alias("moves")
    )
    initial_probs = lit([0.0] * len(START_SCORES))
    probs = aggregate(sequence(lit(1), "horizon"), initial_probs, _advance_one_year)
    probs_by_start = map_from_arrays(
        lit(list(START_SCORES)).cast("array<bigint>"), probs
    )
    return (
        matrices.withColumn("horizon", explode(sequence(lit(1), lit(years))))
        .select(
            SECTOR,
            "horizon",
            explode(probs_by_start).alias("start_score", "probability"),
        )
        .select(SECTOR, "start_score", "horizon", "probability")
    )


def _transition_row(start: int) -> Column:
    """Count the transitions from ``start`` to each start score, then to the critical state."""
    conditions = [*(f"= {score}" for score in START_SCORES), f">= {CRITICAL_SCORE}"]
    counts = [
        f"count_if({SCORE} = {start} AND next_score {condition})"
        for condition in conditions
    ]
    return array(*map(expr, counts))


def _advance_one_year(chances: Column, _year: Column) -> Column:
    """Extend the horizon by a year: average the probabilities, weighted by transition counts."""
    state_probs = array_append(chances, 1.0)

    def weighted_mean(counts: Column) -> Column:
        return _array_sum(zip_with(counts, state_probs, mul)) / greatest(
            _array_sum(counts), lit(1)
        )

    return transform("moves", weighted_mean)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), add)


def critical_risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project critical risk over one to ten years for each sector in the latest mart."""
    return project_critical_risk(ratios_mart_at(*latest_inputs(spark, data_dir)))

"""Models trained on the statements to predict risk, cessation, revenue and missing ratios.

About 30% of companies are held out of training and flagged, so every output can be validated
directly. The split is by company, so no company appears in both sets. Features use only the
current statement and the company's earlier ones. Both training and holdout rows are scored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    substring,
    try_divide,
    when,
)

from bilanlake.analytics.benchmarks import MAIN_RATIOS
from bilanlake.analytics.grains import company_window, get_latest_per_company
from bilanlake.functions.indicators import HIGH_RISK
from bilanlake.functions.labels import CEASED, SECTOR_DIVISIONS
from bilanlake.functions.numeric import finite_or_null
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.lineage import filter_by_snapshot, drop_null_snapshots
from bilanlake.operators.regression import Trainer
from bilanlake.operators.reports import union_by_name
from bilanlake.plans.cleaning import clean_ratios
from bilanlake.plans.enrichment import ALERT_COUNT, with_risk
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs, latest_snapshot
from bilanlake.schemas import (
    AMOUNTS,
    CLOSING_DATE,
    EQUITY,
    LIQUIDITY,
    RATIOS,
    REPAYMENT_YEARS,
    REVENUE,
    RISK_CLASS,
    SCORE,
    SECTOR,
    SELF_FINANCING,
    SIREN,
    STATE,
    STATEMENT_KEY,
    SUPPLIER_DAYS,
)
from bilanlake.session import run_concurrently
from bilanlake.sources.datasets import read_statements
from bilanlake.sources.scratch import materialize

HELD_OUT = "held_out"
HELD_OUT_SUFFIXES = ("0", "1", "2")

# Financial health features: current values and rolling means over the last few statements.
_CURRENT_FEATURES = (
    *MAIN_RATIOS,
    SELF_FINANCING,
    REPAYMENT_YEARS,
    SUPPLIER_DAYS,
    ALERT_COUNT,
)
_TRAILING_FEATURES = {f"trailing_{name}": name for name in (*MAIN_RATIOS, ALERT_COUNT)}
HEALTH_FEATURES = (*_CURRENT_FEATURES, *_TRAILING_FEATURES)
TRAILING_STATEMENTS = 4

# Inclusive range of days between consecutive closing dates for a standard financial year.
ORDINARY_YEAR_DAYS = (330, 400)

IMPUTED_RATIOS = (EQUITY, LIQUIDITY, SELF_FINANCING)


def with_held_out(df: DataFrame) -> DataFrame:
    """Flag the companies in the holdout set."""
    return df.withColumn(HELD_OUT, substring(SIREN, -1, 1).isin(*HELD_OUT_SUFFIXES))


def with_health_features(scored_df: DataFrame) -> DataFrame:
    """Add rolling means and the holdout flag to clean statements that already have risk columns."""
    window = company_window().rowsBetween(1 - TRAILING_STATEMENTS, 0)
    means = {
        feature: avg(finite_or_null(name)).over(window)
        for feature, name in _TRAILING_FEATURES.items()
    }
    return with_held_out(scored_df).withColumns(means)


def estimate_high_risk(statements: DataFrame) -> DataFrame:
    """For each clean statement, predict the probability the company's next one is high risk."""
    output_cols = [*STATEMENT_KEY, SCORE, HELD_OUT, "next_high_risk"]
    label = lead(RISK_CLASS).over(company_window()) == HIGH_RISK
    examples = with_health_features(with_risk(statements)).withColumn(
        "next_high_risk", label
    )
    examples = materialize(examples.select(*output_cols, *HEALTH_FEATURES), "examples")
    trainer = _build_trainer(
        examples.filter("next_high_risk IS NOT NULL"), HEALTH_FEATURES
    )
    probability = trainer.probability(
        "next_high_risk", HEALTH_FEATURES, trusted=ALERT_COUNT
    )
    return examples.select(*output_cols, probability.alias("probability"))


def estimate_cessation(mart: DataFrame) -> DataFrame:
    """Predict the probability that each company has ceased trading from its accounts and sector.

    Filing recency is excluded from the features to avoid target leakage.
    """
    output_cols = [SIREN, SCORE, HELD_OUT, "ceased"]
    one_hot_sectors = {
        f"in_sector_{index}": (col(SECTOR) == sector).cast("int")
        for index, sector in enumerate(SECTOR_DIVISIONS)
    }
    label = col(STATE) == CEASED
    companies = get_latest_per_company(with_health_features(mart)).withColumn(
        "ceased", label
    )
    examples = materialize(
        companies.select(
            *output_cols, *HEALTH_FEATURES, *alias_columns(one_hot_sectors)
        ),
        "examples",
    )
    features = [*HEALTH_FEATURES, *one_hot_sectors]
    probability = _build_trainer(examples, features).probability(
        "ceased", features, trusted=ALERT_COUNT
    )
    return examples.select(*output_cols, probability.alias("probability"))


def estimate_next_revenue(statements: DataFrame) -> DataFrame:
    """Forecast next year's revenue for each statement with positive revenue.

    The actual value is included when known. The target is log growth, so large companies do not
    dominate the fit.
    """
    output_cols = [*STATEMENT_KEY, REVENUE, HELD_OUT, "next_revenue"]
    window = company_window()
    log_revenue = log(REVENUE)
    next_revenue = lead(REVENUE).over(window)
    is_next_year = datediff(lead(CLOSING_DATE).over(window), CLOSING_DATE).between(
        *ORDINARY_YEAR_DAYS
    )
    momentum = {
        "last_growth": log_revenue - lag(log_revenue).over(window),
        "above_trend": log_revenue
        - avg(log_revenue).over(window.rowsBetween(1 - TRAILING_STATEMENTS, -1)),
    }
    examples = (
        with_health_features(with_risk(statements))
        .withColumns(
            {
                "next_revenue": when(is_next_year & (next_revenue > 0), next_revenue),
                **momentum,
            }
        )
        .filter(col(REVENUE) > 0)
    )
    features = [*HEALTH_FEATURES, *momentum]
    examples = materialize(examples.select(*output_cols, *features), "examples")
    labelled_df = examples.withColumn("growth", log("next_revenue") - log_revenue)
    trainer = _build_trainer(
        labelled_df.filter("growth IS NOT NULL"), [*features, "growth"]
    )
    growth = trainer.typical_value("growth", features)
    return examples.select(*output_cols, (col(REVENUE) * exp(growth)).alias("forecast"))


def estimate_missing_ratios(raw_df: DataFrame) -> DataFrame:
    """Impute equity, liquidity and self-financing ratios from each raw row's other values.

    Returns one row per missing or non-finite ratio. For holdout companies all three ratios are
    returned, so the estimates can be validated against the ``reported`` values.
    """
    shares = {
        f"{name}_share": try_divide(name, REVENUE)
        for name in AMOUNTS
        if name != REVENUE
    }
    examples = with_held_out(raw_df.filter(isnotnull(SIREN))).withColumns(shares)
    features = [*RATIOS, *shares]
    examples = materialize(
        examples.select(*STATEMENT_KEY, HELD_OUT, *features), "examples"
    )
    trainer = _build_trainer(examples, features)

    def impute_ratio(target: str) -> DataFrame:
        prediction = trainer.typical_value(
            target, [name for name in features if name != target]
        )
        return examples.filter(col(HELD_OUT) | finite_or_null(target).isNull()).select(
            *STATEMENT_KEY,
            lit(target).alias("ratio_name"),
            HELD_OUT,
            *alias_columns(reported=finite_or_null(target), estimate=prediction),
        )

    return union_by_name(
        run_concurrently(raw_df.sparkSession, impute_ratio, IMPUTED_RATIOS)
    )


def _build_trainer(examples: DataFrame, columns: Sequence[str]) -> Trainer:
    return Trainer(examples.filter(~col(HELD_OUT)), columns)


def predict_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-statement high-risk probability for the latest snapshot's statements."""
    return estimate_high_risk(clean_ratios(spark, data_dir, through=SUPPLIER_DAYS))


def predict_cessation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company in the latest mart has ceased trading."""
    return estimate_cessation(ratios_mart_at(*latest_inputs(spark, data_dir)))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's revenue for the statements in the latest snapshot."""
    return estimate_next_revenue(clean_ratios(spark, data_dir, through=SUPPLIER_DAYS))


def impute_missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing ratios that cause statements in the latest snapshot to be dropped."""
    raw_df = read_statements(spark, data_dir)
    return estimate_missing_ratios(
        filter_by_snapshot(drop_null_snapshots(raw_df), latest_snapshot(raw_df))
    )

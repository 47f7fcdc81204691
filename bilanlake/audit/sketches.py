"""Approximate statistics over the full raw history, using mergeable sketches.

Each task emits a few fixed-size sketches instead of its rows, so these jobs only scan the columns
they need and shuffle very little data, regardless of skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from bilanlake.functions.nulls import all_not_null
from bilanlake.functions.numeric import finite_or_null
from bilanlake.operators.lineage import drop_null_snapshots
from bilanlake.operators.reports import over_global_window
from bilanlake.schemas import CLOSING_DATE, RATIOS, SIREN, SNAPSHOT, STATEMENT_KEY, YEAR
from bilanlake.sources.datasets import read_statements

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy, here 0.1 percentage points.
QUANTILE_ACCURACY = 1000
PERCENTILES = (1, 25, 50, 75, 99)


def estimate_companies(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct SIRENs by snapshot and closing year.

    Subtotals and the grand total are included, with null in the rolled-up dimensions.
    """
    # Hash first: the sketch ignores empty strings, which must count like any other SIREN here.
    sketch = hll_sketch_agg(xxhash64(SIREN), HLL_REGISTER_BITS)
    sketches_df = (
        raw_df.filter(all_not_null([*STATEMENT_KEY, SNAPSHOT]))
        .groupBy(SNAPSHOT, year(CLOSING_DATE).alias(YEAR))
        .agg(count("*").alias("rows"), sketch.alias("sirens"))
    )
    return sketches_df.cube(SNAPSHOT, YEAR).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sirens")).alias("company_estimate"),
    )


def estimate_quantiles(raw_df: DataFrame) -> DataFrame:
    """Count finite values and estimate their percentiles for each snapshot and ratio."""
    fractions = lit([pct / 100 for pct in PERCENTILES])
    summaries = [
        struct(
            lit(name).alias("ratio_name"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in RATIOS
    ]
    finite_df = drop_null_snapshots(raw_df).select(
        SNAPSHOT, *(finite_or_null(name).alias(name) for name in RATIOS)
    )
    summary_df = finite_df.groupBy(SNAPSHOT).agg(array(*summaries).alias("ratios"))
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        summary_df.select(SNAPSHOT, inline("ratios"))
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select(SNAPSHOT, "ratio_name", "pct", "value_count", "estimate")
    )


def find_heavy_hitters(raw_df: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the SIRENs that account for at least ``min_percent`` percent of the rows.

    A frequent-items sketch produces a bounded candidate list with no false negatives. A second
    scan counts each candidate and puts all other SIRENs in a single group.
    """
    sirens_df = raw_df.select(SIREN).filter(isnotnull(SIREN))
    candidates = sirens_df.freqItems([SIREN], support=min_percent / 200).first()[0]
    group_key = when(col(SIREN).isin(candidates), col(SIREN))
    return (
        sirens_df.groupBy(group_key.alias(SIREN))
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", over_global_window(F.sum("row_estimate")))
        .filter(
            isnotnull(SIREN)
            & (col("row_estimate") * 100 >= col("total_rows") * min_percent)
        )
    )


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies per snapshot and closing year."""
    return estimate_companies(read_statements(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ratio's distribution per snapshot, to detect drift or a change of units."""
    return estimate_quantiles(read_statements(spark, data_dir))


def approx_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SIRENs with an implausibly high statement row count, such as filing agents."""
    return find_heavy_hitters(read_statements(spark, data_dir))

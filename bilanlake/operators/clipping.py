"""Exact iterative sigma clipping for groups of any size.

Each pass removes values too far from the mean of the remaining values, until a pass removes
nothing. To avoid a scan per pass, the data is aggregated once into narrow logarithmic bins and all
passes run on that histogram. If a clipping bound falls inside a bin, the result is approximate.
The bins near all such bounds are then split 1,000 ways in one step, using only their own values,
and the passes rerun. The number of scans thus depends on the values' precision, not the pass count.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, size, struct, var_pop

from bilanlake.operators.columns import alias_columns
from bilanlake.operators.histograms import log_bin
from bilanlake.operators.joins import join_lookup
from bilanlake.operators.reports import union_by_name
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

# Narrow enough that percentages with one decimal place each get their own bin.
BIN_WIDTH = 0.001
SPLIT_FACTOR = 1000

# Values this close to a bound are kept, so floating-point error cannot affect the result.
TOLERANCE = 1e-9

_BIN_STAT_COLUMNS = ["weight", "centre", "variance", "least", "greatest"]
_RESULT_SCHEMA = "value_count bigint, kept_count bigint, passes int, mean double, low double, high double"
_MAX_RANGES = 64


def clip_outliers(
    rows: DataFrame, value: str, groups: Sequence[str], sigmas: float = 3
) -> DataFrame:
    """Sigma-clip each group of finite values. Group keys must not be null.

    Returns one row per group with ``value_count``, ``kept_count``, the number of ``passes`` that
    removed values, and the ``mean``, ``low`` and ``high`` of the remaining values.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could remove every value"
        )
    # Sorting enables data skipping in later range scans.
    sorted_df = rows.select(*groups, col(value).alias("value")).sortWithinPartitions(
        "value"
    )
    values = materialize(sorted_df, "clipping")
    values = values.withColumn("bin", struct(*log_bin("value", BIN_WIDTH)))
    output_schema = f"{values.select(*groups).schema.toDDL()}, {_RESULT_SCHEMA}, doubtful array<double>"

    def clip_group(group_key: tuple, group_bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*group_key, *_clip_bins(group_bins, sigmas))])

    exact_results = []
    bins = materialize(_summed(values, groups), "bins")
    while True:
        clipped_df = (
            bins.drop("bin").groupBy(*groups).applyInPandas(clip_group, output_schema)
        )
        results_df = materialize(clipped_df, "clipping")
        exact_results.append(results_df.where(size("doubtful") == 0).drop("doubtful"))
        bins_to_split = results_df.select(*groups, explode("doubtful").alias("least"))
        if bins_to_split.isEmpty():
            return union_by_name(exact_results)
        bins = bins.join(bins_to_split, list(groups), "left_semi")
        bin_key = [*groups, "least"]
        sub_bins = _split_bins(
            bins.join(bins_to_split, bin_key, "left_semi"), values, groups
        )
        bins = materialize(
            bins.join(bins_to_split, bin_key, "left_anti").unionByName(sub_bins), "bins"
        )


def _summed(values: DataFrame, groups: Sequence[str], *finer: Column) -> DataFrame:
    aggs = alias_columns(
        weight=count("*"),
        centre=avg("value"),
        variance=var_pop("value"),
        least=F.min("value"),
        greatest=F.max("value"),
    )
    return (
        values.groupBy(*groups, "bin", *finer)
        .agg(*aggs)
        .select(*groups, "bin", *_BIN_STAT_COLUMNS)
    )


def _split_bins(bins: DataFrame, values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Split each bin into narrower sub-bins, reading only the value ranges the bins cover."""
    bins = materialize(
        bins.select(*groups, "bin", "least", "greatest", "weight"), "doubtful"
    )
    spans = (
        bins.groupBy(*log_bin("least", 0.1))
        .agg(F.min("least"), F.max("greatest"))
        .collect()
    )
    sorted_spans = np.array(sorted(span[2:] for span in spans))
    ranges = np.array_split(sorted_spans, min(len(sorted_spans), _MAX_RANGES))
    in_range = reduce(
        or_, (col("value").between(chunk.min(), chunk.max()) for chunk in ranges)
    )

    bin_counts = bins.groupBy(*groups, "bin").agg(F.sum("weight").alias("count"))
    matched_df = join_lookup(
        values.where(in_range),
        bins,
        bin_counts,
        lookup_rows=bins.count(),
        spread_by=["value"],
    ).where("value BETWEEN least AND greatest")
    sub_bin = expr(f"floor((value - least) / (greatest - least) * {SPLIT_FACTOR})")
    return _summed(matched_df, groups, sub_bin)


def _clip_bins(bins: pd.DataFrame, sigmas: float) -> tuple:
    """Run all clipping passes on one group's bins.

    A bin that straddles a bound is kept or dropped as a whole, based on its mean. The last element
    of the result lists the bins to split, identified by their minimum values. If no bin straddled
    a bound, that list is empty and the result is exact.
    """
    all_bins = bins[_BIN_STAT_COLUMNS].sort_values("least").to_numpy(float)
    remaining = all_bins
    passes = 0
    bounds = []
    is_exact = True
    while True:
        weight, bin_mean, variance, bin_min, bin_max = remaining.T
        mean = np.average(bin_mean, weights=weight).clip(bin_min.min(), bin_max.max())
        threshold = sigmas * np.sqrt(
            np.average(variance + (bin_mean - mean) ** 2, weights=weight)
        )
        low = np.fmax(mean - threshold - TOLERANCE, bin_min.min())
        high = np.fmin(mean + threshold + TOLERANCE, bin_max.max())
        inside = (bin_min >= low) & (bin_max <= high)
        outside = (bin_max < low) | (bin_min > high)
        is_exact &= (inside | outside).all()
        bounds += [] if is_exact else [low, high]
        keep_mask = inside | (~outside & (bin_mean >= low) & (bin_mean <= high))
        if keep_mask.all():
            break
        remaining = remaining[keep_mask]
        passes = passes + 1

    boundary_idx = (
        np.searchsorted(all_bins[:, _BIN_STAT_COLUMNS.index("least")], bounds, "right")
        - 1
    )
    candidate_idx = np.unique(
        (boundary_idx[:, None] + [-1, 0, 1]).clip(0, len(all_bins) - 1)
    )
    bins_to_split = [
        start for *_, start, end in all_bins[candidate_idx].tolist() if start < end
    ]
    return bins.weight.sum(), int(weight.sum()), passes, mean, low, high, bins_to_split

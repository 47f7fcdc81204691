"""Logarithmic histograms: bounded-size summaries computed with a standard aggregation.

Unlike a sampling sketch, a histogram is deterministic regardless of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    lit,
    log,
    map_from_entries,
    percentile,
    posexplode,
    signum,
    struct,
    transform,
    try_element_at,
)

from bilanlake.functions.numeric import is_finite
from bilanlake.operators.columns import alias_columns


def log_bin(column: str, width: float) -> list[Column]:
    """Return the grouping key for logarithmic bins of relative width ``width``.

    The range of a double limits the number of bins to about 3,000 / ``width``.
    """
    return alias_columns(sign=signum(column), size=floor(log(F.abs(column)) / width))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate ``quantiles`` per group: an array per column, or null if it has no data.

    Non-finite values are ignored, and each quantile has a relative error of at most 1%.
    """
    value_array = array(*columns).cast("array<double>")
    values = df.select(*groups, posexplode(value_array).alias("position", "value"))
    bins = (
        values.filter(is_finite("value"))
        .groupBy(*groups, "position", *log_bin("value", 0.01))
        .agg(*alias_columns(value=F.min("value"), count=count("*")))
    )
    column_quantiles = bins.groupBy(*groups, "position").agg(
        percentile("value", list(probabilities), col("count")).alias("quantiles")
    )
    quantile_map = map_from_entries(collect_list(struct("position", "quantiles")))
    ordered_quantiles = transform(
        lit(list(range(len(columns)))), lambda index: try_element_at("found", index)
    )
    summaries = column_quantiles.groupBy(*groups).agg(quantile_map.alias("found"))
    return summaries.select(*groups, ordered_quantiles.alias("quantiles"))

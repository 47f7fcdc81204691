"""Helpers for small report tables, such as job results and summary counts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def create_report_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a small DataFrame from literals, so that reading it needs no Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(f"array<struct<{schema}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries into one row. Spark computes the summaries concurrently."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def over_global_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window.

    This runs in one task, so use it only on rows already grouped by low-cardinality keys, such as
    sector and reporting year, whose cardinality does not grow with the data.
    """
    return aggregate.over(Window.partitionBy())

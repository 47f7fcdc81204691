"""Monitors for daily data quality and for batches that are ready to load.

Both are streaming aggregations. Rows are partially aggregated before the shuffle, and Spark's
checkpointed state, one row per day or batch, preserves the totals across restarts.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, substring, when
from pyspark.sql.streaming import StreamingQuery

from bilanlake.functions.instants import to_utc_date
from bilanlake.functions.nulls import all_not_null
from bilanlake.functions.numeric import is_finite
from bilanlake.ingest.catalog import filter_loadable_files
from bilanlake.operators.columns import alias_columns
from bilanlake.schemas import (
    RATIOS,
    REGISTER_SOURCE,
    REQUIRED_IN_STATEMENTS,
    REVENUE,
    SNAPSHOT,
    SOURCES,
    STATEMENTS_SOURCE,
)
from bilanlake.sources.datasets import LISTING_SCHEMA, LISTING_TABLE
from bilanlake.sources.scratch import cached, work_folder
from bilanlake.sources.tables import PartitionedTable
from bilanlake.sources.warehouse import Warehouse
from bilanlake.streaming.increments import start, stream_history, stream_table

DAILY_COUNTS_TABLE = "daily_load_counts"
READY_BATCHES_TABLE = "ready_batches"

DAY_STATE_PARTITIONS = 4


def count_daily_rows(statements_raw: DataFrame) -> DataFrame:
    """Compute total and invalid row counts and the snapshot time range per UTC load day.

    Rows without a snapshot timestamp are grouped under a null day.
    """
    return statements_raw.groupBy(to_utc_date(SNAPSHOT).alias("load_day")).agg(
        *alias_columns(
            row_count=count("*"),
            incomplete_count=count_if(~all_not_null(REQUIRED_IN_STATEMENTS)),
            nonfinite_count=count_if(
                reduce(or_, (~is_finite(name) for name in RATIOS))
            ),
            negative_revenue_count=count_if(col(REVENUE) < 0),
            first_snapshot=F.min(SNAPSHOT),
            last_snapshot=F.max(SNAPSHOT),
        )
    )


def start_load_monitor(
    statements_raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the daily counts table from a stream of raw statements."""
    return start(
        count_daily_rows(statements_raw),
        warehouse.table(DAILY_COUNTS_TABLE).replace,
        warehouse.progress(DAILY_COUNTS_TABLE),
        every=every,
        output_mode="complete",
        state_partitions=DAY_STATE_PARTITIONS,
    )


def complete_batches(listing_df: DataFrame) -> DataFrame:
    """Return batches with a non-empty file for both sources, and when each source first landed."""
    source = col("source")
    files_df = filter_loadable_files(listing_df).filter(
        (col("size_bytes") > 0) & source.isin(*SOURCES)
    )
    arrival_times = {
        "ratios_landed_at": F.min(when(source == STATEMENTS_SOURCE, col("updated_at"))),
        "register_landed_at": F.min(when(source == REGISTER_SOURCE, col("updated_at"))),
    }
    batches_df = files_df.groupBy("batch_id").agg(*alias_columns(arrival_times))
    return batches_df.filter(all_not_null(arrival_times)).withColumn(
        "ready_at", greatest(*arrival_times)
    )


def ready_batches(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of complete batches, partitioned by the month in the batch ID."""
    return PartitionedTable(warehouse.location(READY_BATCHES_TABLE), "month")


def start_batch_monitor(
    listing_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting batches as they complete, from a stream of landing zone file entries.

    A late-arriving entry for an earlier upload corrects the recorded timestamps.
    """
    table = ready_batches(warehouse)
    month = substring("batch_id", 1, 7)

    def upsert_ready_batches(updates_df: DataFrame) -> None:
        if not table.exists():
            table.create(updates_df.schema)
        with cached(updates_df):
            existing_df = table.read(
                row[0] for row in updates_df.select(month).distinct().collect()
            )
            merged_df = existing_df.join(
                updates_df, "batch_id", "left_anti"
            ).unionByName(updates_df)
            table.replace_partitions(merged_df, month, regroup=True)

    return start(
        complete_batches(listing_df),
        upsert_ready_batches,
        warehouse.progress(READY_BATCHES_TABLE),
        every=every,
        output_mode="update",
        state_partitions=warehouse.spark.sparkContext.defaultParallelism,
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new statement history files and return the daily counts."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    start_load_monitor(
        stream_history(spark, data_dir, STATEMENTS_SOURCE), warehouse
    ).awaitTermination()
    return warehouse.table(DAILY_COUNTS_TABLE).read()


def stream_complete_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new landing zone listing entries and return the batches that are ready to load."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    listing_df = stream_table(spark, data_dir, LISTING_TABLE, LISTING_SCHEMA)
    start_batch_monitor(listing_df, warehouse).awaitTermination()
    return ready_batches(warehouse).read()

"""Load monitoring and reconciliation for the landing zone and the history tables."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from bilanlake.functions.instants import timestamp_to_batch_id, from_unix_micros
from bilanlake.functions.numeric import null_to_false
from bilanlake.ingest.catalog import count_files_per_source, filter_loadable_files
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.lineage import drop_null_snapshots
from bilanlake.operators.reports import combine_summaries, union_by_name
from bilanlake.plans.mart import amounts_mart_at
from bilanlake.schemas import RECORD_KEYS, SNAPSHOT, SOURCES
from bilanlake.sources.datasets import (
    read_history,
    read_listing,
    read_register,
    read_statements,
)

# A snapshot below this fraction of its expected record count is probably truncated.
MIN_COVERAGE = 0.8
# Assumed maximum annual growth rate of a source's record count.
MAX_YEARLY_GROWTH = 0.25

_SECONDS_PER_YEAR = 365 * 24 * 3600


def overview(
    listing: DataFrame, statements_raw: DataFrame, register_raw: DataFrame
) -> DataFrame:
    """Return a one-row summary of files per source, history and mart row counts, and snapshots."""
    rows_per_snapshot = statements_raw.groupBy(SNAPSHOT).count()
    statement_count, snapshot_count, latest_micros = rows_per_snapshot.agg(
        zeroifnull(F.sum("count")), count(SNAPSHOT), unix_micros(F.max(SNAPSHOT))
    ).first()
    latest_snapshot_ts = from_unix_micros(latest_micros)
    file_counts = count_files_per_source(listing)
    mart = amounts_mart_at(statements_raw, register_raw, latest_snapshot_ts)
    counts = combine_summaries(
        file_counts,
        register_raw.agg(count("*").alias("register_rows")),
        mart.agg(count("*").alias("mart_rows")),
    )
    return counts.select(
        *file_counts.columns,
        lit(statement_count).cast("long").alias("ratios_rows"),
        "register_rows",
        "mart_rows",
        lit(snapshot_count).cast("long").alias("snapshot_count"),
        lit(latest_snapshot_ts).cast("timestamp").alias("latest_snapshot"),
    )


def reconcile(listing: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile landed files against loaded rows for each batch and source.

    The status is ``loaded``, ``not_loaded`` or ``file_missing``. A batch is complete once every
    source in ``histories`` has rows in it.
    """
    landed_files = (
        filter_loadable_files(listing)
        .filter(col("source").isin(*histories))
        .select("batch_id", "source", lit(1).alias("file"))
    )
    loaded_counts = [
        drop_null_snapshots(history)
        .groupBy(SNAPSHOT)
        .count()
        .select(
            timestamp_to_batch_id(SNAPSHOT).alias("batch_id"),
            lit(source).alias("source"),
            "count",
        )
        for source, history in histories.items()
    ]
    batch_counts = (
        union_by_name([landed_files, *loaded_counts])
        .groupBy("batch_id", "source")
        .agg(
            *alias_columns(
                file_count=count("file"), rows_loaded=zeroifnull(F.sum("count"))
            )
        )
    )
    has_files = col("file_count") > 0
    has_rows = col("rows_loaded") > 0
    status = (
        when(~has_rows, "not_loaded")
        .when(~has_files, "file_missing")
        .otherwise("loaded")
    )
    sources_loaded = count_if(has_rows).over(Window.partitionBy("batch_id"))
    return batch_counts.withColumns(
        {"status": status, "sources_loaded": sources_loaded}
    ).withColumn("batch_complete", col("sources_loaded") == len(histories))


def assess_snapshots(
    histories: Mapping[str, DataFrame], min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Compute row counts, distinct record counts and three quality flags per source and snapshot.

    ``coverage`` is the ratio of actual to expected records. The expected count is the maximum over
    the source's other snapshots, with later ones discounted for possible growth in the meantime.
    It is null if the source has only one snapshot. A snapshot is flagged ``cut_short`` if coverage
    is below ``min_coverage``, ``loaded_twice`` if every record is duplicated, and ``unpaired`` if
    it is missing from any source.
    """
    snapshots = union_by_name(
        drop_null_snapshots(history)
        .groupBy(SNAPSHOT, *RECORD_KEYS[source])
        .count()
        .groupBy(lit(source).alias("source"), SNAPSHOT)
        .agg(
            *alias_columns(
                row_count=F.sum("count"), record_count=count("*"), copies=F.min("count")
            )
        )
        for source, history in histories.items()
    )
    source_window = Window.partitionBy("source").orderBy(SNAPSHOT)
    max_previous_count = F.max("record_count").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    log_growth = (
        unix_seconds(SNAPSHOT) / _SECONDS_PER_YEAR * math.log1p(MAX_YEARLY_GROWTH)
    )
    following_window = source_window.rowsBetween(1, Window.unboundedFollowing)
    backcast_count = exp(
        F.max(log("record_count") - log_growth).over(following_window) + log_growth
    )
    coverage = col("record_count") / greatest(max_previous_count, backcast_count)
    quality_checks = {
        "coverage": coverage,
        "cut_short": null_to_false(coverage < min_coverage),
        "loaded_twice": col("copies") > 1,
        "unpaired": count("*").over(Window.partitionBy(SNAPSHOT)) < len(histories),
    }
    return snapshots.withColumns(quality_checks).drop("copies")


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for monitoring the latest pipeline run."""
    return overview(
        read_listing(spark, data_dir),
        read_statements(spark, data_dir),
        read_register(spark, data_dir),
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches are loaded, not loaded or missing their source files."""
    histories = {source: read_history(spark, data_dir, source) for source in SOURCES}
    return reconcile(read_listing(spark, data_dir), histories)


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots unsafe to publish: truncated, loaded twice or missing from a source."""
    return assess_snapshots(
        {source: read_history(spark, data_dir, source) for source in SOURCES}
    )

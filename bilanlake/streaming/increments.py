"""Helpers for reading file streams and applying each micro-batch to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bilanlake.schemas import history_table_name, history_schema
from bilanlake.sources.location import Location, escape_wildcards

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# A larger backlog is split across several micro-batches.
MAX_INCREMENT_BYTES = 64 << 30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def stream_files(
    base_dir: Location,
    glob_pattern: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_bytes: int | None = MAX_INCREMENT_BYTES,
) -> DataFrame:
    """Stream files matching a glob under ``base_dir`` with the given schema, regardless of age."""
    if escape_wildcards(base_dir.qualified()) != base_dir.qualified():
        # Spark's file source would silently read each such file once per file in its micro-batch.
        raise ValueError(
            f"Cannot stream from {base_dir.uri}, which contains a wildcard character"
        )
    reader = base_dir.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load((base_dir / glob_pattern).uri, file_format, schema)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Stream a table from ``data_dir``. The glob braces let it be a single file or a directory."""
    return stream_files(Location(spark, data_dir), f"{{{name}.parquet}}", schema)


def stream_history(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's raw history table as a stream."""
    return stream_table(
        spark, data_dir, history_table_name(source), history_schema(source)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: Location,
    *,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming query that calls ``process_batch`` on each micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval.
    After a crash the last micro-batch is replayed, so ``process_batch`` must be idempotent.
    ``state_partitions`` overrides the session's shuffle partition count for this query, to avoid
    spreading a small state over many partitions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: process_batch(batch_df)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.uri)
        .trigger(**trigger)
    )
    if state_partitions is None:
        return writer.start()
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)

"""Read tables from a data directory, each stored as a ``<table>.parquet`` file or directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bilanlake.operators.columns import conform_to_schema
from bilanlake.schemas import (
    REGISTER_SOURCE,
    STATEMENTS_SOURCE,
    history_table_name,
    history_schema,
)
from bilanlake.sources.location import Location

LISTING_TABLE = "landing_files"
LISTING_SCHEMA = "path string, size_bytes bigint, updated_at timestamp"

# Default timestamp for simulated loads of a data directory's pending deliveries, fixed so that
# results are reproducible. The CLI and real refreshes use the current time.
DELIVERY_TIMESTAMP = datetime(2026, 10, 1, 2, tzinfo=UTC)


def table_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Return the location of a table in a data directory."""
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, such as a source's pending delivery, with its stored schema."""
    return spark.read.parquet(table_location(spark, data_dir, table_name).pattern)


def read_history(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read every loaded snapshot of a source with its declared schema."""
    path = table_location(spark, data_dir, history_table_name(source))
    return spark.read.schema(history_schema(source)).parquet(path.pattern)


def read_whole_history(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read like ``read_history``, but merge file schemas and append any undeclared columns."""
    path = table_location(spark, data_dir, history_table_name(source))
    return conform_to_schema(
        spark.read.parquet(path.pattern, mergeSchema=True), history_schema(source)
    )


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history of financial statements."""
    return read_history(spark, data_dir, STATEMENTS_SOURCE)


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history of the company register."""
    return read_history(spark, data_dir, REGISTER_SOURCE)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone inventory, with one row per object."""
    path = table_location(spark, data_dir, LISTING_TABLE)
    return spark.read.schema(LISTING_SCHEMA).parquet(path.pattern)

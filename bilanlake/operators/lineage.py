"""Helpers for the two lineage columns that identify a row's source batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from bilanlake.functions.instants import to_utc, resolve_batch_instant, to_utc_date
from bilanlake.schemas import LINEAGE_SCHEMA, SNAPSHOT, SNAPSHOT_DAY


def ensure_lineage(df: DataFrame) -> DataFrame:
    """Add any missing lineage columns as typed nulls."""
    existing_cols = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in LINEAGE_SCHEMA if field.name not in existing_cols
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def add_lineage(df: DataFrame, batch: datetime | Column) -> DataFrame:
    """Set the batch timestamp and its UTC date on every row."""
    batch_ts = (
        lit(resolve_batch_instant(batch)) if isinstance(batch, datetime) else batch
    )
    return df.withColumns({SNAPSHOT: batch_ts, SNAPSHOT_DAY: to_utc_date(batch_ts)})


def fill_missing_lineage(df: DataFrame, batch: datetime) -> DataFrame:
    """Set the batch timestamp and date only on rows that have no snapshot timestamp."""
    batch_ts = resolve_batch_instant(batch)
    snapshot_date = when(isnull(SNAPSHOT), batch_ts.date()).otherwise(col(SNAPSHOT_DAY))
    return ensure_lineage(df).withColumns(
        {SNAPSHOT: coalesce(SNAPSHOT, lit(batch_ts)), SNAPSHOT_DAY: snapshot_date}
    )


def filter_by_snapshot(df: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Filter to one snapshot, or keep all rows if None. The literal enables predicate pushdown."""
    return df if snapshot is None else df.filter(col(SNAPSHOT) == to_utc(snapshot))


def drop_null_snapshots(df: DataFrame) -> DataFrame:
    """Drop rows with a null snapshot timestamp."""
    return df.filter(isnotnull(SNAPSHOT))

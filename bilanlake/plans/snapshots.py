"""List loaded snapshots and resolve snapshot requests.

Snapshots are resolved from the statement history only; the same timestamp filters the register.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from bilanlake.functions.instants import from_unix_micros, parse_instant, format_utc
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.lineage import drop_null_snapshots
from bilanlake.schemas import SNAPSHOT
from bilanlake.sources.datasets import read_register, read_statements

log = logging.getLogger(__name__)


class UnknownSnapshot(LookupError):
    """Raised when a requested snapshot is not in the history."""


def list_snapshots(history_df: DataFrame) -> DataFrame:
    """Return the distinct non-null snapshot timestamps."""
    return drop_null_snapshots(history_df).select(SNAPSHOT).distinct()


def latest_snapshot(history_df: DataFrame) -> datetime | None:
    """Return the latest snapshot timestamp, or None if no row has one."""
    return from_unix_micros(history_df.agg(unix_micros(F.max(SNAPSHOT))).first()[0])


def latest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime | None]:
    """Return the raw statements, raw register and latest snapshot timestamp in ``data_dir``."""
    statements_df = read_statements(spark, data_dir)
    return statements_df, read_register(spark, data_dir), latest_snapshot(statements_df)


def newest_snapshots(history_df: DataFrame, limit: int) -> list[datetime]:
    """Return up to ``limit`` snapshot timestamps, newest first."""
    latest_df = list_snapshots(history_df).orderBy(desc(SNAPSHOT)).limit(limit)
    return [
        from_unix_micros(row[0])
        for row in latest_df.select(unix_micros(SNAPSHOT)).collect()
    ]


def choose_snapshot(
    available: Collection[datetime],
    requested: str | None = None,
    *,
    strict: bool = False,
) -> datetime | None:
    """Return the requested ISO 8601 timestamp if loaded, else the latest snapshot, else None.

    An unmatched request logs a warning, or raises ``UnknownSnapshot`` if ``strict`` is set.
    """
    timestamp = parse_instant(requested)
    if timestamp in available:
        return timestamp
    latest = max(available, default=None)
    if requested is not None:
        if strict:
            raise UnknownSnapshot(f"Snapshot {requested!r} is not loaded")
        log.warning(
            "Snapshot %r is not loaded; using the latest instead: %s", requested, latest
        )
    return latest


def find_snapshot(
    history_df: DataFrame, requested: str | None = None, *, strict: bool = False
) -> datetime | None:
    """Resolve a request against the snapshots in ``history_df`` using ``choose_snapshot``."""
    candidates = F.max(SNAPSHOT), _matching_snapshot(requested)
    row = history_df.agg(*map(unix_micros, candidates)).first()
    return choose_snapshot(
        set(map(from_unix_micros, row)) - {None}, requested, strict=strict
    )


def resolve_requests(
    history_df: DataFrame, requests: Sequence[str | None]
) -> DataFrame:
    """Return one row per request, numbered from 1, with a match flag and the resolved snapshot."""

    def build_result(request_no: int, request: str | None) -> Column:
        fields = alias_columns(
            request_no=lit(request_no),
            requested=lit(request).cast("string"),
            matched=_matching_snapshot(request).isNotNull(),
            resolved=coalesce(_matching_snapshot(request), F.max(SNAPSHOT)),
        )
        return struct(*fields)

    results = array(*starmap(build_result, enumerate(requests, start=1)))
    return history_df.agg(results.alias("answers")).select(inline("answers"))


def _matching_snapshot(request: str | None) -> Column:
    """Build an aggregate that returns the requested timestamp if any row has it, else null."""
    return F.max(when(col(SNAPSHOT) == parse_instant(request), col(SNAPSHOT)))


def recent_snapshots(history_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest snapshots, ranked and formatted for display, with the total count."""
    snapshots_df = list_snapshots(history_df)
    latest_df = (
        snapshots_df.orderBy(desc(SNAPSHOT))
        .limit(limit)
        .agg(sort_array(collect_list(SNAPSHOT), asc=False).alias("instants"))
        .select(posexplode("instants").alias("newer", SNAPSHOT))
    )
    snapshot_text = format_utc(SNAPSHOT)
    position = col("newer")
    return latest_df.select(
        *alias_columns(
            recency=position.cast("long") + 1,
            snapshot_text=snapshot_text,
            snapshot_date=substring_index(snapshot_text, " ", 1),
            snapshot_time=substring_index(snapshot_text, " ", -1),
            status=when(position == 0, "Plus récent").otherwise("Disponible"),
            total_snapshots=snapshots_df.groupBy().count().scalar(),
        )
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest snapshots in the statement history, with the total snapshot count."""
    return recent_snapshots(read_statements(spark, data_dir))


def preview_raw(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows of the raw statement history to spot-check a load."""
    return read_statements(spark, data_dir).limit(limit)

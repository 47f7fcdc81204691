"""Land a batch: one snapshot of every active source, all with the same batch timestamp."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bilanlake.functions.file_names import build_landing_path
from bilanlake.ingest.conversion import land_text_source
from bilanlake.operators.columns import conform_to_schema, alias_columns
from bilanlake.operators.reports import create_report_df, union_by_name
from bilanlake.schemas import SOURCES, source_schema
from bilanlake.session import run_concurrently
from bilanlake.sources.datasets import DELIVERY_TIMESTAMP, read_table
from bilanlake.sources.formats import Source, read_export
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import work_folder

log = logging.getLogger(__name__)

Fetch = Callable[[SparkSession, Source], DataFrame]


class UnknownSource(LookupError):
    """Raised when the requested source is not configured."""


@dataclass(frozen=True)
class LandingResult:
    """The result of landing one source. ``path`` is relative to the landing root."""

    source: str
    file_format: str
    path: str
    succeeded: bool
    lines_rejected: int = 0


def fetch_url(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source's current export from its URL."""
    return read_export(
        Location(spark, source.url), source.file_format, source.delimiter
    )


def land_sources(
    zone: LandingZone,
    sources: Sequence[Source],
    batch: datetime,
    *,
    only: str | None = None,
    to_parquet: bool = False,
    fetch: Fetch | None = None,
) -> list[LandingResult]:
    """Land every active source, or only the named one. A failed source does not stop the others.

    Snapshots keep their format, unless ``to_parquet`` converts them to typed Parquet. Text that is
    parsed line by line is always converted. ``fetch`` overrides the default URL reader.
    """
    selected = [source for source in sources if only in (None, source.name)]
    if only is not None and not selected:
        raise UnknownSource(f"No source is named {only!r}")

    def land_source(source: Source) -> LandingResult:
        parse_by_line = fetch is None and source.parses_lines
        file_format = "parquet" if to_parquet or parse_by_line else source.file_format
        path = build_landing_path(source.name, batch, file_format, zone.raw_folder)
        rejected = 0
        try:
            if parse_by_line:
                rejected = land_text_source(zone, source, batch)
            else:
                df = (fetch or fetch_url)(zone.spark, source)
                output_df = (
                    conform_to_schema(df, source_schema(source.name))
                    if to_parquet
                    else df
                )
                zone.put(output_df, source.name, batch, file_format)
        except Exception as error:
            log.error("Could not land %s: %s", source.name, error)
            return LandingResult(source.name, file_format, path, succeeded=False)
        log.info("Landed %s, with %d lines rejected", path, rejected)
        return LandingResult(
            source.name, file_format, path, succeeded=True, lines_rejected=rejected
        )

    return run_concurrently(
        zone.spark, land_source, [source for source in selected if source.is_active]
    )


def build_landing_report(
    zone: LandingZone, results: Sequence[LandingResult]
) -> DataFrame:
    """Return one row per attempted source, with the ``row_count`` read back from its path."""

    def to_literals(result: LandingResult) -> dict:
        names = ("source", "file_format", "path", "succeeded")
        return {name: lit(getattr(result, name)) for name in names}

    def summarise_source(result: LandingResult) -> DataFrame:
        return zone.read(result.path).agg(
            *alias_columns(to_literals(result), row_count=count("*"))
        )

    schema = "source string, file_format string, path string, succeeded boolean, row_count bigint"
    failed = [
        (*to_literals(result).values(), None)
        for result in results
        if not result.succeeded
    ]
    landed = [summarise_source(result) for result in results if result.succeeded]
    return union_by_name([*landed, create_report_df(zone.spark, schema, failed)])


def land_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: datetime = DELIVERY_TIMESTAMP,
    only: str | None = None,
) -> DataFrame:
    """Land the configured sources offline, from the pending deliveries in a data folder."""

    def fetch_delivery(session: SparkSession, source: Source) -> DataFrame:
        if source.name not in SOURCES:
            raise FileNotFoundError(f"{data_dir} holds no delivery of this source")
        return read_table(session, data_dir, source.name)

    source_configs = read_table(spark, data_dir, "data_sources").collect()
    sources = [Source(**config.asDict()) for config in source_configs]
    zone = LandingZone(work_folder(spark, work_dir))
    return build_landing_report(
        zone, land_sources(zone, sources, batch, only=only, fetch=fetch_delivery)
    )

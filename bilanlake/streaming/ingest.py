"""Ingest each newly landed snapshot exactly once, regardless of arrival order.

The stream only discovers new file names. Each snapshot is then read as in a batch load, with its
own columns cast to the declared types, so streaming and batch ingestion produce the same history.
"""

import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from bilanlake.functions.file_names import LOADABLE_FORMATS
from bilanlake.functions.instants import parse_batch_id, batch_id_to_timestamp
from bilanlake.ingest.loading import read_landed
from bilanlake.schemas import SOURCES
from bilanlake.session import run_concurrently
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.warehouse import Warehouse
from bilanlake.streaming.increments import start, stream_files

log = logging.getLogger(__name__)

SNAPSHOTS_PER_WRITE = 32

_MONTH_SHAPE = "9999-99"
_BATCH_SHAPE = "9999-99-99_99-99-99"
_ANY_MONTH, _ANY_BATCH = (
    template.replace("9", "[0-9]") for template in (_MONTH_SHAPE, _BATCH_SHAPE)
)
_FILE_ENTRY = "path string, modificationTime timestamp, length bigint, content binary"


class IngestIncomplete(RuntimeError):
    """Raised when some landed snapshots failed to load, after all others have been loaded."""


class Ingest:
    """Loads one source from the landing zone into its history, deriving lineage from file names.

    Files with malformed names are never opened. A snapshot that fails to load does not block the
    others: the failure is recorded, and the batch stays in ``overdue()`` until a load succeeds.
    """

    def __init__(self, zone: LandingZone, warehouse: Warehouse, source: str):
        if not re.fullmatch(r"[\w.-]+", source):
            raise ValueError(
                f"Cannot stream {source!r}: its name is not safe in a glob or a URL"
            )
        self._zone = zone
        self._history = warehouse.history(source)
        self._failures = self._history.table.location / "_failed"

    def follow(self, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that loads each snapshot that has a new file.

        Micro-batch size is unlimited, so a snapshot, whose files land together, is loaded once.
        """
        file_glob = (
            f"{self._history.source}__{_ANY_BATCH}.{{{','.join(LOADABLE_FORMATS)}}}"
        )
        path_glob = f"{self._zone.raw_folder}/{_ANY_MONTH}/{file_glob}"
        files_df = stream_files(
            self._zone.root, path_glob, _FILE_ENTRY, "binaryFile", max_bytes=None
        )
        batch_id = regexp_extract("path", rf".*__({_ANY_BATCH})\.", 1)
        batch_ids_df = files_df.filter(
            batch_id_to_timestamp(batch_id).isNotNull()
        ).select(batch_id)

        def load_snapshots(batch_df: DataFrame) -> None:
            new_batch_ids = sorted(row[0] for row in batch_df.distinct().collect())
            for offset in range(0, len(new_batch_ids), SNAPSHOTS_PER_WRITE):
                self._load(new_batch_ids[offset : offset + SNAPSHOTS_PER_WRITE])

        return start(
            batch_ids_df,
            load_snapshots,
            self._history.table.location / "_progress",
            every=every,
        )

    def catch_up(self) -> list[str]:
        """Load new batches, retry pending ones, and return the IDs of those still pending."""
        self.follow().awaitTermination()
        for batch_id in self.overdue():
            self._load([batch_id])
        return self.overdue()

    def overdue(self) -> list[str]:
        """Return pending batch IDs: never loaded (e.g. empty uploads) or whose last load failed."""
        revisions = self._history.revisions()
        failure_markers = [
            name.split(".") for name in self._failures.glob(f"{_ANY_BATCH}.*")
        ]
        failed = {
            name
            for name, version in failure_markers
            if revisions.get(name, 0) <= int(version)
        }
        return sorted(
            batch_id
            for batch_id, paths in self._zone.batches().items()
            if self._history.source in paths
            and (batch_id in failed or batch_id not in revisions)
        )

    def _load(self, batch_ids: Sequence[str]) -> None:
        """Load full snapshots in one idempotent write, retrying them individually on failure."""
        try:
            self._history.load_all(self._deliveries(batch_ids))
        except Exception as error:
            if len(batch_ids) > 1:
                for batch_id in batch_ids:
                    self._load([batch_id])
                return
            log.error(
                "Could not load %s of batch %s: %s",
                self._history.source,
                *batch_ids,
                error,
            )
            (self._failures / f"{batch_ids[0]}.{self._history.version()}").make_folder()

    def _deliveries(self, batch_ids: Sequence[str]) -> dict[datetime, DataFrame]:
        batch_paths = self._zone.batches()
        source = self._history.source
        return {
            parse_batch_id(batch_id): read_landed(
                self._zone, source, batch_paths[batch_id][source]
            )
            for batch_id in batch_ids
        }


def ingest_new_batches(
    zone: LandingZone, warehouse: Warehouse, sources: Sequence[str] = SOURCES
) -> None:
    """Load all snapshots that have landed since the last call, blocking until they are written."""
    pending = run_concurrently(
        zone.spark, lambda source: Ingest(zone, warehouse, source).catch_up(), sources
    )
    failed = [
        f"{source} of {batch_id}"
        for source, batch_ids in zip(sources, pending)
        for batch_id in batch_ids
    ]
    if failed:
        raise IngestIncomplete(f"Could not load {', '.join(failed)}")

"""The landing zone: an immutable copy of every snapshot, organized by month."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr

from bilanlake.functions.file_names import (
    RAW_FOLDER,
    SNAPSHOT_EXTENSIONS,
    build_landing_path,
    snapshot_path,
    parse_source_and_batch,
)
from bilanlake.sources.formats import read_copy, read_export, write_copy
from bilanlake.sources.location import Entry, Location

log = logging.getLogger(__name__)

_LISTING_STRUCT = pa.struct(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "updated_at": pa.timestamp("ms", "UTC"),
    }
)


class LandingZone:
    """Snapshot storage under a root's raw folder. Each is a file or a directory of part files."""

    def __init__(self, root: Location, raw_folder: str = RAW_FOLDER):
        self.root = root
        self.raw_folder = raw_folder
        self.spark = root.spark

    @property
    def quarantine(self) -> "LandingZone":
        """The zone that stores rejected lines from text deliveries, under the same file names."""
        return LandingZone(self.root, f"{self.raw_folder}_quarantine")

    def put(
        self,
        df: DataFrame,
        source: str,
        batch_timestamp: datetime,
        file_format: str = "parquet",
    ) -> str:
        """Write a snapshot unless it already exists, and return its relative path.

        The data is staged and then renamed, so a failed write leaves nothing at the target path.
        """
        if not re.fullmatch(r"[^_./:][^/:]*", source):
            raise ValueError(f"{source!r} cannot be part of a visible file name")
        path = build_landing_path(source, batch_timestamp, file_format, self.raw_folder)
        if (self.root / path).exists():
            log.warning(
                "%s was landed before and is kept; this delivery is not stored", path
            )
        else:
            staging_dir = self.root.temporary_child("_landing") / "snapshot"
            write_copy(df, staging_dir, file_format)
            staging_dir.move_to(self.root / path)
        return path

    def read(self, path: str) -> DataFrame:
        """Read a landed snapshot, inferring the format from its extension."""
        snapshot = self.root / path
        read_fn = read_copy if snapshot.is_folder() else read_export
        return read_fn(snapshot, path.rpartition(".")[2])

    def batches(self, month: str | None = None) -> dict[str, dict[str, list[str]]]:
        """Group snapshot paths by batch ID and source, optionally for one ``yyyy-MM`` month.

        Grouping uses names only, so empty uploads are included and part files are not listed.
        Malformed names are skipped with a warning.
        """
        paths_by_batch = defaultdict(lambda: defaultdict(list))
        malformed = []
        for path, _ in self._objects(self._folder(month)):
            if parsed := parse_source_and_batch(path):
                source, batch_id = parsed
                paths_by_batch[batch_id][source].append(path)
            else:
                malformed.append(path)
        if malformed:
            log.warning(
                "Skipping %d files with a malformed name, such as %s",
                len(malformed),
                malformed[0],
            )
        return {batch_id: dict(paths) for batch_id, paths in paths_by_batch.items()}

    def scan(self, month: str | None = None) -> DataFrame:
        """Return one row of metadata per landed object, optionally for one ``yyyy-MM`` month.

        File contents are not read. Non-snapshot directories and metadata files are excluded;
        empty objects are listed with size 0.
        """
        folder = self.root / self._folder(month)
        rows = [
            (path, 0, entry.modified_millis)
            for path, entry in self._objects(self._folder(month))
        ]
        objects_df = self.spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, _LISTING_STRUCT))
        )
        if not rows:
            return objects_df
        # Spark sums the part file sizes, but its file scan alone would miss empty objects.
        files_df = self.spark.read.load(
            folder.pattern, "binaryFile", recursiveFileLookup=True
        )
        root_length = len(self.root.qualified().removesuffix("/") + "/")
        path = snapshot_path(substr("path", lit(root_length + 1)))
        return (
            objects_df.union(files_df.select(path, "length", "modificationTime"))
            .groupBy("path")
            .agg(
                F.sum("size_bytes").alias("size_bytes"),
                F.max("updated_at").alias("updated_at"),
            )
        )

    def _folder(self, month: str | None) -> str:
        return f"{self.raw_folder}/{month}" if month else self.raw_folder

    def _objects(self, folder: str) -> Iterator[tuple[str, Entry]]:
        for entry in (self.root / folder).entries():
            path = f"{folder}/{entry.name}"
            if entry.name.startswith(("_", ".")):
                continue
            if entry.is_folder and not entry.name.endswith(SNAPSHOT_EXTENSIONS):
                yield from self._objects(path)
            else:
                yield path, entry

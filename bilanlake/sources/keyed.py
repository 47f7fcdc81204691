"""A merge-on-read table keyed by company, where upsert cost scales with the companies updated.

Each write adds a part with the new rows for some companies and a delete marker per company, which
masks its rows in all earlier parts. Parts are split into buckets of bounded size, so looking up a
few companies scans only a few buckets regardless of table size. When there are too many parts, the
newest are compacted; an older part is included only if it is not much larger than all later parts
combined.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from bilanlake.operators.reports import union_by_name
from bilanlake.schemas import SIREN
from bilanlake.sources.tables import VersionedTable

MAX_PARTS = 8
BUCKET_ROWS = 2_000_000

# Files that a reader may be using are retained for this many subsequent writes.
GRACE_WRITES = 16

_PARTS_FILE = "_parts.json"


class Part(NamedTuple):
    """Manifest entry for a write that is still in use. ``rows`` includes delete markers."""

    version: int
    rows: int
    buckets: int


class KeyedTable(VersionedTable):
    """A table keyed by non-null siren. Each write replaces all rows for the given companies."""

    def parts(self, version: int | None = None) -> list[Part]:
        """Return the active parts as of ``version`` (default: latest), oldest first."""
        if not self.exists():
            return []
        manifest = self._folder(version or self._last_version()) / _PARTS_FILE
        return [Part(*part) for part in json.loads(manifest.read_text())]

    def read(self, companies: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a DataFrame of distinct sirens."""
        return (
            self._resolved(self.parts(), companies)
            .filter("NOT _marker")
            .drop("_marker")
        )

    def replace(self, rows: DataFrame, companies: DataFrame | None = None) -> None:
        """Replace the rows for ``companies``, or overwrite the whole table if it is None."""
        content = rows.withColumn("_marker", lit(False))
        prior_parts = []
        if companies is not None:
            content = union_by_name(
                [content, companies.withColumn("_marker", lit(True))]
            )
            prior_parts = self.parts()
        parts = self._write(content, rows.schema, prior_parts, buckets=1)

        start = len(parts) - 1
        if len(parts) > MAX_PARTS:
            start -= 1
            while start and parts[start - 1].rows <= 2 * _total_rows(parts[start:]):
                start -= 1
        elif parts[start].rows <= BUCKET_ROWS:
            return
        merged_df = self._resolved(parts[start:])
        compacted_df = merged_df if start else merged_df.filter("NOT _marker")
        buckets = max(math.ceil(_total_rows(parts[start:]) / BUCKET_ROWS), 1)
        self._write(compacted_df, rows.schema, parts[:start], buckets)
        self._free_merged_parts()

    def _free_merged_parts(self) -> None:
        """Delete parts superseded by compaction once their grace period has passed.

        Only parts written by this process, such as a long-running stream, are deleted.
        """
        expired = self.versions()[:-GRACE_WRITES]
        referenced = (
            {part.version for part in self.parts(expired[-1])} if expired else set()
        )
        for version in set(expired) - referenced:
            self._folder(version).remove_if_own()

    def _write(
        self,
        content: DataFrame,
        schema: StructType,
        prior_parts: Sequence[Part],
        buckets: int,
    ) -> list[Part]:
        folder = self._next_folder()
        if buckets == 1:
            content.write.parquet((folder / "bucket=0").uri)
        else:
            bucketed_df = content.withColumn("bucket", _bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(folder.uri)
        row_count = (
            self.location.spark.read.schema(content.schema)
            .parquet(folder.pattern)
            .count()
        )
        parts = [*prior_parts, Part(max(self._begun()), row_count, buckets)]
        (folder / _PARTS_FILE).create_text(json.dumps(parts))
        self._finish(folder, schema)
        return parts

    def _resolved(
        self, parts: Sequence[Part], companies: DataFrame | None = None
    ) -> DataFrame:
        """Merge parts, keeping the rows and delete markers that no later part supersedes."""
        reader = self.location.spark.read.schema(
            self.schema().add("_marker", "boolean")
        )

        def read_part(part: Part) -> DataFrame:
            folder = self._folder(part.version)
            bucket_dirs = set(folder.glob("bucket=*"))
            if companies is not None and part.buckets > 1:
                matching_buckets = (
                    companies.select(_bucket(part.buckets)).distinct().collect()
                )
                bucket_dirs &= {f"bucket={bucket}" for (bucket,) in matching_buckets}
            part_df = reader.parquet(
                *((folder / name).pattern for name in sorted(bucket_dirs))
            )
            return part_df.withColumn("_version", lit(part.version))

        part_dfs = [read_part(part) for part in parts]
        df = union_by_name(part_dfs)
        if companies is not None:
            df = df.join(companies, SIREN, "left_semi")
        if len(part_dfs) > 1:
            markers_df = (
                union_by_name(part_dfs[1:]).filter("_marker").select(SIREN, "_version")
            )
            is_superseded = expr(f"{SIREN} = _company AND _version < _since")
            df = df.join(
                markers_df.toDF("_company", "_since"), is_superseded, "left_anti"
            )
        return df.drop("_version")


def _total_rows(parts: Sequence[Part]) -> int:
    return sum(part.rows for part in parts)


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64(SIREN), lit(buckets))

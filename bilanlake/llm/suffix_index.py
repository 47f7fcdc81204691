"""Incremental index of sparse suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each level is a table of suffixes with distinct heads (fixed-length prefixes), bucketed and sorted
by head. All levels use the same bucketing, so matching and compacting levels are shuffle-free
sort-merge joins. Each suffix is shuffled once and rewritten O(log n) times.

Every update writes new folders, then commits a versioned manifest listing the active ones. A failed
run therefore leaves the committed state intact, and the next run resumes from the latest manifest.
"""

import json
import uuid
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, explode, isnull, lag, lead, xxhash64

from bilanlake.sources.location import Location
from bilanlake.sources.scratch import materialize

# Two levels are compacted unless the older exceeds the newer in size by more than this factor.
GROWTH_FACTOR = 1.5
# Write one match file per this many suffixes in a batch, regardless of the bucket count.
SUFFIXES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class IndexManifest:
    """Metadata for an index that detects repeats of ``length`` bytes."""

    length: int
    buckets: int
    revision: int = 0
    place_type: str | None = None
    levels: dict[str, int] = field(
        default_factory=dict
    )  # level name -> row count, oldest first
    batches: dict[str, str] = field(
        default_factory=dict
    )  # batch name -> matches folder


class SuffixIndex:
    """Incrementally finds suffixes whose head occurs more than once.

    The index is stored in ``folder``, whose path must not contain wildcards (a Spark requirement
    for bucketed tables). An existing index keeps its original bucket count. Use it as a context
    manager, which registers its levels in the catalog. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location, length: int, buckets: int):
        self.folder = folder
        self.contents = IndexManifest(length, buckets)
        if manifest_files := folder.glob("contents-*.json"):
            self.contents = IndexManifest(
                **json.loads((folder / max(manifest_files)).read_text())
            )
        if self.contents.length != length:
            raise ValueError(
                f"{folder.uri} indexes repeats of {self.contents.length} bytes"
            )
        self._registered = ExitStack()

    def __enter__(self) -> "SuffixIndex":
        columns = f"head binary, place {self.contents.place_type}, first boolean, last boolean"
        for level in self.contents.levels:
            self._unregister_on_exit(level)
            self.folder.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {level} ({columns}) USING parquet CLUSTERED BY (head)"
                f" SORTED BY (head) INTO {self.contents.buckets} BUCKETS LOCATION :path",
                {"path": (self.folder / level).qualified()},
            )
        return self

    def __exit__(self, *_) -> None:
        self._registered.close()

    def add(self, batch_name: str, runs: DataFrame) -> None:
        """Index a batch and record its matches. Does nothing if ``batch_name`` is already indexed.

        ``runs`` (head, place, leads, shared) holds the batch's suffixes as locally sorted runs.
        Among suffixes with the same head, ``leads`` flags the first and ``shared`` flags them all.
        Only ``leads`` rows are shuffled, so a head found in every document cannot skew a bucket.
        """
        if batch_name in self.contents.batches:
            return
        place_type = runs.schema["place"].dataType.simpleString()
        if self.contents.place_type not in (None, place_type):
            raise ValueError(
                f"The index holds {self.contents.place_type}, not {place_type}"
            )

        self._merge_equal_levels()
        levels = self.contents.levels
        matches_folder = f"suffix_matches_{uuid.uuid4().hex}"
        with self.folder.scratch_child("runs") as scratch:
            runs = materialize(runs, "runs", scratch)
            new_level, size = self._store(self._sorted(runs.filter("leads")))
            duplicates = self.folder.spark.table(new_level).filter(
                "NOT (first AND last)"
            )
            match_dfs = [runs.filter("shared"), duplicates]
            match_dfs += [self._merge_scan(new_level, level) for level in levels]
            keyed_dfs = (
                df.select(xxhash64("head").alias("route"), "place") for df in match_dfs
            )
            num_files = 1 + runs.count() // SUFFIXES_PER_FILE
            writer = reduce(DataFrame.union, keyed_dfs).repartition(num_files).write
            writer.parquet((self.folder / matches_folder).uri, compression="zstd")
        batches = self.contents.batches | {batch_name: matches_folder}
        self._commit(
            place_type=place_type, levels=levels | {new_level: size}, batches=batches
        )

    def matches(self) -> DataFrame:
        """Return the position (``place``) and head hash (``route``) of every suffix with a repeated
        head. A suffix appears multiple times if later batches also matched it."""
        if not self.contents.batches:
            raise FileNotFoundError(f"No batch has been indexed at {self.folder.uri}")
        reader = self.folder.spark.read.schema(
            f"route long, place {self.contents.place_type}"
        )
        return reader.parquet(
            *((self.folder / name).uri for name in self.contents.batches.values())
        )

    def suffixes(self, level: str) -> DataFrame:
        """Return (head, place) for the first suffix of each head in a level."""
        return self.folder.spark.table(level).filter("first").select("head", "place")

    def superseded(self) -> list[Location]:
        """List folders that are safe to delete: failed runs' output and already compacted levels."""
        unused = set(self.folder.glob("suffix_*")) - set(self.contents.levels)
        return [
            self.folder / name
            for name in sorted(unused - set(self.contents.batches.values()))
        ]

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        """Partition suffixes into buckets and flag the first and last suffix of each head."""
        head_window = Window.partitionBy("head").orderBy("place")
        return suffixes.repartition(self.contents.buckets, "head").select(
            "head",
            "place",
            isnull(lag("head").over(head_window)).alias("first"),
            isnull(lead("head").over(head_window)).alias("last"),
        )

    def _merge_scan(self, new_level: str, existing_level: str) -> DataFrame:
        pairs = self._side_by_side(new_level, existing_level, "inner")
        return pairs.select("head", explode(array("a", "b")).alias("place"))

    def _merge_equal_levels(self) -> None:
        while len(self.contents.levels) > 1:
            *other_levels, (older, older_size), (newer, newer_size) = (
                self.contents.levels.items()
            )
            if older_size > GROWTH_FACTOR * newer_size:
                return
            merged = self._side_by_side(older, newer, "full").selectExpr(
                "head", "coalesce(a, b) AS place", "true AS first", "true AS last"
            )
            self._commit(levels=dict([*other_levels, self._store(merged)]))
            for level in (older, newer):
                (self.folder / level).remove_if_own()

    def _side_by_side(self, left_level: str, right_level: str, how: str) -> DataFrame:
        left = self.suffixes(left_level).toDF("head", "a")
        right = self.suffixes(right_level).toDF("head", "b")
        return left.join(right.hint("merge"), "head", how)

    def _store(self, suffixes: DataFrame) -> tuple[str, int]:
        """Write a level as a bucketed table and return its name and row count."""
        level = f"suffix_level_{uuid.uuid4().hex}"
        path = (self.folder / level).claim().qualified()
        self._unregister_on_exit(level)
        writer = suffixes.write.bucketBy(self.contents.buckets, "head").sortBy("head")
        writer.saveAsTable(level, format="parquet", path=path, compression="zstd")
        return level, self.folder.spark.table(level).count()

    def _unregister_on_exit(self, level: str) -> None:
        """Drop the level's table on exit. The table is external, so its files are preserved."""
        self._registered.callback(
            self.folder.spark.sql, f"DROP TABLE IF EXISTS {level}"
        )

    def _commit(self, **changes) -> None:
        manifest = replace(
            self.contents, revision=self.contents.revision + 1, **changes
        )
        manifest_file = self.folder / f"contents-{manifest.revision:09d}.json"
        manifest_file.create_text(json.dumps(asdict(manifest)))
        self.contents = manifest

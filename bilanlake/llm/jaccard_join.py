"""Group near-duplicate texts using an exact, size-aware Jaccard similarity join on word shingles.

Two similar sets share at least two of their rarest shingles. Following Deng, Tao and Li (2018),
candidates are generated by enumerating these 2-subsets for small sets, and by scanning the posting
lists of single shingles for large sets. The size boundary is chosen to minimize the estimated cost.

A group of near duplicates fills its posting lists with redundant pairs. Each entry is therefore
compared with one representative of its list first, and then only with entries of other connected
components. Every edge that could merge two components is verified, and pairs within a component
are never generated.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from bilanlake.functions.nulls import quoted
from bilanlake.llm.components import connected_components
from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.hashing import iter_utf8_bytes
from bilanlake.llm.partitioning import unique_column_name, skew_join_aggregate
from bilanlake.llm.shingle_profiles import SKETCH_WORDS, profile_texts, shingles_of
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import materialize, shared_folder

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Cost of scanning one posting list entry, relative to a cost of 1 for writing it.
SCAN_COST = 0.01
# Posting lists longer than this are split into tiles and scanned by multiple tasks.
TILE_ENTRIES = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id, and text and group digests.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    ``width``-word shingles, or the whole word sequence if it is shorter. Two documents match if
    their Jaccard similarity is at least ``threshold``, in exact arithmetic. ``component_id`` is the
    smallest doc_id in the connected component. ``boundary`` overrides the minimum size of a large
    set and never changes the result.

    A text that is null or has no words matches nothing and has a null ``group``. Duplicate rows are
    treated as exact duplicates and preserved. A null doc_id takes part in matching but is ignored
    when choosing ``component_id``. Other input columns are dropped.
    """
    with _prepare_join(docs, width, threshold, boundary) as join:
        labelled = _with_root(
            join.profiles.select("digest", "size", "node"), join.roots()
        )
        doc_components = materialize(
            join.members.join(labelled.drop("node"), "digest"), "components"
        )

    component_ids = doc_components.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.min("digest").alias("group")
    )
    has_words = col("size") > 0
    return skew_join_aggregate(doc_components, component_ids, "root").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("first")).otherwise(col("doc_id")).alias("component_id"),
        "digest",
        when(has_words, col("group")).alias("group"),
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to text digests.

    The first DataFrame has the digests ``one`` and ``other``, with ``one < other``; the second has
    doc_id and digest for each input row. Shingling and matching follow
    ``find_near_duplicate_groups``, but here the output is quadratic in the size of each group.
    """
    with _prepare_join(docs, width, threshold, boundary) as join:
        digests = join.profiles.select("node", "digest")
        pairs = (
            join.links()
            .join(digests.toDF("a", "first"), "a")
            .join(digests.toDF("b", "second"), "b")
            .selectExpr(
                "least(first, second) AS one", "greatest(first, second) AS other"
            )
        )
        return materialize(pairs.distinct(), "links"), join.members


def keep_one_per_group(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate by keeping the full row with the smallest doc_id in each near-duplicate group.

    Null ids sort last, and exactly one row is kept on ties. Texts without words form their own
    groups.
    """
    key_col = unique_column_name(docs, "identity")
    member_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    canonical_keys = (
        find_near_duplicate_groups(docs, width, threshold)
        .groupBy("group", when(isnull("group"), col("doc_id")))
        .agg(F.min(member_key).alias(key_col))
        .select(key_col)
    )
    join_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", _text_digest())
    tiebreak_cols = [quoted(name) for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    row_number_col = unique_column_name(docs, "place")
    return (
        docs.withColumn(key_col, join_key)
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def choose_size_boundary(buckets: list[Row], threshold: Fraction) -> int:
    """Return the cheapest minimum size for large sets.

    Each size bucket is a row (smallest, largest, light, heavy), where ``light`` and ``heavy`` are
    the costs of treating it as small and as large. Small sets that could match a large set incur
    both costs.
    """

    def estimate_cost(boundary: int) -> float:
        small_cost = sum(
            bucket.light for bucket in buckets if bucket.smallest < boundary
        )
        return small_cost + sum(
            bucket.heavy for bucket in buckets if bucket.largest >= threshold * boundary
        )

    max_boundary = (
        max((bucket.largest for bucket in buckets), default=0) // threshold + 1
    )
    return min(
        [*sorted(bucket.smallest for bucket in buckets), max_boundary],
        key=estimate_cost,
    )


@contextmanager
def _prepare_join(
    docs: DataFrame, width: int, threshold: float, boundary: int | None
) -> Iterator["_Join"]:
    """Set up the similarity join for ``docs`` and remove its intermediate tables on exit."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width positive"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)

    texts = docs.select("doc_id", _text_digest(), "text")
    doc_sizes = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    members = materialize(doc_sizes, "members")
    total_bytes = members.agg(F.sum("bytes")).first()[0] or 0

    with shared_folder(docs.sparkSession).scratch_child("jaccard-join") as folder:
        profiles = profile_texts(texts, total_bytes, width, exact_threshold)
        profiles_with_ids = profiles.withColumn("node", monotonically_increasing_id())
        materialized = materialize(profiles_with_ids, "profiles", folder)
        yield _Join(
            members.drop("bytes"),
            materialized,
            width,
            exact_threshold,
            boundary,
            folder,
        )


@dataclass(frozen=True)
class _Join:
    """Similarity self-join over the profiles of distinct texts, with each document's digest."""

    members: DataFrame
    profiles: DataFrame
    width: int
    threshold: Fraction
    boundary: int | None
    folder: Location

    @property
    def sets(self) -> DataFrame:
        """Profiles of the texts that could match another text."""
        return self.profiles.filter("unique IS NOT NULL")

    def links(self) -> DataFrame:
        """Return all node pairs (a, b) that meet the similarity threshold."""
        singleton_entries = self._entries().withColumn("root", col("node"))
        return self._verified(self._across_components(singleton_entries))

    def roots(self) -> DataFrame:
        """Return the connected components of the similarity graph as (node, root)."""
        entries = self._entries()
        roots = connected_components(
            self._verified(self._to_centres(entries)), self.folder
        )

        candidates = self._stored(
            self._across_components(_with_root(entries, roots)), "candidates"
        )
        if candidates.isEmpty():
            return roots
        return connected_components(
            roots.union(self._verified(candidates)), self.folder
        )

    def _size_classes(self) -> list[Row]:
        """Estimate both strategies' costs per size bucket, with four buckets per doubling."""
        prefix_length = F.size("prefix").cast("double")
        n_subsets = prefix_length * (prefix_length - 1) / 2
        return (
            self.sets.groupBy(floor(4 * log2("size")))
            .agg(
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.sum(n_subsets + SCAN_COST * col("subset_entries")).alias("light"),
                F.sum(prefix_length + SCAN_COST * col("list_entries")).alias("heavy"),
            )
            .collect()
        )

    def _entries(self) -> DataFrame:
        """Build the posting list entries (list, node, size, rest). ``rest`` is an upper bound on
        the overlap if this is the rarest subset or shingle that the node shares with another.
        """
        boundary = self.boundary
        if boundary is None:
            boundary = choose_size_boundary(self._size_classes(), self.threshold)
        num, denom = self.threshold.as_integer_ratio()
        size = col("size")
        n_shared = col("size") - col("unique")
        shingles = self.sets.select(
            "node",
            "size",
            "unique",
            "prefix",
            posexplode("prefix").alias("place", "shingle"),
        )

        earlier = explode(F.slice("prefix", 1, col("place"))).alias("earlier")
        subset_entries = (
            shingles.filter(size < boundary)
            .select(
                "node",
                "size",
                (n_shared - col("place") + 1).alias("rest"),
                "shingle",
                earlier,
            )
            .select(
                xxhash64("earlier", "shingle").alias("list"), "node", "size", "rest"
            )
        )

        can_match_large = size * denom >= boundary * num
        min_overlap_is_one = size * num <= denom
        shingle_entries = (
            shingles.filter(can_match_large | min_overlap_is_one)
            .select("shingle", "node", "size", (n_shared - col("place")).alias("rest"))
            .filter(col("rest") * denom >= size * num)
        )
        return subset_entries.union(shingle_entries)

    def _to_centres(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its posting list's representative: the entry with the smallest
        fraction of rarer shingles."""
        sort_key = struct(col("rest") / col("size"), "node", "size", "rest")
        representatives = entries.groupBy("list").agg(F.max(sort_key).alias("b"))
        probes = entries.select("list", struct("node", "size", "rest").alias("a"))
        return _distinct_pairs(
            skew_join_aggregate(probes, representatives, "list").filter(
                self._can_overlap()
            )
        )

    def _across_components(self, entries: DataFrame) -> DataFrame:
        """Find candidates by probing each posting list with entries outside its largest component.

        Entries whose overlap bound is too low to match even the list's smallest set are pruned.
        """
        list_stats = (
            entries.groupBy("list", "root")
            .agg(count("*").alias("count"), F.min("size").alias("smallest"))
            .groupBy("list")
            .agg(
                F.max(struct("count", "root")).root.alias("largest"),
                F.min("smallest").alias("smallest"),
                ceil(F.sum("count") / TILE_ENTRIES).alias("tiles"),
                count("*").alias("components"),
            )
            .filter("components > 1")
        )
        can_match = self._enough("rest", "size + smallest")
        eligible_entries = skew_join_aggregate(entries, list_stats, "list").filter(
            can_match
        )
        sketches = self.sets.select("node", "unique", "sketch")
        postings = self._stored(eligible_entries.join(sketches, "node"), "mixed-lists")

        entry = struct("node", "root", "size", "rest", "unique", "sketch")
        probes = postings.filter("root != largest").select(
            "list",
            expr("explode(sequence(0, tiles - 1)) AS tile"),
            "largest",
            entry.alias("a"),
        )
        targets = postings.select(
            "list", expr("pmod(hash(node), tiles) AS tile"), entry.alias("b")
        )
        is_cross_component = expr("b.root = largest OR b.root < a.root")
        pairs = probes.join(targets, ["list", "tile"])
        return _distinct_pairs(
            pairs.filter(
                is_cross_component & self._can_overlap() & self._sketches_agree()
            )
        )

    def _can_overlap(self) -> Column:
        return self._enough("least(a.rest, b.rest)", "a.size + b.size")

    def _enough(self, overlap: str, total_size: str) -> Column:
        """Check the overlap required for Jaccard similarity t: t / (1 + t) of the summed sizes."""
        num, denom = self.threshold.as_integer_ratio()
        return expr(f"{overlap} * {denom + num} >= ({total_size}) * {num}")

    def _sketches_agree(self) -> Column:
        """Check a lower bound on the symmetric difference against the threshold. Each unique
        shingle and each differing sketch bit implies a shingle that is in only one set.
        """
        num, denom = self.threshold.as_integer_ratio()
        hamming = " + ".join(
            f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS)
        )
        min_difference = f"(a.unique + b.unique + {hamming})"
        return expr(
            f"{min_difference} * {denom + num} <= (a.size + b.size) * {denom - num}"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs (a, b) by exact Jaccard similarity on the actual words."""
        width, threshold = self.width, self.threshold

        @arrow_udf("boolean")
        def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(2)(partial(shingles_of, width=width))

            def is_similar(left: set, right: set) -> bool:
                overlap = len(left & right)
                return overlap >= math.ceil(
                    threshold * (len(left) + len(right) - overlap)
                )

            shingle_sets = (
                map(get_shingles, iter_utf8_bytes(side))
                for side in (left_texts, right_texts)
            )
            return pa.array(map(is_similar, *shingle_sets), pa.bool_())

        texts = self.sets.select("node", "packed")
        return (
            pairs.join(texts.toDF("a", "first"), "a")
            .join(texts.toDF("b", "second"), "b")
            .filter(is_similar_udf("first", "second"))
            .select("a", "b")
        )

    def _stored(self, rows: DataFrame, label: str) -> DataFrame:
        return materialize(rows, label, self.folder)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("a.node AS a", "b.node AS b").filter("a != b").distinct()


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, used to identify exact duplicates."""
    return unhex(F.left(sha2(null_to_empty("text"), 256), lit(32))).alias("digest")

"""Detect benchmark contamination in a corpus using a broadcast hash set of word n-grams (windows).

The corpus is never shuffled: each task hashes its own windows, looks them up, and verifies every
hash match against the benchmark text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.hashing import (
    HashedWords,
    hash_windows,
    hash_words,
    chunk_texts,
    iter_utf8_bytes,
)
from bilanlake.llm.intervals import Interval, merge_intervals, outside
from bilanlake.llm.partitioning import unique_column_name
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BENCHMARK_BYTES = 16 << 20

# A word consists of ASCII letters, digits and any non-ASCII bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(bytes([code])) else 0x20 for code in range(256)
).lower()

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
    }
)


class WindowSet(NamedTuple):
    """Index of benchmark windows, sorted by hash, with a single-hash Bloom filter."""

    hashes: np.ndarray
    starts: np.ndarray  # word offset of each window
    present: np.ndarray  # Bloom filter, indexed by the leading bits of a hash
    shift: np.uint64
    text: bytes  # all normalized words, each preceded by a space
    blanks: np.ndarray
    ids: list[str | None]
    bounds: np.ndarray  # word offset of each item
    widths: np.ndarray  # window width of each item, in words

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, bytes]], width: int) -> "WindowSet":
        """Build the index from (item_id, text) pairs."""
        texts = [
            b" ".join(text.translate(_NORMALIZATION_TABLE).split()) for _, text in items
        ]
        text = b" ".join([b"", *filter(None, texts), b""])
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20).astype(
            np.int32
        )
        word_hashes, bounds = hash_words(texts)
        widths = np.minimum(np.diff(bounds), width)

        hashes = np.zeros(len(word_hashes), np.uint64)
        is_start = np.zeros(len(word_hashes), bool)
        for start, end, item_width in zip(bounds, bounds[1:], np.maximum(widths, 1)):
            hashes[start : end - item_width + 1] = hash_windows(
                word_hashes[start:end], item_width
            )
            is_start[start : end - item_width + 1] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        starts = starts[np.argsort(hashes[starts])]

        bits = len(starts).bit_length() + 3
        present = np.zeros(1 << bits, bool)
        shift = np.uint64(64 - bits)
        present[hashes[starts] >> shift] = True
        ids = [item_id for item_id, _ in items]
        return cls(
            hashes[starts],
            starts,
            present,
            shift,
            text,
            space_offsets,
            ids,
            bounds,
            widths,
        )

    def suspects(self, hashed: HashedWords) -> dict[int, list[tuple[int, int, int]]]:
        """Map each text's index to its unverified hash matches, as (word offset, width, row)."""
        word_hashes, bounds = hashed
        candidates = defaultdict(list)
        for width in set(self.widths.tolist()) - {0}:
            hashes = hash_windows(word_hashes, width)
            starts = np.flatnonzero(self.present[hashes >> self.shift])
            rows = np.searchsorted(self.hashes, hashes[starts]) % len(self.hashes)
            text_idxs = np.searchsorted(bounds, starts, "right") - 1
            is_hit = (self.hashes[rows] == hashes[starts]) & (
                starts + width <= bounds[text_idxs + 1]
            )
            hits = np.column_stack([text_idxs, starts - bounds[text_idxs], rows])[
                is_hit
            ]
            for text_idx, start, row in hits.tolist():
                candidates[text_idx].append((start, width, row))
        return candidates

    def items_with(self, window: bytes, row: int) -> Iterator[str | None]:
        """Yield the ids of items containing ``window``, checking entries with ``row``'s hash."""
        for start in self.starts[
            row : np.searchsorted(self.hashes, self.hashes[row], "right")
        ]:
            item = np.searchsorted(self.bounds, start, "right") - 1
            if (
                self.text[
                    self.blanks[start] + 1 : self.blanks[start + self.widths[item]]
                ]
                == window
            ):
                yield self.ids[item]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add n_words, n_hit, hit_spans, items and contaminated, given a benchmark (item_id, text).

    Words are runs of letters and digits, with A to Z lowercased. A window is ``width`` consecutive
    words of an item, or the whole item if it is shorter. ``hit_spans`` holds the merged word ranges
    covered by matching windows (zero-based, end exclusive). ``items`` holds the sorted, distinct
    ids of the matched items, as strings. A document is contaminated if it has at least one match
    and the matches cover at least ``min_hit_percent`` percent of its words.

    Null and empty texts have no words, in either input. An item with a null id still matches but
    is omitted from ``items``. Rows are processed independently, and output columns overwrite input
    columns of the same name. The benchmark size is computed first; a large benchmark is broadcast
    in shards of about ``max_benchmark_bytes``, with one pass over the corpus per shard.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = math.ceil(
        (items.agg(F.sum(row_bytes)).first()[0] or 1) / max_benchmark_bytes
    )
    item_shard = pmod(xxhash64("item_id", "text"), lit(n_shards))

    findings_col = unique_column_name(docs, "findings")
    findings = col(findings_col)
    scanned = docs.withColumn(
        findings_col, lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
    )
    for shard in range(n_shards):
        if shard:
            scanned = materialize(scanned, "contamination")
        shard_items = items.where(item_shard == shard).distinct().collect()
        windows = WindowSet.of(
            [(item_id, bytes(text)) for item_id, text in shard_items], width
        )
        scan_udf = _make_scan_udf(
            docs.sparkSession.sparkContext.broadcast(tuple(windows))
        )
        scanned = scanned.withColumn(
            findings_col, scan_udf(null_to_empty("text"), findings)
        )

    zero = lit(0).cast("long")
    n_hit = aggregate(
        findings.spans, zero, lambda total, span: total + span.end - span.start
    )
    output_columns = {
        "n_words": findings.n_words,
        "n_hit": n_hit,
        "hit_spans": findings.spans,
        "items": findings["items"],
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_hit_percent * findings.n_words),
    }
    return scanned.withColumns(output_columns).drop(findings_col)


def remove_spans(text: Column, hit_spans: Column) -> Column:
    """Remove each span, from the start of its first word to the end of its last. Preserve nulls."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes | None:
            if not text_spans:
                return None
            words = [word.span() for word in _WORD.finditer(data)]
            return outside(
                data,
                [(words[s["start"]][0], words[s["end"] - 1][1]) for s in text_spans],
            )

        return pa.array(
            map(remove_from_text, iter_utf8_bytes(texts), spans.to_pylist()),
            pa.binary(),
        ).view(pa.string())

    return coalesce(remove_spans_udf(when(size(hit_spans) > 0, text), hit_spans), text)


def _make_scan_udf(broadcast_windows: Broadcast) -> Callable[[Column, Column], Column]:
    """Build a UDF that scans texts and merges in the findings from earlier shards. It is marked
    nondeterministic only to stop a filter on its result from evaluating it twice."""

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        windows = WindowSet(*broadcast_windows.value)
        normalized = (
            text.translate(_NORMALIZATION_TABLE) for text in iter_utf8_bytes(texts)
        )
        findings = (
            result
            for chunk in chunk_texts(normalized)
            for result in _scan(chunk, windows)
        )
        return pa.array(
            map(_merge_findings, findings, earlier.to_pylist()), _FINDINGS_TYPE
        )

    return scan.asNondeterministic()


def _scan(
    texts: list[bytes], windows: WindowSet
) -> Iterator[tuple[int, list[Interval], set]]:
    hashed = hash_words(texts)
    candidates = windows.suspects(hashed)
    for text_idx, n_words in enumerate(np.diff(hashed.bounds).tolist()):
        words = texts[text_idx].split() if text_idx in candidates else []
        spans, items_by_window = [], {}
        for start, width, row in candidates.get(text_idx, ()):
            window = b" ".join(words[start : start + width])
            if window not in items_by_window:
                items_by_window[window] = set(windows.items_with(window, row))
            if items_by_window[window]:
                spans.append((start, start + width))
        yield n_words, spans, set().union(*items_by_window.values()) - {None}


def _merge_findings(
    found: tuple[int, Iterable[Interval], set], earlier: dict | None
) -> tuple:
    n_words, spans, items = found
    if earlier:
        spans = [*spans, *((span["start"], span["end"]) for span in earlier["spans"])]
        items = items.union(earlier["items"])
    return n_words, merge_intervals(spans), sorted(items)

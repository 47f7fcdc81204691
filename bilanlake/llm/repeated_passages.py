"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

Document batches are added to a leveled index of sparse suffix arrays, which reports suffixes with
the same fixed-length prefix (``head``). Only these candidate matches have their surrounding text
fetched and verified byte by byte.

``remove_repeated_passages`` runs the full pipeline. For incremental processing, persist the index
between runs with ``open_index``, ``index_batch`` and ``remove_indexed_passages``.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.hashing import chunk_texts, iter_utf8_bytes
from bilanlake.llm.intervals import merge_intervals, outside
from bilanlake.llm.partitioning import (
    broadcast_or_salted_join,
    skew_join_aggregate,
    choose_partition_count,
)
from bilanlake.llm.suffix_index import SuffixIndex
from bilanlake.llm.suffixes import (
    SampledSuffixes,
    sample_suffixes,
    sort_depth_bytes,
    window_equivalence_classes,
)
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import materialize, shared_folder

register_pickle_by_value(__name__)

MIN_BYTES = 400
BATCHES = 4
SUFFIXES_PER_BUCKET = 1_000_000
MAX_GROUP_SIZE = 4096

_MIN_GROUP_SIZE = 256
_CHUNK_ROWS = 512


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return one row per document with doc_id, n_bytes, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it belongs to a substring of ``min_bytes`` bytes that also occurs at
    another position in any document. All occurrences are removed, including the first. Spans are
    maximal half-open ranges of UTF-8 byte offsets and may split a multi-byte character.

    Null text is treated as empty. Every row counts as a document, even with a null or duplicate
    id, so duplicate rows count as repeated text. Other columns are dropped. ``batches`` and
    ``max_group`` affect only how the work is partitioned, not the result.
    """
    texts = _encode_keyed_texts(docs)
    total_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    batch_id_col = pmod(xxhash64("doc"), lit(batches))
    with shared_folder(docs.sparkSession).scratch_child("suffix-index") as folder:
        with open_index(folder, total_bytes, min_bytes) as index:
            for batch_id in range(batches):
                index.add(
                    str(batch_id),
                    _build_sorted_runs(
                        texts.filter(batch_id_col == batch_id), min_bytes
                    ),
                )
            matches = _deduplicate_matches(index.matches())
    return _remove_verified_repeats(texts, texts, matches, min_bytes, max_group)


def open_index(
    folder: Location, expected_bytes: int, min_bytes: int = MIN_BYTES
) -> SuffixIndex:
    """Open the index in ``folder``, or create one with enough buckets for a corpus of
    ``expected_bytes``. Use the result as a context manager."""
    expected_suffixes = (
        2 * expected_bytes // (min_bytes - sort_depth_bytes(min_bytes) + 2)
    )
    return SuffixIndex(
        folder,
        min_bytes,
        choose_partition_count(folder.spark, expected_suffixes, SUFFIXES_PER_BUCKET),
    )


def index_batch(index: SuffixIndex, batch_name: str, docs: DataFrame) -> None:
    """Add documents (doc_id, text) to the index without reading previously indexed text.

    Idempotent per batch name: an indexed batch is skipped, so a rerun never matches it to itself.
    """
    index.add(
        batch_name, _build_sorted_runs(_encode_keyed_texts(docs), index.contents.length)
    )


def remove_indexed_passages(
    index: SuffixIndex,
    docs: DataFrame,
    corpus: DataFrame,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return the rows of ``remove_repeated_passages(corpus)`` for ``docs``, such as a new batch.

    ``corpus`` must contain all indexed documents, including ``docs``. Only matches involving
    ``docs`` are verified.
    """
    texts = _encode_keyed_texts(docs)
    all_matches = index.matches().withColumn("doc", col("place.doc"))
    head_hashes = (
        skew_join_aggregate(all_matches, texts.select("doc").distinct(), "doc")
        .select("route")
        .distinct()
    )
    matches = _deduplicate_matches(
        skew_join_aggregate(all_matches, head_hashes, "route")
    )
    return _remove_verified_repeats(
        texts, _encode_keyed_texts(corpus), matches, index.contents.length, max_group
    )


def _encode_keyed_texts(docs: DataFrame) -> DataFrame:
    """Encode texts as bytes, keyed by id and content hash to distinguish texts that share an id."""
    data = null_to_empty("text").cast("binary")
    doc_key = struct("doc_id", xxhash64(data).alias("variant"))
    return docs.select(doc_key.alias("doc"), data.alias("data"))


def _remove_verified_repeats(
    texts: DataFrame,
    corpus: DataFrame,
    matches: DataFrame,
    min_bytes: int,
    max_group: int,
) -> DataFrame:
    """Verify candidate matches against the corpus and remove the repeated spans from ``texts``."""
    matches = _with_salt_counts(matches, max_group)
    unsalted_contexts = _fetch_match_contexts(corpus, matches.filter("salts = 1"))
    salted_contexts = _fetch_match_contexts(corpus, matches.filter("salts > 1"))
    spans = (
        unsalted_contexts.mapInArrow(
            partial(_compare_windows, min_bytes), _span_schema(texts)
        )
        .unionByName(_find_repeats_in_salted_groups(salted_contexts, min_bytes))
        .unionByName(_self_repeat_spans(matches))
        .groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    schema = f"{_doc_field_ddl(texts)}, n_bytes long, spans array<struct<start:long,end:long>>"
    return (
        skew_join_aggregate(texts, spans, "doc", "left")
        .mapInArrow(_remove_spans, f"{schema}, kept binary")
        .select("doc.doc_id", "n_bytes", "spans", "kept")
    )


def _build_sorted_runs(texts: DataFrame, length: int) -> DataFrame:
    schema = (
        f"head binary, place struct<{_doc_field_ddl(texts)}, offset long, before int, after int,"
        " echo long>, leads boolean, shared boolean"
    )
    return texts.mapInArrow(partial(_sort_suffixes, length), schema)


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return one match per (doc, offset) with before, after, echo and route. The index may report
    a suffix more than once, or split its windows across two rows."""
    max_exprs = (
        F.max(name).alias(name) for name in ("before", "after", "echo", "route")
    )
    positions = matches.select("route", "place.*")
    return materialize(
        positions.groupBy("doc", "offset").agg(*max_exprs), "suffix-matches"
    )


def _with_salt_counts(matches: DataFrame, max_group: int) -> DataFrame:
    """Add each head's salt count, chosen so that no group exceeds one task's share of the rows."""
    rows_per_task = matches.count() // choose_partition_count(matches.sparkSession)
    limit = min(max_group, max(rows_per_task // 2, _MIN_GROUP_SIZE))
    salt_counts = matches.groupBy("route").agg(ceil(count("*") / limit).alias("salts"))
    skewed_keys = materialize(salt_counts.filter("salts > 1"), "crowded-heads")
    return broadcast_or_salted_join(
        matches, skewed_keys, "route", ["doc", "offset"]
    ).fillna(1, "salts")


def _fetch_match_contexts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Fetch the bytes around each match, partitioned and sorted by group."""
    group_key = xxhash64("route", pmod(xxhash64("doc", "offset"), "salts")).alias(
        "group"
    )
    requests = collect_list(struct(group_key, "offset", "before", "after")).alias(
        "wanted"
    )
    schema = (
        f"{_doc_field_ddl(texts)}, group long, start long, before int, context binary"
    )
    return (
        skew_join_aggregate(texts, matches.groupBy("doc").agg(requests), "doc")
        .mapInArrow(_slice_contexts, schema)
        .repartition("group")
        .sortWithinPartitions("group")
    )


def _find_repeats_in_salted_groups(contexts: DataFrame, length: int) -> DataFrame:
    """Find repeats within each salted group, then across groups using 128-bit fingerprints of
    their distinct windows. Each group emits a given fingerprint at most once."""
    schema = f"{_span_schema(contexts)}, fingerprint binary"
    is_verified = isnull("fingerprint")
    fingerprint_window = Window.partitionBy(
        "fingerprint", when(is_verified, col("doc"))
    )
    return (
        contexts.mapInArrow(partial(_compare_and_fingerprint, length), schema)
        .withColumn("parts", count("*").over(fingerprint_window))
        .filter(is_verified | (col("parts") > 1))
        .select("doc", "start", "end")
    )


def _self_repeat_spans(matches: DataFrame) -> DataFrame:
    return matches.filter("echo > 0").selectExpr(
        "doc", "offset - before AS start", "offset + after + echo AS end"
    )


def _doc_field_ddl(df: DataFrame) -> str:
    return f"doc {df.schema['doc'].dataType.simpleString()}"


def _span_schema(df: DataFrame) -> str:
    return f"{_doc_field_ddl(df)}, start long, end long"


def _sort_suffixes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted run of sampled suffixes for each Arrow batch."""
    for batch in batches:
        blocks, row_offset = [], 0
        for texts in chunk_texts(iter_utf8_bytes(batch["data"])):
            blocks += [
                block._replace(text=block.text + row_offset)
                for block in sample_suffixes(texts, length)
            ]
            row_offset += len(texts)
        if not blocks:
            continue
        order = np.argsort(np.concatenate([block.head for block in blocks]))
        run = SampledSuffixes(
            *(np.concatenate(column)[order] for column in zip(*blocks))
        )
        is_first = np.append(True, run.head[1:] != run.head[:-1])
        position_columns = {
            "doc": batch["doc"].take(run.text),
            "offset": run.offset,
            "before": run.before.astype(np.int32),
            "after": run.after.astype(np.int32),
            "echo": run.echo,
        }
        yield pa.record_batch(
            {
                "head": pa.array(run.head, pa.binary(run.head.itemsize)).cast(
                    pa.binary()
                ),
                "place": pa.record_batch(position_columns).to_struct_array(),
                "leads": is_first,
                "shared": ~(is_first & np.roll(is_first, -1)) | (run.echo > 0),
            }
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _CHUNK_ROWS)
            for start in range(0, len(batch), _CHUNK_ROWS)
        )


def _chunk_by_bytes(
    batch: pa.RecordBatch, strings: Iterator[bytes]
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield rows with their corresponding strings, chunked by the strings' size in bytes."""
    row_offset = 0
    for chunk in chunk_texts(strings):
        yield batch.slice(row_offset, len(chunk)), chunk
        row_offset += len(chunk)


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (rows without ``data``, texts) chunks, with fewer rows per chunk for longer texts."""
    for batch in _slice_batches(batches):
        yield from _chunk_by_bytes(
            batch.drop_columns("data"), iter_utf8_bytes(batch["data"])
        )


def _slice_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract contexts from at most two copies of a row, enough to prove a repeat in all copies."""
    copy_counts = Counter()
    for batch, texts in _iter_text_chunks(batches):
        keep_mask = []
        for doc_key in map(repr, batch["doc"].to_pylist()):
            copy_counts[doc_key] += 1
            keep_mask.append(copy_counts[doc_key] <= 2)
        batch, texts = batch.filter(keep_mask), list(compress(texts, keep_mask))

        requests = batch["wanted"].flatten()
        doc_indices = batch["wanted"].value_parent_indices().to_numpy()
        offset, before, after = (
            requests.field(name).to_numpy() for name in ("offset", "before", "after")
        )
        slices = zip(
            doc_indices.tolist(), (offset - before).tolist(), (offset + after).tolist()
        )
        positions = pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "group": requests.field("group"),
                "start": offset - before,
                "before": before,
            }
        )
        # Contexts overlap, so their total size can be several times that of the source text.
        for rows, contexts in _chunk_by_bytes(
            positions, (texts[i][start:end] for i, start, end in slices)
        ):
            yield rows.append_column("context", pa.array(contexts, pa.binary()))


def _chunk_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group into small chunks without splitting any group."""
    pending: list[pa.RecordBatch] = []
    for batch in _slice_batches(batches):
        groups = batch["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start or (
            pending and pending[-1]["group"][-1].as_py() != groups[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


class _ContextWindows:
    """Sliding windows over a chunk of contexts, grouped by identical content."""

    def __init__(self, chunk: pa.RecordBatch, length: int):
        self.docs, self.length = chunk["doc"], length
        self.contexts = chunk["context"].to_pylist()
        self.owner, self.at, class_ids = window_equivalence_classes(
            self.contexts, chunk["before"].to_numpy(), length
        )
        self.start = chunk["start"].to_numpy()[self.owner] + self.at
        order = np.argsort(class_ids)
        is_class_start = np.append(True, np.diff(class_ids[order]) != 0)
        self.distinct = order[is_class_start]
        self.repeated = np.sort(order[~(is_class_start & np.roll(is_class_start, -1))])

    def repeated_spans(self) -> pa.RecordBatch:
        """Merge the windows duplicated within this chunk into contiguous spans."""
        context_indices = self.owner[self.repeated]
        starts = self.start[self.repeated]
        is_span_start = (np.diff(context_indices, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) > self.length
        )
        ends = starts[np.roll(is_span_start, -1)] + self.length
        return pa.record_batch(
            {
                "doc": self.docs.take(context_indices[is_span_start]),
                "start": starts[is_span_start],
                "end": ends,
            }
        )

    def fingerprints(self) -> pa.RecordBatch:
        """Return one span and fingerprint per distinct window."""
        context_indices = self.owner[self.distinct]
        starts = self.start[self.distinct]
        digests = [
            xxhash.xxh3_128_digest(self.contexts[i][offset : offset + self.length])
            for i, offset in zip(
                context_indices.tolist(), self.at[self.distinct].tolist()
            )
        ]
        spans = {
            "doc": self.docs.take(context_indices),
            "start": starts,
            "end": starts + self.length,
        }
        return pa.record_batch({**spans, "fingerprint": pa.array(digests, pa.binary())})


def _compare_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _ContextWindows(chunk, length).repeated_spans()
        for chunk in _chunk_by_group(batches)
    )


def _compare_and_fingerprint(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_group(batches):
        windows = _ContextWindows(chunk, length)
        spans = windows.repeated_spans()
        yield spans.append_column("fingerprint", pa.nulls(len(spans), pa.binary()))
        yield windows.fingerprints()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch, texts in _iter_text_chunks(batches):
        merged_spans = [
            merge_intervals((span["start"], span["end"]) for span in spans or ())
            for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(merged_spans, pa.list_(span_type)),
                "kept": pa.array(map(outside, texts, merged_spans), pa.binary()),
            }
        )

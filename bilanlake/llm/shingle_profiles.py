"""Compute each distinct text's shingle set size and rarest shingles for a set similarity join.

Texts are compressed and hash-partitioned into blocks of bounded size. Each block counts its
shingles locally, sends the compressed counts to shards for aggregation, and receives corpus-wide
frequencies. This shuffles about three bytes per shingle, in one row per (block, shard) pair that
shares a shingle. A shard stores only distinct shingles, regardless of how often they occur.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from bilanlake.llm.hashing import (
    hash_windows,
    hash_words,
    chunk_texts,
    mix64,
    iter_utf8_bytes,
)
from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 6 << 20
MAX_TASKS = 100_000
SKETCH_WORDS = 4

_HALF_WORD_BITS = np.uint64(32)
_MESSAGE_SCHEMA = "asker int, shard int, content binary"
_PROFILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
        "list_entries": pa.float64(),
        "subset_entries": pa.float64(),
        "packed": pa.binary(),
    }
)


def profile_texts(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``digest`` in texts (digest, text) with its shingle set ``size``.

    The other columns are null if a text has too many unique shingles to match any other text at
    ``threshold``. Otherwise:

    - ``unique`` counts the shingles found in no other text, which sort first by frequency;
    - ``prefix`` holds the next rarest shingles, enough to include two shared with any match;
    - ``sketch`` is a bitmap in which each non-unique shingle flips one bit;
    - ``list_entries`` and ``subset_entries`` estimate the total posting list size for the prefix
      shingles and for their pairs, respectively;
    - ``packed`` is the lowercased, compressed text.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, width, num_blocks)

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_profiles(block, responses, width, num_blocks, threshold)

    def repartition_evenly(column: str, df: DataFrame) -> DataFrame:
        return df.repartitionById(min(num_blocks, MAX_TASKS), column)

    compressed_texts = (
        texts.select("digest", "text")
        .mapInArrow(_pack_distinct_texts, "digest binary, packed binary")
        .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)).cast("int"))
    )
    texts_by_block = (
        repartition_evenly("block", compressed_texts)
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    responses = (
        repartition_evenly(
            "shard", texts_by_block.applyInArrow(build_requests, _MESSAGE_SCHEMA)
        )
        .withColumn("counted", explode(lit([False, True])))
        .sortWithinPartitions("shard", "counted")
        .mapInArrow(_answer_count_requests, _MESSAGE_SCHEMA)
    )
    cogrouped = texts_by_block.cogroup(
        repartition_evenly("asker", responses).groupBy("asker")
    )
    return cogrouped.applyInArrow(build_profiles, from_arrow_schema(_PROFILE_SCHEMA))


def shingles_of(packed: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the shingle set of a compressed text as unhashed word tuples."""
    words = zstandard.decompress(packed).split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _pack_distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within each task, then lowercase and compress them."""
    compressor = zstandard.ZstdCompressor(level=1)
    seen = set()
    for batch in batches:
        new_texts = {}
        for digest, text in zip(
            batch["digest"].to_pylist(), iter_utf8_bytes(batch["text"])
        ):
            if digest not in seen:
                seen.add(digest)
                new_texts[digest] = compressor.compress(text.lower())
        columns = [
            pa.array(values, pa.binary())
            for values in (new_texts.keys(), new_texts.values())
        ]
        yield pa.record_batch(columns, names=["digest", "packed"])


def _hash_shingle_sets(packed: Sequence[bytes], width: int) -> list[np.ndarray]:
    shingle_sets = []
    for texts in chunk_texts(map(zstandard.ZstdDecompressor().decompress, packed)):
        word_hashes, bounds = hash_words(texts)
        window_hashes = mix64(hash_windows(word_hashes, width))
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= width:
                shingles = np.sort(window_hashes[start : end - width + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    mix64(hash_windows(word_hashes[start:end], max(end - start, 1)))
                )
    return shingle_sets


def _frequency_keys(shingle_sets: list[np.ndarray], num_shards: int) -> np.ndarray:
    """Build a key for each shingle from its shard id and 32 hash bits. Collisions inflate
    frequencies, but consistently across all texts, so no matching pair is missed."""
    shingles = np.concatenate(shingle_sets)
    return (shingles >> _HALF_WORD_BITS) % np.uint64(
        num_shards
    ) << _HALF_WORD_BITS | shingles.astype(np.uint32)


def _build_count_requests(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    """Build one request per shard with the block's delta-encoded distinct keys and their document
    counts, transposed into byte planes and compressed."""
    shingle_sets = _hash_shingle_sets(block["packed"].to_pylist(), width)
    keys, counts = np.unique(
        _frequency_keys(shingle_sets, num_shards), return_counts=True
    )
    shard_starts = np.flatnonzero(
        np.diff((keys >> _HALF_WORD_BITS).astype(int), prepend=-1)
    )
    entries = np.column_stack([keys.astype(np.uint32), counts.astype(np.uint32)])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = []
    for shard_entries in np.split(entries, shard_starts)[1:]:
        shard_entries[1:, 0] = np.diff(shard_entries[:, 0])
        payloads.append(compress(shard_entries.view(np.uint8).T.tobytes()))
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": (keys[shard_starts] >> _HALF_WORD_BITS).astype(np.int32),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _decode_count_requests(
    requests: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode requests into concatenated keys and counts, plus each request's end offset."""
    decoded = [
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint32)
        for planes in map(
            zstandard.ZstdDecompressor().decompress, requests["content"].to_pylist()
        )
    ]
    return (
        np.concatenate(
            [np.cumsum(entries[:, 0], dtype=np.uint32) for entries in decoded]
        ),
        np.concatenate([entries[:, 1] for entries in decoded]),
        np.cumsum([len(entries) for entries in decoded]),
    )


def _answer_count_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each requested key's frequency grade, ``round(2 * log2(count))``; 0 means unique.

    Each shard's requests are streamed twice: first to aggregate counts, then to emit responses.
    """
    for _, shard_batches in groupby(
        _split_batches_by_phase(batches), lambda batch: batch["shard"][0].as_py()
    ):
        shard_keys = np.empty(0, np.uint32)
        totals = np.empty(0)
        for batch in shard_batches:
            keys, counts, ends = _decode_count_requests(batch)
            if not batch["counted"][0].as_py():
                shard_keys, key_indices = np.unique(
                    np.append(shard_keys, keys), return_inverse=True
                )
                totals = np.bincount(key_indices, np.append(totals, counts))
                continue
            grades = np.round(
                2 * np.log2(totals[np.searchsorted(shard_keys, keys)])
            ).astype(np.uint8)
            payloads = pa.array(
                [chunk.tobytes() for chunk in np.split(grades, ends[:-1])], pa.binary()
            )
            yield batch.select(["asker", "shard"]).append_column("content", payloads)


def _split_batches_by_phase(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``counted`` changes, which includes every shard boundary."""
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(batch["counted"].to_numpy(zero_copy_only=False))) + 1
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _build_block_profiles(
    block: pa.Table,
    responses: pa.Table,
    width: int,
    num_shards: int,
    threshold: Fraction,
) -> pa.Table:
    digests = block["digest"].to_pylist()
    packed = block["packed"].to_pylist()
    shingle_sets = _hash_shingle_sets(packed, width)
    grades_in_key_order = b"".join(responses.sort_by("shard")["content"].to_pylist())
    _, key_indices = np.unique(
        _frequency_keys(shingle_sets, num_shards), return_inverse=True
    )
    grades = np.frombuffer(grades_in_key_order, np.uint8)[key_indices]

    grades_per_text = np.split(
        grades, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    )
    rows = map(
        partial(_build_profile_row, threshold),
        digests,
        packed,
        shingle_sets,
        grades_per_text,
    )
    return pa.Table.from_pylist(list(rows), _PROFILE_SCHEMA)


def _build_profile_row(
    threshold: Fraction,
    digest: bytes,
    packed: bytes,
    shingles: np.ndarray,
    grades: np.ndarray,
) -> dict:
    size = len(shingles)
    num_unique = len(grades) - int(np.count_nonzero(grades))
    max_unmatched = size - math.ceil(threshold * size)
    if not size or num_unique > max_unmatched:
        return {"digest": digest, "size": size}

    prefix_indices = np.argsort(grades, kind="stable")[num_unique : max_unmatched + 2]
    num_bits = SKETCH_WORDS * 64
    flip_counts = np.bincount(
        (shingles[grades > 0] % np.uint64(num_bits)).astype(int), minlength=num_bits
    )
    # Equally frequent shingles in a text usually come from the same passage, so assume their
    # pairs have that frequency too. All other pairs are assumed to be rare.
    grade_counts = np.bincount(grades[prefix_indices])
    frequencies = 2.0 ** (np.arange(len(grade_counts)) / 2)
    return {
        "digest": digest,
        "size": size,
        "unique": num_unique,
        "prefix": shingles[prefix_indices].view(np.int64),
        "sketch": np.packbits(flip_counts & 1).view(np.int64),
        "list_entries": grade_counts @ frequencies,
        "subset_entries": (grade_counts * (grade_counts - 1) / 2) @ frequencies,
        "packed": packed,
    }

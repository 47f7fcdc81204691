"""Tests for repeated passage removal, checked against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from bilanlake.llm.hashing import CHUNK_BYTES
from bilanlake.llm.queries import passage_removal
from bilanlake.llm.repeated_passages import (
    _slice_contexts,
    _remove_spans,
    index_batch,
    open_index,
    remove_indexed_passages,
    remove_repeated_passages,
)
from bilanlake.llm.suffix_index import SuffixIndex
from bilanlake.sources.location import Location
from tests.llm.corpora import (
    collect_by_id,
    physical_plan,
    prose,
    read_table_rows,
    make_documents,
)


def brute_force_repeated_passages(rows, length):
    """Yield each document's ID, size in bytes, repeated spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(data):
        return (hash(data[i : i + length]) for i in range(len(data) - length + 1))

    counts = Counter(
        window_hash for _, data in encoded for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed[offset : offset + length] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        yield doc_id, len(data), tuple(zip(bounds[::2], bounds[1::2])), remaining


def counted(result):
    return Counter(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in result.collect()
    )


def assert_matches_brute_force(docs, rows, length, **options):
    actual = counted(remove_repeated_passages(docs, length, **options))
    assert actual == Counter(brute_force_repeated_passages(rows, length))


def make_suffixes(spark, *heads):
    rows = [(str(head).encode(), head, True, False) for head in heads]
    return spark.createDataFrame(
        rows, "head binary, place long, leads boolean, shared boolean"
    )


def long_text(seed):
    """Return deterministic random bytes for a synthetic long document."""
    return random.Random(seed).randbytes(CHUNK_BYTES * 2 // 3)


def test_edge_cases_match_brute_force(spark):
    passage = prose(0, 200).replace("é", "e")
    samples = [None, "", "short", "short", f"A{passage[:400]}B", f"C{passage[:400]}D"]
    samples += [f"E{passage[500:899]}F", f"G{passage[500:899]}H"]
    samples += [passage[900:1100], passage[1100:1300], passage[900:1300]]
    samples += [
        "z" * 400,
        "y" * 401,
        "\0" * 1000,
        "ab" * 100_000,
        "😀" * 101,
        prose(1, 70) * 2,
    ]
    samples += [f"{prose(2, 30_000)} {prose(3, 90)} {prose(4, 30_000)}", prose(3, 90)]
    rows = [
        *enumerate(samples),
        *[(50, prose(5))] * 3,
        (50, prose(6)),
        (None, prose(7)),
    ]
    docs = make_documents(spark, rows).withColumns({"doc": lit(1), "data": lit(2)})
    assert_matches_brute_force(docs, rows, 400)


@pytest.mark.parametrize("length, batches, max_group", [(24, 1, 4096), (40, 3, 2)])
def test_overlapping_fragments_match_brute_force(spark, length, batches, max_group):
    rng = random.Random(length)
    source = "".join(rng.choices(["a", "b", "\0", "é", "ab" * 9], k=1500))

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * length)] + rng.choice(
            ["", "a", "x"]
        )

    rows = [
        (i, "".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for i in range(150)
    ]
    assert_matches_brute_force(
        make_documents(spark, rows), rows, length, batches=batches, max_group=max_group
    )


def test_slice_contexts_yields_bounded_chunks_for_long_documents():
    doc_ids = [0, 1, 1, 2, 1, 3]
    offsets = range(300, len(long_text(0)) - 400, 100)
    contexts = [
        {"group": pos, "offset": pos, "before": 300, "after": 400} for pos in offsets
    ]
    rows = [
        {"doc": doc, "data": long_text(doc), "wanted": contexts[doc:]}
        for doc in doc_ids
    ]
    chunks = list(_slice_contexts([pa.RecordBatch.from_pylist(rows)]))
    assert [tuple(row.values()) for chunk in chunks for row in chunk.to_pylist()] == [
        (row["doc"], pos, pos - 300, 300, row["data"][pos - 300 : pos + 400])
        for row in rows[:4] + rows[5:]
        for pos in offsets[row["doc"] :]
    ]
    assert max(chunk.nbytes for chunk in chunks) < 2 * CHUNK_BYTES


def test_remove_spans_yields_bounded_chunks_for_long_documents():
    rows = [
        {"doc": doc, "data": long_text(doc), "spans": [{"start": 0, "end": 400 + doc}]}
        for doc in range(7)
    ]
    chunks = list(_remove_spans([pa.RecordBatch.from_pylist(rows)]))
    actual = [
        (row["doc"], row["kept"]) for chunk in chunks for row in chunk.to_pylist()
    ]
    assert actual == [(doc, long_text(doc)[400 + doc :]) for doc in range(7)]
    assert max(chunk.nbytes for chunk in chunks) < 2 * CHUNK_BYTES


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, []), batches=2).isEmpty()


def test_sample_corpus(spark, sample_dir):
    actual = collect_by_id(passage_removal(spark, sample_dir))
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    for doc_id, size, spans, remaining in brute_force_repeated_passages(rows, 400):
        digest = hashlib.sha256(remaining).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            digest,
        )


def test_incremental_run_appends_batch_to_persisted_index(spark, tmp_path):
    folder = Location(spark, tmp_path / "Noël's index")
    unique = prose("a")
    repeated = prose("b")
    existing = [
        (1, f"{prose(1)} {unique}"),
        (2, f"{repeated} {prose(2)}"),
        (3, repeated),
        (4, None),
    ]
    new = [
        (5, f"{unique} {prose(5)} {repeated}"),
        (None, prose(6)),
        (7, prose(7) * 2),
        (8, ""),
    ]
    with open_index(folder, expected_bytes=0) as index:
        index_batch(index, "monday", make_documents(spark, existing))
    with open_index(folder, expected_bytes=10**12) as index:
        for _ in range(2):
            index_batch(index, "tuesday", make_documents(spark, new))
        result = remove_indexed_passages(
            index, make_documents(spark, new), make_documents(spark, existing + new)
        )
    assert counted(result) == Counter(
        list(brute_force_repeated_passages(existing + new, 400))[4:]
    )
    with pytest.raises(ValueError, match="400 bytes"):
        open_index(folder, 0, min_bytes=100)


def test_failed_batch_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    folder = Location(spark, tmp_path)
    with SuffixIndex(folder, 400, buckets=2) as index, pytest.raises(ZeroDivisionError):
        index.add("first", make_suffixes(spark, 1, 2))
        monkeypatch.setattr(index, "_merge_scan", lambda *_: 1 / 0)
        index.add("second", make_suffixes(spark, 2, 3))
    with SuffixIndex(folder, 400, buckets=2) as index:
        index.add("second", make_suffixes(spark, 2, 3))
        assert [row.place for row in index.matches().collect()] == [2, 2]
        assert len(index.superseded()) == 1


def test_match_file_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    with SuffixIndex(Location(spark, tmp_path), 400, buckets=8) as index:
        for name in ("first", "second"):
            index.add(name, make_suffixes(spark, *range(100)))
        assert sorted(row.place for row in index.matches().collect()) == sorted(
            [*range(100)] * 2
        )
        assert len(index.matches().inputFiles()) == 2
        monkeypatch.setattr("bilanlake.llm.suffix_index.SUFFIXES_PER_FILE", 40)
        index.add("third", make_suffixes(spark, *range(100)))
        assert len(index.matches().inputFiles()) == 2 + 3


def test_levels_merge_geometrically_and_are_scanned_without_a_shuffle(spark, tmp_path):
    folder = Location(spark, tmp_path)
    with SuffixIndex(folder, 400, buckets=2) as index:
        for batch_id in range(4):
            index.add(str(batch_id), make_suffixes(spark, batch_id, 10 + batch_id))
        assert index.matches().isEmpty()
        index.add("last", make_suffixes(spark, 1, 20))
    with SuffixIndex(folder, 400, buckets=2) as index:
        assert [row.place for row in index.matches().collect()] == [1, 1]
        assert list(index.contents.levels.values()) == [8, 2]
        older_df, newer_df = map(index.suffixes, index.contents.levels)
        assert "Exchange" not in physical_plan(
            older_df.join(newer_df.hint("merge"), "head")
        )
    assert not index.superseded() and not spark.catalog.listTables(
        pattern="suffix_level_*"
    )

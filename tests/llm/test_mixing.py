"""Tests for data mixing: per-source targets, proportional scheduling and block packing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from bilanlake.llm import mixing, partitioning
from tests.llm.corpora import prose, runs_python

SCHEMA = "doc_id long, text string, source string"

# The sources have 10, 300, 20 and 270 words, with weights 1, 2, 3 and 1 respectively.
ROWS = [
    (1, prose(1, 10), "B"),
    *((10 + i, f" {prose(i, 20)}\n{prose(-i, 10)}\n", "a") for i in range(10)),
    *[(2, prose(2, 10), "é")] * 2,
    (None, prose(3, 270), None),
    (4, None, "a"),
    (5, "", "a"),
]


def run_mixing(docs_df):
    corpus = mixing.build_corpus(docs_df, carry=["text"])
    targets_df = mixing.source_targets(corpus, mixing.assign_cyclic_weights(corpus))
    return corpus, targets_df, mixing.schedule_mix(corpus, targets_df, block_words=16)


@pytest.fixture(scope="module")
def mixed(spark):
    colliding_columns = {name: lit(0) for name in ("row", "size", "key", "target")}
    return run_mixing(
        spark.createDataFrame(ROWS, SCHEMA).withColumns(colliding_columns)
    )


@pytest.fixture(scope="module")
def pieces(mixed):
    corpus, _, schedule_df = mixed
    return mixing.with_text(corpus, schedule_df).orderBy("slot", "position").collect()


def test_redistributes_excess_and_meets_targets_exactly(mixed):
    result_df = mixing.count_sampled_words(*mixed)
    rows = result_df.collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.taken <= 3 * row.size
    assert len(rows) == len(ROWS) and not runs_python(result_df)
    expected_targets = {"B": 30, "a": 340, "é": 60, None: 170}
    assert sampled_words == {row.source: row.target for row in rows} == expected_targets


def test_blocks_are_full_and_single_source(pieces):
    pieces_by_slot = defaultdict(list)
    for piece in pieces:
        assert piece.position == sum(
            previous.n_words for previous in pieces_by_slot[piece.slot]
        )
        assert len(piece.text.split()) == piece.n_words
        pieces_by_slot[piece.slot].append(piece)
    sizes_by_source = defaultdict(list)
    for block in pieces_by_slot.values():
        (source,) = {piece.source for piece in block}
        sizes_by_source[source].append(sum(piece.n_words for piece in block))
    assert all(set(sizes[:-1]) == {16} for sizes in sizes_by_source.values())


def test_pieces_of_one_epoch_reconstruct_original_text(pieces):
    for doc_id, text, _ in ROWS[1:11]:
        assert (
            "".join(p.text for p in pieces if (p.doc_id, p.epoch) == (doc_id, 0))
            == text
        )
    doc_order = list(
        dict.fromkeys(piece.doc_id for piece in pieces if piece.source == "a")
    )
    assert doc_order != sorted(doc_order)


def test_mix_is_deterministic_regardless_of_partitioning(spark, pieces, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "SLICE_ROWS", 1)
    corpus, _, schedule_df = run_mixing(
        spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(3)
    )
    assert (
        mixing.with_text(corpus, schedule_df).orderBy("slot", "position").collect()
        == pieces
    )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {"a": 1000, "b": 1, "c": 333, "d": 1666}
    block_counts_df = spark.createDataFrame(
        block_counts.items(), "key string, blocks long"
    )
    seen = Counter()
    for slot in mixing.assign_source_slots(block_counts_df).orderBy("slot").collect():
        assert slot.block == seen[slot.key]
        seen[slot.key] += 1
        assert all(
            abs(seen[key] - seen.total() * block_counts[key] / 3000) < 5
            for key in block_counts
        )
    assert seen == block_counts


def test_zero_null_or_missing_weight_gives_zero_target(spark, mixed):
    weight_rows = [("a", 1.0), ("B", 0.0), (None, None)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    targets = (
        mixing.source_targets(mixed[0], weights_df).select("source", "target").collect()
    )
    assert dict(targets) == {"a": 600, "B": 0, "é": 0, None: 0}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result_df = mixing.count_sampled_words(
        *run_mixing(spark.createDataFrame(rows, SCHEMA))
    )
    assert result_df.collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)

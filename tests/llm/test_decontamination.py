"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from bilanlake.llm.decontamination import WindowSet, find_contamination, remove_spans
from tests.llm.corpora import collect_by_id, physical_plan, prose, make_documents

ITEMS = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def search(text, items, width):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 400])
def test_matches_brute_force_in_single_and_multiple_passes(spark, max_bytes):
    rng = random.Random(5)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", "c" * 9], k=rng.randint(min_words, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0"]) for word in words
        )

    items = [(item_id, generate_text(3, 9)) for item_id in range(30)]
    items += [
        (5, generate_text(4, 4)),
        (None, "7 7 7"),
        (31, None),
        (32, "?!"),
        (100, items[2][1]),
    ]
    samples = [None, "", *(generate_text(0, 60) for _ in range(300))]
    result_df = find_contamination(
        make_documents(spark, enumerate(samples)),
        spark.createDataFrame(items, ITEMS),
        width=5,
        max_benchmark_bytes=max_bytes,
    )
    rows = collect_by_id(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    )
    assert [rows[i][1:] for i in range(len(samples))] == [
        search(t, items, 5) for t in samples
    ]


def test_flags_five_percent_overlap_and_removes_spans(spark):
    item_text = prose(1, 13)
    samples = [
        f"{prose(2, count)} «, {item_text}! end" for count in (245, 246, 200_000)
    ] + [None]
    benchmark_df = spark.createDataFrame([(1, item_text)], ITEMS)
    result_df = find_contamination(
        make_documents(spark, enumerate(samples)), benchmark_df
    )
    assert "Exchange" not in physical_plan(result_df)
    rows = collect_by_id(
        result_df.withColumn("clean", remove_spans(col("text"), col("hit_spans")))
    )
    assert [rows[i].contaminated for i in range(4)] == [True, False, False, False]
    assert [rows[i].clean for i in range(4)] == [
        t and t.replace(item_text, "") for t in samples
    ]


def test_candidate_match_is_verified_against_exact_words():
    windows = WindowSet.of([("q", b"One, two")], width=13)
    assert list(windows.items_with(b"one two", 0)) == ["q"]
    assert list(windows.items_with(b"one too", 0)) == []


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")] * 2, ITEMS)
    docs_df = make_documents(spark, [(None, "a b")] * 2).withColumns(
        {"findings": lit(0), "items": lit(0)}
    )
    actual = (
        find_contamination(docs_df, benchmark_df).select("findings", "items").collect()
    )
    assert actual == [(0, ["1"])] * 2
    assert find_contamination(docs_df, benchmark_df.limit(0)).first().n_hit == 0
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()

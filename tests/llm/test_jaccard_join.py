"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import Row
from pyspark.sql.functions import lit, md5, unhex

from bilanlake.llm import jaccard_join, shingle_profiles
from bilanlake.llm.components import connected_components
from bilanlake.llm.hashing import hash_words
from bilanlake.llm.jaccard_join import (
    choose_size_boundary,
    keep_one_per_group,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpora import prose, make_documents


def brute_force_jaccard_join(samples, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[i : i + width]) for i in starts} - {()}

    def is_similar(left, right):
        return left & right and len(left & right) >= Fraction(str(threshold)) * len(
            left | right
        )

    shingle_sets = list(map(get_shingles, samples))
    pairs = combinations(range(len(shingle_sets)), 2)
    return shingle_sets, [
        (i, j) for i, j in pairs if is_similar(shingle_sets[i], shingle_sets[j])
    ]


def components_of(shingle_sets, edges):
    roots = list(range(len(shingle_sets)))
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = [low if root == high else root for root in roots]
    return [(i, len(shingles), roots[i]) for i, shingles in enumerate(shingle_sets)]


def generate_near_duplicates(count):
    """Generate near-duplicates over a small vocabulary by applying a few edits to earlier texts."""
    rng = random.Random(11)
    vocabulary = prose(0, 12).split()
    word_lists = [
        rng.choices(vocabulary, k=size) for size in (1, 2, 3, 5, 12, 20, 40, 80, 150)
    ]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        word_lists.append(words)
    rng.shuffle(word_lists)
    return [rng.choice([" ", "\n"]).join(words) for words in word_lists]


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(3, 0.9, None), (3, 0.8, 0), (2, 0.8, 20), (1, 0.5, 1000)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 5)
    samples = generate_near_duplicates(60 if width == 1 else 400)
    samples += [
        None,
        "",
        " ",
        " ",
        "Up É",
        "uP\tÉ",
        "up é",
        prose(1, 40_000),
        prose(1, 39_000),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(samples)), width, threshold, boundary
    )
    actual = sorted(groups_df.select("doc_id", "n_shingles", "component_id").collect())
    assert actual == components_of(*brute_force_jaccard_join(samples, width, threshold))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    samples = list(dict.fromkeys(generate_near_duplicates(300)))
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, enumerate(samples)), 3, 0.8, boundary=30
    )
    id_by_digest = {bytes(digest): doc_id for doc_id, digest in members_df.collect()}
    actual = [
        tuple(sorted(id_by_digest[bytes(digest)] for digest in pair))
        for pair in pairs_df.collect()
    ]
    assert sorted(actual) == brute_force_jaccard_join(samples, 3, 0.8)[1]


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._Join._verified
    pair_counts = []

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard_join._Join, "_verified", count_and_verify)
    similar = [f"{prose(0, 200)} {prose(i, 3)}" for i in range(1, 1001)]
    below_threshold = [f"{prose(0, 200)} {prose(i, 60)}" for i in range(1001, 1501)]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(similar + below_threshold + similar[:1] * 1000))
    )
    group_sizes = Counter(row.component_id for row in groups_df.collect())
    assert group_sizes == {0: 2000} | dict.fromkeys(range(1000, 1500), 1)
    assert sum(pair_counts) < 2 * len(similar)


def test_common_shingle_is_emitted_once_per_block_and_summed_across_batches():
    def build_request_batch(block, counted):
        packed = [
            zstandard.compress(f"common own{block}.{i}".encode()) for i in range(512)
        ]
        requests = shingle_profiles._build_count_requests(
            pa.table({"block": [block] * 512, "packed": packed}), 1, 1
        )
        return requests.append_column("counted", [[counted]]).to_batches()[0]

    batches = (
        build_request_batch(block, counted)
        for counted in (False, True)
        for block in range(8)
    )
    bucket_counts = [
        Counter(response["content"][0].as_py())
        for response in shingle_profiles._answer_count_requests(batches)
    ]
    # The common word appears in 8 * 512 = 2 ** 12 texts.
    assert bucket_counts == [{0: 512, 24: 1}] * 8


def test_profiles_are_independent_of_block_size_and_task_count(spark, monkeypatch):
    samples = generate_near_duplicates(100)
    docs_df = make_documents(spark, enumerate(samples * 3)).withColumn(
        "digest", unhex(md5("text"))
    )

    def collect_profiles():
        return sorted(
            shingle_profiles.profile_texts(docs_df, 50_000, 3, Fraction(4, 5)).collect()
        )

    baseline = collect_profiles()
    monkeypatch.setattr(shingle_profiles, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(shingle_profiles, "MAX_TASKS", 3)
    assert len(baseline) == len(set(samples)) and collect_profiles() == baseline


def test_deduplicates_to_one_row_per_group(spark):
    # Sharing 80 of 100 shingles exactly meets the threshold; 79 falls below it.
    rows = [
        (5, prose(1, 104)),
        (3, prose(1, 84)),
        (6, prose(2, 104)),
        (7, prose(2, 83)),
    ]
    rows += [
        (8, prose(3)),
        (8, prose(3)),
        (None, prose(3)),
        (8, prose(4)),
        (None, prose(5)),
    ]
    rows += [(1, None), (2, None)]
    docs_df = make_documents(spark, rows).withColumns(
        {n: lit(0) for n in ("place", "digest", "identity")}
    )
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[i] for i in (1, 2, 3, 4, 7, 8, 9, 10)]
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_chooses_lowest_cost_size_boundary():
    size_class = Row("smallest", "largest", "light", "heavy")
    classes = [
        size_class(1, 4, 10, 900),
        size_class(20, 25, 50, 80),
        size_class(30, 99, 5000, 70),
    ]
    # Boundary 20 costs 10 + 80 + 70. Boundary 30 costs 10 + 50 + 70, plus 80 if sizes 25 and 30 can match.
    assert choose_size_boundary(classes, Fraction(1)) == 30
    assert choose_size_boundary(classes, Fraction(4, 5)) == 20
    assert choose_size_boundary(classes[:1], Fraction(4, 5)) == 6


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 200)),
        (50, 50),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    star_roots = dict.fromkeys([*range(101, 200), 900], 100)
    assert dict(roots) == dict.fromkeys(range(1, 40), 0) | star_roots


def test_distinct_words_have_distinct_hashes():
    words = [
        b"a" * size + suffix
        for size in range(70)
        for suffix in (b"b", b"\0", b"\0\0", b"\x1f")
    ]
    hashes, offsets = hash_words([b" ".join(words), b"", b"\t\x0b\r\n".join(words)])
    assert offsets.tolist() == [0, 280, 280, 560]
    assert len(set(hashes)) == 280 and (hashes[:280] == hashes[280:]).all()

"""Tests for quality rules: exact counts, exact binomial bounds and risk-controlled cutoffs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from bilanlake.llm.quality_rules import (
    RiskBudget,
    calibrate_cutoffs,
    judge,
    measure,
    binomial_critical_value,
)
from bilanlake.llm.queries import quality_verdicts
from tests.llm.corpora import (
    collect_by_id,
    prose,
    runs_python,
    read_table_rows,
    make_documents,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS = "doc_id long, quality int"


def compute_expected_counts(text):
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def labelled(spark, rows):
    """Build metrics and labels DataFrames from (lang, symbols per 1000 characters, quality) rows."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, n_symbols long, quality int"
    )
    counts = {"word_chars": 1000, "n_words": 200, "n_lines": 10, "base_failed": False}
    counts |= dict.fromkeys(["n_capitals", "n_dup_lines", "n_repeat_words"], 0)
    metrics_df = df.coalesce(2).withColumns(
        {name: lit(value) for name, value in counts.items()}
    )
    return metrics_df.drop("quality"), metrics_df.select("doc_id", "quality")


def test_counts_match_reference_on_edge_cases(spark):
    samples = [
        None,
        "",
        " \n\t\n",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
    ]
    samples += [
        "x\n\nx\n \n \nx\r\nx",
        "é\u00a0😀 <#>\x0b|\x1c\u2028",
        prose(1, 49),
        prose(1, 50),
    ]
    samples += [
        f"{prose(2, 25)} {prose(3, 50)} {prose(2, 25)}",
        "ho " * 30_000,
        prose(4, 50_000),
    ]
    metrics = collect_by_id(measure(make_documents(spark, enumerate(samples))))
    for doc_id, text in enumerate(samples):
        assert tuple(
            metrics[doc_id][name] for name in COUNTS
        ) == compute_expected_counts(text), doc_id


def test_sample_corpus_counts_and_filter_accuracy(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    verdicts = collect_by_id(result_df)
    for doc in read_table_rows(sample_dir, "documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in COUNTS
        ) == compute_expected_counts(doc["text"])
    label_matches = Counter(
        verdicts[label["doc_id"]].kept == label["quality"]
        for label in read_table_rows(sample_dir, "labels")
        if not verdicts[label["doc_id"]].base_failed
    )
    assert label_matches[True] >= 0.99 * label_matches.total()
    assert not any(row.kept and row.base_failed for row in verdicts.values())


def test_binomial_bound_is_exact(spark):
    rate, alpha = Fraction(1, 40), Fraction(1, 400)
    trials_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 236, 237, 500, 3000)], "n long"
    )
    for n, critical_value in trials_df.select(
        "n", binomial_critical_value(col("n"), 0.025, 0.0025)
    ).collect():
        pmf = (comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20 + 1))
        assert critical_value == sum(cdf <= alpha for cdf in accumulate(pmf)) - 1


def test_cutoff_respects_risk_budget_even_if_stricter_is_more_accurate(spark):
    rows = [("en", n_symbols, 1) for n_symbols in range(1000)]
    rows += [("en", 500 + n_symbols % 500, 0) for n_symbols in range(5000)]
    (cutoff,) = calibrate_cutoffs(*labelled(spark, rows)).collect()
    # P(Binomial(1000, 0.025) <= 14) = 0.0116, below the per-rule level of 0.05 / 4 rules = 0.0125.
    assert (cutoff.rule, cutoff.good_rejected, cutoff.cutoff) == ("symbols", 14, 0.985)


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark):
    rows = [("en", 0, 1)] * 400 + [("en", 100, 0)] * 20
    rows += [(None, 200, 1)] * 400 + [(None, 400, 0)] * 20
    rows += [("fr", 10, 1)] * 150 + [("de", 20, 1)] * 150 + [("de", 40, 0)] * 5
    rows += [("en", 50, None), ("en", 51, None), ("fr", 31, None), ("it", 999, None)]
    metrics_df, labels_df = labelled(spark, rows)
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df.union(labels_df))
    assert {
        row.stratum: (row.cutoff, row.pooled, row.n_good)
        for row in cutoffs_df.collect()
    } == {
        "en": (0.05, False, 400),
        None: (0.3, False, 400),
        "fr": (0.03, True, 300),
        "de": (0.03, True, 300),
    }
    verdicts = collect_by_id(judge(metrics_df, cutoffs_df))
    expected = [bool(quality) for _, _, quality in rows[:-4]] + [
        True,
        False,
        False,
        True,
    ]
    assert [verdicts[doc_id].kept for doc_id in range(len(rows))] == expected


def test_too_few_labels_yield_no_cutoffs(spark):
    assert calibrate_cutoffs(
        *labelled(spark, [("en", 0, 1)] * 30 + [("en", 900, 0)] * 30)
    ).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, prose(1)), (1, prose(1)), (None, prose(2))]])
def test_handles_empty_input_duplicates_and_column_collisions(spark, rows):
    extra_columns = {
        name: lit("mine") for name in ("lang", "words", "Lines", "limits", "kept")
    }
    metrics_df = measure(make_documents(spark, rows).withColumns(extra_columns))
    verdicts_df = judge(
        metrics_df,
        calibrate_cutoffs(metrics_df, spark.createDataFrame([(None, 1)], LABELS)),
    )
    actual = verdicts_df.select("words", "Lines", "limits", "kept").collect()
    assert actual == [("mine", "mine", "mine", True)] * len(rows)
    assert not runs_python(verdicts_df)


def test_risk_budget_rejects_zero_false_rejection_rate():
    with pytest.raises(ValueError):
        RiskBudget(false_rejection=0)

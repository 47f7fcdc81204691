"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Two base rules are fixed. The cutoffs of the others are chosen per stratum from labelled documents,
following Learn then Test (Angelopoulos et al., 2021). The rules and their grid of cutoffs are set
before any label is seen, so all labels serve as the holdout. Only built-in functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from bilanlake.llm.expressions import WORD, let, matches, null_to_empty
from bilanlake.llm.partitioning import (
    unique_column_name,
    broadcast_or_salted_join,
    skew_join_aggregate,
)
from bilanlake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each calibrated rule limits a share: its part and its whole.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
GRID_STEPS = 1000


@dataclass(frozen=True)
class RiskBudget:
    """With probability ``confidence``, in all strata at once, the calibrated rules together reject
    at most ``false_rejection`` of the good documents that pass the base rules."""

    false_rejection: float = 0.1
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read, and ``base_failed``.

    Words are separated by ASCII white space. Only lines with a word count. A null or empty text
    has all counts 0 and fails. Texts are read whole, each row is measured on its own, and input
    columns named like a result are replaced.
    """
    text = null_to_empty("text")
    words = unique_column_name(docs, "words")
    lines = unique_column_name(docs, "lines")
    parts = {
        words: matches(text, WORD),
        lines: F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    }

    def characters(pattern: str) -> Column:
        return length(array_join(matches(text, pattern), ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters(r"[#*$%&|<>]+"),
        "n_capitals": characters(r"\p{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col(words)),
    }
    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        docs.withColumns(parts)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", too_short | repetitive)
        .drop(words, lines)
    )


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Choose cutoffs from ``labels`` (doc_id, quality): one row per stratum and rule in force.

    A cutoff is certified if the exact binomial test refutes that it rejects more than the rule's
    equal part of the risk. Along a rule's grid the tests are nested, so they form a fixed sequence;
    across rules and strata they are Bonferroni-corrected. Of the certified cutoffs, the one with
    the fewest labelled errors is taken, the mildest on a tie, and none if none does any good.

    Strata with too few good labels to certify anything are ``pooled``: the guarantee holds for
    them as a whole. Null is a stratum like any other. Labels with a null or without a document
    are ignored, a repeated row counts once, and a document labelled both ways counts as good.
    """
    verdicts = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    passing = measured.filter(~col("base_failed")).select(
        "doc_id", _stratum_key(stratum).alias("key"), _quantize_shares().alias("steps")
    )
    holdout = skew_join_aggregate(passing, verdicts, "doc_id").distinct()
    histogram = materialize(
        holdout.select("key", "good", inline("steps"))
        .groupBy("key", "rule", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad")),
        "rule-histogram",
    )

    rate = risk.false_rejection / len(RULES)
    level = (1 - risk.confidence) / max(
        histogram.select("key", "rule").distinct().count(), 1
    )
    too_few = F.sum("good").over(Window.partitionBy("key", "rule")) < math.log(
        level, 1 - rate
    )
    grouped = histogram.withColumn(
        "group", struct(when(~too_few, col("key")).alias("own"))
    )
    chosen = _select_certified_cutoffs(
        grouped.groupBy("group", "rule", "step").agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")
        ),
        rate,
        level,
    )
    return chosen.join(grouped.select("key", "group").distinct(), "group").select(
        col("key.stratum"),
        "rule",
        (col("cutoff") / GRID_STEPS).alias("cutoff"),
        isnull("group.own").alias("pooled"),
        "n_good",
        "good_rejected",
        "bad_rejected",
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``failed_rules``, the calibrated rules whose cutoff a row exceeds, and ``kept``.

    A share equal to its cutoff passes. A stratum without cutoffs has only the base rules.
    """
    key = unique_column_name(measured, "stratum_key")
    limits = unique_column_name(measured, "limits")
    entry = struct("rule", F.round(col("cutoff") * GRID_STEPS))
    per_stratum = cutoffs.groupBy(_stratum_key("stratum").alias(key)).agg(
        map_from_entries(collect_list(entry)).alias(limits)
    )
    joined = broadcast_or_salted_join(
        measured.withColumn(key, _stratum_key(stratum)),
        materialize(per_stratum, "cutoffs"),
        key,
        spread_by=["doc_id"],
    )
    failed = F.filter(
        _quantize_shares(), lambda one: one.step > try_element_at(limits, one.rule)
    )
    return (
        joined.withColumn("failed_rules", failed.rule)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(key, limits)
    )


def binomial_critical_value(trials: Column, rate: float, level: float) -> Column:
    """The largest k with P(Binomial(trials, rate) <= k) <= level, or -1. Summed in logarithms."""

    def state(most: Column, term: Column, tail: Column) -> Column:
        return struct(
            most.cast("long").alias("most"), term.alias("term"), tail.alias("tail")
        )

    def advance(so_far: Column, k: Column) -> Column:
        term = so_far.term + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return state(
            when(so_far.tail <= math.log(level), k).otherwise(so_far.most),
            term,
            term + log1p(exp(so_far.tail - term)),
        )

    none = trials * math.log1p(-rate)
    up_to_mean = sequence(lit(0), floor(trials * rate))
    return aggregate(up_to_mean, state(lit(-1), none, none), advance).most


def _select_certified_cutoffs(
    histogram: DataFrame, rate: float, level: float
) -> DataFrame:
    """Each window holds at most one row per step of the grid."""
    rule = Window.partitionBy("group", "rule")
    mildest_first = rule.orderBy(desc("step"))
    allowances = (
        histogram.groupBy("group", "rule")
        .agg(F.sum("good").alias("n_good"))
        .withColumn("allowed", binomial_critical_value(col("n_good"), rate, level))
    )
    # All cutoffs between two observed steps reject the same labels; take the one in the middle.
    next_lower = lead("step").over(mildest_first)
    candidates = histogram.select(
        "group",
        "rule",
        floor((col("step") + next_lower) / 2).alias("cutoff"),
        F.sum("good").over(mildest_first).alias("good_rejected"),
        F.sum("bad").over(mildest_first).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - col("good_rejected")
    return (
        candidates.join(allowances, ["group", "rule"])
        .filter(
            isnotnull("cutoff") & (col("good_rejected") <= col("allowed")) & (gain > 0)
        )
        .withColumn(
            "place", row_number().over(rule.orderBy(gain.desc(), desc("cutoff")))
        )
        .filter("place = 1")
    )


def _stratum_key(stratum: str) -> Column:
    """Structs are equal even if their field is null."""
    return struct(col(stratum).alias("stratum"))


def _quantize_shares() -> Column:
    """Each rule's share, rounded up to the grid."""

    def step(part: str, whole: str) -> Column:
        return ceil(col(part) * GRID_STEPS / greatest(whole, lit(1))).alias("step")

    return array(
        *(struct(lit(rule).alias("rule"), step(*RULES[rule])) for rule in RULES)
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Hashes show that most texts repeat no triple; the others' triples are sorted and compared."""
    count = size(words) - 2
    starts = sequence(lit(0), count - 1)

    def triple(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def repeated_starts(ordered: Column) -> Column:
        def like_a_neighbour(one: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (one.triple == before.triple) | (one.triple == after.triple)

        return sort_array(F.filter(ordered, like_a_neighbour).start)

    def covered(found: Column) -> Column:
        news = transform(found, lambda at, i: least(at - get(found, i - 1), lit(3)))
        return aggregate(news, lit(0), lambda total, new: total + new)

    hashes = transform(starts, lambda at: xxhash64(*triple(at)))
    triples = transform(
        starts,
        lambda at: struct(
            concat_ws(" ", *triple(at)).alias("triple"), at.alias("start")
        ),
    )
    return (
        when(count < 2, 0)
        .when(size(array_distinct(hashes)) == count, 0)
        .otherwise(let(let(sort_array(triples), repeated_starts), covered))
    )

"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. Slot ``i`` of the mix is assigned to the source whose
cumulative weight interval contains the ``i``-th van der Corput point, and a source's ``r``-th slot
holds its ``r``-th block. Any contiguous range of slots therefore matches the target proportions to
within a few blocks.

Only built-in Spark functions are used. Unpartitioned windows process one row per source; documents
and slots are numbered in slices, so no task holds an entire source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bilanlake.llm.expressions import WORD, let, matches, null_to_empty
from bilanlake.llm.partitioning import broadcast_or_salted_join, choose_partition_count
from bilanlake.sources.scratch import materialize

BLOCK_WORDS = 2048
MAX_EPOCHS = 3
SLICE_ROWS = 500_000

_WORD_WITH_SPACE = rf"\G[\x20\x09-\x0D]*+{WORD}[\x20\x09-\x0D]*"


class Corpus(NamedTuple):
    """Materialized documents and their per-source statistics.

    ``documents`` has columns (row, key, size, doc); ``sources`` has (key, source, source_size,
    n_docs). The caller's columns are nested in the ``doc`` struct to avoid name collisions.
    """

    documents: DataFrame
    sources: DataFrame


def build_corpus(docs: DataFrame, carry: Sequence[str] = ()) -> Corpus:
    """Count words per document and source, keeping doc_id and the columns in ``carry``.

    Null or empty text has size 0. A null source is treated as its own source. Each row is a
    separate document, even if its ID is null or duplicated.
    """
    documents = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            _source_key(),
            regexp_count(null_to_empty("text"), lit(WORD)).cast("long").alias("size"),
            struct("doc_id", *carry).alias("doc"),
        ),
        "sized-documents",
    )
    sources = documents.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    return Corpus(documents, sources.withColumn("source", col("key.source")))


def assign_cyclic_weights(
    corpus: Corpus, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), repeating ``cycle`` over sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit([float(weight) for weight in cycle])
    return corpus.sources.select(
        "source", weights[source_index % len(cycle)].alias("weight")
    )


def source_targets(
    corpus: Corpus, weights: DataFrame, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Return each source with its ``target``, a weighted share of the corpus word count.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Sources without a positive weight get a target of 0. Multiple weights for a source are summed.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    weight = col("weight").cast("double")
    cap = when(weight.isNotNull(), col("source_size") * max_epochs)

    # Water-filling: sources reach their cap in order of cap / weight. Assuming the first k are
    # capped gives the rest a candidate level (words per unit weight); the true level is the maximum.
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(cap / weight, "key")
    capped_words = F.sum(cap).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum(weight).over(saturation_window) - weight
    level = try_divide(
        F.sum("source_size").over(global_window) - coalesce(capped_words, lit(0)),
        F.sum(weight).over(global_window) - capped_weight,
    )
    target = least(cap, weight * F.max("level").over(global_window))
    targets = (
        corpus.sources.join(source_weights, "key", "left")
        .withColumn("level", level)
        .withColumn("target", coalesce(target, lit(0.0)))
    )
    return materialize(targets.drop("level"), "source-targets")


def schedule_mix(
    corpus: Corpus, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """Return the mix schedule: one row per document chunk, to be read in (slot, position) order.

    A chunk covers ``n_words`` words of document ``row``, starting at ``first_word``, in one
    ``epoch``. Each source contributes exactly its target, rounded to whole words; only its last
    block can be partial. The order depends only on IDs and the seed, so it is deterministic
    regardless of input partitioning.
    """
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    chunks = _split_into_blocks(corpus.documents, quotas, block_words, seed)
    slots = assign_source_slots(
        quotas.select("key", _ceil_div("quota", block_words).alias("blocks"))
    )
    return chunks.join(slots, ["key", "block"]).select(
        "slot", "position", "row", "epoch", "first_word", "n_words"
    )


def assign_source_slots(block_counts: DataFrame) -> DataFrame:
    """Assign slots (slot, key, block) to sources (key, blocks) using the van der Corput sequence.

    The first 2^k points cover each multiple of 2^-k once, so a source whose interval spans
    ``blocks`` such steps gets exactly that many slots. Points beyond the last interval are unused.
    """
    spark = block_counts.sparkSession
    n_blocks, n_sources = block_counts.agg(
        zeroifnull(F.sum("blocks")), count("*")
    ).first()
    bits = max(n_blocks - 1, 1).bit_length()
    stride = max((1 << bits) // choose_partition_count(spark, 1 << bits, SLICE_ROWS), 1)
    # Binned range join: bins are no wider than the average source interval, so each point
    # joins to about two candidate sources.
    bin_width = min(stride, max(n_blocks // max(n_sources, 1), 1))

    bit_reversed = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = spark.range(1 << bits).toDF("slot").withColumn("point", bit_reversed)
    bins = sequence(
        expr(f"(high - blocks) div {bin_width}"), expr(f"(high - 1) div {bin_width}")
    )
    intervals = block_counts.withColumn(
        "high", F.sum("blocks").over(Window.orderBy("key"))
    )
    assignments = (
        points.withColumn("cell", expr(f"point div {bin_width}"))
        .join(
            materialize(intervals.withColumn("cell", explode(bins)), "intervals"),
            "cell",
        )
        .filter("point >= high - blocks AND point < high")
        .select(
            "slot",
            "key",
            expr(f"slot div {stride}").alias("slice"),
            lit(1).alias("size"),
        )
    )
    return _with_start_offset(assignments, ["slot"]).select(
        "slot", "key", col("start").alias("block")
    )


def count_sampled_words(
    corpus: Corpus, targets: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return each document's size and sampled word count, with its source's size and target."""
    sampled_counts = chunks.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = corpus.documents.join(sampled_counts, "row", "left")
    return broadcast_or_salted_join(
        documents, targets, "key", spread_by=["row"]
    ).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def with_text(corpus: Corpus, chunks: DataFrame) -> DataFrame:
    """Attach doc_id, source and text to each chunk.

    The corpus must be built with ``text`` in ``carry``. Whitespace is preserved, so concatenating
    a document's chunks from one epoch reconstructs it.
    """
    fields = ["slot", "position", "epoch", "first_word", "n_words"]
    chunks_by_doc = chunks.groupBy("row").agg(
        collect_list(struct(*fields)).alias("pieces")
    )

    def slice_words(words: Column) -> Column:
        def attach_text(chunk: Column) -> Column:
            chunk_words = F.slice(
                words, (chunk.first_word + 1).cast("int"), chunk.n_words.cast("int")
            )
            return chunk.withField("text", array_join(chunk_words, ""))

        return transform("pieces", attach_text)

    text = col("doc.text")
    text_chunks = when(
        forall("pieces", lambda chunk: chunk.n_words == col("size")),
        transform("pieces", lambda chunk: chunk.withField("text", text)),
    ).otherwise(let(matches(text, _WORD_WITH_SPACE), slice_words))
    return corpus.documents.join(chunks_by_doc, "row").select(
        "doc.doc_id", "key.source", inline(text_chunks)
    )


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    max_docs = quotas.agg(F.max("n_docs")).first()[0] or 0
    bits = choose_partition_count(
        documents.sparkSession, max_docs, SLICE_ROWS
    ).bit_length()
    docs_with_quota = broadcast_or_salted_join(
        documents.filter("size > 0").select("row", "key", "size", "doc.doc_id"),
        quotas.select(
            "key", "quota", _ceil_div("quota", "source_size").alias("epochs")
        ),
        "key",
        spread_by=["row"],
    )
    shuffled = (
        docs_with_quota.withColumn(
            "epoch", explode(sequence(lit(0), col("epochs") - 1))
        )
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "size", "epoch"))
        .withColumn("slice", shiftleft("epoch", bits) + shiftright("draw", 64 - bits))
    )
    blocks = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    block_start = col("block") * block_words
    chunk_start = greatest("start", block_start)
    return (
        _with_start_offset(shuffled, ["draw", "doc_id", "size", "row"])
        .filter("start < quota")
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .withColumn("block", explode(blocks))
        .select(
            "key",
            "block",
            "row",
            "epoch",
            (chunk_start - block_start).alias("position"),
            (chunk_start - col("start")).alias("first_word"),
            (least("stop", block_start + block_words) - chunk_start).alias("n_words"),
        )
    )


def _with_start_offset(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per key, by slice then ``order_by``."""
    key_window = Window.partitionBy("key").orderBy("slice")
    offsets = (
        rows.groupBy("key", "slice")
        .agg(F.sum("size").alias("total"))
        .select(
            "key",
            "slice",
            (F.sum("total").over(key_window) - col("total")).alias("offset"),
        )
    )
    slice_window = Window.partitionBy("key", "slice").orderBy(*order_by)
    start = col("offset") + F.sum("size").over(slice_window) - col("size")
    return rows.join(offsets, ["key", "slice"]).withColumn("start", start)


def _source_key() -> Column:
    """Build a null-safe join key. Structs compare equal even when their field is null."""
    return struct("source").alias("key")


def _ceil_div(numerator: str, denominator: str | int) -> Column:
    return expr(f"({numerator} + {denominator} - 1) div {denominator}")

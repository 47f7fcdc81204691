"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
auxiliary tables ``labels`` and ``benchmark``. All but the last return the columns of ``docs``.
The first stage drops null and empty texts; if passed directly to a later stage, they go through
the filters unchanged and add nothing to the mix. The second stage deduplicates rows. Empty input
produces empty output, and extra columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from bilanlake.llm import mixing, quality_rules
from bilanlake.llm.decontamination import find_contamination
from bilanlake.llm.jaccard_join import keep_one_per_group
from bilanlake.llm.personal_data import find_personal_data, masked
from bilanlake.sources.datasets import read_table
from bilanlake.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the cutoffs calibrated for their language."""
    metrics_df = quality_rules.measure(
        _select_with_row_struct(docs, "doc_id", "lang", "text")
    ).drop("text")
    metrics_df = materialize(metrics_df, "measured")
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, read_table(spark, sf_dir, "labels")
    )
    return quality_rules.judge(metrics_df, cutoffs).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    flagged_df = find_contamination(
        _select_with_row_struct(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``."""
    spans_df = find_personal_data(_select_with_row_struct(docs, "text"))
    masked_df = spans_df.select("row", masked(col("text"), col("spans")).alias("text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_masked = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(is_masked, length).otherwise(col("row.n_chars"))
        )
    return masked_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, one row per document chunk, with source weights cycling 1, 2, 3.

    The chunks that share a ``slot``, ordered by ``position``, form one training block.
    """
    corpus = mixing.build_corpus(docs, carry=["text"])
    targets = mixing.source_targets(corpus, mixing.assign_cyclic_weights(corpus))
    return mixing.with_text(corpus, mixing.schedule_mix(corpus, targets))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full ``row``, nested to avoid collisions with operator output."""
    return docs.select(*columns, struct("*").alias("row"))

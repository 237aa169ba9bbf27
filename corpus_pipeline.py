"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra columns with arbitrary names. Null texts are treated as empty and
null ids are allowed. Duplicate rows are removed during deduplication (the second stage), and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.frames import read_corpus_table, materialize
from tremorlake.llm.near_duplicates import drop_near_duplicates
from tremorlake.llm.packing import pack_documents
from tremorlake.llm.queries import GOOD_SCORE, fit_and_score_quality, with_checksums
from tremorlake.llm.secret_scan import REDACTION_MARKER, redact_secrets
from tremorlake.operators.skew import repartition_if_small


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    docs = repartition_if_small(docs)
    return docs.filter(fit_and_score_quality(spark, docs, sf_dir) >= GOOD_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(repartition_if_small(docs))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with any benchmark item in ``sf_dir``."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and, if the ``n_chars`` column exists, recompute it for the redacted texts."""
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    redacted_df = redact_secrets(repartition_if_small(docs))
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into pieces of 2048-token sequences that each match the corpus's source mixture."""
    return with_checksums(pack_documents(repartition_if_small(docs), 2048))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

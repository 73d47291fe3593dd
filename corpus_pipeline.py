"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the side tables
(`labels`, `benchmark`). All stages but the last return their input columns, including any extra ones. Every
stage handles nulls in any column, duplicate rows and empty input; see `adledger.llm` for the shared conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from adledger.llm import classifier, decontamination, jaccard, secret_scan
from adledger.llm.queries import read_table, standard_tokenizer, training_labels
from adledger.llm.staging import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels and drop documents scoring below 0.5. Keep all if there are no labels."""
    return classifier.drop_low_quality(
        docs, classifier.fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8) and all blank texts."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = secret_scan.redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's BPE token `ids` and `n_tokens`. Null or empty text produces no tokens."""
    return (
        standard_tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", size("ids").cast("long"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

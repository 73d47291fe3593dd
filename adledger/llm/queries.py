"""Queries that run each corpus operator on a full table in a folder and return a compact per-row report.

Reports contain counts and checksums instead of texts, spans and token lists, so runs are cheap to store and
compare. Call the operators directly for the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from adledger.llm import (
    bpe,
    classifier,
    decontamination,
    jaccard,
    license_templates,
    licenses,
    quality_rules,
    secret_scan,
    sharding,
    suffixes,
    url_filter,
    vocabulary,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the third of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels of the training split as `(doc_id, label)`."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )


def standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the tokenizer from `RANKS_FILE` in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return bpe.Tokenizer(spark, vocabulary.read_ranks(path))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, with a count and checksum of the matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate component, using a Jaccard threshold of 0.85 on four-word shingles."""
    components = jaccard.near_duplicates(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to the content of pages with the same template."""
    pages = read_table(spark, folder, "pages")
    return url_filter.classify_urls(
        pages, url_filter.content_labels(pages), URL_RULES
    ).drop("url")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials: counts and a checksum of strong findings, and the spans of all findings."""

    def serialize(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_findings(kind.name)
            for kind in secret_scan.CREDENTIAL_KINDS
            if not kind.weak
        ),
        sha2(serialize(F.filter("findings", lambda f: ~f["weak"])), 256).alias(
            "base_sha256"
        ),
        serialize(col("findings")).alias("spans"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the document-level and host-level rules."""
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.evaluate_documents(
        read_table(spark, folder, "documents"), host="source"
    )
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", "host_failure_rate"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document names a license family (the base columns) and all licenses detected in it."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(license_templates.NAMES)
    )
    return scanned.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        array_join(sort_array(array_distinct("names.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot after shuffling into eight shards.

    Shards are balanced by row count. Adding a shard reshuffles all documents.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), shards=8
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_checksums(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with checksums of the token IDs and of the decoded bytes."""
    tokenizer = standard_tokenizer(spark, tokenizer_dir)
    encoded = tokenizer.encode(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return encoded.select(
        "doc_id", tokenizer.checksums(col("ids")).alias("sums")
    ).select("doc_id", "sums.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a checksum of the remainder."""
    return suffixes.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probability of being high quality, from a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = classifier.fit_quality_model(docs, training_labels(spark, folder))
    return classifier.score_documents(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )

"""Shared corpus helpers for word tokenization, document keys and filtering by key."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

# A word is either a run without ASCII whitespace, or a run of lowercase ASCII letters, digits and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(docs_df: DataFrame) -> Column:
    return coalesce(docs_df["text"], lit(""))


def doc_key(docs_df: DataFrame) -> Column:
    """Return a 64-bit hash of ID and text. Unlike `doc_id`, it is never null and distinguishes texts sharing an ID."""
    return xxhash64(docs_df["doc_id"].cast("long"), text_or_empty(docs_df))


def to_keyed_docs(docs_df: DataFrame) -> DataFrame:
    """Select `doc_key`, `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select(
        doc_key(docs_df).alias("doc_key"),
        docs_df["doc_id"].cast("long").alias("doc_id"),
        text_or_empty(docs_df).alias("text"),
    )


def exclude_docs(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `docs_df` against `rejected_df` on `doc_key`, preserving all columns of `docs_df`."""
    keys_df = rejected_df.select(col("doc_key").alias("rejected_key"))
    return docs_df.join(
        keys_df, doc_key(docs_df) == keys_df["rejected_key"], "left_anti"
    )


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalized_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and discarding ASCII punctuation."""
    return matches(ascii_lower(text), NORMALIZED_WORD_PATTERN)

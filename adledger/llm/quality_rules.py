"""Document quality rules, and host-level blocking based on document failure rates.

A host with two failures out of two is weaker evidence than one with 900 out of 1,000. Failure rates are therefore
shrunk toward the mean of all hosts using a beta prior fitted to the hosts themselves (empirical Bayes).
Only built-in DataFrame functions are used, and document text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from adledger.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    doc_key,
    matches,
    text_or_empty,
    exclude_docs,
)
from adledger.llm.staging import materialize
from adledger.operators.joins import lookup

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Minimum and maximum prior strength, in documents. Bounded so that enough evidence always outweighs the prior.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Fields ending in `_pct` are percentages.

    The word count and repeated word rules reject a document. The symbol and duplicate line rules only count
    toward its host's failure rate.
    """

    min_words: int = 50
    max_repeat_words_pct: int = 50
    max_symbols_pct: int = 30
    max_dup_lines_pct: int = 30
    max_host_failure_rate: float = 0.5


def compute_quality_signals(docs: DataFrame, host: Column) -> DataFrame:
    """Return each row's `doc_key`, `doc_id`, `host` and the counts used by the quality rules.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier
    line, and `n_repeat_words` the words covered by trigrams that occur more than once.
    """
    text = text_or_empty(docs)
    tokenized = docs.select(
        doc_key(docs).alias("doc_key"),
        "doc_id",
        host.alias("host"),
        matches(text, WHITESPACE_WORD_PATTERN).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    with_ngrams = tokenized.withColumn("windows", _sorted_windows(col("words")))
    return with_ngrams.select(
        "doc_key",
        "doc_id",
        "host",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def _sorted_windows(words: Column) -> Column:
    """Return `(hash, start)` for every word n-gram, sorted so that identical n-grams are adjacent."""

    def ngram_at(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    last_start = size(words) - REPEAT_WINDOW
    return when(
        last_start > 0, sort_array(transform(sequence(lit(0), last_start), ngram_at))
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def word_positions(index: Column) -> Column:
        return sequence(
            ngrams[index]["start"], ngrams[index]["start"] + (REPEAT_WINDOW - 1)
        )

    indices = sequence(lit(1), size(ngrams) - 1)
    repeats = F.filter(indices, lambda i: ngrams[i]["hash"] == ngrams[i - 1]["hash"])
    positions = flatten(
        transform(repeats, lambda i: concat(word_positions(i - 1), word_positions(i)))
    )
    return when(ngrams.isNull(), 0).otherwise(size(array_distinct(positions)))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the per-host `n_failed / n_docs` by the method of moments and return `(alpha, beta)`.

    Sampling variance is subtracted first, so small hosts do not weaken the prior.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = PRIOR_STRENGTH
    max_variance = mean * (1 - mean)
    correlation = (
        (variance / max_variance - noise) / (1 - noise)
        if max_variance > 0 and noise < 1
        else 0.0
    )
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    failures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `(host, failed)` rows into per-host counts, a smoothed `host_failure_rate` and `host_blocked`."""
    hosts = materialize(
        failures.groupBy("host").agg(
            count("*").alias("n_docs"), count_if("failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(hosts.filter("host IS NOT NULL"))
    smoothed_rate = F.round(
        (col("n_failed") + alpha) / (col("n_docs") + alpha + beta), 9
    )
    host_rates = hosts.filter("host IS NOT NULL").withColumn(
        "host_failure_rate", smoothed_rate
    )
    return host_rates.withColumn(
        "host_blocked", col("host_failure_rate") > rules.max_host_failure_rate
    )


def evaluate_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality signals with `base_failed`, `host_failure_rate`, `host_blocked` and `kept`.

    A document is kept unless it fails a base rule or its host is blocked. Null or blank text has no words and
    fails. A null host has no failure rate and is never blocked. Duplicate rows all count toward their host.
    """
    signals = materialize(
        compute_quality_signals(docs, docs[host] if isinstance(host, str) else host)
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_words_pct * n_words
    )
    symbols_failed = 100 * col("n_symbols") > rules.max_symbols_pct * n_words
    dup_lines_failed = 100 * col("n_dup_lines") > rules.max_dup_lines_pct * col(
        "n_lines"
    )
    hosts = evaluate_hosts(
        signals.select(
            "host", (base_failed | symbols_failed | dup_lines_failed).alias("failed")
        ),
        rules,
    )
    joined = lookup(
        signals, hosts.drop("n_docs", "n_failed"), ["host"], scatter=["doc_key"]
    )
    blocked = coalesce("host_blocked", lit(False))
    return joined.withColumns(
        {
            "host_blocked": blocked,
            "base_failed": base_failed,
            "kept": ~base_failed & ~blocked,
        }
    )


def drop_failing_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop rejected documents from `docs`. A duplicated document is dropped if any of its rows is rejected."""
    return exclude_docs(docs, evaluate_documents(docs, host, rules).filter("NOT kept"))

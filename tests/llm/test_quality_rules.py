from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from adledger.llm import quality_rules, queries
from adledger.sources.frames import create_local_df
from tests.llm.corpora import (
    PYTHON_NODES,
    create_corpus_df,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
    split_on_whitespace,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_without_python_udfs(spark, written_plans):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c",
        "A b c a b c",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\nx",
        "<#> 5% &&|",
    ]
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
    ]
    rows = [
        *enumerate([*texts, generate_text(4, 300, vocabulary=8)]),
        *edge_case_rows(generate_text(5, 80)),
    ]
    metrics_df = quality_rules.evaluate_documents(
        create_corpus_df(spark, rows), host="host"
    )
    assert collect_row_counts(metrics_df, *METRIC_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert not any(map(PYTHON_NODES.search, written_plans))


def test_only_hosts_with_enough_evidence_are_blocked(spark):
    good_text = generate_text(1, 60)
    bad_text = "too short"
    texts_by_host = {
        f"site{n}": [bad_text] * (3 + n % 3) + [good_text] * 36 for n in range(40)
    }
    texts_by_host |= {
        "farm": [bad_text] * 90 + [good_text] * 10,
        "unlucky": [bad_text, bad_text, good_text],
        None: [bad_text] * 50 + [good_text],
    }
    rows = [(text, host) for host, texts in texts_by_host.items() for text in texts]
    docs_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    expected = Counter(
        (text, host) for text, host in rows if text == good_text and host != "farm"
    )
    assert (
        collect_row_counts(
            quality_rules.drop_failing_documents(docs_df), "text", "source"
        )
        == expected
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts))).tolist(),
    )
    prior = quality_rules.fit_beta_prior(
        create_local_df(spark, host_stats, "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((3, 12), rel=0.1)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60))]])
def test_handles_empty_or_single_document_input(spark, rows):
    docs_df = create_corpus_df(spark, rows)
    filtered_df = quality_rules.drop_failing_documents(docs_df, host="host")
    assert (filtered_df.dtypes, filtered_df.count()) == (docs_df.dtypes, len(rows))


def test_host_quality_report_matches_brute_force_on_samples(spark, samples):
    expected = [brute_force_quality_metrics(*row) for row in read_sample_rows(samples)]
    assert collect_row_counts(
        queries.host_quality(spark, str(samples)), *METRIC_COLUMNS, "kept"
    ) == Counter((*row, not row[-1]) for row in expected)

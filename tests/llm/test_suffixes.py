from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from adledger.llm import arrays, queries, suffixes
from adledger.llm.minimizers import minimizer_runs
from tests.llm.corpora import (
    create_corpus_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)


def brute_force_duplicate_spans(rows: list, min_length: int) -> list[tuple]:
    """Return the expected `(doc_id, n_bytes, spans, kept)` for each row after substring deduplication."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        text_bytes = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(text_bytes))
        for start in range(len(text_bytes) - min_length + 1):
            window = text_bytes[start : start + min_length]
            if window in seen:
                keep_mask[start : start + min_length] = bytes(min_length)
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results[doc_id, text] = (
            doc_id,
            len(text_bytes),
            spans,
            bytes(compress(text_bytes, keep_mask)),
        )
    return [results[row] for row in rows]


def repetitive_rows() -> list:
    rng = random.Random(0)
    base_text = generate_text(1, 400)
    passage = generate_text(2, 40)
    texts = [
        *(mutate_text(base_text, seed, seed) for seed in range(25)),
        *(
            f"{generate_text(seed + 10, 30)} {passage} {generate_text(seed + 60, seed)}"
            for seed in range(25)
        ),
        *(
            f"{delimiter}{base_text[300 + 7 * size : 300 + 8 * size]}{delimiter}"
            for size, delimiter in zip(range(97, 104), "!#$%&()")
        ),
        *("".join(rng.choices("ab", [30, 1], k=700)) for _ in range(4)),
        *[
            "z" * 100,
            "y" * 101,
            "x" * 99,
            "x" * 99,
            "abc" * 300,
            "é" * 80 + "è",
            "😀" * 40,
            f"{passage[:120]}é",
            "é" * 50,
        ],
        *[
            generate_text(3, 30)[:60],
            generate_text(3, 30)[60:],
            generate_text(3, 30)[:130],
            f"{generate_text(4, 30)} / {generate_text(4, 30)}",
        ],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(passage)]


@pytest.mark.parametrize(
    ("length", "heavy"), [(100, 1_000_000), (100, 40), (7, 1_000_000), (300, 1_000_000)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, settings, length, heavy
):
    monkeypatch.setattr(suffixes, "HEAVY_BUCKET_SUFFIXES", heavy)
    monkeypatch.setattr(suffixes, "WEIGH_EVERY", 4)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rows = repetitive_rows()
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows), length)
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, length))


def test_remove_repeats_is_independent_of_run_splitting_and_merging(
    spark, monkeypatch, settings
):
    for name, value in {
        "RANK_BLOCK": 19,
        "RUNS_AT_ONCE": 300,
        "RUNS_IN_A_ROW": 3,
        "HEAVY_BUCKET_SUFFIXES": 200,
    }.items():
        monkeypatch.setattr(suffixes, name, value)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rows = repetitive_rows()
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, 100))


def test_overlapping_excerpts_produce_fewer_witnesses_than_documents(
    spark, monkeypatch
):
    original_pair_witnesses = suffixes._pair_witnesses
    witness_counts = []

    def spy_pair_witnesses(*args):
        witnesses_df = original_pair_witnesses(*args)
        witness_counts.append(witnesses_df.count())
        return witnesses_df

    for name, value in {
        "_pair_witnesses": spy_pair_witnesses,
        "HEAVY_BUCKET_SUFFIXES": 5000,
        "SUFFIXES_AT_ONCE": 700,
    }.items():
        monkeypatch.setattr(suffixes, name, value)
    passage = generate_text(5, 200)[:500]
    excerpts = [passage[start : 500 - start * 7 % 90] for start in range(1, 90)]
    rows = list(enumerate([passage[150:350], passage, *excerpts]))
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, 100))
    assert len(witness_counts) == 2 and 0 < min(witness_counts) <= max(
        witness_counts
    ) < len(rows)


def skewed_passage_rows() -> list:
    """Return rows where one passage occurs in 300 documents and 100 other passages occur twice each."""
    skewed_texts = [f"{n} {generate_text(2, 40)} {n}" for n in range(300)]
    return list(
        enumerate(
            [
                *skewed_texts,
                *(
                    f"{prefix}{generate_text(seed, 60)}"
                    for seed in range(10, 110)
                    for prefix in "<>"
                ),
            ]
        )
    )


@pytest.fixture
def joined_parts(monkeypatch) -> list:
    """Capture the `parts` value of each run joined with the heavy buckets (None if the run's bucket is not heavy)."""
    original_in_parts = suffixes._in_parts
    captured_parts = []

    def spy_in_parts(runs_df):
        captured_parts.extend(row.parts for row in runs_df.select("parts").collect())
        return original_in_parts(runs_df)

    for name, value in {
        "_in_parts": spy_in_parts,
        "HEAVY_BUCKET_SUFFIXES": 2000,
        "WEIGH_EVERY": 4,
    }.items():
        monkeypatch.setattr(suffixes, name, value)
    return captured_parts


def test_light_bucket_runs_mostly_bypass_skew_join(spark, joined_parts):
    rows = skewed_passage_rows()
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, 100))
    assert joined_parts.count(None) < len(joined_parts) / 10


def test_light_buckets_colliding_with_heavy_buckets_are_still_ranked(
    spark, monkeypatch, joined_parts
):
    monkeypatch.setattr(suffixes, "BUCKET_SLOTS", 7)
    rows = skewed_passage_rows()
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, 100))
    assert 0 < joined_parts.count(None) < len(joined_parts)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100)), (2, None)]])
def test_handles_input_without_repeats(spark, rows):
    result_df = suffixes.remove_repeats(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == Counter(brute_force_duplicate_spans(rows, 100))


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.text("ab", max_size=60), max_size=6),
    st.integers(1, 20),
    st.none() | st.integers(1, 20),
)
def test_identical_windows_are_in_separate_runs_with_same_hash(
    texts, window_size, minimizer_size
):
    runs = minimizer_runs(
        *arrays.get_bytes_and_offsets(pa.array(texts, pa.string())),
        window_size,
        minimizer_size and min(minimizer_size, window_size),
    )
    hash_by_window, positions = {}, []
    for text_index, start, count, run_hash in zip(*runs):
        windows = [
            texts[text_index][offset : offset + window_size]
            for offset in range(start, start + count)
        ]
        assert len(set(windows)) == count
        assert all(
            hash_by_window.setdefault(window, run_hash) == run_hash
            for window in windows
        )
        positions += [(text_index, offset) for offset in range(start, start + count)]
    assert positions == [
        (index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_repeated_passages_report_matches_brute_force_on_samples(spark, samples):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_duplicate_spans(
            read_sample_rows(samples), 100
        )
    )
    assert (
        collect_row_counts(queries.repeated_passages(spark, str(samples)), "*")
        == expected
    )

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from adledger.llm import duckdb_sql, jaccard, queries, rtree
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    mutate_text,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    run_sql,
    split_on_whitespace,
)


def brute_force_clusters(
    rows: list, shingle_size: int, threshold_percent: int
) -> Counter:
    def build_shingles(text: str | None) -> set:
        words = split_on_whitespace(ascii_lower(text))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_near_duplicate(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    shingles = {row: build_shingles(row[1]) for row in rows}
    neighbors = {
        row: [
            other
            for other in shingles
            if other != row and is_near_duplicate(shingles[row], shingles[other])
        ]
        for row in shingles
    }

    def find_component_id(row: tuple) -> int | None:
        visited, stack = {row}, [row]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return min(
            (doc_id for doc_id, _ in visited if doc_id is not None), default=None
        )

    return Counter(
        (row[0], len(shingles[row]), len(neighbors[row]), find_component_id(row))
        for row in rows
    )


def near_duplicate_rows() -> list:
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 150)]
    boilerplate = generate_text(3, 60)
    for seed in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], seed, 2))
    texts = [
        *(mutate_text(base_text, seed, seed % 4) for seed in range(90)),
        *reversed(edit_chain),
        *(f"{boilerplate} {generate_text(seed + 100, seed % 9)}" for seed in range(30)),
        *(generate_text(seed, 40, vocabulary=2) for seed in range(20)),
        *[
            "a b",
            "A\tB",
            "a b c",
            "a",
            "É",
            "é",
            "a b c d",
            "a b c d a b c d",
            "b c d a b c d a",
        ],
    ]
    return [*enumerate(texts), *edge_case_rows(base_text)]


@pytest.mark.parametrize(
    ("width", "percent", "part_sets"), [(4, 85, 768), (5, 80, 7), (1, 30, 40)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, part_sets
):
    monkeypatch.setattr(jaccard, "PART_SETS", part_sets)
    rows = near_duplicate_rows()
    result_df = jaccard.near_duplicates(
        create_corpus_df(spark, rows), width, percent / 100
    )
    assert collect_row_counts(
        result_df, "doc_id", "n_shingles", "n_links", "component_id"
    ) == brute_force_clusters(rows, width, percent)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = generate_text(5, 24).split()
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:20])),
        (2, " ".join(words[:20])),
        (None, " ".join(words)),
    ]
    rows += [(1, " ".join(words[5:])), (7, None), (8, "")]
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "doc_key") == {
        (1, "mine"): 1,
        (2, "mine"): 1,
        (7, "mine"): 1,
        (8, "mine"): 1,
    }


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(create_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize(("n_left", "n_right"), [(1, 1), (8, 9), (70, 600)])
def test_rtree_finds_exactly_the_pairs_whose_upper_bound_meets_threshold(
    n_left, n_right
):
    rng = np.random.default_rng(n_left)
    left, right = (
        rng.poisson(rng.uniform(5, 30, (n, 1)), (n, 6)) for n in (n_left, n_right)
    )
    pair_mask = rng.random((n_left, n_right)) < 0.8
    max_overlap = np.minimum(left[:, None], right[None]).sum(axis=2)
    expected = pair_mask & (
        5 * max_overlap
        >= 4 * (left.sum(axis=1)[:, None] + right.sum(axis=1) - max_overlap)
    )
    assert (
        rtree.find_candidate_pairs(left, right, Fraction(4, 5), pair_mask) == expected
    ).all()


def test_near_duplicate_report_matches_duckdb(spark, samples):
    report = queries.near_duplicate_components(spark, str(samples)).toArrow()
    assert_same_rows(report, run_sql(duckdb_sql.NEAR_DUPLICATE_COMPONENTS, samples))

from __future__ import annotations

from collections import Counter

from adledger.llm import decontamination, duckdb_sql, queries
from adledger.llm.staging import materialize
from adledger.sources.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    PYTHON_NODES,
    create_corpus_df,
    edge_case_rows,
    tokenize_words,
    generate_text,
    collect_row_counts,
    run_sql,
)

QUESTION = generate_text(1, 14)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, f"{QUESTION} and more"),
    (10, f"{QUESTION} and more"),
    (2, "Short, ITEM!"),
    (3, "Éclair"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (7, generate_text(2, 30, vocabulary=2)),
    (None, "nameless item"),
]


def brute_force_contamination(text: str | None) -> tuple[int, int, tuple[int, ...]]:
    words = tokenize_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(matched_item_ids - {None}))


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def test_contamination_matches_brute_force_without_python_udfs(spark, written_plans):
    words = QUESTION.split()
    rows = [
        (1, f"before {QUESTION.upper()}, between; {'-'.join(words[2:12])}"),
        (2, " ".join(words[:9])),
        (3, " ".join([*words[:5], "intruder", *words[5:]][:11])),
        (4, "a short item, a short item, éclair Éclair, the nameless item"),
        (5, "la " * 25),
        (6, "la " * 9),
        *((20 + seed, generate_text(seed + 50, 80, vocabulary=2)) for seed in range(8)),
        *edge_case_rows(QUESTION),
    ]
    result_df = decontamination.measure_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark)
    )
    expected = Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in rows
    )
    assert (
        collect_row_counts(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )
    assert collect_row_counts(result_df.filter("doc_id = 1"), "spans") == {
        (((1, 15), (16, 26)),): 1
    }
    assert not any(map(PYTHON_NODES.search, written_plans))


def test_drops_contaminated_rows_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("adledger.llm.staging.MAX_BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = edge_case_rows(QUESTION)
    docs_df = create_corpus_df(spark, rows)
    filtered_df = decontamination.drop_contaminated(docs_df, create_benchmark_df(spark))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if not brute_force_contamination(row[1])[1]
    )


def test_phrase_matching_applies_slop_to_each_word(spark):
    texts = [
        "the quick fox",
        "the very quick fox",
        "quick the fox",
        "the a b c quick fox",
        "the the quick quick",
    ]
    docs_df = create_corpus_df(spark, enumerate(texts))
    index_df = materialize(decontamination.build_inverted_index(docs_df))
    phrases_df = create_local_df(
        spark,
        [(7, ["the", "quick", "fox"]), (8, [])],
        "phrase_id long, words array<string>",
    )
    keyed_docs_df = decontamination.to_keyed_docs(docs_df)

    def get_matching_doc_ids(slop: int) -> list[int]:
        matches_df = decontamination.find_phrase_matches(index_df, phrases_df, slop)
        return sorted(
            row.doc_id for row in matches_df.join(keyed_docs_df, "doc_key").collect()
        )

    assert (
        get_matching_doc_ids(0),
        get_matching_doc_ids(1),
        get_matching_doc_ids(3),
    ) == ([0], [0, 1, 2], [0, 1, 2, 3])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.measure_contamination(
            create_corpus_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    result_df = decontamination.measure_contamination(
        create_corpus_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert collect_row_counts(result_df, "n_words", "n_hit", "item_ids") == {
        (2, 0, ()): 1
    }


def test_contamination_report_matches_duckdb(spark, samples):
    report = queries.benchmark_contamination(spark, str(samples)).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_same_rows(report, run_sql(duckdb_sql.BENCHMARK_CONTAMINATION, samples))

from __future__ import annotations

import re
from collections import Counter

import hypothesis
import pytest
from hypothesis import strategies as st

from adledger.llm import licenses, queries
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    tokenize_words,
    collect_row_counts,
    read_sample_rows,
)

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in (
            (name.split(), label) for name, label in LICENSE_FAMILIES.items()
        )
        for start in range(len(words))
        if words[start] == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_family_labels_match_brute_force(spark, samples, tmp_path):
    texts = [
        "CC-BY cc cc by BY",
        "the MIT\n\nLicense; Apache_License",
        "submit licenses",
        "cc byé",
        "gnu general license",
    ]
    rows = [
        *enumerate(texts, 10_000),
        *edge_case_rows("GNU General Public License"),
        *read_sample_rows(samples),
    ]
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_row_counts(queries.license_labels(spark, str(tmp_path)), "*")
    assert Counter(row[:6] for row in actual.elements()) == Counter(
        brute_force_license_matches(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_notices_match_only_with_all_mandatory_wording(spark):
    grant_template = "Permission is hereby granted, free of charge, to any person obtaining a copy of {} to deal in the Work {}"
    cases = {
        "Licensed under the Apache License, Version 2.0.": ("apache", "apache-2.0"),
        "distributed under the terms of the Apache License 2.0": (
            "apache",
            "apache-2.0",
        ),
        "Licensed under the Apache License, Version 1.1": ("apache",),
        "the GNU General Public License as published by the Free Software Foundation; either version 2": (
            "gpl",
            "gpl-2.0",
        ),
        "the GNU General Public License as published by me, version 3": ("gpl",),
        grant_template.format("this little tool", "without restriction"): ("mit",),
        grant_template.format("this little tool", "with one restriction"): (),
        grant_template.format("word " * 9, "without restriction"): (),
        "Creative Commons Attribution-NonCommercial-NoDerivatives": (
            "cc-by-nc",
            "cc-by-nd",
        ),
        "Copyright 2020 Somebody Made Up. All rights reserved.": (
            "all-rights-reserved",
        ),
    }
    result_df = licenses.scan_licenses(create_corpus_df(spark, enumerate(cases)))
    assert collect_row_counts(result_df, "doc_id", "labels") == Counter(
        enumerate(cases.values())
    )
    assert collect_row_counts(
        result_df.filter("doc_id = 9"), "matches.start", "matches.end", "score"
    ) == {((0,), (8,), 0.5): 1}


# Pairs of template markup and the equivalent regex, assuming single-letter words.
TEMPLATE_LEAVES = st.sampled_from(
    [
        ("a ", "a"),
        ("b c ", "bc"),
        ("<<var;max=2>>", ".{0,2}"),
        ("<<var;match=a b|c>>", "(?:ab|c)"),
    ]
)


def concat_parts(parts: list[tuple[str, str]]) -> tuple[str, str]:
    return "".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts: list[tuple[str, str]]) -> tuple[str, str]:
    markup, pattern = concat_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


TEMPLATE_PARTS = st.lists(
    st.recursive(
        TEMPLATE_LEAVES,
        lambda children: st.lists(children, max_size=3).map(optional),
        max_leaves=5,
    ),
    max_size=3,
)


@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(TEMPLATE_PARTS, TEMPLATE_PARTS, st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(prefix_parts, suffix_parts, text):
    markup, pattern = concat_parts([*prefix_parts, ("b ", "b"), *suffix_parts])
    automaton = licenses.Automaton(markup)
    matches = list(automaton.search(list(text)))
    assert [end for _, end, _ in matches] == [
        end for end in range(len(text) + 1) if re.search(f"{pattern}$", text[:end])
    ]
    assert all(re.fullmatch(pattern, text[start:end]) for start, end, _ in matches)
    assert not matches or any(cue in " ".join(text) for cue in automaton.cues)


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<what>>", "<<var;max=3>>", ""],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        licenses.Automaton(markup)


def test_handles_empty_input(spark):
    assert licenses.scan_licenses(create_corpus_df(spark, [])).collect() == []

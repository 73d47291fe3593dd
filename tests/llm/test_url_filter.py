"""Tests for URL filtering. All hosts and pages in this file are synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, lit

from adledger.llm import queries, url_filter
from adledger.sources.frames import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    PYTHON_NODES,
    generate_text,
    collect_row_counts,
)


def create_pages_df(spark, urls):
    pages_df = create_local_df(spark, enumerate(urls), "page_id long, url string")
    return pages_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "path", "verdict"], lit("mine"))
    )


def create_labels_df(spark, labels=()):
    return create_local_df(spark, labels, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/x": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.example.com/de/a://b\n": (
            "É.example.com",
            "/de/a://b\n",
            "example.com/de/",
            "block",
        ),
        "https://a.org/fr/#x": ("a.org", "/fr/", "org/fr/", "allow"),
        "file:///etc": ("", "/etc", None, "block"),
        "example.net/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "http://long.example"
        + "/a" * 50_000: ("long.example", "/a" * 50_000, None, "allow"),
    }
    pages_df = create_pages_df(spark, cases)
    duplicated_df = pages_df.union(pages_df.withColumn("page_id", lit(None)))
    classified_df = url_filter.classify_urls(
        duplicated_df, create_labels_df(spark), queries.URL_RULES
    )
    assert collect_row_counts(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == {(url, *fields): 2 for url, fields in cases.items()}


def test_labels_propagate_to_unlabelled_urls_with_same_template(spark, written_plans):
    def generate_urls(pattern: str, numbers: range) -> list[str]:
        return [
            f"https://{pattern}".format(
                n=n, word="abcdefghij"[n % 10] + "klmnopqrst"[n // 10 % 10]
            )
            for n in numbers
        ]

    labels = [
        (url, False)
        for section in ("news", "blog", "help")
        for url in generate_urls(f"a.example/{section}/{{n}}", range(8))
    ]
    labels += [
        (url, False) for url in generate_urls("a.example/{word}/about", range(100))
    ]
    labels += [
        (url, True) for url in generate_urls("a.example/{word}/print", range(12))
    ]
    labels += [(url, True) for url in generate_urls("a.example/tag/{word}", range(12))]
    labels += [
        ("https://b.example/tag/x", True),
        ("https://c.example/", None),
        (None, True),
    ]
    expected = {
        "https://a.example/news/999": ("/*/*", "allow"),
        "https://a.example/blog/5": ("/*/*", "allow"),
        "https://a.example/unseen/about": ("/*/about", "allow"),
        "https://a.example/unseen/print": ("/*/print", "block"),
        "https://a.example/tag/unseen": ("/tag/*", "block"),
        "https://a.example/": ("", "allow"),
        "https://b.example/tag/y": ("/*/*", "allow"),
    }
    classified_df = url_filter.classify_urls(
        create_pages_df(spark, expected), create_labels_df(spark, labels)
    )
    assert collect_row_counts(classified_df, "url", "template", "verdict") == Counter(
        (url, *fields) for url, fields in expected.items()
    )
    assert not any(map(PYTHON_NODES.search, written_plans))


def test_path_shape_replaces_numbers_ids_and_excess_segments_with_placeholders(spark):
    path = lit("/v2//123e4567-e89b-12d3-a456-426614174000/page-17.html/a/b")
    shape = spark.range(1).select(url_filter.path_shape(path, 4)).first()[0]
    assert shape == ["v{n}", "{id}", "page-{n}.html", "**"]


def test_content_labels_use_only_visible_text(spark):
    text = generate_text(1, 40)
    html_by_url = {
        "fine": f"<p class='casino'>{text} alphabets",
        "spam": f"{text} Casino!",
        "thin": f"<script>{text}</script>",
    }
    pages_df = create_local_df(
        spark, [*html_by_url.items(), ("unfetched", None)], "url string, html string"
    )
    assert set(collect_row_counts(url_filter.content_labels(pages_df), "*")) == {
        ("fine", False),
        ("spam", True),
        ("thin", True),
    }


def test_handles_empty_input(spark):
    assert (
        url_filter.classify_urls(
            create_pages_df(spark, []), create_labels_df(spark)
        ).collect()
        == []
    )


def test_url_verdicts_block_only_spam_hosts_when_no_rule_matches(spark, data_dir):
    unmatched_df = queries.url_verdicts(spark, str(data_dir / "sf0.1")).filter(
        "rule IS NULL"
    )
    actual = collect_row_counts(
        unmatched_df.withColumn("spam", col("host").rlike("casino|bets|pills")),
        "spam",
        "verdict",
    )
    assert set(actual) == {(True, "block"), (False, "allow")}

"""URL classification with explicit rules and a per-host tree of path templates, using only DataFrame functions.

Labels on a few pages generalize to all pages that their host generates from the same template. The tree is built
one level at a time. Numbers and ids in a segment become placeholders. A branch then keeps its segment name only if
it is frequent and its share of bad labels differs significantly from that of its siblings. The others merge into one
`*` wildcard branch, whose subtrees are pooled for the next level. A template is rejected if its smoothed share of
bad labels exceeds a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from adledger.llm.corpus import WHITESPACE_WORD_PATTERN, ascii_lower
from adledger.llm.staging import materialize, workspace
from adledger.operators.joins import lookup

# Keywords that indicate gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "betting",
    "jackpot",
    "pills",
    "viagra",
    "payday",
    "porn",
    "xxx",
)

_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class Rule:
    """An `allow` or `block` rule for paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    Attributes:
        depth: maximum tree depth. The remainder of a deeper path collapses into a single `**` segment.
        min_urls: a segment whose page and label counts are both below this is treated as a wildcard.
        z_score: standard errors by which a branch's share of bad labels must differ from its siblings' to stay separate.
        prior_good, prior_bad: pseudocounts added to each template's label counts for smoothing.
        max_bad_share: a template whose smoothed share of bad labels exceeds this is rejected.
    """

    depth: int = 6
    min_urls: int = 5
    z_score: float = 2.58
    prior_good: float = 2.0
    prior_bad: float = 1.0
    max_bad_share: float = 0.6


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or has no `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def path_shape(path: Column, depth: int) -> Column:
    """Split a path into segments, replacing long hexadecimal ids with `{id}` and numbers with `{n}`."""
    id_pattern = r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}+(?![0-9A-Za-z])"
    normalized = regexp_replace(
        regexp_replace(path, id_pattern, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalized, "/"), "")
    return when(
        size(segments) > depth, array_append(F.slice(segments, 1, depth - 1), "**")
    ).otherwise(segments)


def content_labels(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS, min_words: int = 30
) -> DataFrame:
    """Derive weak labels `(url, bad)` from `html`: a page is bad if its visible text is too short or has a spam word.

    Pages with null `html` get no label and are classified from the other pages with the same template.
    """
    stripped_html = regexp_replace(
        "html", r"(?is)<(script|style)\b.*?(?:</\1>|\z)", " "
    )
    page_texts = pages.filter("html IS NOT NULL").select(
        "url", regexp_replace(stripped_html, "<[^<>]*>", " ").alias("text")
    )
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words) or "(?!)"
    is_too_short = regexp_count("text", lit(WHITESPACE_WORD_PATTERN)) < min_words
    return page_texts.select(
        "url",
        (
            is_too_short
            | col("text").rlike(rf"(?i)(?<![a-z])(?:{spam_pattern})(?![a-z])")
        ).alias("bad"),
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a `template` and its verdict for each `host` and path `shape` in the pages and labels `(url, bad)`.

    URLs are pre-aggregated by shape, so the tree is built from far fewer rows than there are pages. All later
    steps are also aggregations and joins, so a skewed host with a third of the pages does not end up in one task.
    """
    page_counts = pages.select(
        "url", lit(1).alias("n_urls"), lit(0).alias("n_labelled"), lit(0).alias("n_bad")
    )
    label_counts = labels.filter("bad IS NOT NULL").select(
        "url", lit(0), lit(1), col("bad").cast("int")
    )
    host, path = split_url(col("url"))
    parsed = page_counts.union(label_counts).select(
        host.alias("host"),
        path_shape(path, settings.depth).alias("shape"),
        *_COUNT_COLUMNS,
    )
    with workspace(pages.sparkSession) as store:
        shapes = store(
            _sum_counts(parsed.filter("host != ''"), ["host", "shape"]).withColumn(
                "template", lit("")
            )
        )
        for level in range(shapes.agg(F.max(size("shape"))).first()[0] or 0):
            shapes = store(_extend_templates(shapes, level, settings))
        template_counts = _sum_counts(shapes, ["host", "template"])
        prior_total = settings.prior_good + settings.prior_bad
        bad_share = (col("n_bad") + settings.prior_bad) / (
            col("n_labelled") + prior_total
        )
        verdicts = template_counts.withColumns(
            {"bad_share": bad_share, "rejected": bad_share > settings.max_bad_share}
        )
        return materialize(
            lookup(
                shapes.drop(*_COUNT_COLUMNS), verdicts, ["host", "template"], "inner"
            )
        )


def _sum_counts(df: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend each shape's template with its segment at `level`, or with `*` if that branch is merged."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    with_segment = shapes.withColumn("segment", get("shape", level))
    branch_counts = _sum_counts(with_segment.filter("segment IS NOT NULL"), branch_keys)
    with_totals = lookup(
        branch_counts, _sum_counts(branch_counts, node_keys, "all_"), node_keys, "inner"
    )

    # Two-proportion z-test of each branch against its siblings.
    n_branch = col("n_labelled")
    n_siblings = col("all_n_labelled") - col("n_labelled")
    pooled_share = try_divide("all_n_bad", "all_n_labelled")
    difference = try_divide("n_bad", n_branch) - try_divide(
        col("all_n_bad") - col("n_bad"), n_siblings
    )
    std_error = sqrt(
        pooled_share
        * (1 - pooled_share)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_siblings))
    )
    is_significant = coalesce(
        F.abs(difference) > settings.z_score * std_error, lit(False)
    )
    is_only_child = (col("n_urls") == col("all_n_urls")) & (n_siblings == 0)
    named_branches = with_totals.filter(
        (greatest("n_urls", "n_labelled") >= settings.min_urls)
        & (is_significant | is_only_child)
    )

    joined = lookup(
        with_segment,
        named_branches.select(*branch_keys, col("segment").alias("name")),
        branch_keys,
        scatter=["host", "shape"],
    )
    next_segment = when(col("segment").isNotNull(), coalesce("name", lit("*")))
    return joined.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).select(*shapes.columns)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as `(rule, verdict)`, breaking ties by input order."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict`, `template` and `bad_share` for each row of `pages`.

    A matching rule takes precedence. Otherwise a URL is blocked if its template is rejected based on `labels`
    `(url, bad)`, and allowed if not, as is always the case without labels. A URL that is null or has no host has no
    template and is blocked. Duplicate pages and labels are all counted; null labels are ignored.
    """
    host, path = split_url(col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    with_shape = parsed.withColumn("shape", path_shape(col("path"), settings.depth))
    scored = lookup(
        with_shape, learn_templates(pages, labels, settings), ["host", "shape"]
    )
    matched_rule = _longest_matching_rule(col("host"), col("path"), rules)
    template_verdict = when(coalesce("rejected", lit(True)), "block").otherwise("allow")
    return scored.select(
        *parsed.columns,
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )

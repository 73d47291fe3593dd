"""Detect credentials in text and link multi-part credentials, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific enough
to be reported on their own. Weak patterns, such as a username or a random-looking string, are reported only if
a complementary part appears nearby in the same paragraph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    length,
    lit,
    posexplode,
    some,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from adledger.llm.corpus import doc_key, to_keyed_docs, matches
from adledger.llm.spans import merge_spans, segments_outside_spans
from adledger.llm.staging import materialize, workspace

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialKind:
    """A rule for detecting a credential part: the leftmost non-overlapping `pattern` matches that also match `check`."""

    name: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

CREDENTIAL_KINDS = (
    CredentialKind(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    CredentialKind("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialKind("hex", "secret", r"[0-9a-f]{24,}"),
    CredentialKind(
        "key",
        "secret",
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        check=r"^(?!//)(?=.*[a-z][A-Z])(?=.*[A-Z][a-z])(?=.*[A-Za-z][0-9])",
        weak=True,
    ),
    CredentialKind(
        "pass",
        "secret",
        rf"""(?i:pwd|passphrase|pass|credentials?){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        weak=True,
    ),
    CredentialKind(
        "userinfo", "secret", r"://[^\s/:@]{1,256}:[^\s/@]{1,256}@", weak=True
    ),
    CredentialKind(
        "user",
        "identifier",
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
        weak=True,
    ),
    CredentialKind(
        "endpoint",
        "endpoint",
        rf"(?i:(?:https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://|(?:host|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"[A-Za-z0-9_.:@%/-]*[A-Za-z0-9]",
        weak=True,
    ),
)

_PARAGRAPH_BREAK = CredentialKind("break", "break", r"\n[\x20\t\r]*\n")

# Every secret or strong identifier contains one of these, while most prose does not.
_PREFILTER_PATTERN = r"[:=]|AKIA|[A-Za-z0-9+/_-]{24}"

FINDINGS_TYPE = "array<struct<start:long,end:long,kind:string,role:string,weak:boolean,linked:boolean>>"


def find_credential_parts(docs: DataFrame) -> DataFrame:
    """Return every candidate part as `(doc_key, scope, start, end, order, kind, role, weak)`.

    Offsets are zero-based and in code points. Spark's regex extraction does not return offsets, so they are
    computed as a running sum of match and gap lengths. Documents that cannot contain a secret or a strong part
    are skipped.
    """
    text = col("text")

    def extract_matches(order: int, kind: CredentialKind) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            fields = {
                "size": length(match),
                "gap": length(gap),
                "passes": match.rlike(kind.check),
            }
            return struct(
                lit(order).alias("order"),
                *(value.alias(name) for name, value in fields.items()),
            )

        # There is one more gap than there are matches, so the last gap is paired with a null.
        kind_matches = zip_with(
            matches(text, kind.pattern), split(text, kind.pattern), to_match_struct
        )
        return when(text.rlike(kind.pattern), kind_matches).otherwise(array())

    kinds = (*CREDENTIAL_KINDS, _PARAGRAPH_BREAK)
    all_matches = concat(
        *(extract_matches(order, kind) for order, kind in enumerate(kinds))
    )
    exploded = (
        to_keyed_docs(docs)
        .filter(text.rlike(_PREFILTER_PATTERN))
        .select("doc_key", posexplode(all_matches).alias("index", "piece"))
    )
    deduped = (
        exploded.select("doc_key", "index", "piece.*")
        .filter("size IS NOT NULL")
        .repartition("doc_key")
        .distinct()
    )
    end = F.sum(col("gap") + col("size")).over(
        Window.partitionBy("doc_key", "order").orderBy("index")
    )
    with_offsets = (
        deduped.withColumn("end", end)
        .withColumn("start", col("end") - col("size"))
        .filter("passes")
    )
    is_break = col("order") == len(CREDENTIAL_KINDS)
    scoped = with_offsets.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("doc_key").orderBy("start"))
    )
    kind_metadata = {
        "kind": [kind.name for kind in kinds],
        "role": [kind.role for kind in kinds],
        "weak": [kind.weak for kind in kinds],
    }
    metadata_columns = (
        lit(values)[col("order")].alias(name) for name, values in kind_metadata.items()
    )
    return scoped.filter(~is_break).select(
        "doc_key", "scope", "start", "end", "order", *metadata_columns
    )


def link_parts(parts: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `linked` flag to each part and drop unlinked weak parts.

    A part is linked if a complementary part is within `max_distance` characters in the same scope. Secrets
    complement identifiers and endpoints, and vice versa. The range join runs as an equi-join on bins of
    `max_distance` characters. Each bin is pre-aggregated to the extent of its secrets and of its other parts, so
    a document with many candidates produces a few rows per candidate rather than one per pair.
    """
    bin_size = max(max_distance, 1)

    def explode_bins(start: str, end: str) -> DataFrame:
        return parts.withColumn(
            "bin",
            expr(
                f"explode(sequence(({start}) div {bin_size}, ({end}) div {bin_size}))"
            ),
        )

    join_keys = ["doc_key", "scope", "bin", "wants_secret"]
    part_bins = explode_bins("start", "end").withColumn(
        "wants_secret", col("role") == "secret"
    )
    extents = part_bins.groupBy(*join_keys).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    probe_bins = explode_bins(
        f"start - {max_distance}", f"end + {max_distance}"
    ).withColumn("wants_secret", col("role") != "secret")
    in_range = (col("first") <= col("end") + max_distance) & (
        col("last") >= col("start") - max_distance
    )
    grouped = probe_bins.join(extents, join_keys, "left").groupBy(*parts.columns)
    return grouped.agg(coalesce(some(in_range), lit(False)).alias("linked")).filter(
        "linked OR NOT weak"
    )


def _compute_findings(docs: DataFrame, max_distance: int) -> DataFrame:
    with workspace(docs.sparkSession) as store:
        return materialize(link_parts(store(find_credential_parts(docs)), max_distance))


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's `doc_key`, `doc_id` and `findings`.

    Findings are sorted by start offset, then in `CREDENTIAL_KINDS` order, and those of different kinds may
    overlap. Null or empty text has no findings.
    """
    finding = struct("start", "end", "kind", "role", "weak", "linked").alias("finding")
    sorted_findings = sort_array(collect_list(struct("start", "order", finding)))[
        "finding"
    ]
    doc_findings = (
        _compute_findings(docs, max_distance)
        .groupBy("doc_key")
        .agg(sorted_findings.alias("findings"))
    )
    joined = (
        to_keyed_docs(docs)
        .select("doc_key", "doc_id")
        .join(doc_findings, "doc_key", "left")
    )
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(FINDINGS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each merged span of findings in `text` with `placeholder`. Other text, including nulls, is unchanged."""
    doc_spans = merge_spans(_compute_findings(docs, max_distance), "doc_key")
    joined = docs.select(doc_key(docs).alias("doc_key"), struct("*").alias("row")).join(
        doc_spans, "doc_key", "left"
    )
    text, spans = col("row.text"), col("spans")
    redacted = when(spans.isNull(), text).otherwise(
        array_join(segments_outside_spans(text, spans), placeholder)
    )
    return joined.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )

"""Benchmark decontamination with a positional inverted index, using only DataFrame functions.

The index holds a posting `(term, doc_key, position)` for every word in the corpus. It is partitioned by
document and sorted by term within each file, as in a web search engine: building it needs no shuffle, and
frequent terms are spread across all files. A phrase is matched by shifting each term's posting list back by the
term's offset and intersecting the lists, rarest first, so the long posting lists of common terms are only read
for the remaining candidate documents. Words are compared by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from adledger.llm.corpus import (
    to_keyed_docs,
    normalized_words,
    text_or_empty,
    exclude_docs,
)
from adledger.llm.spans import total_span_length, merge_spans, empty_spans
from adledger.llm.staging import Store, broadcast_if_small, materialize, workspace

WINDOW_WORDS = 10


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build a positional inverted index of the corpus that can be stored and reused across benchmarks."""
    words = to_keyed_docs(docs).select(
        "doc_key", posexplode(normalized_words(col("text"))).alias("position", "word")
    )
    return words.select(
        xxhash64("word").alias("term"), "doc_key", "position"
    ).sortWithinPartitions("term")


def benchmark_ngrams(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each item's `width`-word n-grams as `(item_id, phrase_id, words)`. A shorter item yields one n-gram."""
    items = benchmark.select(
        "item_id", normalized_words(text_or_empty(benchmark)).alias("item")
    ).filter(size("item") > 0)
    starts = sequence(lit(1), greatest(size("item") - width + 1, lit(1)))
    ngrams = items.select(
        "item_id",
        explode(transform(starts, lambda i: F.slice("item", i, width))).alias("words"),
    )
    return ngrams.select("item_id", xxhash64("words").alias("phrase_id"), "words")


def find_phrase_matches(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return all matches `(phrase_id, doc_key, start, end)` of the phrases `(phrase_id, words)`, in word positions.

    With `slop` 0 this is an exact phrase search. Otherwise it is a proximity search: each occurrence of a
    phrase's rarest word anchors `start` and `end`, and every other word must be within `slop` positions of its
    expected position. An empty phrase never matches.
    """
    with workspace(index.sparkSession) as store:
        terms = broadcast_if_small(store(_rank_terms_by_rarity(index, phrases, store)))
        rarest_postings = index.join(terms.filter("rarity = 0"), "term")
        starts = rarest_postings.select(
            "phrase_id", "doc_key", (col("position") - col("offset")).alias("start")
        )
        second_rarest_terms = terms.filter(
            col("rarity") == least(lit(1), col("length") - 1)
        )
        candidates = store(
            _match_term_positions(starts, second_rarest_terms, index, slop)
            .select(*starts.columns)
            .distinct()
        )

        candidate_docs = broadcast_if_small(
            store(candidates.select("doc_key").distinct())
        )
        matched_terms = _match_term_positions(
            candidates, terms, index.join(candidate_docs, "doc_key", "left_semi"), slop
        )
        match_counts = matched_terms.groupBy(*starts.columns, "length").agg(
            size(collect_set("offset")).alias("found")
        )
        full_matches = match_counts.filter("found = length")
        return materialize(
            full_matches.select(
                *starts.columns, (col("start") + col("length")).alias("end")
            )
        )


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame, store: Store
) -> DataFrame:
    """Return each phrase's terms with `offset` and `rarity` (0 is rarest). Drop phrases with an unindexed term."""
    words = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
    terms = store(
        words.select("phrase_id", "offset", xxhash64("word").alias("term")).distinct()
    )
    postings = index.join(broadcast_if_small(terms).select("term"), "term", "left_semi")
    term_frequencies = terms.join(
        postings.groupBy("term").agg(count("*").alias("frequency")), "term", "left"
    )
    sorted_terms = term_frequencies.groupBy("phrase_id").agg(
        sort_array(collect_list(struct("frequency", "offset", "term"))).alias("terms"),
        every(col("frequency").isNotNull()).alias("possible"),
    )
    ranked_terms = sorted_terms.filter("possible").select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("rarity", "entry"),
    )
    return ranked_terms.select(
        "phrase_id", "length", "rarity", "entry.offset", "entry.term"
    )


def _match_term_positions(
    starts: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Join each candidate start to its phrase's `terms`, keeping those found within `slop` of the expected position."""
    position = col("start") + col("offset")
    expected = starts.join(terms, "phrase_id").withColumn(
        "position", explode(sequence(position - slop, position + slop))
    )
    postings = index.join(terms.select("term"), "term", "left_semi")
    return expected.join(postings, ["doc_key", "position", "term"], "left_semi")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the benchmark items `(item_id, text)`.

    A word is a hit if it falls within a match of an item's `width`-word n-gram, or of a whole shorter item.
    Returns `doc_key`, `doc_id`, `n_words`, `n_hit`, the matched `spans` in word positions and the sorted, distinct
    `item_ids`. Null or empty text has no words, so such an item matches nothing. An item with a null id still
    produces hits but is omitted from `item_ids`.
    """
    with workspace(docs.sparkSession) as store:
        index = store(build_inverted_index(docs))
        ngrams = store(benchmark_ngrams(benchmark, width))
        matches = find_phrase_matches(index, ngrams, slop)
        phrase_items = ngrams.select("phrase_id", "item_id")
        doc_item_pairs = (
            matches.select("doc_key", "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
        )
        items_per_doc = doc_item_pairs.groupBy("doc_key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        doc_lengths = index.groupBy("doc_key").agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )
        hits = merge_spans(matches, "doc_key").join(items_per_doc, "doc_key")
        report = materialize(doc_lengths.join(hits, "doc_key", "left"))

    doc_stats = (
        to_keyed_docs(docs)
        .select("doc_key", "doc_id")
        .join(report, "doc_key", "left")
        .fillna({"n_words": 0})
    )
    # Clamp the spans, since a proximity match can extend past either end of its document.
    spans = transform(
        coalesce("spans", empty_spans()),
        lambda span: struct(
            greatest(span["start"], lit(0)).alias("start"),
            least(span["end"], col("n_words")).alias("end"),
        ),
    )
    return doc_stats.select(
        "doc_key",
        "doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` that have no benchmark matches."""
    return exclude_docs(
        docs, measure_contamination(docs, benchmark, width, slop).filter("n_hit > 0")
    )

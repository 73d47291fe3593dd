"""Exact substring deduplication using prefix doubling over the suffixes of a corpus.

A suffix's *rank* at length h identifies the equivalence class of suffixes that share its first h bytes. Each
iteration pairs a suffix's rank with that of the suffix up to h bytes ahead, sorts the pairs in Spark, and reranks
them. Suffixes in singleton classes are discarded, and iteration stops at the threshold length. See
Dementiev, Kärkkäinen, Mehnert and Sanders, "Better External Memory Suffix Array Construction", JEA 2008.

One row per byte would be dozens of times the corpus size in every iteration. Four exact optimizations avoid that:

- Identical documents are deduplicated up front, and only the first is ranked.
- A repeated substring also repeats its minimizer, so only segments around repeated minimizers are candidates.
  Short minimizers prefilter the corpus cheaply, and long ones then remove false positives.
- The rank of a class is its earliest position. Within a duplicated passage, ranks therefore increase with
  positions, and one row `(doc, start, count, rank_doc, rank_start)` run-length encodes a whole *run* of suffixes.
  This also simplifies detection: a substring is a duplicate if its rank differs from its own position.
- Identical runs within a task, as in periodic or heavily duplicated text, are shuffled and ranked as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    xxhash64,
)

from adledger.llm import arrays
from adledger.llm.corpus import to_keyed_docs
from adledger.llm.minimizers import minimizer_runs
from adledger.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    empty_spans,
    segments_outside_spans,
)
from adledger.llm.staging import Store, broadcast_if_small, materialize, workspace
from adledger.operators.joins import lookup

MIN_LENGTH = 100

# Tuning parameters: these affect how the work is partitioned, not the results.
SEED_LENGTH = 32
RANK_BLOCK = 512
HEAVY_BUCKET_SUFFIXES = 100_000
BUCKET_SLOTS = 1 << 16
SUFFIXES_AT_ONCE = 250_000
RUNS_AT_ONCE = 200_000
RUNS_IN_A_ROW = 2048
WEIGH_EVERY = 256

_DOC_GAP = 1 << 33
_COPY_BYTES = 16
_RUN = ["doc", "start", "count", "rank_doc", "rank_start"]
_PAIR = [*_RUN, "next_doc", "next_start"]
_BLOCK = ["rank_doc", "block", "next_doc", "gap"]


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also starts at an earlier position.

    Earlier means in a document with a smaller id, or earlier in the same document. Substrings never cross documents
    and are matched against the original input, so the first occurrence is kept. Different texts that share an id are
    ordered by key. Returns `doc_key`, `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes
    for each row. The bytes are UTF-8, but a span boundary may split a multi-byte character.
    """
    keyed_docs = to_keyed_docs(docs).withColumn("text", col("text").cast("binary"))
    joined = keyed_docs.join(
        find_repeated_spans(keyed_docs, min_length), "doc_key", "left"
    )
    spans = coalesce("spans", empty_spans())
    return joined.select(
        "doc_key",
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        array_join(segments_outside_spans(col("text"), spans).cast("array<string>"), "")
        .cast("binary")
        .alias("kept"),
    )


def find_repeated_spans(rows: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_key` and the `spans` to remove for each keyed row whose binary `text` has duplicate spans."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    rows = rows.filter(length("text") >= min_length)
    with workspace(rows.sparkSession) as store:
        documents = store(_number_documents(rows, store))
        unique_docs = documents.filter("is_original").select("doc_key", "doc")
        segments = _find_candidate_segments(rows, unique_docs, min_length, store)

        prefix_length = min(SEED_LENGTH, min_length)
        runs = _seed_ranks(segments, prefix_length, store)
        while prefix_length < min_length:
            offset = min(prefix_length, min_length - prefix_length)
            pairs = store(_pair_with_offset_ranks(runs, offset))
            runs, prefix_length = _pair_ranks(pairs, store), prefix_length + offset
            if pairs.isEmpty():
                break

        duplicate_runs = runs.filter("doc != rank_doc OR start != rank_start")
        spans = duplicate_runs.select(
            "doc",
            "start",
            (col("start") + col("count") + (min_length - 1)).alias("end"),
        )
        merged_spans = (
            merge_spans(spans, "doc")
            .join(unique_docs, "doc")
            .select("doc_key", "spans")
        )
        full_span = array(
            struct(lit(0).alias("start"), col("n_bytes").alias("end"))
        ).cast(SPANS_TYPE)
        return materialize(
            merged_spans.union(
                documents.filter("NOT is_original").select("doc_key", full_span)
            )
        )


def _number_documents(rows: DataFrame, store: Store) -> DataFrame:
    """Assign each document a number `doc` that increases with its id, and flag the first occurrence of each text."""
    digests = rows.select(
        "doc_key",
        "doc_id",
        length("text").alias("n_bytes"),
        unhex(md5("text")).alias("digest"),
    )
    ordered = store(digests.distinct()).orderBy(asc_nulls_last("doc_id"), "doc_key")
    numbered = store(ordered.withColumn("doc", monotonically_increasing_id()))
    first_docs = numbered.groupBy("digest").agg(F.min("doc").alias("first"))
    joined = lookup(numbered, first_docs, ["digest"], "inner")
    return joined.select(
        "doc_key", "doc", "n_bytes", (col("doc") == col("first")).alias("is_original")
    )


def _find_candidate_segments(
    rows: DataFrame, unique_docs: DataFrame, min_length: int, store: Store
) -> DataFrame:
    """Return segments `(doc, start, text)` that cover every repeated substring in the deduplicated documents.

    The larger the corpus, the greater the share of short substrings that recur by chance, and ranking them is wasted
    work. The second pass removes these false positives, along with texts that match only their own exact duplicates.
    """
    texts = rows.selectExpr("doc_key AS piece", "0L AS start", "text")
    candidates = _find_candidate_spans(texts, min_length, store).join(
        unique_docs.withColumnRenamed("doc_key", "piece"), "piece"
    )
    segments = store(_extract_segments(texts, store(candidates))).withColumn(
        "piece", xxhash64("doc", "start")
    )
    return store(
        _extract_segments(
            segments,
            store(
                _find_candidate_spans(
                    segments, min_length, store, size=2 * min_length // 3
                )
            ),
        )
    )


def _find_candidate_spans(
    segments: DataFrame, min_length: int, store: Store, size: int | None = None
) -> DataFrame:
    """Return the spans of each `piece` covered by substrings whose minimizer occurs more than once."""

    def extract_minimizers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            runs = minimizer_runs(
                *arrays.get_bytes_and_offsets(batch["text"]), min_length, size
            )
            ends = runs.starts + runs.counts + (min_length - 1)
            columns = [runs.hashes, batch["piece"].take(runs.texts), runs.starts, ends]
            yield pa.record_batch(columns, ["minimizer", "piece", "start", "end"])

    anchors = segments.select("piece", "text").mapInArrow(
        extract_minimizers, "minimizer long, piece long, start long, end long"
    )
    repeated = store(
        anchors.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    return merge_spans(anchors.join(repeated, "minimizer", "left_semi"), "piece")


def _extract_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate span as `(doc, start, text)`, with `start` relative to the whole document."""

    def extract_span(span: Column) -> Column:
        text = col("text").substr(
            (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")
        )
        return struct((col("start") + span["start"]).alias("start"), text.alias("text"))

    deduplicated = texts.join(candidates, "piece").dropDuplicates(["piece"])
    return deduplicated.select("doc", inline(transform("spans", extract_span)))


def _seed_ranks(segments: DataFrame, prefix_length: int, store: Store) -> DataFrame:
    """Rank suffixes by their first `prefix_length` bytes, bucketed by minimizer so they are shuffled as runs."""

    def estimate_bucket_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            runs = minimizer_runs(
                *arrays.get_bytes_and_offsets(batch["text"]), prefix_length
            )
            # Carry small counts over to the next run to emit fewer rows while still detecting skew.
            weights = (
                np.diff(arrays.lengths_to_offsets(runs.counts) // WEIGH_EVERY)
                * WEIGH_EVERY
            )
            yield pa.record_batch(
                [runs.hashes[weights > 0], weights[weights > 0]], ["bucket", "count"]
            )

    def extract_seeds(
        slots: list[int], include: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            data, offsets = arrays.get_bytes_and_offsets(batch["text"])
            runs = minimizer_runs(data, offsets, prefix_length)
            doc, start = arrays.columns_to_numpy(batch, "doc", "start")
            selected = np.flatnonzero(
                np.isin(runs.hashes % BUCKET_SLOTS, slots) == include
            )
            for chunk in arrays.slice_by_weight(
                runs.counts[selected], SUFFIXES_AT_ONCE
            ):
                text_idx, starts, counts, hashes = (
                    column[selected[chunk]] for column in runs
                )
                substrings = arrays.substrings(
                    data, offsets[text_idx] + starts, counts + (prefix_length - 1)
                )
                columns = [
                    hashes,
                    doc[text_idx],
                    start[text_idx] + starts,
                    counts,
                    substrings,
                ]
                yield _combine_duplicate_runs(
                    pa.record_batch(
                        columns, ["bucket", "doc", "start", "count", "text"]
                    ),
                    substrings,
                )

    def get_class_ids(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = arrays.get_bytes_and_offsets(batch["text"])
        prefixes = sliding_window_view(data, prefix_length)[
            arrays.concat_ranges(offsets[:-1], batch["count"].to_numpy())
        ]
        return _rows_to_binary(prefixes).dictionary_encode().indices.to_numpy()

    def get_runs(slots: list[int], include: bool) -> DataFrame:
        schema = (
            "bucket long, doc long, start long, count long, text binary, copies binary"
        )
        return segments.mapInArrow(partial(extract_seeds, slots, include), schema)

    skewed_buckets = store(
        _find_skewed_buckets(
            segments.select("text").mapInArrow(
                estimate_bucket_sizes, "bucket long, count long"
            )
        )
    )
    return _rerank_suffixes(
        get_runs,
        skewed_buckets,
        [],
        get_class_ids,
        lambda df: _replicate_seed_representatives(df, prefix_length, store),
        store,
    )


def _pair_with_offset_ranks(runs: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix with the rank `offset` bytes ahead. If that suffix was discarded, this one is also unique."""

    def build_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        sorted_batch = batch.take(
            _global_positions(*arrays.columns_to_numpy(batch, "doc", "start")).argsort()
        )
        doc, start, count, rank_doc, rank_start = _merge_adjacent_runs(
            *arrays.columns_to_numpy(sorted_batch, *_RUN)
        )
        run_start = _global_positions(doc, start)
        run_end = run_start + count
        first_overlap = np.searchsorted(run_end, run_start + offset, "right")
        n_overlaps = np.searchsorted(run_start, run_end + offset) - first_overlap
        run_idx = np.repeat(np.arange(len(doc)), n_overlaps)
        next_idx = arrays.concat_ranges(first_overlap, n_overlaps)
        overlap_start = np.maximum(run_start[run_idx], run_start[next_idx] - offset)
        sizes = np.minimum(run_end[run_idx], run_end[next_idx] - offset) - overlap_start
        shift = overlap_start - run_start[run_idx]
        next_shift = overlap_start + offset - run_start[next_idx]
        ranks = [
            rank_doc[run_idx],
            rank_start[run_idx] + shift,
            rank_doc[next_idx],
            rank_start[next_idx] + next_shift,
        ]
        return _split_at_block_boundaries(
            pa.record_batch(
                [doc[run_idx], start[run_idx] + shift, sizes, *ranks], _PAIR
            )
        )

    def pair_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Coalesce batches first: a single batch holds too few documents to find duplicate runs.
        for pairs in arrays.gathered(
            map(build_pairs, arrays.rebatch_by_key(batches, "doc")), RUNS_AT_ONCE
        ):
            yield _combine_duplicate_runs(
                pairs,
                _rows_to_binary(
                    np.column_stack(arrays.columns_to_numpy(pairs, *_PAIR[2:]))
                ),
            )

    # A single integer sort key lets Spark use radix sort, which is several times cheaper than comparing rows.
    return (
        runs.repartition("doc")
        .sortWithinPartitions("doc")
        .mapInArrow(pair_partition, f"{_long_columns_ddl(_PAIR)}, copies binary")
    )


def _split_at_block_boundaries(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Split runs so that each run's own ranks fall within a single rank block."""
    doc, start, count, rank_doc, rank_start, next_doc, next_start = (
        arrays.columns_to_numpy(pairs, *_PAIR)
    )
    first_block = rank_start // RANK_BLOCK
    n_blocks = (rank_start + count - 1) // RANK_BLOCK - first_block + 1
    run_idx = np.repeat(np.arange(len(pairs)), n_blocks)
    block_offsets = (
        arrays.concat_ranges(first_block, n_blocks) * RANK_BLOCK - rank_start[run_idx]
    )
    shift = np.maximum(block_offsets, 0)
    sizes = np.minimum(count[run_idx], block_offsets + RANK_BLOCK) - shift
    ranks = [
        rank_doc[run_idx],
        rank_start[run_idx] + shift,
        next_doc[run_idx],
        next_start[run_idx] + shift,
    ]
    return pa.record_batch([doc[run_idx], start[run_idx] + shift, sizes, *ranks], _PAIR)


def _combine_duplicate_runs(runs: pa.RecordBatch, content: pa.Array) -> pa.RecordBatch:
    """Combine runs with equal `content` into rows of at most `RUNS_IN_A_ROW` runs.

    Each row keeps its earliest run. `copies` packs the `doc` of every later run and its `start` relative to the row's.
    """
    content_ids, (
        doc,
        start,
    ) = content.dictionary_encode().indices.to_numpy(), arrays.columns_to_numpy(
        runs, "doc", "start"
    )
    order = np.lexsort((start, doc, content_ids))
    group_starts = arrays.run_starts(
        content_ids[order], np.arange(len(order)) // RUNS_IN_A_ROW
    )
    first_idx = order[group_starts]
    copy_idx = np.delete(order, group_starts)
    n_copies = np.diff(group_starts, append=len(order)) - 1
    positions = np.column_stack(
        [doc[copy_idx], start[copy_idx] - np.repeat(start[first_idx], n_copies)]
    )
    lengths = n_copies * _COPY_BYTES
    copies = arrays.substrings(
        positions.ravel().view(np.uint8),
        arrays.lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    return runs.take(first_idx).append_column("copies", copies)


def _unpack_copies(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the `doc` and relative `start` of every copy in run order, and the number of copies per run."""
    packed, offsets = arrays.get_bytes_and_offsets(runs["copies"])
    return packed.view(np.int64).reshape(-1, 2), np.diff(offsets) // _COPY_BYTES


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """View each matrix row as a fixed-size binary value."""
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize),
        len(matrix),
        [None, pa.py_buffer(matrix)],
    )


def _pair_ranks(pairs: DataFrame, store: Store) -> DataFrame:
    """Rank suffixes by their rank pairs. No run crosses a rank block boundary, so equal pairs share a bucket."""
    with_blocks = pairs.selectExpr(
        "*", f"rank_start div {RANK_BLOCK} AS block", "next_start - rank_start AS gap"
    )
    bucketed = with_blocks.select(
        xxhash64(*_BLOCK).alias("bucket"),
        *_BLOCK,
        "doc",
        "start",
        "count",
        "rank_start",
        "copies",
    )

    def get_class_ids(batch: pa.RecordBatch) -> np.ndarray:
        group_starts = arrays.run_starts(*arrays.columns_to_numpy(batch, *_BLOCK))
        group_ids = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(batch))
        )
        rank_start, count = arrays.columns_to_numpy(batch, "rank_start", "count")
        keys = arrays.concat_ranges(
            group_ids * RANK_BLOCK + rank_start % RANK_BLOCK, count
        )
        return pa.array(keys).dictionary_encode().indices.to_numpy()

    def get_runs(slots: list[int], include: bool) -> DataFrame:
        # Build the predicate as one SQL string to avoid a JVM call for each value in a long list.
        in_slots = (
            f"pmod(bucket, {BUCKET_SLOTS}) IN ({', '.join(map(str, slots))})"
            if slots
            else "false"
        )
        return bucketed.filter(expr(in_slots) == include)

    suffix_counts = bucketed.selectExpr(
        "bucket", f"count * (1 + length(copies) div {_COPY_BYTES}) AS count"
    )
    skewed_buckets = store(_find_skewed_buckets(suffix_counts))
    return _rerank_suffixes(
        get_runs,
        skewed_buckets,
        _BLOCK,
        get_class_ids,
        lambda df: _pair_witnesses(df, get_class_ids),
        store,
    )


def _find_skewed_buckets(suffix_counts: DataFrame) -> DataFrame:
    """Return the buckets with too many suffixes for one task, and the number of sub-buckets (`parts`) each needs."""
    n_parts = ceil(F.sum("count") / HEAVY_BUCKET_SUFFIXES)
    return (
        suffix_counts.groupBy("bucket").agg(n_parts.alias("parts")).filter("parts > 1")
    )


def _rerank_suffixes(
    get_runs: Callable[[list[int], bool], DataFrame],
    skewed_buckets: DataFrame,
    sort_cols: list[str],
    classes: Callable[[pa.RecordBatch], np.ndarray],
    get_representatives: Callable[[DataFrame], DataFrame],
    store: Store,
) -> DataFrame:
    """Rank each suffix by the earliest position in its class, and drop singleton classes.

    Each class falls within one `bucket`. Buckets are sorted by `sort_cols` and ranked in one pass, using `classes`
    to assign class ids to a batch's suffixes. Skewed buckets are salted into sub-buckets, each of which also gets
    *representatives* (flagged `is_witness`): replicas of the earliest suffixes of its classes, selected from the
    skewed buckets' runs by `get_representatives`. Ranks do not depend on which buckets are treated as skewed.

    Most runs are not in a skewed bucket and can skip the join with `skewed_buckets`. A bucket's *slot* is its value
    modulo `BUCKET_SLOTS`, so the list of slots with skewed buckets is bounded regardless of corpus size.
    `get_runs` either includes or excludes the listed slots, and only the runs in those slots are joined.
    """

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "bucket"):
            bucket, count = arrays.columns_to_numpy(batch, "bucket", "count")
            bucket_starts = arrays.run_starts(bucket)
            bounds = [*bucket_starts.tolist(), len(batch)]
            _, n_copies = _unpack_copies(batch)
            for chunk in arrays.slice_by_weight(
                np.add.reduceat(count * (1 + n_copies), bucket_starts), SUFFIXES_AT_ONCE
            ):
                buckets = batch[bounds[chunk.start] : bounds[chunk.stop]]
                yield _rank_by_first_occurrence(buckets, classes(buckets))

    (skewed_slots,) = skewed_buckets.agg(
        collect_set(pmod("bucket", BUCKET_SLOTS))
    ).first()
    bucketed = get_runs(skewed_slots, False).withColumn("is_witness", lit(False))
    if skewed_slots:
        with_parts = store(
            get_runs(skewed_slots, True).join(
                broadcast_if_small(skewed_buckets), "bucket", "left"
            )
        )
        representatives = get_representatives(
            with_parts.filter("parts > 1").drop("copies")
        )
        bucketed = bucketed.unionByName(
            _in_parts(with_parts).withColumn("is_witness", lit(False))
        )
        bucketed = bucketed.unionByName(
            representatives.selectExpr("*", "X'' AS copies", "true AS is_witness")
        )
    ordered = bucketed.repartition("bucket").sortWithinPartitions("bucket", *sort_cols)
    return ordered.mapInArrow(rank_partition, _long_columns_ddl(_RUN))


def _in_parts(runs: DataFrame) -> DataFrame:
    """Salt the bucket key to spread each bucket's runs across `parts` sub-buckets."""
    salt = pmod(xxhash64("doc", "start"), col("parts"))
    return runs.withColumn("bucket", xxhash64("bucket", salt)).drop("parts")


def _pair_witnesses(
    runs: DataFrame, classes: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Replicate the runs of each bucket's class representatives to all of its `parts` sub-buckets.

    A bucket of pairs has at most `RANK_BLOCK` classes, regardless of how many runs overlap in it, so a task emits at
    most that many rows per bucket, and usually just one. A singleton class matches its own representative and
    survives another iteration. Its rank is its own position, so it is not marked as a duplicate.
    """

    def select_representatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            for chunk in arrays.slice_by_weight(
                batch["count"].to_numpy(), SUFFIXES_AT_ONCE
            ):
                candidates = pa.concat_batches([*pending, batch[chunk]])
                selected = _select_class_representatives(
                    candidates, classes(candidates)
                )
                last_block_start = int(
                    arrays.run_starts(*arrays.columns_to_numpy(selected, *_BLOCK))[-1]
                )
                pending = [selected[last_block_start:]]
                yield selected[:last_block_start]
        yield from pending

    def reduce_partitions(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("bucket", *_BLOCK).mapInArrow(
            select_representatives, _long_columns_ddl(runs.columns)
        )

    representatives = reduce_partitions(reduce_partitions(runs).repartition("bucket"))
    replicated = representatives.withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )
    return replicated.withColumn("bucket", xxhash64("bucket", "part")).drop(
        "part", "parts"
    )


def _select_class_representatives(
    runs: pa.RecordBatch, classes: np.ndarray
) -> pa.RecordBatch:
    """Trim runs of pairs to the earliest suffix of each class, preserving order."""
    doc, start, count, rank_start = arrays.columns_to_numpy(
        runs, "doc", "start", "count", "rank_start"
    )
    row_idx = np.repeat(np.arange(len(runs)), count)
    positions = arrays.concat_ranges(_global_positions(doc, start), count)
    min_positions = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, classes, positions)
    selected = np.flatnonzero(positions == min_positions[classes])
    group_starts = arrays.run_starts(
        row_idx[selected], selected - np.arange(len(selected))
    )
    run_idx = row_idx[selected[group_starts]]
    shift = selected[group_starts] - arrays.lengths_to_offsets(count)[run_idx]
    sizes = np.diff(group_starts, append=len(selected))
    overrides = {
        "start": start[run_idx] + shift,
        "rank_start": rank_start[run_idx] + shift,
        "count": sizes,
    }
    source_runs = runs.take(run_idx)
    return pa.record_batch(
        [overrides.get(name, source_runs[name]) for name in runs.schema.names],
        schema=runs.schema,
    )


def _replicate_seed_representatives(
    runs: DataFrame, prefix_length: int, store: Store
) -> DataFrame:
    """Replicate the earliest suffix of each class that spans multiple sub-buckets to each of those sub-buckets.

    A seed bucket may have any number of classes, but a run has at most `prefix_length` suffixes. Within each
    sub-bucket, runs and then suffixes are deduplicated to their first occurrence, so a passage that occurs a
    billion times costs one row per byte per sub-bucket rather than per occurrence.
    """
    content_cols = ["count", "text"]
    first_position = F.min(struct("doc", "start")).alias("first")

    def deduplicate(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("bucket", *content_cols)
            .agg(first_position)
            .select("bucket", *content_cols, "first.*")
        )

    exploded = deduplicate(_in_parts(runs)).withColumn(
        "step", explode(sequence(lit(0), col("count") - 1))
    )
    prefix = col("text").substr((col("step") + 1).cast("int"), lit(prefix_length))
    suffix_cols = {
        "start": col("start") + col("step"),
        "count": lit(1).cast("long"),
        "text": prefix,
    }
    first_per_bucket = store(deduplicate(exploded.withColumns(suffix_cols)))
    shared_classes = (
        first_per_bucket.groupBy(*content_cols)
        .agg(first_position, F.count("*").alias("buckets"))
        .filter("buckets > 1")
    )
    return lookup(
        first_per_bucket.drop("doc", "start"), shared_classes, content_cols, "inner"
    ).select("bucket", *content_cols, "first.*")


def _rank_by_first_occurrence(
    batch: pa.RecordBatch, classes: np.ndarray
) -> pa.RecordBatch:
    """Return ranked runs for a batch's suffixes in non-singleton classes, including their packed copies."""
    doc, start, count = arrays.columns_to_numpy(batch, "doc", "start", "count")
    copies, n_copies = _unpack_copies(batch)
    row_idx, positions = np.repeat(np.arange(len(batch)), count), arrays.concat_ranges(
        _global_positions(doc, start), count
    )
    class_sizes = np.bincount(classes, (1.0 + n_copies)[row_idx])
    min_positions = np.full(len(class_sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, classes, positions)
    keep_mask = (class_sizes > 1)[classes] & ~batch["is_witness"].to_numpy(
        zero_copy_only=False
    )[row_idx]
    row_idx, positions, ranks = (
        row_idx[keep_mask],
        positions[keep_mask],
        min_positions[classes[keep_mask]],
    )
    group_starts = arrays.run_starts(
        row_idx, positions - np.arange(len(positions)), ranks - positions
    )
    (doc_idx, starts), (rank_doc_idx, rank_starts) = (
        np.divmod(values[group_starts], _DOC_GAP) for values in (positions, ranks)
    )
    docs = np.sort(batch["doc"].unique().to_numpy())
    ranked_cols = [
        docs[doc_idx],
        starts,
        np.diff(group_starts, append=len(positions)),
        docs[rank_doc_idx],
        rank_starts,
    ]

    copy_counts = n_copies[row_idx[group_starts]]
    copy_docs, shifts = copies[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(n_copies)[row_idx[group_starts]], copy_counts
        )
    ].T
    copy_cols = [
        copy_docs,
        np.repeat(starts, copy_counts) + shifts,
        *(np.repeat(column, copy_counts) for column in ranked_cols[2:]),
    ]
    return pa.record_batch(
        [np.concatenate(pair) for pair in zip(ranked_cols, copy_cols)], _RUN
    )


def _global_positions(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Encode `(doc, start)` as one order-preserving position within a batch, with a wide gap between documents."""
    return np.unique(doc, return_inverse=True)[1] * _DOC_GAP + start


def _merge_adjacent_runs(
    doc: np.ndarray,
    start: np.ndarray,
    count: np.ndarray,
    rank_doc: np.ndarray,
    rank_start: np.ndarray,
) -> list[np.ndarray]:
    """Merge consecutive runs whose positions and ranks are both contiguous."""
    offsets = arrays.lengths_to_offsets(count)
    group_starts = arrays.run_starts(
        doc, start - offsets[:-1], rank_doc, rank_start - start
    )
    counts = np.diff(offsets[group_starts], append=offsets[-1])
    return [
        doc[group_starts],
        start[group_starts],
        counts,
        rank_doc[group_starts],
        rank_start[group_starts],
    ]


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)

"""Exact Jaccard similarity self-join of documents on word shingles, using R-trees over count vectors.

A corpus is too large for one tree, so Spark partitions the sets across many small trees without missing a pair:

1. Documents with too many unique shingles to reach the threshold are pruned. Identical sets are deduplicated.
2. Prefix filtering: similar sets must share one of their rarest shingles. Sets that do are grouped into a *cell*,
   and large cells are split into *tiles* of bounded size. A pair is only compared in the first cell it shares.
3. In each tile, R-trees over the count vectors find the candidate pairs whose overlap bound reaches the threshold.
4. Only sets in a candidate pair are fetched and verified. Each tile emits per-set link counts and a spanning
   forest of the links, so a cluster of near duplicates is never materialized as a table of all its pairs.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from adledger.llm import arrays, rtree
from adledger.llm.corpus import doc_key, to_keyed_docs
from adledger.llm.staging import Store, broadcast_if_small, materialize, workspace
from adledger.operators.components import connected_components
from adledger.operators.joins import lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Tuning parameters. They affect how the work is partitioned, but not the results.
COUNT_GROUPS = 128
COMMON_SHINGLE_SETS = 16
PART_SETS = 768
PART_SHINGLES = 1_000_000
PROBE_MARGIN = 1.6


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than `width` words yields one shingle; null
    or blank text has no shingles and no links. For each row, returns `doc_key`, `doc_id`, `n_shingles`, `n_links`
    (the number of directly linked documents), `component_id` (the smallest id in its connected component) and
    `is_first`, true for one document per component: the one with the smallest id, with ties broken by key.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = to_keyed_docs(docs)
    with workspace(docs.sparkSession) as store:
        sampled_sets = store(
            build_shingle_sets(keyed_docs, width, share=PROBE_MARGIN * float(1 - ratio))
        )
        candidate_docs = broadcast_if_small(
            store(_find_candidate_docs(sampled_sets, ratio))
        )
        shingled_docs = build_shingle_sets(
            keyed_docs.join(candidate_docs, "doc_key", "left_semi"), width
        )
        doc_sets = store(shingled_docs.withColumn("set_key", xxhash64("shingles")))
        doc_set_keys = doc_sets.select("doc_key", "doc_id", "set_key").distinct()
        sets = store(_deduplicate_sets(doc_sets, doc_set_keys))

        tiles = _build_tiles(sets, _assign_cells(sets, ratio, store))
        candidates = _apply_per_tile(
            tiles,
            partial(_find_candidate_pairs, ratio),
            "tile long, set_key long, slot int, partners binary",
        )
        candidate_sets = store(candidates).join(
            sets.select("set_key", "copies", "shingles"), "set_key"
        )
        links = store(
            _apply_per_tile(
                candidate_sets,
                partial(_verify_pairs, ratio),
                "set_key long, n_links long, root long",
            )
        )
        return materialize(_build_report(sampled_sets, doc_set_keys, sets, links))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each near-duplicate component, returning one row even if that document is repeated."""
    first_doc_keys = (
        near_duplicates(docs, width, threshold).filter("is_first").select("doc_key")
    )
    keyed_docs = docs.select(doc_key(docs).alias("doc_key"), struct("*").alias("row"))
    return (
        keyed_docs.join(first_doc_keys, "doc_key", "left_semi")
        .dropDuplicates(["doc_key"])
        .select("row.*")
    )


def build_shingle_sets(rows: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return each keyed row's total `n_shingles` and its `shingles` in the lowest `share` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            hashes, sizes = _shingle_hashes(batch["text"], width)
            in_sample = hashes <= max_hash
            counts = np.diff(
                arrays.lengths_to_offsets(in_sample)[arrays.lengths_to_offsets(sizes)]
            )
            columns = [
                batch["doc_key"],
                batch["doc_id"],
                sizes,
                arrays.to_list_array(hashes[in_sample].view(np.int64), counts),
            ]
            yield pa.record_batch(
                columns, ["doc_key", "doc_id", "n_shingles", "shingles"]
            )

    return rows.mapInArrow(
        shingle_batches,
        "doc_key long, doc_id long, n_shingles long, shingles array<long>",
    )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the count per text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `width` still yields a single shingle.
    starts = arrays.lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = arrays.hash_strings(
        words.distinct
    )[words.indexes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes = arrays.mix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes[arrays.concat_ranges(starts[:-1], counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_indices = arrays.run_starts(
        hashes, np.repeat(np.arange(len(counts)), counts)
    )
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that another set can lack and still meet `threshold`."""
    return expr(
        f"n_shingles * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _find_candidate_docs(sampled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents that may have a link. Sampled unique-shingle counts are lower bounds, so pruning is safe."""
    doc_shingles = sampled_sets.select("doc_key", explode("shingles").alias("shingle"))
    frequencies = doc_shingles.groupBy("shingle").agg(
        count("*").alias("owners"), F.min("doc_key").alias("doc_key")
    )
    unique_counts = (
        frequencies.filter("owners = 1")
        .groupBy("doc_key")
        .agg(count("*").alias("private"))
    )
    doc_stats = sampled_sets.filter("n_shingles > 0").join(
        unique_counts, "doc_key", "left"
    )
    return doc_stats.filter(
        coalesce("private", lit(0)) <= _max_missing_shingles(threshold)
    ).select("doc_key")


def _deduplicate_sets(doc_sets: DataFrame, doc_set_keys: DataFrame) -> DataFrame:
    """Return one row per distinct set with its shingles, count vector and document count (`copies`)."""

    @arrow_udf("array<int>")
    def build_count_vectors(shingles: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(shingles)), shingles.value_lengths().to_numpy()
        )
        buckets = (
            row_indices * COUNT_GROUPS + shingles.flatten().to_numpy() % COUNT_GROUPS
        )
        counts = np.bincount(buckets, minlength=len(shingles) * COUNT_GROUPS).astype(
            np.int32
        )
        return arrays.to_list_array(counts, np.full(len(shingles), COUNT_GROUPS))

    copy_counts = doc_set_keys.groupBy("set_key").agg(
        count("*").alias("copies"), F.min("doc_key").alias("doc_key")
    )
    sets = doc_sets.join(copy_counts.drop("set_key"), "doc_key").dropDuplicates(
        ["doc_key"]
    )
    return sets.select(
        "set_key",
        "n_shingles",
        "copies",
        "shingles",
        build_count_vectors("shingles").alias("counts"),
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return each set's first `_max_missing_shingles + 1` shingles, in a global order with frequent shingles last."""
    shingles = sets.select("set_key", explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    common_shingles = broadcast_if_small(
        store(frequencies.filter(col("frequency") >= COMMON_SHINGLE_SETS))
    )
    by_frequency = sort_array(collect_list(struct("frequency", "shingle")))["shingle"]
    tails = (
        shingles.join(common_shingles, "shingle")
        .groupBy("set_key")
        .agg(by_frequency.alias("tail"))
    )
    tail = coalesce("tail", array())
    prefix = F.slice(
        concat(array_except("shingles", tail), tail),
        1,
        (_max_missing_shingles(threshold) + 1).cast("int"),
    )
    return sets.join(tails, "set_key", "left").select(
        "set_key", "n_shingles", explode(prefix).alias("shingle")
    )


def _assign_cells(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return each set's `cells`, largest first, with the number of `parts` each cell is split into.

    Sets that share a prefix shingle are assigned to the cell keyed by their minimum `set_key`. A cluster of near
    duplicates shares many shingles but has few distinct minimum keys, so each set is assigned to only a few cells.
    """
    prefixes = store(_build_prefixes(sets, threshold, store))
    shingle_cells = prefixes.groupBy("shingle").agg(
        F.min("set_key").alias("cell"), count("*").alias("sets")
    )
    shared_shingles = store(shingle_cells.filter("sets > 1").drop("sets"))
    assignments = store(
        prefixes.join(shared_shingles, "shingle")
        .select("cell", "set_key", "n_shingles")
        .distinct()
    )
    load_factor = greatest(count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)
    n_parts = least(ceil(load_factor), count("*")).cast("int")
    cell_sizes = store(
        assignments.groupBy("cell").agg(
            count("*").alias("sets"), n_parts.alias("parts")
        )
    )
    cells = sort_array(collect_list(struct("sets", "cell", "parts")), asc=False)
    return (
        assignments.join(cell_sizes, "cell")
        .groupBy("set_key")
        .agg(cells.alias("cells"))
    )


def _build_tiles(sets: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate count vectors to each `tile`, a pair of a cell's parts. `side` is 0 for a part paired with itself."""
    vectors = sets.select("set_key", "counts").join(cells, "set_key")
    assignments = vectors.select("*", posexplode("cells").alias("rank", "place"))
    part = pmod(xxhash64("set_key"), col("place.parts")).cast("int")
    other_part = col("other")
    return assignments.withColumn(
        "other", explode(sequence(lit(0), col("place.parts") - 1))
    ).select(
        xxhash64(
            "place.cell", least(part, other_part), greatest(part, other_part)
        ).alias("tile"),
        signum(part - other_part).cast("int").alias("side"),
        "set_key",
        "counts",
        F.slice(col("cells.cell"), 1, col("rank")).alias("earlier_cells"),
    )


def _apply_per_tile(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to the rows of each tile. Most tiles are tiny, so many are sent to Python in one Arrow batch."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            starts = arrays.run_starts(batch["tile"].to_numpy()).tolist()
            results = [
                func(batch[start:end])
                for start, end in zip(starts, [*starts[1:], len(batch)])
            ]
            if results := [result for result in results if result is not None]:
                yield pa.concat_batches(results)

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "set_key")
        .mapInArrow(process_batches, schema)
    )


def _find_candidate_pairs(
    threshold: Fraction, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return the tile's sets that are in a candidate pair, each with a `slot` and a bitmap of its partners' slots."""
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    pair_mask = ~_shares_earlier_cell(tile["earlier_cells"])[np.ix_(left, right)]
    if not sides.any():
        pair_mask = np.triu(pair_mask, 1)
    if not pair_mask.any():
        return None
    vectors = tile["counts"].flatten().to_numpy().reshape(len(tile), -1)
    join_inputs = (vectors[left], vectors[right]) if sides.any() else (vectors, vectors)
    pairs = np.zeros((len(tile), len(tile)), bool)
    pairs[np.ix_(left, right)] = rtree.find_candidate_pairs(
        *join_inputs, threshold, pair_mask
    )
    candidate_indices = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    if not len(candidate_indices):
        return None
    bitmaps = [
        row.tobytes()
        for row in np.packbits(
            pairs[np.ix_(candidate_indices, candidate_indices)], axis=1
        )
    ]
    candidates = tile.select(["tile", "set_key"]).take(candidate_indices)
    slots = pa.array(np.arange(len(candidate_indices), dtype=np.int32))
    return candidates.append_column("slot", slots).append_column(
        "partners", pa.array(bitmaps)
    )


def _shares_earlier_cell(earlier_cells: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that share an earlier cell and are compared there instead."""
    sets_by_cell = defaultdict(list)
    for set_index, cells in enumerate(earlier_cells.to_pylist()):
        for cell in cells:
            sets_by_cell[cell].append(set_index)
    shares_cell = np.zeros((len(earlier_cells), len(earlier_cells)), bool)
    for set_indices in sets_by_cell.values():
        if len(set_indices) > 1:
            shares_cell[np.ix_(set_indices, set_indices)] = True
    return shares_cell


def _verify_pairs(threshold: Fraction, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact overlap. Return each linked set's link count and spanning tree `root`."""
    tile = tile.sort_by("slot")
    keys, copies = arrays.columns_to_numpy(tile, "set_key", "copies")
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    encoded = tile["shingles"].flatten().dictionary_encode()
    tokens = np.split(
        encoded.indices.to_numpy(), arrays.lengths_to_offsets(sizes)[1:-1]
    )
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    n_links = np.zeros(len(tile), np.int64)
    roots = keys.copy()
    for slot, bitmap in enumerate(tile["partners"].to_pylist()):
        partners = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        if not len(partners):
            continue
        in_current_set[tokens[slot]] = True
        hits = in_current_set.take(
            np.concatenate([tokens[partner] for partner in partners.tolist()])
        )
        in_current_set[tokens[slot]] = False
        overlaps = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        linked_slots = partners[
            rtree.meets_jaccard_threshold(
                overlaps, sizes[slot] + sizes[partners], threshold
            )
        ]
        n_links[slot] += copies[linked_slots].sum()
        n_links[linked_slots] += copies[slot]
        roots_to_merge = np.append(roots[linked_slots], roots[slot])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch(
        [keys, n_links, roots], ["set_key", "n_links", "root"]
    ).filter(n_links > 0)


def _build_report(
    sampled_sets: DataFrame, doc_set_keys: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.select(col("set_key").alias("a"), col("root").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "set_key")
    degrees = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    set_stats = sets.join(degrees, "set_key", "left").join(
        components, "set_key", "left"
    )
    set_stats = set_stats.select(
        "set_key",
        coalesce("component", "set_key").alias("component"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    doc_components = lookup(doc_set_keys, set_stats, ["set_key"], "inner")
    first_doc = F.min(
        struct(col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key")
    )
    doc_stats = lookup(
        doc_components,
        doc_components.groupBy("component").agg(first_doc.alias("first")),
        ["component"],
        "inner",
    )
    return sampled_sets.join(
        doc_stats.select("doc_key", "n_links", "first"), "doc_key", "left"
    ).select(
        "doc_key",
        "doc_id",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce(col("first.doc_key") == col("doc_key"), lit(True)).alias("is_first"),
    )

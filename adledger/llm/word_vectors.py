"""Word vectors learned by random indexing and pooled into one feature vector per document.

Every word has a fixed, sparse, random *index vector*. Its word vector is the sum of the index vectors of its
neighbours across the corpus, so words that occur in similar contexts get similar vectors. The sums are integers
and are aggregated by Spark in one pass. See Kanerva, Kristoferson and Holst, "Random Indexing of Text Samples for
Latent Semantic Analysis", CogSci 2000.

Each word has two representations with separate vectors: its spelling, and its shape, such as `Aa.` for
`Hello.`, which is informative even for unseen words. Both are hashed into fixed-size tables, so every word
in any corpus contributes and the model size is known in advance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm import arrays
from adledger.llm.corpus import text_or_empty

SPELLING_ROWS = 1 << 15
SHAPE_ROWS = 1 << 12
TABLE_ROWS = SPELLING_ROWS + SHAPE_ROWS
DIMENSIONS = 32
NON_ZEROS = 2
NUM_FEATURES = 2 * (DIMENSIONS + 3)

# Index and sign of each non-zero entry in each row's index vector. The entries use disjoint subsets of the dimensions.
_PROJECTION_HASHES = arrays.mix64(
    np.arange(1, NON_ZEROS * TABLE_ROWS + 1, dtype=np.uint64)
).reshape(NON_ZEROS, TABLE_ROWS)
_PROJECTION_INDICES = (_PROJECTION_HASHES % (DIMENSIONS // NON_ZEROS)).astype(
    np.int8
) * NON_ZEROS + np.arange(NON_ZEROS, dtype=np.int8)[:, None]
_PROJECTION_SIGNS = np.where(_PROJECTION_HASHES >> 63, 1, -1).astype(np.int8)


def _word_shapes(words: pa.Array) -> pa.Array:
    """Collapse each run of uppercase letters, other letters or digits to a single `A`, `a` or `0`."""
    for pattern, replacement in (
        (r"[^\P{L}\p{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _table_rows(words: arrays.Words) -> list[np.ndarray]:
    """Hash each word to two table rows: one for its spelling, and one for its shape and length bucket."""
    length_bucket = np.log2(pc.utf8_length(words.distinct).to_numpy()).astype(np.uint64)
    shapes = _word_shapes(words.distinct).dictionary_encode()
    shape_hashes = arrays.hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    spelling_rows = arrays.hash_strings(words.distinct) % SPELLING_ROWS
    shape_rows = SPELLING_ROWS + arrays.mix64(shape_hashes + length_bucket) % SHAPE_ROWS
    return [
        rows.astype(np.int64)[words.indexes] for rows in (spelling_rows, shape_rows)
    ]


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a table of `TABLE_ROWS` unit vectors from all texts in the corpus. Unused rows are zero."""
    sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]

    def sum_context_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(TABLE_ROWS * DIMENSIONS, np.int64)
        for batch in arrays.rebatch_by_text_size(batches):
            words = arrays.split_words(batch["text"])
            bigram_starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(words.counts)[:-1],
                np.maximum(words.counts - 1, 0),
            )
            for rows in _table_rows(words):
                left = rows[bigram_starts]
                right = rows[bigram_starts + 1]
                for indices, signs in zip(
                    _PROJECTION_INDICES, _PROJECTION_SIGNS.astype(np.int64)
                ):
                    np.add.at(sums, left * DIMENSIONS + indices[right], signs[right])
                    # Rotate the preceding word's index vector to distinguish left context from right context.
                    np.add.at(
                        sums,
                        right * DIMENSIONS + ((indices + 1) % DIMENSIONS)[left],
                        signs[left],
                    )
        table = sums.reshape(TABLE_ROWS, DIMENSIONS)
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(table[nonzero_rows].T)],
            ["row", *sum_cols],
        )

    schema = ", ".join(f"{name} long" for name in ["row", *sum_cols])
    partial_sums = docs.select(text_or_empty(docs).alias("text")).mapInArrow(
        sum_context_vectors, schema
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    vectors = np.zeros((TABLE_ROWS, DIMENSIONS))
    vectors[totals["row"].to_numpy()] = np.column_stack(
        arrays.columns_to_numpy(totals, *sum_cols)
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_text_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute `NUM_FEATURES` features for each text, or zeros if it has no words.

    For both spellings and shapes: the mean word vector, its L2 norm, the mean similarity of adjacent words,
    and the share of bigrams already seen in the text. The last two measure repetition.
    """
    words = arrays.split_words(texts)
    features = np.zeros((len(texts), 2, DIMENSIONS + 3))
    for table_idx, all_rows in enumerate(_table_rows(words)):
        for text_idx, rows in enumerate(np.split(all_rows, words.counts.cumsum())[:-1]):
            if len(rows):
                features[text_idx, table_idx] = _pool(rows, vectors)
    return features.reshape(len(texts), NUM_FEATURES)


def _pool(
    rows: np.ndarray, vectors: np.ndarray, chunk_size: int = 1 << 16
) -> np.ndarray:
    total, similarity = np.zeros(DIMENSIONS), 0.0
    for start in range(0, len(rows), chunk_size):
        chunk = vectors.take(rows[start : start + chunk_size + 1], axis=0)
        total += chunk[:chunk_size].sum(axis=0)
        similarity += float(np.einsum("ij,ij->", chunk[:-1], chunk[1:]))
    bigrams = np.sort(rows[:-1] * TABLE_ROWS + rows[1:])
    n_repeats = np.count_nonzero(bigrams[1:] == bigrams[:-1])
    return np.append(total, [np.sqrt(total @ total), similarity, n_repeats]) / len(rows)

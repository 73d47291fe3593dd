"""A quality classifier: random-indexing word vectors pooled per document, then a calibrated two-layer network.

Word vectors are learned from the full corpus. The network is trained on a bounded sample of labeled
documents, then scores all documents without a shuffle. A score depends only on the document's text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from adledger.llm import arrays, network
from adledger.llm.corpus import to_keyed_docs
from adledger.llm.word_vectors import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_text_features,
)

MAX_TRAINING_ROWS = 30_000
CALIBRATION_FOLDS = 5

# If either class has fewer examples than this, no calibration set is held out.
MIN_CALIBRATED_EXAMPLES = 25


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: network.Network

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1. Null or blank text is scored as an all-zero feature vector."""
        vectors = self.vectors
        trained_network = self.network

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                trained_network.probabilities(
                    _extract_features(texts, vectors.value)
                ).round(9)
            )

        return predict_probability(coalesce(text, lit("")))


def _extract_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    slices = arrays.slice_by_weight(
        pc.binary_length(texts).to_numpy(), arrays.SLICE_BYTES
    )
    return np.concatenate(
        [
            np.zeros((0, NUM_FEATURES)),
            *(pool_text_features(texts[row_slice], vectors) for row_slice in slices),
        ]
    )


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Learn word vectors from all documents and train the network on at most `max_training_rows` labeled ones.

    `labels_df` has columns `(doc_id, label)`. Rows with a label other than 0 or 1, a null ID or no matching
    document are ignored, and conflicting labels resolve to 0. Sampling uses a hash of the ID, so training is
    deterministic. One fifth of the sample is held out for temperature scaling, split by text hash so that
    duplicates stay in the same fold. Unless both classes are present, every score is the smoothed positive
    rate, which is 0.5 if there are no labels.
    """
    vectors = docs_df.sparkSession.sparkContext.broadcast(learn_word_vectors(docs_df))

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        values = _extract_features(texts, vectors.value).astype(np.float32)
        return arrays.to_list_array(values.ravel(), np.full(len(texts), NUM_FEATURES))

    valid_labels_df = labels_df.filter(col("label").isin(0, 1)).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    resolved_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sample_df = resolved_labels_df.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    examples_df = to_keyed_docs(docs_df).join(broadcast(sample_df), "doc_id")
    fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS))
    example = struct("label", fold.alias("fold"), featurize("text").alias("features"))
    featurized_df = examples_df.select("doc_id", "doc_key", example.alias("example"))
    # Deduplicate by ID so the sample stays within `max_training_rows` even if rows share an ID.
    deduplicated_df = featurized_df.groupBy("doc_id").agg(
        min_by("example", "doc_key").alias("example")
    )
    table = deduplicated_df.select("doc_id", "example.*").toArrow().sort_by("doc_id")

    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )
    label, fold = arrays.columns_to_numpy(table, "label", "fold")
    is_holdout = (fold == 0) & (
        np.bincount(label, minlength=2).min() >= MIN_CALIBRATED_EXAMPLES
    )
    trained_network = network.train(features[~is_holdout], label[~is_holdout])
    return QualityModel(
        vectors,
        network.calibrate(trained_network, features[is_holdout], label[is_holdout]),
    )


def score_documents(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with each document's quality score."""
    return docs_df.withColumn("score", model.score(docs_df["text"]))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`."""
    return docs_df.filter(model.score(docs_df["text"]) >= min_score)

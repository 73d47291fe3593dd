from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from adledger.llm import classifier, network, queries, word_vectors
from adledger.sources.frames import create_local_df
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    collect_row_counts,
)


def create_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id long, label int")


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scores_pdf = (
        queries.quality_scores(spark, input_dir)
        .join(queries.read_table(spark, input_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        scores_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id]
    ).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    recall = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert recall[1] > 0.99 and recall[0] > 0.9
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.02
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    docs_df, labels_df = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.drop("lang", "source").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_row_counts(
        queries.quality_scores(spark, str(tmp_path)), "*"
    ) == collect_row_counts(queries.quality_scores(spark, input_dir), "*")


def test_model_fit_on_capped_sample_with_invalid_labels_scores_all_rows(spark):
    rows = [
        *(
            (n, generate_text(n, 60) if n % 2 else generate_junk_text(n))
            for n in range(120)
        ),
        *edge_case_rows(generate_text(1, 60)),
    ]
    labels = [
        *((n, n % 2) for n in range(100)),
        (0, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (555, 0),
    ]
    docs_df = create_corpus_df(spark, rows)
    model = classifier.fit_quality_model(
        docs_df, create_labels_df(spark, labels), max_training_rows=40
    )
    scores_pdf = (
        classifier.score_documents(docs_df, model)
        .select("text", "score")
        .toPandas()
        .fillna("")
    )
    assert len(scores_pdf) == len(rows) and scores_pdf.score.between(0, 1).all()
    assert scores_pdf.groupby("text").score.nunique().max() == 1
    filtered_df = classifier.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(
        collect_row_counts(filtered_df.where("doc_id BETWEEN 0 AND 119"), "doc_id")
    ) == {(n,) for n in range(1, 120, 2)}


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = create_corpus_df(spark, [(1, "a b"), (2, None), (3, "c")])
    model = classifier.fit_quality_model(docs_df, create_labels_df(spark, labels))
    assert collect_row_counts(classifier.score_documents(docs_df, model), "score") == {
        (score,): 3
    }


def test_handles_empty_input(spark):
    docs_df = create_corpus_df(spark, [])
    assert (
        classifier.drop_low_quality(
            docs_df,
            classifier.fit_quality_model(docs_df, create_labels_df(spark, [(1, 1)])),
        ).count()
        == 0
    )


def test_words_with_identical_contexts_get_identical_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we walk home",
    ]
    vectors = word_vectors.learn_word_vectors(create_corpus_df(spark, enumerate(texts)))
    words = (
        spark.sql("SELECT explode(array('cat', 'dog', 'walk')) AS word")
        .toArrow()["word"]
        .combine_chunks()
    )
    cat, dog, walk = word_vectors.pool_text_features(words, vectors)[
        :, : word_vectors.DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ walk) < 0.6


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    model = network.train(features[:2000], labels[:2000])
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.95

    noisy_labels = np.where(rng.random(2000) < 0.15, 1 - labels[2000:], labels[2000:])
    calibrated_model = network.calibrate(model, features[2000:], noisy_labels)
    confidence = abs(calibrated_model.probabilities(features[2000:]) - 0.5).mean() + 0.5
    assert calibrated_model.temperature > 2 and confidence == pytest.approx(
        0.8, abs=0.08
    )

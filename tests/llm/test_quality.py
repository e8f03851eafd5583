import numpy as np
import pytest

from homemarket.llm.quality import LabelModel, QualityClassifier, score_quality
from homemarket.llm.queries import quality_scores, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_table,
)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.97, 0.9, 0.6, 0.55, 0.6])
    specificity = np.array([0.9, 0.7, 0.65, 0.6, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.03)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.03)
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good[:, 0])
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good[:, 0])
        > majority_accuracy + 0.03
    )


def test_predicts_held_out_manual_labels(spark, sample_warehouse):
    predictions = {
        row.doc_id: row.kept
        for row in quality_scores(spark, sample_warehouse).collect()
    }
    labels = read_sample_table(sample_warehouse, "labels").to_pylist()
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if label["quality"] == 1]
        )
        > 0.98
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if label["quality"] == 0]
        )
        < 0.1
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, sample_warehouse):
    docs_df = read_corpus_table(spark, sample_warehouse, "documents")
    baseline_model, repartitioned_model = (
        QualityClassifier.learn(df, sample_texts=200)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(
        baseline_model.scorer.weights, repartitioned_model.scorer.weights
    )


def test_edge_case_documents_have_valid_scores(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A plain sentence of words. " * 100_000,
        "twice",
        "twice",
        "no id",
    ]
    docs_df = documents(spark, texts, [*range(len(texts) - 2), len(texts) - 3, None])
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(docs_df, QualityClassifier.learn(docs_df))
        )
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[1:4] == [0, 0, 0] and scores[-1] == scores[-2]


def test_empty_training_set_yields_neutral_scores(spark):
    classifier = QualityClassifier.learn(documents(spark, []))
    assert tuple(
        score_quality(documents(spark, ["Some words."]), classifier).first()
    ) == (0, 0.5, True)
    assert score_quality(documents(spark, []), classifier).count() == 0

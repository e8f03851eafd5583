import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from homemarket.llm.exchange import BLOCK_BYTES, MAX_FAN_OUT, BlockedCorpus
from homemarket.llm.language_model import Smoothing, score_texts
from homemarket.llm.queries import language_model_scores
from homemarket.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, words_of
from tests.support import configured, get_executed_plan

END = " "


def expected_scores(texts, training_texts, order):
    """Compute (n_tokens, n_known, train_tokens, base_score, score) for each text using the recursive definition."""
    ngram_counts = Counter()
    context_counts = Counter()
    smoothing = Smoothing()

    def extract_ngrams(text):
        tokens = [END, *words_of(text), END]
        return [
            (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    for context, word in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for start in range(len(context) + 1):
            ngram_counts[context[start:], word] += 1
            context_counts[context[start:]] += 1
    train_tokens = context_counts[()]
    vocab_size = sum(context == () for context, _ in ngram_counts)

    def compute_probability(context, word):
        if not context:
            return max(ngram_counts[(), word], 1) / (train_tokens + 1)
        context_count = context_counts[context]
        weight = smoothing.trust(context_counts[context])
        return weight * ngram_counts[context, word] / max(context_count, 1) + (
            1 - weight
        ) * compute_probability(context[1:], word)

    return [
        (
            len(extract_ngrams(text)),
            sum(ngram_counts[(), word] > 0 for _, word in extract_ngrams(text)),
            train_tokens,
            sum(
                math.log10(
                    (ngram_counts[(), word] + 1) / (train_tokens + vocab_size + 1)
                )
                for _, word in extract_ngrams(text)
            ),
            sum(
                math.log10(compute_probability(*ngram))
                for ngram in extract_ngrams(text)
            ),
        )
        for text in texts
    ]


def assert_scores(scores, expected):
    actual = collect_sorted_by_id(
        scores.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
        )
    )
    assert [tuple(row)[1:] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    vocabulary = ["The", "the", "of", "a", "É", "é", *(f"word{n}" for n in range(60))]
    weights = [1 / rank**1.3 for rank in range(1, len(vocabulary) + 1)]
    return [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 400)))
            for _ in range(40)
        ),
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_matches_recursive_definition(spark, texts, order):
    scores = score_texts(documents(spark, texts), F.expr("doc_id % 3 > 0"), order)
    assert_scores(
        scores,
        expected_scores(texts, [text for i, text in enumerate(texts) if i % 3], order),
    )


def test_multi_block_multi_hop_exchange_preserves_scores(spark, texts):
    with configured(spark, {BLOCK_BYTES.key: 2000, MAX_FAN_OUT.key: 3}):
        scores = score_texts(documents(spark, texts), F.expr("doc_id % 2 = 0"))
    assert_scores(scores, expected_scores(texts, texts[::2], 3))


def test_texts_are_shuffled_once(spark, texts):
    corpus = BlockedCorpus.of(
        materialize(documents(spark, texts).select("doc_id", "text"))
    )

    class DocumentCounter:
        def __init__(self, docs):
            self.keys = np.zeros(1, np.uint64)
            self.values = np.array([len(docs)])

        def finish(self, totals):
            return {"documents": totals}

    counts_df = corpus.exchange(DocumentCounter, np.add, "documents bigint")
    assert set(counts_df.collect()) == {(len(texts),)}
    final_plan = get_executed_plan(counts_df).partition("Initial Plan")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3,
        1,
    )


def test_fingerprint_collisions_keep_base_score_exact_and_score_finite(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(BlockedCorpus, "fingerprint_mask", np.uint64(0xFF << 56))
    scores = collect_sorted_by_id(score_texts(documents(spark, texts), F.lit(True)))
    assert [row.base_score for row in scores] == pytest.approx(
        [row[3] for row in expected_scores(texts, texts, 1)]
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_counts_duplicate_rows_and_treats_null_condition_as_false(spark):
    texts = ["c", "a b", "a b", "a b", "a c"]
    scores = score_texts(
        documents(spark, texts, [None, 1, 1, 1, 2]), F.expr("doc_id = 1")
    )
    assert_scores(scores, expected_scores(texts, texts[1:4], 3))


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    assert_scores(
        score_texts(documents(spark, ["a b", None]), F.lit(False)),
        [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)],
    )
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_warehouse):
    held_out = (
        language_model_scores(spark, sample_warehouse).filter("held_out").collect()
    )
    assert (
        sum(row.base_score < row.score < 0 for row in held_out)
        > 0.95 * len(held_out)
        > 0
    )

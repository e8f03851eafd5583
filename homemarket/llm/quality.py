"""A document quality classifier trained with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic labelling functions vote on every document. Expectation-maximization estimates their accuracies from their
agreement and converts each document's votes into a probability that it is good. These soft labels train a linear
model over hashed features, which also generalizes to texts on which the heuristics mostly abstain.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    list_array,
    list_offsets_and_values,
    list_sums,
    parent_indices,
    concat_ranges,
    struct_array,
)
from homemarket.llm.documents import select_texts
from homemarket.llm.tasks import sliced_udf
from homemarket.llm.words import Words, byte_flags, hash_pairs, hash_ngrams, mix64
from homemarket.sources.scratch import materialize

# Votes are collected to the driver as counts per pattern, so there are at most 3 ** 12 rows.
_MAX_LABELLERS = 12
_MAX_EM_STEPS = 100_000

_SYMBOLS = b"#$%&*+<=>@\\^_`|~!{}[]"
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC3, 0x100))
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.ascii_lowercase.encode()) + list(range(0x80, 0x100))] = ord(
    "a"
)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")

_MEASURES_SCHEMA = """n_words bigint, symbol_share double, upper_share double, letterless_share double, plain_end_share double,
    short_share double, sentence_share double, distinct_share double, repeat_share double, stutter_share double"""


def _repeats(words: Words, ngram_size: int) -> np.ndarray:
    """Return a mask of words that start an n-gram seen earlier in the same text."""
    return pd.Index(
        hash_pairs(words.owners, hash_ngrams(words.hashes, ngram_size))
    ).duplicated() & words.begins_run(ngram_size)


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of words that are immediately followed by the same word."""
    return (words.hashes == np.roll(words.hashes, -1)) & words.begins_run(2)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the text metrics used by the labellers. The first two ratios are over bytes, the rest over words."""
    words = Words.of(texts, fold_case=False)
    last_byte_classes = _BYTE_CLASSES[words.data[words.ends - 1]].astype(np.uint8)

    def byte_fraction(byte_values: bytes) -> np.ndarray:
        return list_sums(
            byte_flags(words.data, byte_values), words.byte_offsets
        ) / np.diff(words.byte_offsets)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return list_sums(mask, words.offsets) / np.maximum(words.counts, 1)

    return struct_array(
        n_words=words.counts,
        symbol_share=byte_fraction(_SYMBOLS),
        upper_share=byte_fraction(string.ascii_uppercase.encode()),
        letterless_share=word_fraction(
            ~np.logical_or.reduceat(byte_flags(words.data, _LETTERS), words.starts)
        ),
        plain_end_share=word_fraction(byte_flags(last_byte_classes, b"a0.,;:?)\"'")),
        short_share=word_fraction(
            (words.ends - words.starts <= 4) & (last_byte_classes == ord("a"))
        ),
        sentence_share=word_fraction(byte_flags(last_byte_classes, b".?")),
        distinct_share=word_fraction(~_repeats(words, 1)),
        repeat_share=word_fraction(_repeats(words, 3)),
        stutter_share=word_fraction(_repeated_word_mask(words)),
    )


@dataclass(frozen=True)
class Labeller:
    """Votes using two SQL predicates on the metrics. Abstains if neither holds or the text is under ``min_words``."""

    name: str
    bad: str
    good: str
    min_words: int = 1

    def vote(self) -> Column:
        vote_sql = f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        return F.expr(f"IF(n_words < {self.min_words}, 0, {vote_sql})")


# Default heuristics for space-delimited, Latin-script prose. Other corpora need custom labellers.
LABELLERS = (
    Labeller("symbols", "symbol_share > 0.06", "symbol_share < 0.02"),
    Labeller("shouting", "upper_share > 0.3", "upper_share < 0.1", min_words=5),
    Labeller(
        "letterless_words",
        "letterless_share > 0.25",
        "letterless_share < 0.1",
        min_words=5,
    ),
    Labeller(
        "odd_word_ends", "plain_end_share < 0.75", "plain_end_share > 0.9", min_words=5
    ),
    Labeller(
        "function_words",
        "short_share NOT BETWEEN 0.1 AND 0.8",
        "short_share BETWEEN 0.2 AND 0.7",
        min_words=20,
    ),
    Labeller(
        "stops",
        "sentence_share NOT BETWEEN 0.01 AND 0.5",
        "sentence_share BETWEEN 0.03 AND 0.25",
        min_words=40,
    ),
    Labeller(
        "vocabulary",
        "distinct_share * sqrt(n_words) < 2",
        "distinct_share * sqrt(n_words) > 3",
        min_words=15,
    ),
    Labeller(
        "repeated_phrases", "repeat_share > 0.5", "repeat_share < 0.2", min_words=10
    ),
    Labeller(
        "repeated_words", "stutter_share > 0.3", "stutter_share < 0.1", min_words=5
    ),
)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
    ) -> "LabelModel":
        """Fit the model with EM from vote patterns (1, -1, or 0 to abstain) and their counts.

        A weak prior of three correct votes and one incorrect vote keeps the estimates away from 0 and 1.
        """
        voted_good, voted_bad = patterns > 0, patterns < 0
        voted = voted_good | voted_bad
        posteriors = np.where(voted_bad.any(axis=1), 0.1, 0.9)
        for _ in range(_MAX_EM_STEPS):
            good_counts = counts * posteriors
            bad_counts = counts * (1 - posteriors)
            model = cls(
                good_share=(good_counts.sum() + 1) / (counts.sum() + 2),
                right_on_good=(good_counts @ voted_good + 3)
                / (good_counts @ voted + 4),
                right_on_bad=(bad_counts @ voted_bad + 3) / (bad_counts @ voted + 4),
            )
            posteriors, prev_posteriors = model.posterior(patterns), posteriors
            if np.abs(posteriors - prev_posteriors).max(initial=0) < tolerance:
                return model
        raise RuntimeError(f"the label model did not converge in {_MAX_EM_STEPS} steps")

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        good_log_ratios = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_log_ratios = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes > 0) @ good_log_ratios
            - (votes < 0) @ bad_log_ratios
        )


def _hash_features(words: Words, slots: int) -> np.ndarray:
    """Hash three features per word: the word itself, its first and last byte classes, and its repetition flags."""
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    repetition = ((1 << 16) + 2 * _repeated_word_mask(words) + _repeats(words, 3)).view(
        np.uint64
    )
    return (
        np.stack([words.hashes, mix64(shapes), mix64(repetition)])
        & np.uint64(slots - 1)
    ).view(np.int64)


def _sparse_features(texts: pa.Array, slots: int) -> pa.StructArray:
    words = Words.of(texts, fold_case=False)
    flat_indices, counts = np.unique(
        words.owners * slots + _hash_features(words, slots), return_counts=True
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * slots)
    frequencies = (counts / words.counts[flat_indices // slots]).astype(np.float32)
    return struct_array(
        slots=list_array(offsets, flat_indices % slots),
        shares=list_array(offsets, frequencies),
    )


@dataclass(frozen=True)
class HashedScorer:
    """Logistic regression on hashed feature counts, normalized by each text's word count."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        features: pa.Table,
        targets: np.ndarray,
        slots: int,
        steps: int = 3000,
        batch_size: int = 32,
        lr: float = 8.0,
    ) -> "HashedScorer":
        """Minimize cross-entropy against soft targets with mini-batch SGD, decaying the learning rate to zero."""
        offsets, columns = list_offsets_and_values(features["slots"].combine_chunks())
        _, frequencies = list_offsets_and_values(features["shares"].combine_chunks())
        sizes = np.diff(offsets)
        weights = np.zeros(slots)
        rng = np.random.default_rng(0)
        for step in range(steps if len(targets) else 0):
            rows = rng.integers(len(targets), size=batch_size)
            indices = concat_ranges(offsets[rows], sizes[rows])
            batch_rows = parent_indices(sizes[rows])
            batch_cols = columns[indices]
            values = frequencies[indices]
            errors = (
                _sigmoid(
                    np.bincount(batch_rows, weights[batch_cols] * values, batch_size)
                )
                - targets[rows]
            )
            weights -= (
                lr
                * (1 - step / steps)
                / batch_size
                * np.bincount(batch_cols, errors[batch_rows] * values, slots)
            )
        return cls(weights)

    def score(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, fold_case=False)
        sums = list_sums(
            self.weights[_hash_features(words, len(self.weights))].sum(axis=0),
            words.offsets,
        )
        return pa.array(
            _sigmoid(sums / np.maximum(words.counts, 1)) * (words.counts > 0)
        )


@dataclass(frozen=True)
class QualityClassifier:
    labellers: tuple[Labeller, ...]
    label_model: LabelModel
    scorer: HashedScorer

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_texts: int = 10_000,
        hash_bits: int = 12,
    ) -> "QualityClassifier":
        """Estimate the label model from the votes on all texts, and fit the scorer on a sample.

        The sample is the ``sample_texts`` distinct texts with the lowest hashes among those with at least one vote.
        Each is collected to the driver as at most ``2 ** hash_bits`` features, regardless of its length.
        """
        if not 0 < len(labellers) <= _MAX_LABELLERS:
            raise ValueError(f"there must be between 1 and {_MAX_LABELLERS} labellers")
        spark, slots = docs.sparkSession, 1 << hash_bits
        texts = select_texts(docs).select("text", F.xxhash64("text").alias("draw"))
        metrics_df = texts.select(
            "draw",
            sliced_udf(spark, measure_texts, _MEASURES_SCHEMA)("text").alias(
                "measures"
            ),
        )
        votes = F.array(*(labeller.vote() for labeller in labellers)).alias("votes")
        votes_df = materialize(
            metrics_df.select("*", "measures.*").select("draw", votes)
        )
        votes_df = votes_df.where("exists(votes, vote -> vote != 0)")

        def to_vote_matrix(table: pa.Table) -> np.ndarray:
            return list_offsets_and_values(table["votes"].combine_chunks())[1].reshape(
                len(table), len(labellers)
            )

        patterns = (
            votes_df.groupBy("votes")
            .count()
            .orderBy("votes")
            .limit(3 ** len(labellers))
            .toArrow()
        )
        label_model = LabelModel.estimate(
            to_vote_matrix(patterns), patterns["count"].to_numpy()
        )

        sampled_votes_df = F.broadcast(
            votes_df.distinct().orderBy("draw").limit(sample_texts)
        )
        featurize = sliced_udf(
            spark,
            partial(_sparse_features, slots=slots),
            "slots array<int>, shares array<float>",
        )
        sample = (
            texts.join(sampled_votes_df, "draw")
            .distinct()
            .select("draw", "votes", featurize("text").alias("features"))
            .select("draw", "votes", "features.*")
            .toArrow()
            .sort_by("draw")
        )
        scorer = HashedScorer.train(
            sample, label_model.posterior(to_vote_matrix(sample)), slots
        )
        return cls(tuple(labellers), label_model, scorer)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Score each full text, returning ``doc_id``, the quality ``score`` and ``kept`` (``score >= threshold``).

    Null texts and texts without words score 0. A classifier fitted on no training data scores all others 0.5.
    Duplicate rows and null ids are preserved.
    """
    scorer_bc = docs.sparkSession.sparkContext.broadcast(classifier.scorer)
    score = sliced_udf(
        docs.sparkSession, lambda texts: scorer_bc.value.score(texts), "double"
    )("text")
    return (
        select_texts(docs)
        .select("doc_id", score.alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )

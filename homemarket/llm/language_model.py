"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

The model counts every n-gram in the training texts, so it grows with the corpus and is never held on a single machine.
Each block of documents fetches the counts of its own n-grams, builds the part of the automaton reachable from its
texts, and traverses it (Allauzen, Mohri and Roark, 2003; Brants et al., 2007).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import list_sums, lengths_to_offsets, parent_indices
from homemarket.llm.exchange import BlockedCorpus
from homemarket.llm.tasks import sanitize_utf8
from homemarket.llm.words import Words, hash_pairs
from homemarket.sources.scratch import materialize

# Unigrams and the empty n-gram have odd keys. Longer n-grams are keyed by fingerprints, which are even.
_EMPTY_KEY = np.uint64(1)
_END_TOKEN = np.uint64(0x8000_0000_0000_0001)
_MAX_ORDER = 7
_ROOT_STATE = 0
_LANE_TOKENS = 128

_SCORE_SCHEMA = """doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, score double,
    log_counts double, vocabulary_share double"""


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only raw counts.

    Each context's estimate is interpolated with that of the next shorter context. The shorter context has a
    pseudo-count of ``prior`` and an interpolation weight of at least ``novelty``.
    """

    prior: float = 3.0
    novelty: float = 0.8

    def trust(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the interpolation weight of each context's maximum-likelihood estimate."""
        return (1 - self.novelty) * context_counts / (context_counts + self.prior)


def score_texts(
    docs: DataFrame,
    train_on: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model on the documents where ``train_on`` is true, then score all documents.

    Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended. Unknown words share a
    single out-of-vocabulary class with a count of one. Returns, for every row:

    - ``doc_id`` and ``trained_on``;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training set);
    - ``score``, the log10 probability of the text, and its ``perplexity``;
    - ``base_score``, a baseline log10 probability from a unigram model with add-one smoothing.

    A null text is treated as empty, so it has only the end token. A null ``train_on`` is treated as false. Duplicate
    rows are each counted and returned, and ids may be null. Without training documents all scores are 0. Words are
    identified by 63-bit hashes and longer n-grams by fingerprints (see :attr:`BlockedCorpus.fingerprint_mask`).
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    trained_on = F.coalesce(train_on, F.lit(False)).alias("trained_on")
    corpus = BlockedCorpus.of(
        docs.select(docs["doc_id"].cast("long"), sanitize_utf8(), trained_on)
    )
    build_block = partial(
        _NgramBlock, order=order, smoothing=smoothing, mask=corpus.fingerprint_mask
    )
    scores = materialize(corpus.exchange(build_block, np.add, _SCORE_SCHEMA))

    # Each of a word's c training occurrences contributes 1/c, so the shares sum to the vocabulary size.
    train_tokens, vocab_size = scores.selectExpr(
        "nvl(max(train_tokens), 0)", "nvl(sum(vocabulary_share), 0)"
    ).first()
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + round(vocab_size) + 1
    )
    return scores.select(
        *("doc_id", "trained_on", "n_tokens", "n_known", "train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton whose states are n-gram contexts and whose weights are log10 probabilities.

    A state with no arc for a word backs off along its failure arc to a shorter context. The root has an arc for every
    word.
    """

    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    memory: int

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word and return the transition weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(hash_pairs(states[pending], word_ids[pending]))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return the weight of each word after the first.

        The stream is split into lanes for vectorized processing. A state depends only on the last ``memory`` words, so
        each lane starts that many words early to reach its first word in the correct state.
        """
        lane_starts = np.arange(1, len(word_ids), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = [
            self.step(states, word_ids.take(lane_starts + i, mode="clip"))
            for i in range(-self.memory, _LANE_TOKENS)
        ]
        return np.column_stack(weights[self.memory :]).ravel()[: len(word_ids) - 1]


class _NgramBlock:
    """The distinct n-grams in a block of documents.

    The texts are concatenated into one stream, where each end token also serves as the next text's start token.
    """

    def __init__(
        self, docs: pa.RecordBatch, order: int, smoothing: Smoothing, mask: np.uint64
    ):
        self._docs, self._smoothing = docs, smoothing
        self._repeats = docs["repeats"].to_numpy()
        self._trained_on = docs["trained_on"].to_numpy(zero_copy_only=False)
        tokens, self._lengths = _token_stream(docs["text"])
        train_weights = np.concatenate(
            [[0], np.repeat(self._trained_on * self._repeats, self._lengths)]
        )

        # N-gram ids are assigned in order of length. `_ending_at[k]` holds the id of the (k + 1)-gram ending at each
        # position, or the root state if there is none.
        keys = [np.array([_EMPTY_KEY])]
        counts = [train_weights.sum(keepdims=True)]
        self._ending_at = np.full((order, len(tokens)), _ROOT_STATE, np.int32)
        hashes, positions = tokens, np.arange(len(tokens))
        for length in range(1, order + 1):
            if length > 1:
                can_extend = (positions + 1 < len(tokens)) & (
                    (tokens[positions] != _END_TOKEN) | (length == 2)
                )
                positions = positions[can_extend] + 1
                hashes = hash_pairs(hashes[can_extend], tokens[positions])
            codes, unique_keys = pd.factorize(hashes if length == 1 else hashes & mask)
            self._ending_at[length - 1, positions] = codes + sum(map(len, keys))
            keys.append(unique_keys)
            counts.append(
                np.bincount(codes, train_weights[positions], len(unique_keys)).astype(
                    np.int64
                )
            )
        keys = np.concatenate(keys)
        self._by_key = np.argsort(keys)
        self.keys, self.values = (
            keys[self._by_key],
            np.concatenate(counts)[self._by_key],
        )

    def finish(self, totals: np.ndarray) -> dict:
        counts = np.empty_like(totals)
        counts[self._by_key] = totals
        word_ids = self._ending_at[0].astype(np.int64)
        offsets = lengths_to_offsets(self._lengths)
        word_counts = counts[word_ids[1:]]
        columns = {
            "doc_id": self._docs["doc_id"],
            "trained_on": self._trained_on,
            "n_tokens": self._lengths,
            "n_known": list_sums(word_counts > 0, offsets),
            "train_tokens": np.full(len(self._docs), counts[_ROOT_STATE]),
            "score": list_sums(self._automaton(counts).traverse(word_ids), offsets),
            "log_counts": list_sums(np.log10(word_counts + 1), offsets),
            "vocabulary_share": list_sums(1 / np.maximum(word_counts, 1), offsets)
            * self._trained_on,
        }
        return {
            name: column.take(parent_indices(self._repeats))
            for name, column in columns.items()
        }

    def _automaton(self, counts: np.ndarray) -> BackoffAutomaton:
        """Build the automaton. Each n-gram seen in training becomes an arc to its own state or its suffix's state."""
        order = len(self._ending_at)
        word_ids = self._ending_at[0].astype(np.int64)
        end_id = word_ids[0]
        mle_weights = self._smoothing.trust(counts)
        probabilities = np.maximum(counts, 1) / (counts[_ROOT_STATE] + 1)
        contexts, suffixes, labels = (
            np.full(len(counts), _ROOT_STATE) for _ in range(3)
        )
        targets = np.arange(len(counts)) if order > 1 else suffixes
        labels[word_ids] = word_ids
        for length in range(2, order + 1):
            ngrams = self._ending_at[length - 1]
            lower_order = self._ending_at[length - 2]
            positions = np.flatnonzero((ngrams != _ROOT_STATE) & (counts[ngrams] > 0))
            ngram = ngrams[positions]
            context = lower_order[positions - 1]
            suffix = lower_order[positions]
            mle = counts[ngram] / np.maximum(counts[context], counts[ngram])
            probabilities[ngram] = (
                mle_weights[context] * mle
                + (1 - mle_weights[context]) * probabilities[suffix]
            )
            contexts[ngram], suffixes[ngram], labels[ngram] = (
                context,
                suffix,
                word_ids[positions],
            )
            targets[ngram] = np.where(
                word_ids[positions] == end_id,
                end_id,
                ngram if length < order else suffix,
            )
        arcs = np.flatnonzero(labels != _ROOT_STATE)
        index = pd.Index(hash_pairs(contexts[arcs], labels[arcs]))
        if not index.is_unique:
            # A fingerprint collision merges two contexts into one state, which can produce duplicate arcs for a word.
            arcs = arcs[~index.duplicated()]
            index = index.drop_duplicates()
        return BackoffAutomaton(
            arcs=index,
            arc_weights=np.log10(probabilities[arcs]),
            arc_targets=targets[arcs],
            failure_weights=np.log10(1 - mle_weights),
            failure_targets=suffixes,
            memory=order - 1,
        )


def _token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys, prefixed with an end token, and the token count of each text."""
    words = Words.of(texts)
    return (
        np.insert(words.hashes | np.uint64(1), words.offsets, _END_TOKEN),
        words.counts + 1,
    )

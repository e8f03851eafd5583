"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language is modelled by a byte-level context tree. A text is assigned the language whose tree encodes it in the
fewest bits. The trees are static: they are not updated during scoring.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemarket.llm.arrays import run_start_mask, struct_array
from homemarket.llm.documents import select_texts
from homemarket.llm.tasks import ship_library, sliced_udf, sanitize_utf8
from homemarket.llm.words import text_bytes

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8, so it is safe to use as padding before each text.
_PADDING = 0xFF
_MAX_ORDER = 7

# Tolerance in bits, so that a single rare name doesn't cause a short text to be rejected as an outlier.
_SPARE_BITS = 64

# Matches numbers, keys and addresses, which compress poorly in every language.
_NON_WORD_PATTERN = r"[!-~]*[0-9@/_=][!-~]*\s*"


def _byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return text offsets and sliding windows that pack each byte and its ``order`` preceding bytes into an integer.

    Some windows end in padding.
    """
    offsets, data = text_bytes(pc.utf8_lower(texts), before=bytes([_PADDING]) * order)
    padded = np.concatenate([data, np.full(8, _PADDING, np.uint8)])
    return offsets, np.ndarray(len(data), ">u8", padded, strides=(1,)) >> 8 * (
        _MAX_ORDER - order
    )


def _last_bytes(windows: np.ndarray, count: int) -> np.ndarray:
    return windows & np.uint64((1 << 8 * count) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length. A branch is a context followed by a byte."""

    branches: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    totals_after_escape: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, using escape method C with exclusion.

    A context's escape count is the number of distinct bytes seen after it. After an escape, those bytes are excluded
    from the shorter context, so the probabilities of all 256 bytes sum to one.
    """

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def learn(cls, texts: pa.Array, order: int) -> "ContextTree":
        """Fit a context tree to ``texts``, at least one of which must be non-empty."""
        _, windows = _byte_windows(texts, order)
        windows, frequencies = np.unique(
            windows[_last_bytes(windows, 1) != _PADDING], return_counts=True
        )
        levels = []
        for length in range(order + 1):
            branches, inverse = np.unique(
                _last_bytes(windows, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, frequencies).astype(np.int32)
            starts = np.flatnonzero(run_start_mask(branches >> 8))
            contexts = branches[starts] >> 8
            escapes = np.diff(starts, append=len(branches))
            if levels:
                parent = levels[-1]
                parent_branches, _ = _search_sorted(
                    parent.branches, _last_bytes(branches, length)
                )
                parent_contexts, _ = _search_sorted(
                    parent.contexts, _last_bytes(contexts, length - 1)
                )
                after_escape = parent.totals[parent_contexts] - np.add.reduceat(
                    parent.counts[parent_branches], starts
                )
            else:
                after_escape = 256 - escapes
            totals = np.add.reduceat(counts, starts) + escapes
            levels.append(
                _ContextLevel(branches, counts, contexts, escapes, totals, after_escape)
            )
        return cls(tuple(levels))

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte.

        Starts at the longest known context and escapes to shorter ones until the byte is found.
        """
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        after_escape = np.zeros(len(windows), np.int64)
        for length, level in reversed(list(enumerate(self.levels))):
            branches = _last_bytes(windows[pending], length + 1)
            context_idx, has_context = _search_sorted(level.contexts, branches >> 8)
            branch_idx, has_branch = _search_sorted(level.branches, branches)
            total = np.where(after_escape > 0, after_escape, level.totals[context_idx])
            bits[pending] += has_context * np.log2(
                total
                / np.where(
                    has_branch, level.counts[branch_idx], level.escapes[context_idx]
                )
            )
            pending = pending[~has_branch]
            after_escape = (has_context * level.totals_after_escape[context_idx])[
                ~has_branch
            ]
        bits[pending] += np.log2(after_escape)
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree and one prior (in bits) per language, sorted by language name.

    ``usual_rates`` holds each language's baseline rate: the 90th percentile of bits per byte on held-out texts.
    """

    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    prior_bits: np.ndarray
    order: int
    usual_rates: tuple[float, ...] = ()

    @classmethod
    def learn(
        cls,
        labelled_df: DataFrame,
        order: int = 4,
        texts_per_language: int = 1000,
        excerpt_chars: int = 4000,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, skipping rows where either is null or the text is empty.

        To bound the model size, each tree is fitted on a sample: the language's ``texts_per_language`` distinct texts
        with the lowest hashes. Longer texts are cut to ``excerpt_chars`` characters at an offset derived from the hash.
        Language priors are computed over all rows. Raises ``ValueError`` for more than ``max_languages`` labels.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
        ship_library(labelled_df.sparkSession)
        valid_df = labelled_df.select(
            labelled_df["lang"].cast("string"), sanitize_utf8()
        ).where("lang IS NOT NULL AND text != ''")
        valid_df = valid_df.withColumn(
            "draw", F.expr("shiftrightunsigned(xxhash64(text), 1)")
        )
        lang_stats = (
            valid_df.groupBy("lang")
            .agg(F.count("*"), F.approx_count_distinct("draw"))
            .take(max_languages + 1)
        )
        if len(lang_stats) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        if not lang_stats:
            return cls((), (), np.zeros(0), order)
        languages, row_counts, distinct_counts = zip(*sorted(lang_stats))

        def fit_language_model(excerpts: pa.Table) -> pa.Table:
            texts = excerpts.sort_by("draw")["text"].combine_chunks()
            model = ContextTree.learn(texts, order), cls._usual_rate(texts, order)
            return pa.table(
                {"lang": [excerpts["lang"][0].as_py()], "model": [pickle.dumps(model)]}
            )

        # Pre-filter by hash so that only about twice the sample size is shuffled, however many texts a language has.
        hash_thresholds = F.lit(
            [
                2.0**63 * (2 * texts_per_language + 20) / count
                for count in distinct_counts
            ]
        )
        start = (
            f"CAST(draw % (greatest(length(text) - {excerpt_chars}, 0) + 1) AS int) + 1"
        )
        sample_df = (
            valid_df.where(
                F.col("draw")
                <= F.map_from_arrays(F.lit(list(languages)), hash_thresholds)[
                    F.col("lang")
                ]
            )
            .selectExpr(
                "lang", "draw", f"substring(text, {start}, {excerpt_chars}) AS text"
            )
            .distinct()
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .where(F.col("place") <= texts_per_language)
        )
        models = dict(
            sample_df.groupBy("lang")
            .applyInArrow(fit_language_model, "lang string, model binary")
            .collect()
        )
        trees, baseline_rates = zip(
            *(pickle.loads(models[language]) for language in languages)
        )
        prior_bits = -np.log2(np.divide(row_counts, sum(row_counts)))
        return cls(languages, trees, prior_bits, order, baseline_rates)

    @classmethod
    def _usual_rate(cls, texts: pa.Array, order: int) -> float:
        """Estimate the 90th percentile of bits per byte by two-fold cross-validation.

        Returns infinity for a single text, since nothing can be held out.
        """
        if len(texts) < 2:
            return np.inf
        folds, rates = (texts[::2], texts[1::2]), []
        for train, held_out in (folds, folds[::-1]):
            bits = cls(
                ("",), (ContextTree.learn(train, order),), np.zeros(1), order
            ).code_lengths(held_out)
            rates.append(bits[:, 0] / pc.binary_length(held_out).to_numpy())
        return float(np.quantile(np.concatenate(rates), 0.9))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of code lengths in bits, scoring each distinct window once per tree."""
        offsets, windows = _byte_windows(texts, self.order)
        window_ids, unique_windows = pd.factorize(windows, size_hint=1 << 16)
        valid_ids = np.flatnonzero(_last_bytes(unique_windows, 1) != _PADDING)
        valid_ids = valid_ids[np.argsort(unique_windows[valid_ids])]
        bits = np.zeros(len(unique_windows))
        lengths = np.empty((len(texts), len(self.trees)))
        for lang_id, tree in enumerate(self.trees):
            bits[valid_ids] = tree.code_lengths(unique_windows[valid_ids])
            lengths[:, lang_id] = np.add.reduceat(bits[window_ids], offsets[:-1])
        return lengths

    def _foreign(
        self, texts: pa.Array, lang_ids: np.ndarray, bits: np.ndarray, max_ratio: float
    ) -> np.ndarray:
        """Return the indices of texts over their predicted language's bit limit, with and without non-word tokens."""
        limits = max_ratio * np.take(self.usual_rates, lang_ids)
        candidates = np.flatnonzero(
            bits > limits * pc.binary_length(texts).to_numpy() + _SPARE_BITS
        )
        if not len(candidates):
            return candidates
        cleaned_texts = pc.replace_substring_regex(
            texts.take(candidates), _NON_WORD_PATTERN, ""
        )
        bits = self.code_lengths(cleaned_texts)[
            np.arange(len(candidates)), lang_ids[candidates]
        ]
        within_limit = (
            bits
            <= limits[candidates]
            * np.maximum(pc.binary_length(cleaned_texts).to_numpy(), 1)
            + _SPARE_BITS
        )
        return candidates[
            ~(
                within_limit
                & np.asarray(pc.match_substring_regex(cleaned_texts, r"\pL"))
            )
        ]

    def identify(
        self, texts: pa.Array, max_ratio: float | None = None
    ) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` per text. Texts over ``max_ratio`` times the baseline rate get ``und``."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_rows):
            texts = texts.take(valid_rows)
            bits = self.code_lengths(texts) + self.prior_bits
            lang_ids[valid_rows] = best = bits.argmin(axis=1)
            scores[valid_rows] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
            if max_ratio is not None:
                outliers = valid_rows[
                    self._foreign(
                        texts, best, bits.min(axis=1) - self.prior_bits[best], max_ratio
                    )
                ]
                lang_ids[outliers], scores[outliers] = len(self.languages), 0
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            score=scores,
        )

    def of(
        self, spark: SparkSession, text: Column, max_ratio: float | None = None
    ) -> Column:
        """Broadcast the model and apply :meth:`identify` to the ``text`` column as a UDF."""
        model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return sliced_udf(
            spark, lambda texts: model.value.identify(texts, max_ratio), schema
        )(text)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``doc_id``, its most likely language ``lang_pred``, and that language's probability ``score``.

    Predictions use only the text, are case-insensitive and are made for texts of any length. Null texts and texts
    without letters get ``und`` with a score of 0, as do all texts if the model has no languages. Ties are broken by
    language name, ascending. Duplicate rows and null ids are preserved.
    """
    prediction = identifier.of(docs.sparkSession, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def filter_by_language_score(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Return, unchanged, the rows whose text matches a trained language with a probability of at least ``min_score``.

    Even gibberish has a most likely language, so a text is also dropped if its bits per byte exceed ``max_ratio`` times
    that language's held-out baseline, both with and without numbers, keys and addresses. A language trained on a
    single text has no such limit. If the model has no languages, only texts without letters are dropped.
    """
    if not identifier.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    score = identifier.of(docs.sparkSession, sanitize_utf8(), max_ratio)["score"]
    return docs.where(score >= min_score if min_score > 0 else score > 0)

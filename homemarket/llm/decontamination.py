"""Detect benchmark contamination in training texts with BM25 passage retrieval followed by overlap verification.

The benchmark items are indexed and broadcast, so the corpus is never shuffled. Word comparison ignores case and
ASCII punctuation. The index terms are word bigrams, which unrelated passages rarely share.
Long quotes are also looked up by hash, since a quote made of an item's common terms may score too low.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    intervals_with_min_coverage,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from homemarket.llm.bm25 import Bm25Index
from homemarket.llm.documents import select_texts
from homemarket.llm.tasks import sliced_udf, sanitize_utf8
from homemarket.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    Words,
    hash_pairs,
    hash_ngrams,
)
from homemarket.settings import Setting
from homemarket.sources.scratch import materialize

# Bytes of item text per index shard. The index uses about ten times as much memory. Each shard costs one corpus pass.
INDEX_BYTES = Setting("spark.homemarket.llm.indexBytes", 16 << 20)

# Maximum terms per index entry. Passages are sliding windows of twice this length with this stride, so any
# occurrence of an entry is fully contained in one of them.
_STRIDE = 64
_TERM_WORDS = 2
_OVERLAP_WORDS = 3

_MATCH_FIELDS = {
    "item_id": pa.int64(),
    **dict.fromkeys(("bm25", "question_overlap", "answer_overlap"), pa.float64()),
}
_MATCHES_TYPE = "array<struct<item_id bigint, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that determine whether a benchmark item has leaked into a text.

    A passage retrieves the item if its BM25 score against a part of the item is at least ``min_score`` times that
    part's self-score. A word of the item is covered if it belongs to a trigram that also occurs near those passages.
    The item has leaked if at least ``min_overlap`` of its question, its answer or both combined is covered, and the
    covered words total ``min_words`` or the whole item. It has also leaked, regardless of score and overlap, if the
    text quotes ``quote_words`` consecutive words of it. Items shorter than ``min_item_words`` can occur by chance, so
    they only match a text that contains no other words.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_words: int = 13
    min_item_words: int = 8
    quote_words: int = 50

    def is_met(self, covered: np.ndarray, question_length: int) -> bool:
        min_covered = min(self.min_words, len(covered))
        parts = covered, covered[:question_length], covered[question_length:]
        return any(
            part.sum() >= max(min_covered, self.min_overlap * len(part))
            for part in parts
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION, fold_case=False)


def _overlap_mask(part: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Flag the words of ``part`` that belong to a trigram found in ``context``. Shorter parts must match in full."""
    ngram_size = min(_OVERLAP_WORDS, len(part))
    if not ngram_size:
        return np.zeros(0, bool)
    part_ngrams, context_ngrams = (
        hash_ngrams(hashes, ngram_size)[: len(hashes) - ngram_size + 1]
        for hashes in (part, context)
    )
    return np.convolve(np.isin(part_ngrams, context_ngrams), np.ones(ngram_size)) > 0


def _quotes(words: Words, rule: ContaminationRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``quote_words``-gram and each text shorter than ``min_item_words``."""
    positions = np.flatnonzero(words.begins_run(rule.quote_words))
    short_rows = np.flatnonzero(
        (words.counts > 0) & (words.counts < rule.min_item_words)
    )
    counts = words.counts[short_rows]
    positional_hashes = hash_pairs(
        concat_ranges(np.zeros_like(counts), counts),
        words.hashes[concat_ranges(words.offsets[short_rows], counts)],
    )
    ngram_hashes = hash_ngrams(words.hashes, rule.quote_words)[positions].view(np.int64)
    text_hashes = list_sums(
        positional_hashes.view(np.int64), lengths_to_offsets(counts)
    )
    return np.concatenate([words.owners[positions], short_rows]), np.concatenate(
        [ngram_hashes, text_hashes]
    )


class BenchmarkIndex:
    """Benchmark items stored as word hashes, with a BM25 index over chunks of each question, answer and full item."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        questions, answers = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("question", "answer")
        )
        words = _tokenize(pc.binary_join_element_wise(questions, answers, " "))
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._question_words = _tokenize(questions).counts

        item_starts = words.offsets[:-1]
        answer_starts = words.offsets[:-1] + self._question_words
        item_ends = words.offsets[1:]
        starts = np.concatenate([item_starts, item_starts, answer_starts])
        ends = np.concatenate([item_ends, answer_starts, item_ends])
        is_full_item = np.arange(len(starts)) < len(items)
        lengths = ends - starts
        can_leak_alone = (lengths >= rule.min_words) & (
            lengths < np.tile(words.counts, 3)
        )
        is_indexed = np.where(
            is_full_item, lengths >= rule.min_item_words, can_leak_alone
        ) & (lengths >= _TERM_WORDS)
        starts = starts[is_indexed]
        term_counts = lengths[is_indexed] - _TERM_WORDS + 1

        # Split each part into evenly sized index entries.
        entry_counts = -(-term_counts // _STRIDE)
        part_indices = parent_indices(term_counts)
        positions = concat_ranges(starts, term_counts)
        entry_ids = (np.cumsum(entry_counts) - entry_counts)[part_indices]
        entry_ids += (
            (positions - starts[part_indices])
            * entry_counts[part_indices]
            // term_counts[part_indices]
        )
        term_ids, unique_hashes = pd.factorize(
            hash_ngrams(words.hashes, _TERM_WORDS)[positions]
        )
        self._terms = pd.Index(unique_hashes)
        self._index = Bm25Index.build(term_ids, entry_ids)
        self._entry_items = np.repeat(words.owners[starts], entry_counts)

        item_indices, quote_hashes = _quotes(words, rule)
        unique_hashes, self._quote_counts = np.unique(quote_hashes, return_counts=True)
        self._quotes = pd.Index(unique_hashes)
        self._quote_items = item_indices[np.argsort(quote_hashes)]
        self._quote_offsets = lengths_to_offsets(self._quote_counts)

    def _quoted(self, words: Words) -> np.ndarray:
        """Return the distinct (text, item) pairs where the text quotes the item, each encoded as one integer."""
        rows, quote_hashes = _quotes(words, self._rule)
        quote_ids = self._quotes.get_indexer(quote_hashes)
        base = len(self._quotes) + 1
        rows, quote_ids = np.divmod(
            pd.unique((rows * base + quote_ids)[quote_ids >= 0]), base
        )
        counts = self._quote_counts[quote_ids]
        item_indices = self._quote_items[
            concat_ranges(self._quote_offsets[quote_ids], counts)
        ]
        return pd.unique(np.repeat(rows, counts) * len(self._ids) + item_indices)

    def _retrieve(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage start position, item index and score of every BM25 hit."""
        term_ids = self._terms.get_indexer(hash_ngrams(words.hashes, _TERM_WORDS))
        positions = np.flatnonzero((term_ids >= 0) & words.begins_run(_TERM_WORDS))
        text_starts = words.offsets[
            np.searchsorted(words.offsets, positions, side="right") - 1
        ]
        stride_starts = positions - (positions - text_starts) % _STRIDE
        passage_starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - _STRIDE, text_starts)]
        )
        base = len(self._terms) + 1
        passage_terms = np.divmod(
            pd.unique(passage_starts * base + np.tile(term_ids[positions], 2)), base
        )
        passage_starts, entry_ids, scores = self._index.search(
            *passage_terms, self._rule.min_score
        )
        return passage_starts, self._entry_items[entry_ids], scores

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked benchmark items for each text."""
        words = _tokenize(texts)
        passage_starts, item_indices, scores = self._retrieve(words)
        rows = np.searchsorted(words.offsets, passage_starts, side="right") - 1
        pair_keys = rows * len(self._ids) + item_indices
        best_scores = pd.Series(scores).groupby(pair_keys).max().clip(upper=1.0)

        # Pad each passage by the item's length, since the rest of the item can extend that far on either side.
        margins = np.diff(self._offsets)[item_indices]
        starts = np.maximum(passage_starts - margins, words.offsets[rows])
        ends = np.minimum(
            passage_starts + 2 * _STRIDE + margins, words.offsets[rows + 1]
        )

        # Compare a quoted item with the whole text, since BM25 may not have retrieved it for any passage.
        quoted_keys = self._quoted(words)
        rows = quoted_keys // len(self._ids)
        pair_keys = np.concatenate([pair_keys, quoted_keys])
        starts = np.concatenate([starts, words.offsets[rows]])
        ends = np.concatenate([ends, words.offsets[rows + 1]])
        matches_by_text = [[] for _ in range(len(texts))]
        quoted_keys = set(quoted_keys)
        for pair_key, spans in groupby(
            zip(*intervals_with_min_coverage(1, starts, ends, pair_keys)),
            key=lambda span: span[2],
        ):
            row, item_index = divmod(pair_key, len(self._ids))
            context = np.concatenate(
                [words.hashes[start:stop] for start, stop, _ in spans]
            )
            if overlaps := self._verify(item_index, context, pair_key in quoted_keys):
                matches_by_text[row].append(
                    (self._ids[item_index], best_scores.get(pair_key), *overlaps)
                )
        return pa.array(matches_by_text, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _verify(
        self, item_index: int, context: np.ndarray, is_quoted: bool
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item has leaked, otherwise None."""
        item_hashes = self._hashes[
            self._offsets[item_index] : self._offsets[item_index + 1]
        ]
        question_length = self._question_words[item_index]
        covered = _overlap_mask(item_hashes, context) | np.concatenate(
            [
                _overlap_mask(part, context)
                for part in np.split(item_hashes, [question_length])
            ]
        )
        if not (is_quoted or self._rule.is_met(covered, question_length)):
            return None
        return [
            part.mean() if len(part) else None
            for part in np.split(covered, [question_length])
        ]


def split_items(items: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark followed by more text, or otherwise at the start of the last sentence.
    A single-sentence item gets an empty answer.
    """
    question_prefix, statement_prefix = (
        F.regexp_extract("text", rf"(?s)\A(.*{terminator}\s)\s*\S", 1)
        for terminator in (r"\?", "[.!]")
    )
    question = (
        F.when(question_prefix != "", question_prefix)
        .when(statement_prefix != "", statement_prefix)
        .otherwise(F.col("text"))
    )
    return items.select("item_id", "text", question.alias("question")).selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def _with_matches(
    df: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Add a ``matches`` column for the ``text`` column, searching one size-bounded index shard at a time."""
    spark = df.sparkSession
    question, answer = (
        F.coalesce(sanitize_utf8(name), F.lit("")).alias(name)
        for name in ("question", "answer")
    )
    unique_items = materialize(
        items.groupBy(question, answer).agg(
            F.min("item_id").cast("long").alias("item_id")
        )
    )
    (total_bytes,) = unique_items.selectExpr(
        "coalesce(sum(octet_length(question) + octet_length(answer)), 0)"
    ).first()
    shard_count = max(math.ceil(total_bytes / INDEX_BYTES.of(spark)), 1)

    def search_shard(acc: DataFrame, shard_id: int) -> DataFrame:
        shard_items = unique_items.where(
            f"pmod(xxhash64(question, answer), {shard_count}) = {shard_id}"
        )
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(shard_items.toArrow(), rule)
        )
        matches = sliced_udf(
            spark, lambda texts: index.value.matches(texts), _MATCHES_TYPE
        )("text")
        result = acc.withColumn(
            "matches",
            F.sort_array(F.concat("matches", matches) if shard_id else matches),
        )
        if shard_id + 1 < shard_count:
            result = materialize(result)
            index.destroy()
        return result

    return reduce(search_shard, range(shard_count), df)


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its benchmark ``matches``.

    ``items`` has ``item_id``, ``question`` and ``answer``. A null question or answer is treated as empty, and duplicate
    items are reported under their lowest id. Each match has the ``item_id``, the best normalized ``bm25`` score, and
    ``question_overlap`` and ``answer_overlap``, which are null if that part has no words. ``bm25`` is null for a quoted
    item that no passage retrieved. There are no matches if the text is null or empty, or if ``items`` is empty.
    Duplicate rows and null ids are preserved.
    """
    docs_with_matches = _with_matches(select_texts(docs), items, rule)
    return docs_with_matches.selectExpr(
        "doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    docs_with_matches = _with_matches(
        docs.select(F.struct("*").alias("row"), sanitize_utf8()), items, rule
    )
    return docs_with_matches.where("size(matches) = 0").select("row.*")

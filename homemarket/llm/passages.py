"""Find exact and near-duplicate passages across documents using compact windows (Peng, Wang and Deng, 2023).

For a given hash function, the Cartesian tree of a text's shingle hashes groups all its subsequences by min-hash:
a node at ``centre`` spanning ``left`` to ``right`` represents every subsequence in that span containing the centre.
Only the few nodes wide enough to hold a passage are needed.

1. Match each such window to the first document that has a window with the same min-hash.
2. Use an interval join to find the spans whose windows match earlier documents under enough hash functions.
3. Verify those spans against each source document matched by several of their windows.
4. A matched document may contain only fragments of a span, or an older revision. In that case the true source also
   matches earlier documents, so search all spans from step 2 for the remainder, both exactly and allowing one edit.

There is no all-pairs comparison, so the cost per copy of a passage is independent of the number of copies.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    intervals_with_min_coverage,
    interleave,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from homemarket.llm.documents import select_texts, filter_by_ids
from homemarket.llm.exchange import BlockedCorpus
from homemarket.llm.gapped_runs import SHINGLE_SCHEMA, TEXT_KEYS, find_repeated_runs
from homemarket.llm.tasks import map_slices, sliced_udf, sanitize_utf8
from homemarket.llm.words import Words, hash_pairs, hash_ngrams, mix64
from homemarket.operators.sizing import checkpoint_and_measure, salted_join
from homemarket.sources.scratch import materialize

# Break ties between equal hashes by scrambled position, which keeps the tree shallow for repetitive text.
_SCRAMBLE_MULTIPLIER = 0x9E3779B1
_UNSCRAMBLE_MULTIPLIER = pow(_SCRAMBLE_MULTIPLIER, -1, 1 << 32)
_HIGH_32_BITS_MASK = np.uint64(0xFFFF_FFFF_0000_0000)

_PASSAGE_SCHEMA = (
    "doc_id bigint, variant bigint, start bigint, end bigint, source_id bigint"
)


def compact_windows(
    hashes: np.ndarray,
    tie_breakers: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left bounds, centres and exclusive right bounds of Cartesian-tree nodes at least ``min_width`` wide.

    The trees of all sequences ``left:right`` are built together, top-down: a span's minimum is its centre and splits
    it into two children. ``tie_breakers`` is :func:`scramble_positions` of each value's position in its sequence.
    """
    ranks = np.append(hashes & _HIGH_32_BITS_MASK | tie_breakers, np.uint64(0))
    seq_starts = left
    nodes = [np.zeros((3, 0), np.int64)]
    while (is_wide := right - left >= min_width).any():
        left = left[is_wide]
        right = right[is_wide]
        seq_starts = seq_starts[is_wide]
        min_ranks = np.minimum.reduceat(
            ranks[: right[-1] + 1], interleave(left, right)
        )[::2]
        centre = seq_starts + (
            min_ranks.astype(np.uint32) * np.uint32(_UNSCRAMBLE_MULTIPLIER)
        )
        nodes.append(np.stack([left, centre, right]))
        left = interleave(left, centre + 1)
        right = interleave(centre, right)
        seq_starts = np.repeat(seq_starts, 2)
    return tuple(np.concatenate(nodes, axis=1))


def scramble_positions(positions: np.ndarray) -> np.ndarray:
    return (positions.astype(np.uint32) * np.uint32(_SCRAMBLE_MULTIPLIER)).astype(
        np.uint64
    )


@dataclass(frozen=True)
class PassageSearch:
    """Search settings for passages of at least ``min_words`` words, compared by shingles of ``shingle_words`` words.

    A passage is a candidate if at least ``min_agreeing`` of its ``hash_functions`` min-hashes occur in earlier
    documents. At a ``similarity`` of 0.8, the defaults give over 98 percent recall on runs of ``min_words`` words,
    regardless of which other documents contain fragments of them. A longer passage has many such runs.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 8
    min_agreeing: int = 4

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.hash_functions
        ):
            raise ValueError(
                "a passage must hold a shingle, and min_agreeing must be between 1 and hash_functions"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Number of shingles two minimum-length passages must share to reach the Jaccard similarity threshold."""
        return math.ceil(
            round(2 * self.width * self.similarity / (1 + self.similarity), 9)
        )

    @property
    def least_pointing(self) -> int:
        """Number of min-hash matches required to verify against a document. One match is usually a common phrase."""
        return min(2, self.min_agreeing, self.hash_functions - self.min_agreeing + 1)

    @property
    def gaps(self) -> range:
        """Gap lengths, in shingles, that one edit can leave in a minimum-length passage that remains similar."""
        return range(self.shingle_words - 1, self.width - self.least_shared + 1)

    def verify(self, spans: pa.RecordBatch) -> dict:
        """Return passages in candidate spans where every minimum-length run shares enough shingles with the source."""
        source_ids = spans["source_id"].to_numpy()
        is_new_source = run_start_mask(source_ids) | run_start_mask(
            spans["source_variant"].to_numpy()
        )
        source_words = Words.of(spans["source_text"].filter(is_new_source))
        words = Words.of(spans["text"])
        source_keys = hash_pairs(
            source_words.owners, hash_ngrams(source_words.hashes, self.shingle_words)
        )
        keys = hash_pairs(
            (np.cumsum(is_new_source) - 1)[words.owners],
            hash_ngrams(words.hashes, self.shingle_words),
        )
        is_match = pd.Index(keys).isin(
            source_keys[source_words.begins_run(self.shingle_words)]
        )

        starts = np.flatnonzero(words.begins_run(self.min_words))
        match_cumsum = lengths_to_offsets(is_match)
        starts = starts[
            match_cumsum[starts + self.width] - match_cumsum[starts]
            >= self.least_shared
        ]
        start, end, rows = intervals_with_min_coverage(
            1, starts, starts + self.width, words.owners[starts]
        )

        # Trim each passage to its first and last matching shingle.
        match_indices = np.flatnonzero(is_match)
        start = match_indices[match_cumsum[start]]
        end = match_indices[match_cumsum[end] - 1] + self.shingle_words
        shift = (spans["start"].to_numpy() - words.offsets[:-1])[rows]
        key_columns = {
            name: spans[name].take(rows) for name in (*TEXT_KEYS, "source_id")
        }
        return key_columns | {"start": start + shift, "end": end + shift}

    def marked_shingles(self, spans: pa.RecordBatch) -> dict:
        """Return all shingles in the spans, flagging those not covered by ``passages`` as ``is_open``."""
        words = Words.of(spans["text"])
        shifts = spans["start"].to_numpy() - words.offsets[:-1]
        is_uncovered = words.begins_run(self.shingle_words)
        rows, start, end = _flatten_spans(spans["passages"])
        covered_bounds = np.stack([start, end - self.shingle_words + 1]) - shifts[rows]
        start, end = np.clip(
            covered_bounds, words.offsets[rows], words.offsets[rows + 1]
        )
        is_uncovered[concat_ranges(start, np.maximum(end - start, 0))] = False

        starts = np.flatnonzero(words.begins_run(self.min_words))
        uncovered_cumsum = lengths_to_offsets(is_uncovered)
        starts = starts[
            uncovered_cumsum[starts + self.width] > uncovered_cumsum[starts]
        ]
        start, end, _ = intervals_with_min_coverage(
            1, starts, starts + self.width, words.owners[starts]
        )
        is_source_only = np.ones(len(is_uncovered), bool)
        is_source_only[concat_ranges(start, end - start)] = False
        positions = np.flatnonzero(words.begins_run(self.shingle_words))
        rows, shingles = words.owners[positions], hash_ngrams(
            words.hashes, self.shingle_words
        ).view(np.int64)
        return {name: spans[name].take(rows) for name in TEXT_KEYS} | {
            "place": positions + shifts[rows],
            "shingle": shingles[positions],
            "before": shingles.take(positions - 1, mode="clip").astype(np.int32),
            "after": shingles.take(positions + 1, mode="clip").astype(np.int32),
            "is_open": is_uncovered[positions],
            "only_source": is_source_only[positions],
        }


class _WindowBlock:
    """Compact windows for a block of documents. Maps each min-hash to the lowest document id in the block with it."""

    def __init__(self, docs: pa.RecordBatch, search: PassageSearch, mask: np.uint64):
        self._docs, self._search = docs, search
        self._words = words = Words.of(docs["text"])
        shingles = hash_ngrams(words.hashes, search.shingle_words)
        tie_breakers = scramble_positions(
            np.arange(len(shingles)) - words.offsets[words.owners]
        )
        spans = words.offsets[:-1], words.offsets[1:] - search.shingle_words + 1
        keys, windows = [], []
        for multiplier in mix64(
            np.arange(1, search.hash_functions + 1, dtype=np.uint64)
        ) | np.uint64(1):
            windows.append(
                compact_windows(
                    shingles * multiplier, tie_breakers, *spans, search.width
                )
            )
            keys.append(mix64(shingles[windows[-1][1]] ^ multiplier) & mask)
        self._left, self._centre, self._right = np.concatenate(windows, axis=1)
        self._ids = docs["doc_id"].to_numpy()[words.owners[self._centre]]
        self.keys, self._key_numbers = np.unique(
            np.concatenate(keys), return_inverse=True
        )
        self.values = np.full(len(self.keys), np.iinfo(np.int64).max)
        np.minimum.at(self.values, self._key_numbers, self._ids)

    def finish(self, min_doc_ids: np.ndarray) -> dict:
        """Return candidate spans with their ``source_id``, plus all previously seen spans with a null ``source_id``."""
        search, words = self._search, self._words
        sources = min_doc_ids[self._key_numbers]
        matched = sources < self._ids
        left = self._left[matched]
        centre = self._centre[matched]
        right = self._right[matched]
        sources = sources[matched]

        # Each window represents the minimum-length passages that start in this interval.
        intervals = (
            np.maximum(left, centre - search.width + 1),
            np.minimum(centre, right - search.width) + 1,
        )
        seen = intervals_with_min_coverage(
            search.min_agreeing, *intervals, np.zeros_like(sources)
        )
        seen_spans = self._stretches(*seen, margin=0)

        # A source not seen before is the first occurrence of most of its min-hashes, so its copies resolve to it.
        starts, ends, sources = intervals_with_min_coverage(
            search.least_pointing, *intervals, sources
        )
        is_seen = np.searchsorted(seen[1], starts, side="right") < np.searchsorted(
            seen[0], ends
        )
        candidate_spans = self._stretches(
            starts[is_seen], ends[is_seen], sources[is_seen], margin=search.width
        )
        start, end, sources = (
            np.concatenate(column) for column in zip(candidate_spans, seen_spans)
        )
        rows = words.owners[start]
        return {name: self._docs[name].take(rows) for name in TEXT_KEYS} | {
            "start": start - words.offsets[rows],
            "end": end - words.offsets[rows],
            "source_id": pa.array(
                sources, mask=np.arange(len(rows)) >= len(candidate_spans[0])
            ),
            "text": list(map(words.excerpt, start, end)),
        }

    def _stretches(
        self, starts: np.ndarray, ends: np.ndarray, sources: np.ndarray, margin: int
    ) -> tuple:
        """Expand passage-start intervals to word spans, padded by ``margin`` and merged per text and source."""
        words = self._words
        rows = words.owners[starts]
        start = np.maximum(starts - margin, words.offsets[rows])
        end = np.minimum(
            ends - 1 + self._search.min_words + margin, words.offsets[rows + 1]
        )
        unique_sources, source_indices = np.unique(sources, return_inverse=True)
        start, end, groups = intervals_with_min_coverage(
            1, start, end, source_indices * len(self._docs) + rows
        )
        return start, end, unique_sources[groups // len(self._docs)]


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row for each passage that also occurs in a document with a lower id, ``source_id``.

    A text is identified by ``doc_id`` and its hash, ``variant``. ``start`` and ``end`` (exclusive) are zero-based word
    offsets; passages from different sources may overlap. Words are split on ASCII whitespace, with A-Z lowercased.
    Near duplicates are found with high probability. For exact duplicates, it is guaranteed that no run of
    ``min_words`` words occurs in two documents outside the returned passages. Null texts, short texts and rows with a
    null id are ignored, and rows that share an id are not compared with each other.
    """
    texts = (
        docs.select(docs["doc_id"].cast("long"), sanitize_utf8())
        .dropna()
        .withColumn("variant", F.xxhash64("text"))
    )
    corpus = BlockedCorpus.of(texts)
    build_block = partial(_WindowBlock, search=search, mask=corpus.fingerprint_mask)
    spans = materialize(
        corpus.exchange(build_block, np.minimum, f"{_PASSAGE_SCHEMA}, text string")
    )

    candidates = spans.where("source_id IS NOT NULL")
    sources = filter_by_ids(texts, candidates.selectExpr("source_id AS doc_id"))
    joined = salted_join(
        candidates,
        sources.toDF("source_id", "source_text", "source_variant"),
        ["source_id"],
        "inner",
    )
    matches = map_slices(joined, search.verify, _PASSAGE_SCHEMA)
    verified = materialize(
        matches.groupBy(*TEXT_KEYS, "start", "end").agg(
            F.min("source_id").alias("source_id")
        )
    )
    return verified.union(
        _find_uncovered_passages(spans.where("source_id IS NULL"), verified, search)
    )


def _find_uncovered_passages(
    seen_spans: DataFrame, verified: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find minimum-length passages not covered by ``verified`` that occur in an earlier span of ``seen_spans``."""
    covered = checkpoint_and_measure(
        _group_passages_by_text(verified.withColumn("source_id", F.lit(0)))
    )
    spans = seen_spans.join(covered.for_join(), TEXT_KEYS, "left")
    runs = find_repeated_runs(
        map_slices(spans, search.marked_shingles, SHINGLE_SCHEMA),
        search.least_shared,
        search.gaps,
    )
    return materialize(runs.withColumn("end", F.col("end") + search.shingle_words - 1))


def _group_passages_by_text(passages: DataFrame) -> DataFrame:
    sorted_passages = F.expr("sort_array(collect_set(struct(start, end, source_id)))")
    return passages.groupBy(TEXT_KEYS).agg(sorted_passages.alias("passages"))


def _flatten_spans(passages: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each passage."""
    rows = parent_indices(passages.value_lengths().fill_null(0).to_numpy())
    flattened = passages.flatten()
    return rows, flattened.field("start").to_numpy(), flattened.field("end").to_numpy()


def _remove_spans(texts: pa.Array, passages: pa.ListArray) -> pa.Array:
    has_passages = passages.is_valid()
    words = Words.of(texts.filter(has_passages), fold_case=False)
    spans = passages.drop_null()
    rows, starts, ends = _flatten_spans(spans)
    starts, ends, rows = intervals_with_min_coverage(
        1, words.offsets[rows] + starts, words.offsets[rows] + ends, rows
    )

    # Remove each passage with its trailing whitespace, and the separator space that `Words` appends to each text.
    text_ends = words.byte_offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[ends]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, stop in zip(
        words.starts[starts], np.minimum(next_starts, text_ends[rows])
    ):
        keep_mask[start:stop] = False
    remaining_texts = [
        words.data[a:b][keep_mask[a:b]].tobytes()
        for a, b in zip(words.byte_offsets, text_ends)
    ]
    removed_counts = np.zeros(len(texts), np.int64)
    removed_counts[np.flatnonzero(has_passages)] = np.bincount(
        rows, ends - starts, len(spans)
    )
    cleaned_texts = pc.replace_with_mask(
        texts, has_passages, pa.array(remaining_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, removed_counts], ["text", "removed_words"]
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages, returning ``doc_id``, ``text``, ``removed_words`` and ``passages`` for every row.

    Texts without passages, including nulls, are returned unchanged. A fully duplicated text becomes empty.
    """
    remove_spans_udf = sliced_udf(
        docs.sparkSession, _remove_spans, "text string, removed_words bigint"
    )
    return (
        select_texts(docs)
        .withColumn("variant", F.xxhash64("text"))
        .join(
            checkpoint_and_measure(_group_passages_by_text(passages)).for_join(),
            TEXT_KEYS,
            "left",
        )
        .select("doc_id", remove_spans_udf("text", "passages").alias("cut"), "passages")
        .selectExpr("doc_id", "cut.*", "coalesce(passages, array()) AS passages")
    )

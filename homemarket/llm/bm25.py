"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from homemarket.llm.arrays import run_start_mask

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Bm25Index:
    """Concatenated posting lists, sorted by term and entry. Each list ends with a sentinel past the last entry.

    An impact is a term's BM25 weight in an entry, normalized by the entry's total weight. A query that contains all
    of an entry's terms therefore scores 1, so the same threshold works for short and long entries.
    """

    entry_count: int
    keys: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    list_starts: np.ndarray
    list_maxima: np.ndarray
    block_maxima: np.ndarray
    block_ends: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 32,
    ) -> "Bm25Index":
        """Build the index from each occurrence's term ID and entry ID. Both must be zero-based and contiguous."""
        lengths = np.bincount(entries)
        entry_count = len(lengths)
        term_count = terms.max(initial=-1) + 1
        sentinels = np.arange(term_count) * (entry_count + 1) + entry_count
        keys, term_freqs = np.unique(
            np.concatenate([terms * (entry_count + 1) + entries, sentinels]),
            return_counts=True,
        )
        terms, entries = np.divmod(keys, entry_count + 1)

        doc_freqs = np.bincount(terms) - 1
        idf = np.log1p((entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = k1 * (
            1 - b + b * np.append(lengths, 0) * entry_count / max(lengths.sum(), 1)
        )
        weights = (
            idf[terms] * term_freqs * (k1 + 1) / (term_freqs + length_norms[entries])
        )
        impacts = (
            weights / np.bincount(entries, weights)[entries] * (entries < entry_count)
        )

        list_starts = np.flatnonzero(run_start_mask(terms))
        is_block_start = (np.arange(len(keys)) - list_starts[terms]) % block_size == 0
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        return cls(
            entry_count=entry_count,
            keys=keys,
            entries=entries,
            impacts=impacts,
            list_starts=list_starts,
            list_maxima=np.maximum.reduceat(impacts, list_starts),
            block_maxima=np.maximum.reduceat(impacts, block_starts)[block_ids],
            block_ends=np.maximum.reduceat(entries, block_starts)[block_ids] + 1,
        )

    def _seek(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the index of each term's first posting at or after the given entry."""
        return np.searchsorted(
            self.keys,
            terms * (self.entry_count + 1) + np.minimum(entries, self.entry_count),
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of every match scoring at least ``threshold``, which must be positive.

        Each distinct (query, term) pair has a cursor. On each iteration, every query scores its pivot entry or skips
        the blocks that can't reach the threshold, until it has no pivot left.
        """
        cursors = self.list_starts[terms]
        results = [(queries[:0], queries[:0], np.zeros(0))]
        while len(cursors):
            order = np.argsort(queries * (self.entry_count + 1) + self.entries[cursors])
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            group_starts = np.flatnonzero(run_start_mask(queries))
            groups = np.cumsum(run_start_mask(queries)) - 1
            current_entries = self.entries[cursors]

            # The pivot is the first entry where the cumulative sum of per-list maximum impacts reaches the threshold.
            upper_bounds = np.cumsum(self.list_maxima[terms])
            upper_bounds -= (upper_bounds - self.list_maxima[terms])[group_starts][
                groups
            ]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= threshold - _ROUNDING_TOLERANCE,
                    current_entries,
                    self.entry_count,
                ),
                group_starts,
            )
            is_active = pivots[groups] < self.entry_count
            lead_idx = np.flatnonzero(is_active & (current_entries <= pivots[groups]))
            lead_groups = groups[lead_idx]

            postings = self._seek(terms[lead_idx], pivots[lead_groups])
            is_candidate = (
                np.bincount(lead_groups, self.block_maxima[postings], len(group_starts))
                >= threshold - _ROUNDING_TOLERANCE
            )
            should_score = is_candidate[lead_groups] & (
                self.entries[postings] == pivots[lead_groups]
            )
            scores = np.bincount(
                lead_groups[should_score],
                self.impacts[postings[should_score]],
                len(group_starts),
            )
            is_match = scores >= threshold
            results.append(
                (queries[group_starts[is_match]], pivots[is_match], scores[is_match])
            )

            # If the block-max bound is below the threshold, nothing can match before a block end or the next cursor.
            skip_limits = current_entries.copy()
            skip_limits[lead_idx] = self.block_ends[postings]
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(skip_limits, group_starts)
            )
            cursors[lead_idx] = self._seek(terms[lead_idx], targets[lead_groups])
            is_active &= self.entries[cursors] < self.entry_count
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(column) for column in zip(*results))

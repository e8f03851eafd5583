import random
from collections import defaultdict

import numpy as np
import pytest

from homemarket.llm.exchange import BLOCK_BYTES, MAX_FAN_OUT
from homemarket.llm.passages import (
    compact_windows,
    remove_passages,
    find_repeated_passages,
    scramble_positions,
)
from homemarket.llm.queries import deduplicated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_text,
    collect_sorted_by_id,
    documents,
    replace_words,
    random_words,
    read_sample_table,
    words_of,
)
from tests.support import NO_BROADCAST_CONF, configured


def find_shared_ngrams(texts, ngram_size):
    """Return the set of text indices for each word n-gram that occurs in more than one text."""
    inverted_index = defaultdict(set)
    for doc_index, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - ngram_size + 1):
            inverted_index[hash(tuple(words[start : start + ngram_size]))].add(
                doc_index
            )
    return [
        doc_indices for doc_indices in inverted_index.values() if len(doc_indices) > 1
    ]


def deduplicate(spark, texts, ids=None):
    docs_df = documents(spark, texts, ids)
    return collect_sorted_by_id(
        remove_passages(docs_df, find_repeated_passages(docs_df))
    )


@pytest.mark.parametrize("distinct_values", [1, 4, 1 << 30])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(distinct_values):
    hashes = (
        np.random.default_rng(1).integers(distinct_values, size=90, dtype=np.uint64)
        << 32
    )
    bounds = np.array([0, 50, 53, 90])
    positions = np.r_[0:50, 0:3, 0:37]
    left, centre, right = compact_windows(
        hashes, scramble_positions(positions), bounds[:-1], bounds[1:], 6
    )
    for doc_start, doc_end in zip(bounds, bounds[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + 6, doc_end + 1):
                (window,) = np.flatnonzero(
                    (left <= start)
                    & (start <= centre)
                    & (centre < end)
                    & (end <= right)
                )
                assert hashes[centre[window]] == hashes[start:end].min()


@pytest.mark.parametrize(
    "settings",
    [{}, {BLOCK_BYTES.key: 8000, MAX_FAN_OUT.key: 4} | NO_BROADCAST_CONF],
    ids=["plain", "many blocks"],
)
def test_removes_later_duplicates_and_preserves_other_text(spark, settings):
    passage = random_words(1, 50)
    long_doc = random_words(2, 400)
    short_passage = random_words(3, 35)
    contexts = [
        (random_words(10 + n, n), random_words(100 + n, 40 - n)) for n in range(41)
    ]
    duplicates = [prefix + passage + suffix for prefix, suffix in contexts]
    near_duplicate = (
        replace_words(long_doc, range(30, 400, 60))[:200]
        + ["inserted"]
        + long_doc[200:]
    )
    non_duplicates = [
        short_passage + random_words(4, 90),
        random_words(5, 90) + short_passage,
        replace_words(long_doc, range(0, 400, 8), 1),
        *EDGE_CASE_TEXTS,
    ]
    with configured(spark, settings):
        actual = deduplicate(
            spark,
            [
                *duplicates,
                long_doc,
                " \n".join(near_duplicate).upper(),
                *non_duplicates,
            ],
        )

    assert actual[0].text == " ".join(duplicates[0]) and actual[41].removed_words == 0
    for row, (prefix, suffix) in zip(actual[1:], contexts[1:]):
        assert row.text.split() == prefix + suffix and row.removed_words == 50
        assert list(map(tuple, row.passages)) == [(len(prefix), len(prefix) + 50, 0)]
    assert actual[42].text == "" and {
        passage.source_id for passage in actual[42].passages
    } == {41}
    assert [row.text for row in actual[43:]] == list(map(as_text, non_duplicates))


def test_detects_duplicate_when_earlier_documents_contain_fragments(spark):
    passage = random_words(1, 70)
    short_fragments = [
        random_words(100 + start, 300)
        + passage[start : start + 8]
        + random_words(200 + start, 300)
        for start in range(0, 64, 2)
    ]
    long_fragments = [
        random_words(2, 60) + passage[:40],
        passage[15:55] + random_words(6, 60),
        passage[30:] + random_words(3, 60),
    ]
    actual = deduplicate(
        spark,
        [
            *short_fragments,
            *long_fragments,
            random_words(4, 20) + passage,
            passage + random_words(5, 20),
        ],
    )
    assert [row.removed_words for row in actual] == [0] * (len(actual) - 1) + [70]


def sample_passage_fragments(passage, fraction, rng):
    """Sample a fraction of the passage's shingles and repeat each into a text just long enough to have a window."""
    starts = [start for start in range(len(passage) - 4) if rng.random() < fraction]
    return [passage[start : start + 5] * 10 for start in starts]


@pytest.mark.parametrize("share_seen, least_found", [(1.0, 30), (0.5, 29)])
def test_detects_near_duplicate_when_earlier_documents_contain_fragments(
    spark, share_seen, least_found
):
    rng = random.Random(3)
    passages = [random_words(seed, 70) for seed in range(30)]
    fragments = [
        fragment
        for passage in passages
        for fragment in sample_passage_fragments(passage, share_seen, rng)
    ]
    edits = [(["replaced"], 36), (["inserted"], 35), ([], 36)] * 10
    near_duplicates = [
        passage[:35] + new_words + passage[suffix_start:]
        for passage, (new_words, suffix_start) in zip(passages, edits)
    ]
    below_threshold = [replace_words(passage, [22, 46]) for passage in passages]
    actual = deduplicate(
        spark, [*fragments, *passages, *below_threshold, *near_duplicates]
    )

    assert not any(row.removed_words for row in actual[:-30])
    assert sum(row.text == "" for row in actual[-30:]) >= least_found
    assert all(
        passage.source_id == row.doc_id - 60
        for row in actual[-30:]
        for passage in row.passages
    )


def test_each_revision_is_near_duplicate_of_previous_revision(spark):
    originals = [random_words(seed, 60) for seed in range(30)]
    second_versions = [
        replace_words(words, [20], seed) for seed, words in enumerate(originals)
    ]
    third_versions = [
        replace_words(words, [40], 100 + seed)
        for seed, words in enumerate(second_versions)
    ]
    fourth_versions = [
        replace_words(words, [30], 200 + seed)
        for seed, words in enumerate(third_versions)
    ]
    actual = deduplicate(
        spark, [*originals, *second_versions, *third_versions, *fourth_versions]
    )

    assert [row.removed_words >= 50 for row in actual] == [False] * 30 + [True] * 90
    assert all(
        passage.source_id == row.doc_id - 30
        for row in actual
        for passage in row.passages
    )


def test_no_shared_long_ngrams_remain_in_texts_built_from_common_segments(spark):
    rng = random.Random(5)
    segments = [random_words(seed, 12 + 3 * seed) for seed in range(12)]
    texts = [
        " ".join(word for segment in rng.choices(segments, k=6) for word in segment)
        for _ in range(80)
    ]
    masked_texts = []
    for doc_index, (row, words) in enumerate(
        zip(deduplicate(spark, texts), map(words_of, texts))
    ):
        for start, end, _ in row.passages:
            words[start:end] = [f"gone{doc_index}"] * (end - start)
        masked_texts.append(" ".join(words))
    assert find_shared_ngrams(texts, 50) and not find_shared_ngrams(masked_texts, 50)


def test_handles_null_and_duplicate_ids_long_texts_and_empty_input(spark):
    long_doc = random_words(1, 200_000)
    short_doc = random_words(2, 60)
    actual = deduplicate(
        spark, [short_doc, long_doc, long_doc, long_doc, short_doc], [None, 1, 1, 2, 2]
    )
    removed_counts = sorted((row.doc_id or 0, row.removed_words) for row in actual)
    assert removed_counts == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 200_000)]
    assert deduplicate(spark, []) == []


def test_deduplicates_sample_documents_with_few_false_positives(
    spark, sample_warehouse
):
    texts = (
        read_sample_table(sample_warehouse, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted_by_id(deduplicated_passages(spark, sample_warehouse))
    modified_docs = {
        doc_index for doc_index, row in enumerate(actual) if row.removed_words
    }
    docs_with_repeats = {
        ngram_size: set().union(
            *(ids - {min(ids)} for ids in find_shared_ngrams(texts, ngram_size))
        )
        for ngram_size in (50, 20)
    }
    assert docs_with_repeats[50] and docs_with_repeats[50] <= modified_docs
    assert len(modified_docs - docs_with_repeats[20]) <= 0.02 * len(modified_docs)
    assert all(
        row.text == text for row, text in zip(actual, texts) if not row.removed_words
    )

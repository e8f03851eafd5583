from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from homemarket.llm.arrays import intervals_with_min_coverage
from homemarket.llm.tiles import local_connected_components
from homemarket.llm.words import Words
from tests.llm.support import find_connected_components, words_of

FAST_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@FAST_SETTINGS
@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \n\x0b ", max_size=60)
        | st.text("ab", min_size=30, max_size=40)
    )
)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [words.excerpt(i, i + 1) for i in range(len(expected))] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@FAST_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6), st.integers(0, 2))),
    st.integers(1, 3),
)
def test_interval_sweep_returns_positions_meeting_min_coverage(intervals, min_coverage):
    starts, lengths, groups = np.array(intervals, np.int64).reshape(-1, 3).T
    actual = zip(
        *intervals_with_min_coverage(min_coverage, starts, starts + lengths, groups)
    )
    coverage = Counter(
        (group, position)
        for start, length, group in intervals
        for position in range(start, start + length)
    )
    positions = [
        (group, position)
        for start, end, group in actual
        for position in range(start, end)
    ]
    assert positions == sorted(
        position for position, count in coverage.items() if count >= min_coverage
    )


@FAST_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_are_labeled_by_lowest_row_index(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(30, src, dst))
    ) == find_connected_components(range(30), edges)

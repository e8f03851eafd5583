import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from homemarket.llm.arrays import lengths_to_offsets
from homemarket.llm.packing import pack_lists, unpack_lists

BOUNDARY_VALUES = [(1 << bits) - delta for bits in range(64) for delta in (0, 1)] + [
    (1 << 64) - 1
]
VALUES = st.sampled_from(BOUNDARY_VALUES) | st.integers(0, (1 << 64) - 1)
LISTS = st.lists(st.lists(st.tuples(VALUES, VALUES), max_size=6), max_size=5)


def pack_test_lists(lists):
    rows = np.array([row for rows in lists for row in rows], np.uint64).reshape(-1, 2)
    return pack_lists(rows, lengths_to_offsets(list(map(len, lists))))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(LISTS, LISTS)
def test_lists_round_trip_after_concatenation_and_reordering(first_batch, second_batch):
    combined = pa.concat_tables(
        [pack_test_lists(first_batch), pack_test_lists(second_batch)]
    )
    rows, offsets = unpack_lists(combined.take(np.arange(len(combined))[::-1]), 2)
    actual = [
        list(map(tuple, rows[start:end].tolist()))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [*first_batch, *second_batch][::-1]


def test_short_lists_compress_close_to_entropy():
    deltas = (
        np.random.default_rng(1).geometric(2.0**-28, (100_000, 1)).astype(np.uint64)
    )
    packed = pack_lists(deltas, np.arange(0, len(deltas) + 1, 100))
    assert np.array_equal(unpack_lists(packed, 1)[0], deltas)
    assert 8 * packed.nbytes / len(deltas) < 28 + np.log2(np.e) + 2

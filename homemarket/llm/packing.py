"""Vectorized bit packing of integer lists, without creating a Python object per list.

Values use Elias gamma coding, with some low bits stored verbatim ("plain" bits) as in Golomb coding. No code table is
needed, so a list of a hundred rows takes barely more space per row than a list of a million.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homemarket.llm.arrays import list_sums, lengths_to_offsets, run_start_mask

# `plain` stores each column's plain bit count in one byte. `widths` stores each value's remaining bit count in unary.
PACKED_SCHEMA = "plain bigint, widths binary, digits binary"

_SCHEMA = pa.schema({"plain": pa.int64(), "widths": pa.binary(), "digits": pa.binary()})
_ONE = np.uint64(1)
_SAMPLE_ROWS = 256
_BATCH_SIZE = 1 << 14


def pack_lists(rows: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Encode the lists ``rows[offsets[i]:offsets[i + 1]]`` as a table with :data:`PACKED_SCHEMA`.

    ``rows`` has up to eight columns of unsigned 64-bit integers.
    """
    plain_bits = _choose_plain_bits(rows)
    batches = (offsets[start : end + 1] for start, end in _batch_ranges(offsets))
    return pa.Table.from_batches(
        [
            _pack(rows[bounds[0] : bounds[-1]], bounds - bounds[0], plain_bits)
            for bounds in batches
        ],
        _SCHEMA,
    )


def unpack_lists(packed: pa.Table, column_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into rows and offsets. The lists may come from different :func:`pack_lists` calls."""
    width_offsets = lengths_to_offsets(pc.binary_length(packed["widths"]).to_numpy())
    empty = np.zeros((0, column_count), np.uint64), np.zeros(0, np.int64)
    rows, counts = zip(
        empty,
        *(
            _unpack(packed[start:end], column_count)
            for start, end in _batch_ranges(width_offsets)
        )
    )
    return np.concatenate(rows), lengths_to_offsets(np.concatenate(counts))


def _batch_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges of whole lists, sized so that each batch's working arrays fit in the CPU cache."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(offsets[:-1] // _BATCH_SIZE)), len(offsets) - 1]
    )


def _pack(
    rows: np.ndarray, offsets: np.ndarray, plain_bits: np.ndarray
) -> pa.RecordBatch:
    high_widths = _bit_lengths(rows >> plain_bits)
    offsets = offsets * rows.shape[1]

    positions, width_offsets = _compute_bit_layout(high_widths.ravel() + 1, offsets)
    unary = np.zeros(8 * width_offsets[-1], bool)
    unary[positions + high_widths.ravel()] = True

    # The most significant bit above the plain bits is always 1, so it is not stored.
    lengths = (plain_bits + high_widths - (high_widths > 0)).ravel()
    positions, digit_offsets = _compute_bit_layout(lengths, offsets)
    digits = rows.ravel() & (_ONE << lengths) - _ONE
    shifts = positions.astype(np.uint8) & 63
    positions >>= 6
    words = np.zeros(digit_offsets[-1] // 8 + 2, "<u8")
    np.add.at(words, positions, digits << shifts)
    np.add.at(words[1:], positions, digits >> _ONE >> 63 - shifts)
    header = np.full(len(offsets) - 1, int.from_bytes(plain_bits.tobytes(), "little"))
    columns = [
        header,
        _binary_array(width_offsets, np.packbits(unary)),
        _binary_array(digit_offsets, words),
    ]
    return pa.record_batch(columns, schema=_SCHEMA)


def _unpack(packed: pa.Table, column_count: int) -> tuple[np.ndarray, np.ndarray]:
    width_offsets, unary = _binary_offsets_and_data(packed["widths"])
    stop_positions = np.flatnonzero(np.unpackbits(unary).view(bool))
    offsets = np.searchsorted(stop_positions, 8 * width_offsets)
    counts = np.diff(offsets)
    high_widths = (np.diff(stop_positions, prepend=-1) - 1).astype(np.uint8)
    list_starts = offsets[:-1][counts > 0]
    high_widths[list_starts] = (
        stop_positions[list_starts] - 8 * width_offsets[:-1][counts > 0]
    )
    del stop_positions

    plain_bits = (
        packed["plain"]
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :column_count]
    )
    lengths = (
        np.repeat(plain_bits, counts // column_count, axis=0).ravel()
        + high_widths
        - (high_widths > 0)
    )
    positions, (_, digits) = _compute_bit_layout(lengths, offsets)[
        0
    ], _binary_offsets_and_data(packed["digits"])
    words = np.append(digits, np.zeros(16 - len(digits) % 8, np.uint8)).view("<u8")
    shifts = positions.astype(np.uint8) & 63
    positions >>= 6
    values = words[positions] >> shifts
    values |= words[1:][positions] << _ONE << 63 - shifts
    values &= (_ONE << lengths) - _ONE
    values |= (high_widths > 0).astype(np.uint64) << lengths
    return values.reshape(-1, column_count), counts // column_count


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value.

    Clearing the bit below the most significant one prevents the float64 conversion from rounding up to a power of two.
    """
    return np.frexp(values & ~(values >> _ONE))[1].astype(np.uint8)


def _choose_plain_bits(rows: np.ndarray) -> np.ndarray:
    """Choose each column's plain bit count to minimize the encoded size of an evenly spaced sample of rows.

    The encoding is lossless for any choice.
    """
    lengths = _bit_lengths(rows[:: len(rows) // _SAMPLE_ROWS + 1]).astype(np.int64)
    plain_bits = np.arange(64)[:, None, None]
    return (
        (plain_bits + np.maximum(2 * (lengths - plain_bits), 1))
        .sum(axis=1)
        .argmin(axis=0)
        .astype(np.uint8)
    )


def _compute_bit_layout(
    lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset of each field and the byte offsets of the lists, with each list byte-aligned."""
    list_bits = list_sums(lengths, offsets)
    byte_offsets = lengths_to_offsets((list_bits + 7) // 8)
    bit_offsets = lengths_to_offsets(lengths)[:-1]
    bit_offsets += np.repeat(
        (8 * byte_offsets - lengths_to_offsets(list_bits))[:-1], np.diff(offsets)
    )
    return bit_offsets, byte_offsets


def _binary_array(byte_offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _binary_offsets_and_data(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]

"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homemarket.llm.arrays import parent_indices

WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.view(np.uint64) * _GOLDEN_GAMMA + second.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' offsets and UTF-8 bytes, padding each with ``before`` and ``after``. Nulls count as empty."""
    before, after, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    padded = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()).fill_null(b""), after, separator
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def byte_flags(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
    ) -> "Words":
        """Append a space to each text and split on ``separators``. ``fold_case`` lowercases ASCII letters only."""
        byte_offsets, data = text_bytes(
            pc.ascii_lower(texts) if fold_case else texts, after=b" "
        )
        boundaries = np.flatnonzero(np.diff(byte_flags(data, separators), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte chunks and vectorized across words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hash_pairs(
            lengths,
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def begins_run(self, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the words that start a complete n-gram within their text."""
        return np.arange(len(self.starts)) + ngram_size <= np.repeat(
            self.offsets[1:], self.counts
        )

    def excerpt(self, start: int, end: int) -> str:
        """Return the text from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().decode()

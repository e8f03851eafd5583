"""SentencePiece encoding and decoding for BPE models, producing the same token ids as the ``sentencepiece`` library.

A piece sequence is the BPE encoding if and only if re-encoding each adjacent pair reproduces that pair. A word can
therefore be encoded without running its merges: greedily take the longest matching piece that is compatible with the
previous one, backtrack when there is none, and record failed end positions so they are never retried.
"""

import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    list_array,
    list_offsets_and_values,
    run_start_mask,
    struct_array,
)
from homemarket.llm.documents import select_texts
from homemarket.llm.tasks import sliced_udf
from homemarket.llm.words import byte_flags, text_bytes

_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "
_SPACE = ord(" ")
_NO_PIECE_ID = -1
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# A probe string that any character or whitespace normalization would change.
_NORMALIZATION_PROBE = " A\ufb01  \uff42\te\u0301\n"

# Limits for per-worker caches reused across batches: word encodings, and pair compatibility (a prime slot count).
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_PAIR_SLOTS = 1_048_573


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. ``pieces`` maps each id to its text, with plain spaces, or to None if BPE never produces it."""

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a ``.model`` file from any path Spark can read.

        It must be a BPE model with byte fallback and no normalization other than adding one leading space.
        """
        (content,) = (
            spark.read.format("binaryFile").load(path).select("content").first()
        )
        processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        model = cls(
            pieces=tuple(
                (
                    None
                    if any(check(i) for check in special_checks)
                    else processor.id_to_piece(i).replace(_SPACE_MARK, " ")
                )
                for i in ids
            ),
            scores=tuple(map(processor.get_score, ids)),
            byte_ids=tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
            ),
            unknown_id=processor.unk_id(),
            end_id=processor.eos_id(),
        )
        vocab = set(filter(None, model.pieces))
        if model.unknown_id in model.byte_ids:
            raise ValueError(f"{path} has no byte fallback")
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{path} normalizes text")
        if any(
            " " in piece.lstrip(" ") or not vocab.issuperset(piece) for piece in vocab
        ):
            raise ValueError(
                f"{path} has pieces that span words or hold unknown characters"
            )
        if not all(
            len(p) == 1
            or any(p[:k] in vocab and p[k:] in vocab for k in range(1, len(p)))
            for p in vocab
        ):
            raise ValueError(f"{path} has pieces that no merge makes")
        return model


class PieceEncoder:
    """Encodes batches of texts. No piece spans two words, so each distinct word is encoded once."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = {
            piece: piece_id for piece_id, piece in enumerate(model.pieces) if piece
        }
        self._lengths = [len(piece or "") for piece in model.pieces]
        self._next_shorter = [
            self._longest_proper_prefix(piece or "") for piece in model.pieces
        ]
        self._lone_bytes = bytes(
            byte for byte in range(128) if chr(byte) not in self._ids
        )
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in self._ids.items():
            self._matcher.add_word(piece, piece_id)
        self._matcher.make_automaton()
        self._verdicts = array("q", [-1]) * _PAIR_SLOTS
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def _longest_proper_prefix(self, piece: str) -> int:
        return next(
            (
                self._ids[piece[:k]]
                for k in range(len(piece) - 1, 0, -1)
                if piece[:k] in self._ids
            ),
            _NO_PIECE_ID,
        )

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE (highest score first, then leftmost) reproduces two pieces from their characters."""
        expected = [
            self._model.pieces[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE_ID
        ]
        ids = self._ids
        scores = self._model.scores
        parts = list("".join(expected))
        while merges := [
            (-scores[ids[a + b]], k)
            for k, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ids
        ]:
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == expected

    def _compatible(self, left_id: int, right_id: int) -> int:
        """Call :meth:`_survive_merging` through a direct-mapped cache. Each slot stores its latest pair and result."""
        pair_key = (left_id + 1) * len(self._lengths) + right_id
        entry = self._verdicts[pair_key % _PAIR_SLOTS]
        if entry >> 1 != pair_key:
            entry = self._verdicts[pair_key % _PAIR_SLOTS] = (
                pair_key << 1 | self._survive_merging(left_id, right_id)
            )
        return entry & 1

    def encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        longest_matches = [_NO_PIECE_ID] * (len(word) + 1)
        for last_pos, piece_id in self._matcher.iter(word):
            longest_matches[last_pos + 1 - lengths[piece_id]] = piece_id

        # Out-of-vocabulary characters use byte fallback, and merges never cross them.
        ids = []
        start = 0
        failed_ends = bytearray(len(word) // 8 + 1)
        while start < len(word):
            end = longest_matches.index(_NO_PIECE_ID, start)
            ids += self._backtrack(longest_matches, start, end, failed_ends)
            ids += [self._model.byte_ids[byte] for byte in word[end : end + 1].encode()]
            start = end + 1
        return ids

    def _backtrack(
        self, longest_matches: list[int], pos: int, end: int, failed_ends: bytearray
    ) -> list[int]:
        """Return the piece ids for ``pos:end``. ``failed_ends`` is a bitset of positions where no piece may end."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        ids = [_NO_PIECE_ID]
        candidate = longest_matches[pos]
        while pos < end:
            if candidate == _NO_PIECE_ID:
                failed_ends[pos >> 3] |= 1 << (pos & 7)
                popped_id = ids.pop()
                pos = pos - lengths[popped_id]
                candidate = next_shorter[popped_id]
                continue
            next_pos = pos + lengths[candidate]
            if not failed_ends[next_pos >> 3] >> (next_pos & 7) & 1 and is_compatible(
                ids[-1], candidate
            ):
                ids.append(candidate)
                pos = next_pos
                candidate = longest_matches[next_pos]
            else:
                candidate = next_shorter[candidate]
        return ids[1:]

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the ids of each distinct word, packed as bytes. New words are cached until the cache is full."""
        indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(indices < 0)
        new_ids = [
            array("i", self.encode_word(word)).tobytes()
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        table = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], self._known.schema)]
        ).combine_chunks()
        indices[indices < 0] = np.arange(len(self._known), len(table))
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known = table.filter(
                pc.less_equal(pc.binary_length(table["word"]), _MAX_CACHED_WORD_BYTES)
            )
        return table["ids"].take(indices).combine_chunks()

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return offsets and words. Words keep their leading spaces; each out-of-vocabulary ASCII byte is a word."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        offsets, data = text_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_space = data == _SPACE
        is_oov = byte_flags(data, self._lone_bytes)
        is_boundary = np.append(is_oov, True)
        is_boundary[1:-1] |= is_oov[:-1] | (is_space[1:] > is_space[:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return np.searchsorted(boundaries, offsets), words.dictionary_encode()

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        word_offsets, words = self._split(texts)
        byte_offsets, data = text_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        offsets = byte_offsets[word_offsets] // 4
        ids = data.view(np.int32)
        if add_end:
            offsets, ids = offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[1:], self._model.end_id
            )
        return list_array(offsets, ids)


class PieceDecoder:
    """Decodes batches of token id lists."""

    def __init__(self, model: PieceModel):
        surfaces = [(piece or "").encode() for piece in model.pieces]
        stripped_surfaces = [surface.removeprefix(b" ") for surface in surfaces]
        for table in (surfaces, stripped_surfaces):
            table[model.unknown_id] = _UNKNOWN_TEXT.encode()
            for byte, piece_id in enumerate(model.byte_ids):
                table[piece_id] = bytes([byte])
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._continues_character = np.isin(
            np.arange(len(surfaces)), model.byte_ids[0x80:0xC0]
        )
        self._broken_byte_id = model.byte_ids[0xFF]
        self._surfaces_then_openings = pa.array(
            surfaces + stripped_surfaces, pa.large_binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets, ids = list_offsets_and_values(id_lists)
        if not np.all((ids >= 0) & (ids < len(self._is_visible))):
            raise ValueError("an id is null or outside the vocabulary")

        # A control token inside a multi-byte UTF-8 sequence invalidates that character.
        ids, is_visible = ids.astype(np.int32), self._is_visible[ids]
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        ids[after_control[self._continues_character[ids[after_control]]]] = (
            self._broken_byte_id
        )

        # Strip the leading space added during encoding from each text's first visible piece.
        visible_positions = np.flatnonzero(is_visible)
        first_indices = np.searchsorted(visible_positions, offsets[:-1])
        first_indices = first_indices[
            run_start_mask(first_indices) & (first_indices < len(visible_positions))
        ]
        ids[visible_positions[first_indices]] += len(self._is_visible)
        _, byte_offsets, data = self._surfaces_then_openings.take(ids).buffers()
        text_offsets = np.frombuffer(byte_offsets, np.int64, len(ids) + 1)[offsets]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(id_lists), [None, pa.py_buffer(text_offsets), data]
        )
        try:
            return encoded.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in encoded.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in texts]
            )


@lru_cache(1)
def _get_encoder(model: PieceModel) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(1)
def _get_decoder(model: PieceModel) -> PieceDecoder:
    return PieceDecoder(model)


def encode_texts(
    docs: DataFrame, model: PieceModel, add_end: bool = True, and_decode: bool = False
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``ids`` and, if ``and_decode`` is set, the ``decoded`` text.

    A null or empty text yields no tokens other than EOS. Duplicate rows and null document ids are preserved. Decoding
    restores the original text, except that U+2581 becomes a space.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(model_bc.value).encode(texts, add_end)
        return struct_array(
            ids=ids,
            **(
                {"decoded": _get_decoder(model_bc.value).decode(ids)}
                if and_decode
                else {}
            ),
        )

    schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    encoded = sliced_udf(docs.sparkSession, encode_batch, schema)("text")
    return (
        select_texts(docs)
        .select("doc_id", encoded.alias("encoded"))
        .select("doc_id", "encoded.*")
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Control tokens produce no output, and a null list is treated as empty. Each invalid UTF-8 byte becomes U+FFFD.
    A null or out-of-vocabulary token id raises an error.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)
    decode_udf = sliced_udf(
        encoded.sparkSession,
        lambda ids: _get_decoder(model_bc.value).decode(ids),
        "string",
    )
    return encoded.select("doc_id", decode_udf(F.col("ids")).alias("text"))

"""Aggregate values per key across the corpus and return the totals to the documents that contain each key.

With one or two keys per word, joining on one row per key would shuffle many times the corpus size and skew on hot
keys. Instead, documents are grouped into blocks. Each block emits one partial aggregate per key, packed by key range.
The partials for each range are merged, and the totals are sent back along the same route. However frequent a key is,
a group receives it only once per sender, so every group is roughly the size of a block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from homemarket.llm.arrays import run_start_mask
from homemarket.llm.packing import PACKED_SCHEMA, pack_lists, unpack_lists
from homemarket.llm.tasks import arrow_schema, map_slices
from homemarket.settings import Setting

# Target bytes of text per block. A worker holds one block in memory at a time.
BLOCK_BYTES = Setting("spark.homemarket.llm.blockBytes", 4 << 20)

# Maximum packets per sender. Larger block counts use extra hops, which keeps packets from becoming too small.
MAX_FAN_OUT = Setting("spark.homemarket.llm.maxFanOut", 16_384)

_PACKET_SCHEMA = f"receiver int, sender int, {PACKED_SCHEMA}"
_BLOCKS_PER_TASK = 4
_ROW_BYTES = 16


class Block(Protocol):
    """An operator's partial aggregates for one block of documents. Must not depend on document order."""

    keys: np.ndarray
    """Unsigned 64-bit hashes, sorted ascending. Keys masked with :attr:`BlockedCorpus.fingerprint_mask` pack best."""

    values: np.ndarray
    """The block's partial aggregate for each key."""

    def finish(self, totals: np.ndarray) -> dict:
        """Build the result columns from the corpus-wide total for each key."""


@dataclass(frozen=True)
class BlockedCorpus:
    """A document corpus with a block count derived from its size."""

    docs: DataFrame
    byte_count: int
    block_count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "BlockedCorpus":
        spark = docs.sparkSession
        (byte_count,) = docs.selectExpr(
            f"coalesce(sum(nvl(octet_length(text), 0) + {_ROW_BYTES}L), 0)"
        ).first()
        block_count = max(
            math.ceil(byte_count / BLOCK_BYTES.of(spark)),
            spark.sparkContext.defaultParallelism,
        )
        return cls(docs, byte_count, block_count)

    @property
    def fingerprint_mask(self) -> np.uint64:
        """Mask for a hash's top 48 to 60 bits, sized so about one key per million collides, up to terabytes of text."""
        bits = min(max(self.byte_count.bit_length() + 18, 48), 60)
        return np.uint64((1 << 64) - (1 << 64 - bits))

    def exchange(
        self,
        prepare_block: Callable[[pa.RecordBatch], Block],
        combine: np.ufunc,
        result_schema: str,
    ) -> DataFrame:
        """Aggregate block values per key with ``combine`` (sum or minimum) and return each block's ``finish`` rows."""
        routes = _Routes.of(self)
        schema = arrow_schema(result_schema)

        def emit_partials(key: tuple, docs: pa.Table) -> pa.Table:
            block = prepare_block(_decompress_texts(docs))
            return routes.packets(key[0].as_py(), 0, block.keys, block.values)

        def finish_block(docs: pa.Table, replies: pa.Table) -> pa.Table:
            block = prepare_block(_decompress_texts(docs))
            return pa.table(block.finish(_decode_totals(block.values, replies)), schema)

        # Collapse exact duplicate rows before they reach the worker, so duplicates cannot overfill a block.
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.block_count)).cast(
            "int"
        )
        docs_with_block = self.docs.withColumn("block", block_id)
        compressed_schema = ", ".join(
            f"{name} {'binary' if name == 'text' else dtype}"
            for name, dtype in docs_with_block.dtypes
        )
        partitioned_docs = map_slices(
            docs_with_block, _compress_texts, compressed_schema
        ).repartitionById(routes.tasks, "block")
        blocks = (
            partitioned_docs.groupBy(partitioned_docs.columns)
            .agg(F.count("*").alias("repeats"))
            .groupBy("block")
        )
        replies = _build_replies(
            blocks.applyInArrow(emit_partials, _PACKET_SCHEMA), routes, combine, hop=1
        )
        return blocks.cogroup(routes.inboxes(replies)).applyInArrow(
            finish_block, result_schema
        )


@dataclass(frozen=True)
class _Routes:
    """Butterfly network routing: each hop replaces one digit of the sender id with that digit of the key's range id."""

    fan_out: int
    hops: int
    tasks: int
    spare_bits: int

    @classmethod
    def of(cls, corpus: BlockedCorpus) -> "_Routes":
        spark = corpus.docs.sparkSession
        block_count = corpus.block_count
        hops = max(math.ceil(math.log(block_count, MAX_FAN_OUT.of(spark))), 1)
        return cls(
            fan_out=max(math.ceil(block_count ** (1 / hops)), 2),
            hops=hops,
            tasks=max(
                spark.sparkContext.defaultParallelism, block_count // _BLOCKS_PER_TASK
            ),
            spare_bits=64 - int(corpus.fingerprint_mask).bit_count(),
        )

    def packets(
        self, sender: int, hop: int, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Build packets by key range. Sorted keys are delta-encoded; bits below the fingerprint are stored separately."""
        digit_weight = self.fan_out ** (self.hops - 1 - hop)
        range_width = (1 << 64) // self.fan_out**self.hops + 1
        prefixes = (keys // np.uint64(range_width * digit_weight)).astype(np.int64)
        packet_starts = np.flatnonzero(run_start_mask(prefixes))
        receivers = (
            sender
            + (
                prefixes[packet_starts] % self.fan_out
                - sender // digit_weight % self.fan_out
            )
            * digit_weight
        )
        high_bits = keys >> self.spare_bits
        deltas = np.diff(high_bits, prepend=np.uint64(0))
        deltas[packet_starts] = high_bits[packet_starts]
        rows = np.column_stack(
            [deltas, keys - (high_bits << self.spare_bits), values.view(np.uint64)]
        )
        return _add_routing_columns(
            pack_lists(rows, np.append(packet_starts, len(keys))), receivers, sender
        )

    def contents(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode packets into keys, values and packet offsets."""
        rows, offsets = unpack_lists(packets, 3)
        deltas, low_bits, values = rows.T
        high_bits = np.cumsum(deltas)
        packet_starts = offsets[:-1]
        high_bits -= np.repeat(
            high_bits[packet_starts] - deltas[packet_starts], np.diff(offsets)
        )
        return high_bits << self.spare_bits | low_bits, values.astype(np.int64), offsets

    def inboxes(self, packets: DataFrame) -> GroupedData:
        return packets.repartitionById(self.tasks, "receiver").groupBy("receiver")


def _build_replies(
    partials: DataFrame, routes: _Routes, combine: np.ufunc, hop: int
) -> DataFrame:
    """Build a reply for each packet. Intermediate hops forward their merged partials and relay the totals back."""

    def reply_with_totals(inbox: pa.Table) -> pa.Table:
        merged = _MergedPartials(inbox, routes, combine)
        return merged.finish(merged.values)

    def forward_partials(inbox: pa.Table) -> pa.Table:
        merged = _MergedPartials(inbox, routes, combine)
        return routes.packets(
            inbox["receiver"][0].as_py(), hop, merged.keys, merged.values
        )

    def relay_totals(inbox: pa.Table, replies: pa.Table) -> pa.Table:
        merged = _MergedPartials(inbox, routes, combine)
        return merged.finish(_decode_totals(merged.values, replies))

    inboxes = routes.inboxes(partials)
    if hop == routes.hops:
        return inboxes.applyInArrow(reply_with_totals, _PACKET_SCHEMA)
    replies = _build_replies(
        inboxes.applyInArrow(forward_partials, _PACKET_SCHEMA), routes, combine, hop + 1
    )
    return inboxes.cogroup(routes.inboxes(replies)).applyInArrow(
        relay_totals, _PACKET_SCHEMA
    )


class _MergedPartials:
    """The partial aggregates sent to one receiver, merged by key."""

    def __init__(self, inbox: pa.Table, routes: _Routes, combine: np.ufunc):
        self._inbox = inbox
        keys, self._offered, self._offsets = routes.contents(inbox)
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._is_first = run_start_mask(keys)
        self.keys = keys[self._is_first]
        self.values = combine.reduceat(
            self._offered[self._order], np.flatnonzero(self._is_first)
        )

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Build reply packets, encoding each total as its XOR with the sender's partial. Most of these are zero."""
        xor_deltas = self._offered.copy()
        xor_deltas[self._order] ^= totals[np.cumsum(self._is_first) - 1]
        packed = pack_lists(xor_deltas.view(np.uint64)[:, None], self._offsets)
        return _add_routing_columns(
            packed,
            receivers=self._inbox["sender"],
            sender=self._inbox["receiver"][0].as_py(),
        )


def _decode_totals(partials: np.ndarray, replies: pa.Table) -> np.ndarray:
    xor_deltas, _ = unpack_lists(replies.sort_by("sender"), 1)
    return partials ^ xor_deltas.ravel().view(np.int64)


def _add_routing_columns(
    packed: pa.Table, receivers: np.ndarray | pa.ChunkedArray, sender: int
) -> pa.Table:
    routing_columns = np.asarray(receivers, np.int32), np.full(
        len(packed), sender, np.int32
    )
    return pa.table(
        [*routing_columns, *packed.columns],
        names=["receiver", "sender", *packed.column_names],
    )


def _compress_texts(docs: pa.RecordBatch) -> dict:
    """Compress each text with Zstandard, which makes prose a third smaller than the default shuffle codec does."""
    return _convert_texts(docs, zstandard.ZstdCompressor().compress, pa.binary())


def _decompress_texts(docs: pa.Table) -> pa.RecordBatch:
    (batch,) = docs.combine_chunks().to_batches()
    return pa.record_batch(
        _convert_texts(batch, zstandard.ZstdDecompressor().decompress, pa.string())
    )


def _convert_texts(
    docs: pa.RecordBatch, convert: Callable[[bytes], bytes], dtype: pa.DataType
) -> dict:
    texts = [
        text and convert(text)
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    ]
    return dict(zip(docs.column_names, docs.columns), text=pa.array(texts, dtype))

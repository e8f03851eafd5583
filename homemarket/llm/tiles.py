"""Pairwise comparison within buckets, using tiles of bounded size instead of materializing the pairs as rows.

Each bucket is split into parts, and a tile contains one or two parts. A tile's pairs exist only as an in-memory matrix
within a task, which emits at most one edge per member.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homemarket.llm.arrays import run_start_mask
from homemarket.llm.tasks import arrow_schema, ship_library

_TILE_KEYS = ("bucket", "low_part", "high_part")
_ROWS_PER_BATCH = 10_000

TileComparison = Callable[[pa.RecordBatch, slice, slice], dict[str, np.ndarray] | None]


def compare_in_tiles(
    members: DataFrame, compare: TileComparison, result_ddl: str
) -> DataFrame:
    """Call ``compare(tile, left, right)`` on each tile with at least one pair and return the resulting rows.

    ``members`` needs the integer columns ``bucket``, ``part`` and ``partner_parts``. Each member is compared with the
    parts numbered below ``partner_parts``. ``left`` and ``right`` are the row slices of the tile's two parts, and are
    equal when a part is compared with itself.
    """
    spark = members.sparkSession
    ship_library(spark)
    schema = arrow_schema(result_ddl)

    def to_batch(chunks: list[dict]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                np.concatenate([chunk[name] for chunk in chunks])
                for name in schema.names
            ],
            schema=schema,
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, row_count = [], 0
        for tile, left, right in _iter_tiles(batches):
            if chunk := compare(tile, left, right):
                chunks.append(chunk)
                row_count += len(tile)
            if row_count >= _ROWS_PER_BATCH:
                yield to_batch(chunks)
                chunks, row_count = [], 0
        if chunks:
            yield to_batch(chunks)

    return (
        members.selectExpr("*", "explode(sequence(0, partner_parts - 1)) AS partner")
        .selectExpr(
            "*",
            "least(part, partner) AS low_part",
            "greatest(part, partner) AS high_part",
        )
        .drop("partner", "partner_parts")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "part")
        .mapInArrow(compare_partition, result_ddl)
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, slice, slice]]:
    for (_, low_part, high_part), chunks in groupby(
        _split_by_tile_key(batches), key=lambda item: item[0]
    ):
        tile = pa.concat_batches([chunk for _, chunk in chunks])
        left_size = int(np.count_nonzero(tile["part"].to_numpy() == low_part))
        if low_part == high_part and left_size > 1:
            yield tile, slice(0, left_size), slice(0, left_size)
        elif 0 < left_size < len(tile):
            yield tile, slice(0, left_size), slice(left_size, len(tile))


def _split_by_tile_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _TILE_KEYS]
        boundaries = np.flatnonzero(
            np.any([run_start_mask(key) for key in keys], axis=0)
        )
        for start, end in pairwise([*boundaries, len(batch)]):
            yield tuple(key[start] for key in keys), batch[start:end]


def local_connected_components(
    row_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row of a tile with the lowest row index in its connected component, given edges ``(src, dst)``."""
    labels = np.arange(row_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels

"""Find shingle runs that documents share up to one edit, exactly and without pairwise comparison.

An edit leaves a short gap in the shingles that two texts share. The shingle hashes on both sides of the gap are summed
into a fingerprint. Runs with the same fingerprint all match, so each only needs the first document that contains it.

Few gaps are candidates: a gap can only start after a shingle with multiple distinct successors (a fork) and end before
a shingle with multiple distinct predecessors (a merge).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homemarket.llm.arrays import lengths_to_offsets, parent_indices, run_start_mask
from homemarket.llm.tasks import flat_map_slices
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.sources.scratch import materialize

# Texts are keyed by id and content hash, since different texts may share an id.
TEXT_KEYS = ["doc_id", "variant"]

# `before` and `after` are short hashes of the adjacent shingles. `is_open` marks a shingle not yet known to be a
# duplicate. `only_source` marks one that is too far from any open shingle to be in the same run.
SHINGLE_SCHEMA = """doc_id bigint, variant bigint, place bigint, shingle bigint, before int, after int, is_open boolean,
    only_source boolean"""
_RUN_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint, fingerprint bigint, is_open boolean"


def find_repeated_runs(shingles: DataFrame, size: int, gaps: range) -> DataFrame:
    """Find runs of ``size`` shingles that also occur in an earlier document, allowing one gap of a length in ``gaps``.

    ``shingles`` must match :data:`SHINGLE_SCHEMA`. Any run can be a source, but only runs containing an open shingle
    are reported. Returns the text keys, the ``start`` and ``end`` (exclusive) positions and ``source_id``. Overlapping
    runs with the same source are merged.
    """
    fingerprint_runs = partial(_fingerprint_runs, size=size, gaps=gaps)
    texts = materialize(
        _collect_shared_shingles(shingles).where(F.size("shared") >= size)
    )
    open_texts = texts.where("exists(shared, s -> s.is_open)")
    open_runs = materialize(
        flat_map_slices(
            open_texts, partial(fingerprint_runs, settled=False), _RUN_SCHEMA
        )
    )
    settled_runs = flat_map_slices(
        texts, partial(fingerprint_runs, settled=True), _RUN_SCHEMA
    )
    if (
        open_fingerprints := checkpoint_and_measure(
            open_runs.select("fingerprint").distinct()
        )
    ).fits_broadcast:
        settled_runs = settled_runs.join(
            open_fingerprints.for_join(), "fingerprint", "semi"
        )
    source_ids = (
        open_runs.unionByName(settled_runs)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.expr("max(doc_id) FILTER (WHERE is_open) AS last_id"),
        )
        .where("source_id < last_id")
        .drop("last_id")
    )
    run_window = Window.partitionBy(*TEXT_KEYS, "source_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_lookup(open_runs.drop("is_open"), source_ids, ["fingerprint"], "inner")
        .where("source_id < doc_id")
        .withColumn("lies_apart", F.col("start") >= max_previous_end)
        .withColumn("chain", F.count_if("lies_apart").over(run_window))
        .groupBy(*TEXT_KEYS, "source_id", "chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*TEXT_KEYS, "start", "end", "source_id")
    )


def _collect_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Collect, in order, each text's shingles that can match an open run to a source, with fork and merge flags.

    ``is_sought`` marks a shingle that is open in a document other than the first one containing it. A source run must
    include such a shingle. Source-only text needs a gap only where it diverges from text that is not source-only.
    """

    def get_common_neighbour(side: str) -> Column:
        neighbour_expr = f"IF(only_source, NULL, {side})"
        return F.expr(
            f"IF(min({neighbour_expr}) = max({neighbour_expr}), min({neighbour_expr}), NULL) AS agreed_{side}"
        )

    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.expr("min(doc_id) < max(IF(only_source, NULL, doc_id)) AS is_shared"),
            F.expr(
                "(min(doc_id) < max(IF(is_open, doc_id, NULL))) IS TRUE AS is_sought"
            ),
            F.expr("min(after) < max(after) AS forks"),
            F.expr("min(before) < max(before) AS merges"),
            get_common_neighbour("after"),
            get_common_neighbour("before"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    return (
        join_lookup(
            shingles, checkpoint_and_measure(shared_shingles), ["shingle"], "inner"
        )
        .withColumn(
            "forks",
            F.expr("forks AND (only_source AND after = agreed_after) IS NOT TRUE"),
        )
        .withColumn(
            "merges",
            F.expr("merges AND (only_source AND before = agreed_before) IS NOT TRUE"),
        )
        .groupBy(TEXT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, shingle, is_open, is_sought, forks, merges))) AS shared"
            )
        )
        .where("exists(shared, s -> s.is_sought)")
    )


def _fingerprint_runs(
    texts: pa.RecordBatch, size: int, gaps: range, settled: bool
) -> Iterator[dict]:
    """Yield open or settled runs: ungapped first, then one batch per gap length and offset to keep batches small."""
    rows = parent_indices(texts["shared"].value_lengths().to_numpy())
    fields = texts["shared"].flatten().flatten()
    positions, shingles, is_open, is_sought, is_fork, is_merge = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    hash_cumsum = lengths_to_offsets(shingles)
    open_cumsum = lengths_to_offsets(is_open)
    sought_cumsum = lengths_to_offsets(is_sought)

    # A segment is a sequence of shared shingles at consecutive positions. Both extents include the shingle itself.
    indices = np.arange(len(rows))
    position_keys = rows << 32 | positions
    is_segment_start = run_start_mask(position_keys - indices)
    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(rows))
    segment_ids = np.cumsum(is_segment_start)
    left_extent = indices - segment_offsets[segment_ids - 1] + 1
    right_extent = segment_offsets[segment_ids] - indices

    def build_runs(
        start: np.ndarray, gap_start: np.ndarray, gap_end: np.ndarray
    ) -> dict:
        end = gap_end + size - (gap_start - start)
        columns = {name: texts[name].to_numpy()[rows[start]] for name in TEXT_KEYS} | {
            "start": positions[start],
            "end": positions[end - 1] + 1,
            "fingerprint": hash_cumsum[gap_start]
            - hash_cumsum[start]
            + hash_cumsum[end]
            - hash_cumsum[gap_end],
            "is_open": open_cumsum[end] > open_cumsum[start],
        }
        selected = np.flatnonzero(
            (columns["is_open"] != settled)
            & (sought_cumsum[end] > sought_cumsum[start])
        )
        if settled:
            # Deduplicate settled runs by fingerprint, since only the one with the lowest doc_id can be a source.
            selected = selected[np.argsort(columns["doc_id"][selected], kind="stable")]
            selected = selected[
                ~pd.Index(columns["fingerprint"][selected]).duplicated()
            ]
        return {name: column[selected] for name, column in columns.items()}

    ungapped_starts = np.flatnonzero(right_extent >= size)
    yield build_runs(ungapped_starts, ungapped_starts, ungapped_starts)
    for gap in gaps:
        fork_indices = np.flatnonzero(
            is_fork & np.isin(position_keys + gap + 1, position_keys[is_merge])
        )
        merge_indices = np.searchsorted(
            position_keys, position_keys[fork_indices] + gap + 1
        )
        for left_size in range(1, size):
            fits = (left_extent[fork_indices] >= left_size) & (
                right_extent[merge_indices] >= size - left_size
            )
            if fits.any():
                yield build_runs(
                    fork_indices[fits] + 1 - left_size,
                    fork_indices[fits] + 1,
                    merge_indices[fits],
                )

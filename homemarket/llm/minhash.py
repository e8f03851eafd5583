"""Near-duplicate detection using MinHash with LSH banding (Broder, 1997; Leskovec, Rajaraman and Ullman, 2014).

1. Documents with identical shingle sets are deduplicated.
2. Documents whose MinHash values match in a band share a bucket. Each is compared with the bucket's pivot.
3. If a bucket still spans multiple components, all pairs from different components are compared in tiles.

Candidate pairs are filtered by signature, then verified against the full shingle sets. Connected components are
computed from the resulting edges by alternating large-star and small-star steps.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    list_array_to_matrix,
    list_array,
    list_offsets_and_values,
    list_sums,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from homemarket.llm.documents import select_texts, filter_by_ids, exclude_by_ids
from homemarket.llm.tasks import map_slices
from homemarket.llm.tiles import compare_in_tiles, local_connected_components
from homemarket.llm.words import Words, hash_pairs, hash_ngrams, mix64
from homemarket.operators.components import connected_components
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.settings import Setting
from homemarket.sources.scratch import materialize

# Document slots per bucket partition. A long document takes an extra slot for every `_SHINGLES_PER_SLOT` shingles.
DOCUMENTS_PER_PART = Setting("spark.homemarket.llm.partDocuments", 512)
_SHINGLES_PER_SLOT = 2000

# Buckets with more members than this choose a separate pivot per band, to limit the cost of a poor pivot.
_SHARED_PIVOT_MEMBERS = 64


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration, defining the similarity threshold and the false negative rate.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. The band count is chosen so that a pair at the threshold shares no bucket with a probability of at
    most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 99"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values for a pair to pass the signature filter.

        A pair at the similarity threshold fails with a probability below ``miss_chance / 10``.
        """
        n = self.bands * self.band_rows
        p = self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability < self.miss_chance / 10 for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return list offsets and each text's distinct shingle hashes in ascending order."""
        words = Words.of(texts)
        padding = self.shingle_words - 1
        ngrams = hash_ngrams(
            np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0),
            self.shingle_words,
        )
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = ngrams[
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return lengths_to_offsets(list_sums(is_first, offsets)), shingles[is_first]

    def minima(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return a (hash functions, sets) MinHash matrix using multiply-shift hashing. Empty sets get zeros."""
        multipliers = mix64(
            np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(multipliers), len(offsets) - 1), np.uint64)
        hashed = np.empty_like(shingles)
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=hashed), offsets[non_empty]
            )
        return minhashes >> 16

    def buckets(self, minhashes: np.ndarray) -> pa.ListArray:
        """Return each set's LSH bucket per band, computed by hashing the band index with its MinHash values."""
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None]
        for rows in np.split(minhashes, self.band_rows):
            buckets = hash_pairs(buckets, rows)
        return matrix_to_list_array(buckets.view(np.int64).T)

    def sketch(self, docs: pa.RecordBatch) -> dict:
        """Return each document's shingle count, a 128-bit digest of its shingle set, and its LSH buckets."""
        offsets, shingles = self.shingle_sets(docs["text"])
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "buckets": self.buckets(self.minima(offsets, shingles)),
        }

    def full_sets(self, docs: pa.RecordBatch) -> dict:
        """Return each document's LSH buckets, signature (one byte per MinHash value) and full shingle set."""
        offsets, shingles = self.shingle_sets(docs["text"])
        minhashes = self.minima(offsets, shingles)
        return {
            "doc_id": docs["doc_id"],
            "buckets": self.buckets(minhashes),
            "signature": matrix_to_list_array(minhashes.astype(np.int8).T),
            "shingles": list_array(offsets, shingles.view(np.int64)),
        }

    def links(self, tile: pa.RecordBatch, left: slice, right: slice) -> dict | None:
        """Return enough edges to merge the components of all verified matches between ``left`` and ``right``.

        A pair that shares multiple buckets is compared only in the lowest one.
        """
        rows = np.arange(len(tile))
        components = tile["component"].to_numpy()
        buckets = list_array_to_matrix(tile["buckets"])
        signatures = list_array_to_matrix(tile["signature"])
        tile_bucket = tile["bucket"][0].as_py()
        is_lower_bucket = (buckets < tile_bucket) & (tile_bucket in buckets[0])
        offsets, shingles = list_offsets_and_values(tile["shingles"])
        shingle_ids, unique_shingles = pd.factorize(shingles)
        sizes = np.diff(offsets)
        in_row = np.zeros(len(unique_shingles), bool)
        matches = []
        for row in rows[left]:
            candidates = rows[right][
                (rows[right] > row) & (components[right] != components[row])
            ]
            candidates = candidates[
                ~((buckets[candidates] == buckets[row]) & is_lower_bucket[row]).any(
                    axis=1
                )
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= self.least_agreement
            ]
            if len(candidates):
                row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
                in_row[row_shingle_ids] = True
                overlap = list_sums(
                    in_row[
                        shingle_ids[
                            concat_ranges(offsets[candidates], sizes[candidates])
                        ]
                    ],
                    lengths_to_offsets(sizes[candidates]),
                )
                in_row[row_shingle_ids] = False
                candidates = candidates[
                    100 * overlap
                    >= self.percent * (sizes[row] + sizes[candidates] - overlap)
                ]
            matches.append(candidates)
        roots = local_connected_components(
            len(tile),
            np.repeat(rows[left], list(map(len, matches))),
            np.concatenate(matches),
        )
        is_merged = roots != rows
        return (
            {"one": components[is_merged], "other": components[roots[is_merged]]}
            if is_merged.any()
            else None
        )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lower-cased, and shingles are compared by 64-bit hash. A text
    shorter than the shingle size forms a single shingle. Null texts and texts without words have no shingles and never
    match. Rows with a null id never match either, and get a null component. Duplicate rows are all returned, with the
    same component. Different texts that share an id are each matched under that id.
    """
    texts = select_texts(docs)
    sketches = materialize(
        map_slices(
            texts,
            minhash.sketch,
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        )
    )
    is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"
    duplicate_digests = (
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    sketches = join_lookup(
        sketches, checkpoint_and_measure(duplicate_digests.drop("last_id")), ["digest"]
    ).withColumn(
        "node", F.expr(f"IF({is_eligible}, coalesce(first_id, doc_id), doc_id)")
    )
    components = _find_components(
        texts,
        _shared_buckets(sketches.where(f"{is_eligible} AND node = doc_id")),
        minhash,
    )
    return join_lookup(
        sketches.select("doc_id", "n_shingles", "node"), components, ["node"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, with all columns, deduplicated by id and text."""
    groups = materialize(near_duplicate_groups(docs, minhash))
    canonical_docs = exclude_by_ids(docs, groups.where("NOT kept"))
    duplicate_ids = checkpoint_and_measure(
        groups.where("kept")
        .groupBy(F.col("doc_id").alias("repeated_id"))
        .count()
        .where("count > 1")
    )
    if not duplicate_ids.row_count:
        return canonical_docs
    ids = duplicate_ids.for_join()
    join_condition = canonical_docs["doc_id"].eqNullSafe(ids["repeated_id"])
    deduplicated = canonical_docs.join(ids, join_condition, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return canonical_docs.join(ids, join_condition, "left_anti").union(deduplicated)


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with their ``load`` (fraction of a partition) and ``pivot``."""
    slots_per_part = DOCUMENTS_PER_PART.of(sketches.sparkSession)
    members = sketches.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        f"(1 + n_shingles DIV {_SHINGLES_PER_SLOT}) / {slots_per_part} AS load",
    )
    pivots = (
        members.groupBy("bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(doc_id) AS lowest"),
            F.expr("min(doc_id ^ bucket) ^ bucket AS drawn"),
        )
        .where("size > 1")
        .selectExpr(
            "bucket", f"IF(size > {_SHARED_PIVOT_MEMBERS}, drawn, lowest) AS pivot"
        )
    )
    return materialize(
        join_lookup(members, checkpoint_and_measure(pivots), ["bucket"], "inner")
    )


def _find_components(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    schema = "doc_id bigint, buckets array<bigint>, signature array<tinyint>, shingles array<bigint>"
    shingle_sets = materialize(
        map_slices(filter_by_ids(texts, members), minhash.full_sets, schema)
    )

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        with_shingles = shingle_sets.join(
            checkpoint_and_measure(assignments).for_join(), "doc_id"
        )
        return compare_in_tiles(
            with_shingles, minhash.links, "one bigint, other bigint"
        )

    non_pivots = members.where("doc_id != pivot")
    components = connected_components(
        verify_candidates(_assign_pivot_tiles(non_pivots))
    )
    labelled = join_lookup(
        non_pivots, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    ).selectExpr("bucket", "doc_id", "load", "coalesce(component, doc_id) AS component")
    unresolved = materialize(_assign_cross_component_tiles(labelled))
    if not unresolved.where("is_crowded").isEmpty():
        unresolved = _assign_cross_component_tiles(
            _prune_low_overlap_members(unresolved, shingle_sets, minhash)
        )
    return connected_components(
        components.union(verify_candidates(unresolved.drop("load", "is_crowded")))
    )


def _assign_pivot_tiles(non_pivots: DataFrame) -> DataFrame:
    """Return tile assignments that compare each pivot with every document in its buckets."""
    pairs = materialize(
        non_pivots.selectExpr("pivot AS bucket", "doc_id", "load").distinct()
    )
    pivots = checkpoint_and_measure(
        pairs.groupBy("bucket").agg(F.expr("ceil(sum(load)) AS parts"))
    )

    # Salt the bucket key and replicate the pivot to each salted bucket. Members are compared only with the pivot.
    salted_members = join_lookup(pairs, pivots, ["bucket"]).selectExpr(
        "xxhash64(bucket, pmod(xxhash64(doc_id), parts)) AS bucket",
        "doc_id",
        "1 AS part",
        "1 AS partner_parts",
    )
    pivot_replicas = pivots.table.selectExpr(
        "bucket AS doc_id", "explode(sequence(0L, parts - 1)) AS copy"
    ).selectExpr(
        "xxhash64(doc_id, copy) AS bucket", "doc_id", "0 AS part", "2 AS partner_parts"
    )
    return salted_members.union(pivot_replicas).selectExpr("*", "doc_id AS component")


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Return tile assignments for multi-component buckets, skipping pairs within a bucket's largest component."""
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(load, component)) AS largest"),
            F.expr("sum(load) AS total"),
            F.expr("count(*) AS n"),
        )
        .where("n > 1")
        .selectExpr(
            "bucket",
            "total > 1 AS is_crowded",
            "largest.component AS main_component",
            "IF(total > 1, ceil(largest.load), 0) AS main_parts",
            "ceil(total - largest.load) AS other_parts",
        )
    )
    is_main = "is_crowded AND component = main_component"
    doc_hash = "xxhash64(doc_id)"
    return join_lookup(
        members, checkpoint_and_measure(buckets), ["bucket"], "inner"
    ).selectExpr(
        *members.columns,
        "is_crowded",
        f"IF({is_main}, other_parts + pmod({doc_hash}, main_parts), pmod({doc_hash}, other_parts)) AS part",
        f"IF({is_main}, other_parts, other_parts + main_parts) AS partner_parts",
    )


def _prune_low_overlap_members(
    assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Take from the crowded buckets those who share too few shingles with all their members together to match any.

    Pages with the same boilerplate fill such buckets, and this settles them exactly without comparing pairs.
    """
    oversized = assignments.where("is_crowded")
    low_overlap_docs = (
        filter_by_ids(shingle_sets, oversized)
        .selectExpr("doc_id", "size(shingles) AS size", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            F.count("*").alias("holders"),
        )
        .where("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(f"100 * (size - count) < {minhash.percent}L * size")
    )
    single_text_ids = shingle_sets.groupBy("doc_id").count().where("count = 1")
    remaining = assignments.where("NOT is_crowded").union(
        exclude_by_ids(
            oversized, low_overlap_docs.join(single_text_ids, "doc_id", "semi")
        )
    )
    return materialize(remaining.drop("is_crowded", "part", "partner_parts"))

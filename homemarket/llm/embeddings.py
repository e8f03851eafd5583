"""Find near-duplicate embeddings with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction that accepts the vectors close to it. A product code defines billions of directions, and
list decoding finds the few filters a vector passes without testing them all. Vectors that pass the same filter are
then compared exactly.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.llm.arrays import (
    list_array_to_matrix,
    list_offsets_and_values,
    parent_indices,
    concat_ranges,
)
from homemarket.llm.tasks import map_slices
from homemarket.llm.tiles import compare_in_tiles, local_connected_components
from homemarket.llm.words import hash_pairs
from homemarket.operators.components import connected_components
from homemarket.operators.sizing import join_lookup, checkpoint_and_measure
from homemarket.settings import Setting
from homemarket.sources.scratch import materialize

# Target number of vectors per part when a filter's bucket is split.
VECTORS_PER_PART = Setting("spark.homemarket.llm.partVectors", 1024)

_CALIBRATION_VECTORS = 2000
_DECODE_BATCH_SIZE = 1024
_FILTERS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SphericalCapFilters:
    """A filter family of ``codes`` independent product codes, each with ``words_per_block ** blocks`` directions.

    Each code randomly rotates a vector and splits it into blocks. A direction consists of one random codeword per
    block. The caps are calibrated, independently of the data, so that a random vector passes ``filters_per_code``
    filters; a vector that passes none is assigned to the nearest one. The defaults give over 99.9% recall at a cosine
    similarity of 0.98. Lower thresholds need more codes or fewer codewords.
    """

    codes: int = 24
    blocks: int = 4
    words_per_block: int = 128
    block_width: int = 16
    filters_per_code: float = 1.0
    seed: int = 0

    def scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return the cosine similarity of each vector block to its codewords, shaped (blocks, vectors, codewords)."""
        rotation, codewords = _product_code(self, code, vectors.shape[1])
        blocks = (
            (vectors @ rotation)
            .reshape(len(vectors), self.blocks, self.block_width)
            .transpose(1, 0, 2)
        )
        return _l2_normalize(blocks) @ codewords

    def passed(self, vectors: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each vector passes."""
        rows, filter_ids = [], []
        for code in range(self.codes):
            for batch_start in range(0, len(vectors), _DECODE_BATCH_SIZE):
                batch_rows, directions, _ = list_decode(
                    self.scores(
                        vectors[batch_start : batch_start + _DECODE_BATCH_SIZE], code
                    ),
                    cap,
                )
                rows.append(batch_start + batch_rows)
                filter_ids.append(directions * self.codes + code)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def cap(self) -> float:
        """Estimate the summed block cosine that ``filters_per_code`` directions exceed for an average random vector."""
        shape = (_CALIBRATION_VECTORS, self.blocks * self.block_width)
        scores = self.scores(np.random.default_rng(self.seed).standard_normal(shape), 0)
        target_count = round(self.filters_per_code * _CALIBRATION_VECTORS)
        threshold = scores.max(axis=2).sum(axis=0).max()
        while (
            np.count_nonzero(
                (score_sums := list_decode(scores, threshold)[2]) >= threshold
            )
            < target_count
            and threshold > -self.blocks
        ):
            threshold -= 0.01 * self.blocks
        return float(np.sort(score_sums)[-min(target_count, len(score_sums))])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


@lru_cache(64)
def _product_code(
    filters: SphericalCapFilters, code: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([filters.seed, code])
    width = filters.blocks * filters.block_width
    codewords = _l2_normalize(
        rng.standard_normal(
            (filters.blocks, filters.words_per_block, filters.block_width)
        )
    )
    left, _, right = np.linalg.svd(
        rng.standard_normal((dimensions, width)), full_matrices=False
    )
    return left @ right, codewords.transpose(0, 2, 1)


def list_decode(
    scores: np.ndarray, cap: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, id and score of each direction whose summed block scores reach ``cap`` or the row's best.

    Candidates are extended one block at a time and pruned once even the best remaining codewords would fall short.
    """
    block_maxima = scores.max(axis=2)
    best_totals = block_maxima.sum(axis=0)
    max_loss = np.maximum(best_totals - cap, 0)
    rows = np.arange(len(best_totals))
    directions = np.zeros(len(best_totals), np.int64)
    slack = max_loss
    for block_scores, block_max in zip(scores, block_maxima):
        losses = block_max[:, None] - block_scores
        codeword_rows, codeword_ids = np.nonzero(losses <= max_loss[:, None])
        offsets = np.searchsorted(codeword_rows, np.arange(len(best_totals) + 1))
        counts = np.diff(offsets)[rows]
        parents = parent_indices(counts)
        codeword_ids = codeword_ids[concat_ranges(offsets[rows], counts)]
        rows = rows[parents]
        directions = directions[parents] * scores.shape[2] + codeword_ids
        slack = slack[parents] - losses[rows, codeword_ids]
        rows = rows[slack >= 0]
        directions = directions[slack >= 0]
        slack = slack[slack >= 0]
    return rows, directions, (best_totals - max_loss)[rows] + slack


def _rescale_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to float64, scaled by powers of two so that squaring cannot overflow."""
    vectors = list_array_to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_buckets(
    vectors: pa.RecordBatch, filters: SphericalCapFilters, cap: float
) -> dict:
    lengths = vectors["embedding"].value_lengths().to_numpy()
    families = vectors["family"].to_numpy()
    rows = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.uint64)]
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        passing_rows, filter_ids = filters.passed(
            _rescale_vectors(vectors["embedding"].take(same_length_rows)), cap
        )
        rows.append(same_length_rows[passing_rows])
        buckets.append(hash_pairs(families[rows[-1]], filter_ids))
    rows = np.concatenate(rows)
    buckets = np.concatenate(buckets).view(np.int64)
    order = np.argsort(rows, kind="stable")
    return {"vector": vectors["vector"].take(rows[order]), "bucket": buckets[order]}


def _shares_earlier_bucket(
    earlier_buckets: pa.ListArray, left: slice, right: slice
) -> np.ndarray | np.bool_:
    """Flag pairs that also share a lower-numbered bucket, so that each pair is counted only in its first bucket."""
    offsets, buckets = list_offsets_and_values(earlier_buckets)
    bucket_indices, _ = pd.factorize(buckets)
    bucket_sizes = np.bincount(bucket_indices)
    rows = parent_indices(np.diff(offsets))
    shares_bucket = np.False_
    if len(bucket_sizes) and bucket_sizes.max() == len(earlier_buckets):
        return np.True_
    rows = rows[bucket_sizes[bucket_indices] > 1]
    bucket_indices = (np.cumsum(bucket_sizes > 1) - 1)[
        bucket_indices[bucket_sizes[bucket_indices] > 1]
    ]
    for batch_start in range(
        0, np.count_nonzero(bucket_sizes > 1), _FILTERS_PER_PRODUCT
    ):
        in_batch = (bucket_indices >= batch_start) & (
            bucket_indices < batch_start + _FILTERS_PER_PRODUCT
        )
        membership = np.zeros(
            (len(earlier_buckets), bucket_indices[in_batch].max() - batch_start + 1),
            np.float32,
        )
        membership[rows[in_batch], bucket_indices[in_batch] - batch_start] = 1
        shares_bucket = shares_bucket | (membership[left] @ membership[right].T > 0)
    return shares_bucket


def _count_links(
    tile: pa.RecordBatch, left: slice, right: slice, min_cosine: float
) -> dict | None:
    """Return the link count and a local component representative for each vector with links counted in this tile."""
    is_new_pair = ~_shares_earlier_bucket(tile["earlier"], left, right)
    if not is_new_pair.any():
        return None
    vectors = _rescale_vectors(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    is_linked = is_new_pair & (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    left_rows, right_rows = np.nonzero(
        np.triu(is_linked, 1) if left == right else is_linked
    )
    right_rows += right.start
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left_rows, copies[right_rows], len(tile)) + np.bincount(
        right_rows, copies[left_rows], len(tile)
    )
    rows, (ids, variants) = np.flatnonzero(link_counts), (
        field.to_numpy() for field in tile["vector"].flatten()
    )
    return {
        "first_id": ids[rows],
        "variant": variants[rows],
        "links": link_counts[rows].astype(np.int64),
        "connected_id": ids[
            local_connected_components(len(tile), left_rows, right_rows)[rows]
        ],
    }


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    filters: SphericalCapFilters = SphericalCapFilters(),
    within: str | None = "label",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (lowest id in its connected component) and ``kept``.

    Two rows are linked if they have the same value in the ``within`` column, their ``embedding`` vectors pass a common
    filter, and their double-precision cosine similarity is at least ``min_cosine``. Identical vectors are always
    linked, including duplicate rows; vectors of different dimensions never are. A row has no links if its id or
    ``within`` value is null, or if its vector is null, empty, all zeros, or contains a null or non-finite element.
    """
    label = F.lit(0) if within is None else embeddings[within]
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
    hashed_embeddings = embeddings.select(
        embeddings["vec_id"].cast("long"), "embedding", label.alias("label")
    ).withColumn(
        "digest",
        F.expr(f"IF({is_valid}, unhex(md5(to_json(struct(label, embedding)))), NULL)"),
    )

    # Deduplicate identical vectors before searching. `variant` distinguishes different vectors that share an id.
    vectors = materialize(
        hashed_embeddings.where(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .selectExpr(
            "struct(first_id, xxhash64(digest) AS variant) AS vector",
            "xxhash64(label, size(embedding)) AS family",
            *("digest", "embedding", "copies"),
        )
    )
    links = materialize(_find_links(vectors, filters, min_cosine))
    components = connected_components(links.select("first_id", "connected_id"))
    link_counts = links.groupBy(F.struct("first_id", "variant").alias("vector")).agg(
        F.sum("links").alias("links")
    )
    linked_vectors = (
        vectors.join(link_counts, "vector", "left")
        .selectExpr(
            "digest",
            "vector.first_id AS node",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
        .join(components, "node", "left")
    )
    return join_lookup(
        hashed_embeddings.select("vec_id", "digest"),
        checkpoint_and_measure(linked_vectors),
        ["digest"],
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _find_links(
    vectors: DataFrame, filters: SphericalCapFilters, min_cosine: float
) -> DataFrame:
    """Find links within each bucket. The bucket join carries only ids; embeddings are sent only to shared buckets."""
    assign_buckets = partial(_assign_buckets, filters=filters, cap=filters.cap())
    schema = "vector struct<first_id bigint, variant bigint>, bucket bigint"
    bucket_members = materialize(
        map_slices(
            vectors.select("vector", "family", "embedding"), assign_buckets, schema
        )
    )
    part_count_expr = (
        f"ceil(count / {VECTORS_PER_PART.of(vectors.sparkSession)}) AS partner_parts"
    )
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .count()
        .where("count > 1")
        .selectExpr("bucket", part_count_expr)
    )
    bucketed_vectors = (
        join_lookup(
            bucket_members, checkpoint_and_measure(shared_buckets), ["bucket"], "inner"
        )
        .groupBy("vector")
        .agg(
            F.expr("sort_array(collect_list(struct(bucket, partner_parts))) AS places")
        )
        .join(vectors, "vector")
        .selectExpr(
            "vector",
            "embedding",
            "copies",
            "places.bucket AS buckets",
            "posexplode(places) AS (rank, place)",
        )
        .selectExpr(
            *("vector", "embedding", "copies", "place.*"),
            "slice(buckets, 1, rank) AS earlier",
            "pmod(vector.variant, place.partner_parts) AS part",
        )
    )
    count_links = partial(_count_links, min_cosine=min_cosine)
    return compare_in_tiles(
        bucketed_vectors,
        count_links,
        "first_id bigint, variant bigint, links bigint, connected_id bigint",
    )

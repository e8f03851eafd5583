from itertools import product

import numpy as np
import pytest

from homemarket.llm.embeddings import (
    VECTORS_PER_PART,
    SphericalCapFilters,
    list_decode,
    near_duplicate_vectors,
)
from homemarket.session import create_small_dataframe
from tests.llm.support import collect_sorted_by_id, find_connected_components
from tests.support import NO_BROADCAST_CONF, configured


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(vectors, cosine, rng):
    vectors, noise = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.selectExpr(
        "*",
        *(f"'clash' AS {name}" for name in ("digest", "vector", "n_links", "bucket")),
    )


def test_list_decoding_finds_all_directions_above_cap_threshold():
    scores = np.random.default_rng(1).standard_normal((3, 40, 6))
    expected = set()
    for row in range(40):
        sums = list(map(sum, product(*scores[:, row])))
        expected |= {
            (row, direction)
            for direction, total in enumerate(sums)
            if total >= 3.5 or total == max(sums)
        }
    rows, directions, _ = list_decode(scores, 3.5)
    assert sorted(zip(rows, directions)) == sorted(expected)


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(2)
    filters = SphericalCapFilters()
    vectors = rng.standard_normal((1000, dimensions))
    base_buckets, neighbor_buckets = (
        set(zip(*filters.passed(batch, filters.cap())))
        for batch in (vectors, make_vectors_with_similarity(vectors, 0.98, rng))
    )
    assert len({row for row, _ in base_buckets & neighbor_buckets}) >= 995


@pytest.mark.parametrize(
    "settings",
    [{}, {VECTORS_PER_PART.key: 16} | NO_BROADCAST_CONF],
    ids=["plain", "crowded"],
)
def test_edge_counts_and_components_match_brute_force(spark, settings):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((60, 32))
    cluster = make_vectors_with_similarity(
        np.repeat(base_vectors[:1], 90, axis=0), 0.989, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_with_similarity(chain[-1], 0.984, rng))
    above_threshold = (
        make_vectors_with_similarity(base_vectors[2:12], 0.98001, rng) * 1e-3
    )
    below_threshold = make_vectors_with_similarity(base_vectors[12:22], 0.97999, rng)
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                cluster,
                cluster[:5],
                cluster[:2],
                *chain,
                above_threshold,
                below_threshold,
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    with configured(spark, settings):
        df = embeddings(
            spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
        )
        actual = collect_sorted_by_id(near_duplicate_vectors(df))
    assert list(map(tuple, actual)) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (100, [1e-200, 2e-200], 1),
        (101, [1e200, 2e200], 1),
        (102, [1.0, 2.0], 1),
        (102, [1.0, 2.0], 1),
    ]
    df = embeddings(
        spark,
        [
            (None, [1.0, 2.0], 1),
            *((i, *row) for i, row in enumerate(singletons)),
            *duplicates,
        ],
    )
    assert list(map(tuple, collect_sorted_by_id(near_duplicate_vectors(df)))) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(singletons))),
        *((i, 3, 100, i == 100) for i, _, _ in duplicates),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).count() == 0

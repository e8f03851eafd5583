import itertools
import random

import numpy as np
import pandas as pd
import pytest

from homemarket.operators import network
from homemarket.operators.components import connected_components
from homemarket.operators.network import find_communities, page_rank
from homemarket.queries.offices import dealings
from homemarket.session import create_small_dataframe
from tests.support import get_executed_plan, rows, run_duckdb_query

EDGE_SCHEMA = "source string, target string, weight bigint"
DEAL_EDGES_SQL = """
    SELECT buyer_office_name AS source, list_office_name AS target, count(*) AS weight
    FROM {typed_sales} WHERE source <> target GROUP BY ALL"""


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1060), 60)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((999, n) for n in range(500, 700)),
    ]
    components_df = connected_components(
        create_small_dataframe(
            spark, [*edges, *edges[:9], (2000, 2000), (None, 1)], "a int, b int"
        )
    )
    expected_components = [range(100), [*range(500, 700), 999], range(1000, 1060)]
    assert rows(components_df) == [
        (node, min_node) for min_node, *others in expected_components for node in others
    ]


def solve_page_rank(edges_pdf: pd.DataFrame) -> dict[str, float]:
    nodes = sorted({*edges_pdf.source, *edges_pdf.target})
    weights = edges_pdf.pivot(
        index="source", columns="target", values="weight"
    ).reindex(index=nodes, columns=nodes)
    transitions = (
        weights.div(weights.sum(axis=1), axis=0).fillna(0).to_numpy(dtype=float)
    )
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_office_network_rank_matches_exact_page_rank(spark, sample_warehouse):
    deals_pdf = run_duckdb_query(DEAL_EDGES_SQL, sample_warehouse)
    ranks_pdf = dealings.office_network_rank(spark, sample_warehouse).toPandas()
    assert dict(zip(ranks_pdf.office_name, ranks_pdf.score)) == pytest.approx(
        solve_page_rank(deals_pdf), rel=1e-8
    )
    list_offices_pdf = ranks_pdf[ranks_pdf.listed_sales > 0]
    assert (
        dict(zip(list_offices_pdf.office_name, list_offices_pdf.listed_sales))
        == deals_pdf.groupby("target").weight.sum().to_dict()
    )


def test_distributed_page_rank_handles_sinks_and_cycles(spark, as_if_large):
    edges = [
        ("a", "b", 1),
        ("b", "a", 9),
        ("c", "sink", 2),
        ("c", "a", 1),
        ("", "c", 5),
        ("d", "e", 1),
    ]
    scores = dict(
        rows(
            page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA)),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(
        solve_page_rank(pd.DataFrame(edges, columns=["source", "target", "weight"])),
        rel=1e-8,
    )


def test_page_rank_handles_hub_node_with_broadcasts_disabled(spark, without_broadcasts):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(30)]
    scores = dict(
        rows(
            page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA)),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(
        solve_page_rank(pd.DataFrame(edges, columns=["source", "target", "weight"]))
    )


def test_page_rank_iterations_do_not_broadcast_on_large_graphs(
    spark, as_if_large, monkeypatch
):
    plans = []
    original_store = network._store_observed

    def capture_plan_and_store(location, df, aggregate):
        plans.append(get_executed_plan(df))
        return original_store(location, df, aggregate)

    monkeypatch.setattr(network, "_store_observed", capture_plan_and_store)
    edges = [
        *(("hub", f"leaf{n}", n + 1) for n in range(20)),
        ("leaf0", "leaf1", 2),
        ("root", "hub", 1),
    ]
    scores = dict(
        rows(
            page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA)),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx(
        solve_page_rank(pd.DataFrame(edges, columns=["source", "target", "weight"]))
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_find_communities_recovers_planted_cliques(spark):
    cliques = [
        [f"{prefix}{n}" for n in range(size)] for prefix, size in zip("abc", (4, 6, 9))
    ]
    edges = [
        (*pair, 3) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("a0", "b0", 1), ("b1", "c1", 1), ("c2", "a2", 1), ("lone", "pair", 4)]
    communities_pdf = find_communities(
        create_small_dataframe(spark, edges, EDGE_SCHEMA)
    ).toPandas()
    assert sorted(communities_pdf.groupby("community").node.agg(sorted)) == [
        *cliques,
        ["lone", "pair"],
    ]


def test_office_communities_have_high_modularity(spark, sample_warehouse):
    deals_pdf = run_duckdb_query(DEAL_EDGES_SQL, sample_warehouse)
    offices_pdf = dealings.office_communities(spark, sample_warehouse).toPandas()
    membership = dict(zip(offices_pdf.office_name, offices_pdf.community))
    internal_weight = deals_pdf.weight[
        deals_pdf.source.map(membership) == deals_pdf.target.map(membership)
    ].sum()
    expected_fraction = (
        (offices_pdf.groupby("community").deals.sum() / offices_pdf.deals.sum()) ** 2
    ).sum()
    assert sorted(offices_pdf.office_name) == sorted(
        {*deals_pdf.source, *deals_pdf.target}
    )
    assert offices_pdf.deals_within.sum() == 2 * internal_weight
    assert internal_weight / deals_pdf.weight.sum() - expected_fraction > 0.3


def test_merging_communities_does_not_improve_modularity(spark):
    rng = random.Random(2)
    node_pairs = itertools.combinations(range(90), 2)
    edges = [
        (a, b)
        for a, b in node_pairs
        if rng.random() < (0.2 if a % 6 == b % 6 else 0.02)
    ]
    membership = dict(
        rows(
            find_communities(
                create_small_dataframe(
                    spark, [(str(a), str(b), 1) for a, b in edges], EDGE_SCHEMA
                )
            )
        )
    )
    endpoints_pdf = pd.DataFrame(
        [
            (membership[str(a)], membership[str(b)])
            for edge in edges
            for a, b in (edge, edge[::-1])
        ]
    )
    mixing_matrix = pd.crosstab(endpoints_pdf[0], endpoints_pdf[1]).to_numpy() / len(
        endpoints_pdf
    )
    modularity_gains = 2 * (
        mixing_matrix - np.outer(mixing_matrix.sum(axis=0), mixing_matrix.sum(axis=0))
    )
    assert (
        np.triu(modularity_gains, 1).max() < 1e-4
        and np.trace(modularity_gains) / 2 > 0.45
    )


def test_network_queries_return_no_rows_for_empty_input(spark, empty_warehouse):
    assert rows(dealings.office_network_rank(spark, empty_warehouse)) == []
    assert rows(dealings.office_communities(spark, empty_warehouse)) == []

"""PageRank and community detection on a graph, given as an edge list of ``source``, ``target`` and ``weight``."""

import itertools
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from homemarket.settings import MAX_GROUP_ROWS
from homemarket.sources.scratch import ScratchTable, materialize

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 100
_MAX_MOVES_PER_LEVEL = 1000
_MOVE_FRACTION = 0.75


def _store_observed(
    place: ScratchTable, table: DataFrame, aggregate: str
) -> tuple[DataFrame, Any]:
    """Write ``table`` to a scratch table and return it with an aggregate observed during the write."""
    observation = Observation()
    stored = place.replace(table.observe(observation, F.expr(f"{aggregate} AS value")))
    return stored, observation.get["value"]


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and weighted PageRank ``score``.

    Dangling nodes and teleportation both redistribute score uniformly. This only scales the solution, so it is enough
    to solve ``s = 1 + damping * (s propagated along the edges)`` and normalise.

    Regional networks mix slowly, and plain power iteration would take over a hundred shuffles. Steps therefore run in
    cycles, each followed by reduced-rank extrapolation, which combines the iterates to minimise the residual. The
    iteration converges when no score's relative change in one step exceeds ``tolerance``.
    """
    links = materialize(links)
    endpoints = links.selectExpr(
        "stack(2, source, 0L, weight, 1, target, weight, 0L, 0) AS (node, weight_in, weight_out, links_out)"
    )
    max_rows = MAX_GROUP_ROWS.of(links.sparkSession)
    salt_count = f"int(sum(links_out) DIV {max_rows} + 1)"
    nodes = summarize(
        endpoints,
        ["node"],
        weight_in="sum(weight_in)",
        weight_out="sum(weight_out)",
        parts=salt_count,
    )
    nodes = checkpoint_and_measure(
        nodes.withColumn("number", F.monotonically_increasing_id())
    )
    transitions = materialize(_build_transitions(links, nodes, damping))
    ((transition_count,),) = transitions.selectExpr(
        "coalesce(sum(size(routes)), 0)"
    ).collect()
    use_broadcast = (
        transition_count <= max_rows
        and checkpoint_and_measure(transitions).fits_broadcast
    )

    steps = range(1, _STEPS_PER_CYCLE + 1)
    deltas = [f"(s{step} - s{step - 1})" for step in steps]
    inner_products = ", ".join(
        f"sum({a} * {b})" for a, b in itertools.combinations_with_replacement(deltas, 2)
    )
    metrics = (
        f"array(max(abs({deltas[-1]}) / greatest(s{steps[-1]}, 1)), {inner_products})"
    )

    scores = nodes.table.selectExpr("number", "parts", "1D AS s0")
    min_residual = np.inf
    scores_scratch = ScratchTable()
    for _ in range(_MAX_CYCLES):
        for step in steps:
            scores = _propagate_scores(
                _join_scores_to_edges(scores, transitions, use_broadcast), step
            )
        scores, (residual, *gram_entries) = _store_observed(
            scores_scratch, scores, metrics
        )
        if residual is None or residual <= tolerance:
            scores = scores.selectExpr("number", f"s{steps[-1]} AS score")
            ((total,),) = scores.selectExpr("sum(score)").collect()
            scored = nodes.table.join(scores.hint("merge"), "number").drop(
                "number", "parts"
            )
            return scored.withColumn("score", F.col("score") / total)
        # Power iteration always converges, so fall back to it for one cycle whenever extrapolation has not helped.
        weights = (
            _solve_extrapolation_weights(gram_entries)
            if residual < min_residual
            else np.eye(len(steps))[-1]
        )
        min_residual = min(min_residual, residual)
        weighted_sum = " + ".join(
            f"{float(weight)!r}D * s{step}" for weight, step in zip(weights, steps)
        )
        scores = scores.selectExpr("number", "parts", f"{weighted_sum} AS s0")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transitions(
    links: DataFrame, nodes: MeasuredTable, damping: float
) -> DataFrame:
    """Build adjacency lists (``routes``) of ``target`` and score ``share`` per node ID (``number``) and ``part``.

    Numeric IDs are cheaper to shuffle than names. A hub's edges are salted into ``parts`` buckets to spread them
    across tasks.
    """
    sources = replace(
        nodes,
        table=nodes.table.selectExpr("node AS source", "number", "parts", "weight_out"),
    )
    targets = replace(
        nodes,
        table=nodes.table.selectExpr(
            "struct(node) AS target", "number AS target_number"
        ),
    )
    # Wrap the target in a struct to make the join null-safe.
    links = join_lookup(
        links.withColumn("target", F.expr("struct(target AS node)")),
        sources,
        ["source"],
        "inner",
    )
    transitions = join_lookup(links, targets, ["target"], "inner").selectExpr(
        "number",
        "pmod(hash(target_number), parts) AS part",
        "target_number AS target",
        f"{damping!r}D * weight / weight_out AS share",
    )
    # A self-loop with a null share carries each node's previous scores through a step.
    self_loops = nodes.table.selectExpr(
        "number", "0 AS part", "number AS target", "double(NULL) AS share"
    )
    adjacency_list = F.expr("collect_list(struct(target, share)) AS routes")
    return (
        transitions.unionByName(self_loops)
        .groupBy("number", "part")
        .agg(adjacency_list)
    )


def _join_scores_to_edges(
    scores: DataFrame, transitions: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join scores to their outgoing edges. Transitions are broadcast if small and shuffled otherwise, once per cycle.

    Scores are never broadcast: they change with every step, so each step would send them all through the driver.
    """
    salted_scores = scores.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    joined = salted_scores.join(
        transitions.hint("broadcast" if use_broadcast else "merge"), ["number", "part"]
    )
    return joined.selectExpr(*scores.columns, "inline(routes)")


def _propagate_scores(scored_edges: DataFrame, step: int) -> DataFrame:
    """Compute each node's new score as ``s{step}``, keeping its previous scores from ``s0`` onwards."""
    previous_scores = (
        F.expr(f"sum(s{i}) FILTER (WHERE share IS NULL) AS s{i}") for i in range(step)
    )
    new_score = F.expr(f"1 + coalesce(sum(share * s{step - 1}), 0) AS s{step}")
    salt_count = F.expr("max(parts) FILTER (WHERE share IS NULL) AS parts")
    return scored_edges.groupBy(F.expr("target AS number")).agg(
        salt_count, *previous_scores, new_score
    )


def _solve_extrapolation_weights(upper_triangle: list[float]) -> np.ndarray:
    """Find weights summing to 1 that minimise the norm of a weighted sum of vectors, given their inner products."""
    gram = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    gram[np.triu_indices_from(gram)] = upper_triangle
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def find_communities(links: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Assign each ``node`` a ``community``, labelled by one of its members. Edges are treated as undirected.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves: nodes join the neighbouring community with the
    highest modularity gain, then each community is collapsed into a single node and the process repeats. A level
    converges when the total gain of the remaining moves is below ``min_gain``, and the algorithm stops at the first
    level that needs no moves. Raises ``RuntimeError`` if a level doesn't converge.
    """
    # Add a zero-weight self-loop to every node, so that its current community is always a candidate.
    edges = links.selectExpr(
        "stack(4, source, target, weight, target, source, weight, source, source, 0L, target, target, 0L)"
        " AS (node, neighbour, weight)"
    )
    members = None
    members_scratch = ScratchTable()
    edges_scratch = ScratchTable()
    while True:
        edges = edges_scratch.replace(
            edges.groupBy("node", "neighbour").agg(F.expr("sum(weight) AS weight"))
        )
        labels, has_moved = _run_local_moves(edges, min_gain)
        members = members_scratch.replace(
            labels if members is None else _relabel(members, "community", labels)
        )
        if not has_moved:
            return members
        edges = _relabel(_relabel(edges, "node", labels), "neighbour", labels)


def _relabel(table: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_lookup(table, labels.toDF(column, "_label"), [column], "inner")
    return joined.drop(column).withColumnRenamed("_label", column)


def _run_local_moves(edges: DataFrame, min_gain: float) -> tuple[DataFrame, bool]:
    """Run the Louvain local moving phase. Return the community labels and whether any move was worth making.

    Moving all nodes at once would oscillate, so each iteration moves a hash-based sample plus the node with the highest
    gain. If the moves together lower modularity, they are rolled back and retried with half the sampling fraction.
    """
    degrees = edges.groupBy("node").agg(F.expr("double(sum(weight)) AS degree"))
    labels, total = _store_observed(
        ScratchTable(), degrees.withColumn("community", F.col("node")), "sum(degree)"
    )
    if not total:
        return labels.select("node", "community"), False
    edges = materialize(join_lookup(edges, labels.drop("community"), ["node"], "inner"))

    # Summing each node's gain from its current community gives the modularity, up to a constant.
    metrics = "struct(sum(own.gain), 2 * sum(best.gain - own.gain), max_by(xxhash64(node), best.gain - own.gain))"
    accepted = ScratchTable()
    trial = ScratchTable()
    best_modularity = -np.inf
    fraction = _MOVE_FRACTION
    for step in range(_MAX_MOVES_PER_LEVEL):
        gains, (modularity, *stats) = _store_observed(
            trial, _compute_modularity_gains(edges, labels, total), metrics
        )
        if modularity > best_modularity:
            best_gains, best_modularity, (remaining_gain, top_node_hash) = (
                gains,
                modularity,
                stats,
            )
            accepted, trial, fraction = (
                trial,
                accepted,
                min(2 * fraction, _MOVE_FRACTION),
            )
        else:
            fraction /= 2
        if remaining_gain < min_gain * total:
            return best_gains.select("node", "own.community"), step > 0
        may_move = f"pmod(xxhash64(node, {step}), 1 << 30) < {fraction * 2**30!r}D OR xxhash64(node) = {top_node_hash}"
        labels = best_gains.selectExpr(
            "node",
            "degree",
            f"IF({may_move}, best.community, own.community) AS community",
        )
    raise RuntimeError(
        f"the communities did not settle in {_MAX_MOVES_PER_LEVEL} moves"
    )


def _compute_modularity_gains(
    edges: DataFrame, labels: DataFrame, total: float
) -> DataFrame:
    """Return each node's current (``own``) and ``best`` candidate community, with the modularity gain of each."""
    best_candidate = "max(struct(gain, is_own, community))"
    volumes = labels.groupBy("community").agg(F.expr("sum(degree) AS volume"))
    neighbours = join_lookup(
        labels.selectExpr("node AS neighbour", "community"),
        volumes,
        ["community"],
        "inner",
    )
    return (
        join_lookup(edges, neighbours, ["neighbour"], "inner")
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.expr("sum(IF(node = neighbour, 0, weight)) AS tie"),
            F.expr("some(node = neighbour) AS is_own"),
        )
        .withColumn(
            "gain",
            F.expr(f"tie - degree * (volume - IF(is_own, degree, 0)) / {total!r}D"),
        )
        .groupBy("node", "degree")
        .agg(
            F.expr(f"{best_candidate} AS best"),
            F.expr(
                f"{best_candidate} FILTER (WHERE is_own OR (volume, community) > (degree, node)) AS best_larger"
            ),
            F.expr("max(struct(gain, community, volume)) FILTER (WHERE is_own) AS own"),
        )
        # A singleton may only join a larger community, which stops two singletons from just swapping labels.
        .selectExpr(
            "node",
            "degree",
            "own",
            "IF(own.volume = degree, best_larger, best) AS best",
        )
    )

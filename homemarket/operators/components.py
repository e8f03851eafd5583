"""Connected components, used for entity resolution of homes and for hotspot detection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import fingerprint, grid_cell, home_key, in_bounds
from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import (
    join_lookup,
    materialize_if_large,
    has_small_inputs,
)
from homemarket.sources.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each ``node`` with the minimum node in its connected component.

    That minimum node, the ``component``, has no row of its own. Uses the alternating large-star/small-star algorithm
    of Kiveris et al. (2014). The edge count never grows, long chains converge in a roughly logarithmic number of
    iterations, and no task collects a node's adjacency list.
    """
    src, dst = edges.columns
    edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    scratch = ScratchTable()
    edges = scratch.replace(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = _large_star(edges)
        edges = scratch.replace(
            _small_star(
                large_star_edges
                if has_small_inputs(large_star_edges)
                else scratch.replace(large_star_edges)
            )
        )
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        join_lookup(edges, _min_neighbours(edges, "high"), ["high"], "inner")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("some(has_lower) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def resolve_home_ids(records: DataFrame) -> DataFrame:
    """Map each ``listing_key`` to a ``home_id`` shared by all listings of that home, along with its ``listing_count``.

    Listings match if they have the same address, or the same in-bounds coordinates, living area and year built. Each
    listing is linked only to the minimum listing key with the same fingerprint, rather than to every match.
    """
    building_key = F.when(
        in_bounds() & F.expr("living_area IS NOT NULL AND year_built IS NOT NULL"),
        F.struct("latitude", "longitude", "living_area", "year_built"),
    )
    listings = records.filter("listing_key IS NOT NULL")
    fingerprint_columns = fingerprint("home", "building")
    fingerprints = materialize_if_large(
        listings.select(
            "listing_key", home_key().alias("home"), building_key.alias("building")
        )
        .selectExpr(
            "listing_key", "stack(2, home, NULL, NULL, building) AS (home, building)"
        )
        .filter("home IS NOT NULL OR building IS NOT NULL")
        .withColumns(fingerprint_columns)
        .select("listing_key", *fingerprint_columns)
    )
    key_ranges = summarize(
        fingerprints,
        list(fingerprint_columns),
        lowest_key="min(listing_key)",
        highest_key="max(listing_key)",
    )
    shared_fingerprints = key_ranges.filter("lowest_key < highest_key").drop(
        "highest_key"
    )
    components = connected_components(
        join_lookup(
            fingerprints, shared_fingerprints, list(fingerprint_columns), "inner"
        ).select("listing_key", "lowest_key")
    )

    component_sizes = components.groupBy("component").agg(
        F.expr("count(*) + 1 AS listing_count")
    )
    members = join_lookup(
        components, component_sizes, ["component"], "inner"
    ).unionByName(component_sizes.withColumn("node", F.col("component")))
    return (
        listings.selectExpr("listing_key AS node")
        .distinct()
        .join(members, "node", "left")
        .selectExpr(
            "node AS listing_key",
            "coalesce(component, node) AS home_id",
            "coalesce(listing_count, 1) AS listing_count",
        )
    )


def label_hotspots(
    points: DataFrame, cells_per_degree: int = 128, min_points: int = 2
) -> DataFrame:
    """Return points in hotspots, with the hotspot's minimum cell (``anchor_x``, ``anchor_y``) and ``cell_count``.

    A grid cell is dense if it contains at least ``min_points`` and no fewer than the average occupied cell. Dense cells
    that share a side or a corner form a hotspot.
    """
    points = points.withColumns(
        {
            "x": grid_cell("longitude", cells_per_degree),
            "y": grid_cell("latitude", cells_per_degree),
        }
    )
    cells = materialize(points.groupBy("x", "y").agg(F.expr("count(*) AS points")))
    ((point_count, cell_count),) = cells.selectExpr("sum(points)", "count(*)").collect()
    threshold = max(
        min_points, math.ceil(point_count / cell_count) if cell_count else 0
    )

    # Gaps and islands: first merge each vertical run of contiguous cells into one node, identified by its lowest cell.
    dense_cells = materialize(
        cells.filter(f"points >= {threshold}")
        .withColumn(
            "gaps_below", F.expr("y - row_number() OVER (PARTITION BY x ORDER BY y)")
        )
        .selectExpr(
            "x", "y", "struct(x, min(y) OVER (PARTITION BY x, gaps_below) AS y) AS node"
        )
    )
    east_neighbours = dense_cells.selectExpr(
        "x + 1 AS x", "explode(array(y - 1, y, y + 1)) AS y", "node AS western_node"
    )
    components = connected_components(
        dense_cells.join(east_neighbours, ["x", "y"]).select("node", "western_node")
    )
    labelled_cells = dense_cells.join(components, "node", "left").selectExpr(
        "x", "y", "coalesce(component, node) AS anchor"
    )
    hotspot_sizes = labelled_cells.groupBy("anchor").agg(
        F.expr("count(*) AS cell_count")
    )
    hotspots = labelled_cells.join(hotspot_sizes, "anchor").selectExpr(
        "x", "y", "anchor.x AS anchor_x", "anchor.y AS anchor_y", "cell_count"
    )
    return join_lookup(points, hotspots, ["x", "y"], "inner").drop("x", "y")

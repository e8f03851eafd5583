"""Point-in-polygon matching implemented as an equi-join on a grid index.

District polygons are indexed once on a regular grid. The index has one row per cell, which stores, for each ring that
overlaps the cell, the ring's edges in that cell and the crossing parity of its remaining edges. Each point joins only
to its own cell and is tested against those few edges, or against none if the cell is fully inside the ring. The join is
many-to-one, so the points need no shuffle or re-aggregation, and it also supports streaming DataFrames.

Containment uses ray casting (the even-odd rule): a point is inside a ring if an eastward ray from it crosses the ring
an odd number of times. An edge entirely east of the cell is crossed if exactly one of its endpoints is north of the
point, so together those edges contribute the parity of their endpoints north of the point. Endpoints shared by two such
edges cancel out. That leaves the endpoints north of the cell's grid row, whose parity is constant per cell
(``beyond``), and the endpoints shared with an edge in the cell, which are tracked on that edge (``lower_is_east`` and
``upper_is_east``).
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import (
    MeasuredTable,
    join_lookup,
    checkpoint_and_measure,
)
from homemarket.schema import require_columns

OverlapPolicy = Literal["all", "first"]

HAS_COORDINATES = "abs(longitude) < double('inf') AND abs(latitude) < double('inf')"

_CELL_COORDINATE_COLUMNS = {"_cell_x": "longitude", "_cell_y": "latitude"}
_RING_KEYS = ("file_name", "district_id", "district_name", "polygon", "ring")

# Positive if the point is west of the edge, which runs from its southern end (x1, y1) to its northern end (x2, y2).
_EDGE_CROSS_PRODUCT = "((edge.x2 - edge.x1) * (latitude - edge.y1) - (edge.y2 - edge.y1) * (longitude - edge.x1))"

# NaN marks a point on the boundary and propagates through the sum of crossings.
_CROSSINGS = f"""
    CASE
        WHEN latitude > edge.y2 THEN 0D
        WHEN latitude < edge.y1 THEN edge.lower_is_east + edge.upper_is_east
        WHEN {_EDGE_CROSS_PRODUCT} = 0 AND longitude >= least(edge.x1, edge.x2) AND longitude <= greatest(edge.x1, edge.x2)
            THEN double('NaN')
        WHEN latitude < edge.y2 THEN int({_EDGE_CROSS_PRODUCT} > 0) + edge.upper_is_east
        ELSE 0D
    END"""
_IN_RING = f"aggregate(ring.edges, double(ring.beyond), (crossed, edge) -> crossed + {_CROSSINGS}) % 2"
_MATCHING_RINGS = f"""
    filter(
        transform(_rings, ring -> struct(ring.district, ring.polygon, ring.is_hole, {_IN_RING} AS inside)),
        ring -> ring.inside != 0
    )"""
_CONTAINING_DISTRICTS = """
    array_distinct(filter(_met, ring -> NOT exists(_met, other ->
        other.district.district_id = ring.district.district_id AND other.district.file_name <=> ring.district.file_name
        AND (isnan(other.inside) OR other.is_hole AND other.polygon = ring.polygon)
    )).district)"""

_EDGE_PROJECTION = """
    least(greatest(try_divide(
        (point.x - edge.x1) * (edge.x2 - edge.x1) + (point.y - edge.y1) * (edge.y2 - edge.y1),
        (edge.x2 - edge.x1) * (edge.x2 - edge.x1) + (edge.y2 - edge.y1) * (edge.y2 - edge.y1)
    ), 0D), 1D)"""
_EDGE_DISTANCE = f"""
    hypot(
        edge.x1 + {_EDGE_PROJECTION} * (edge.x2 - edge.x1) - point.x,
        edge.y1 + {_EDGE_PROJECTION} * (edge.y2 - edge.y1) - point.y
    )"""


def _cell_index_sql(degrees_expr: str, cells_per_degree: int) -> str:
    """Return SQL for a grid column or row index. Out-of-range coordinates are clamped to keep the grid finite."""
    return (
        f"int(floor(least(greatest({degrees_expr}, -180D), 180D) * {cells_per_degree}))"
    )


def make_points(df: DataFrame) -> DataFrame:
    """Add ``point``, a struct of x (longitude) and y (latitude) that is null unless both are finite."""
    return df.withColumn(
        "point",
        F.expr(f"IF({HAS_COORDINATES}, struct(longitude AS x, latitude AS y), NULL)"),
    )


@dataclass(frozen=True)
class DistrictGrid:
    """A spatial grid index over a boundary layer. Build it once and reuse it across joins."""

    cells: MeasuredTable
    cells_per_degree: int

    @classmethod
    def build(cls, layer: DataFrame, cells_per_degree: int = 16) -> "DistrictGrid":
        """Build the index from a layer with ``district_id``, ``district_name`` and ``polygons`` in degrees.

        IDs must be unique per ``file_name``, or across the layer if that column is absent. A finer grid produces a
        larger index with fewer edges to test per point. The resolution does not affect the matches.
        """
        if "file_name" not in layer.columns:
            layer = layer.withColumn("file_name", F.expr("string(NULL)"))
        return cls(
            checkpoint_and_measure(
                _build_grid_cells(_edges_by_cell(layer, cells_per_degree))
            ),
            cells_per_degree,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``districts``, the array of all districts that strictly contain the row's coordinates.

        A point on an edge or vertex, or in a hole, is not contained. The entries have ``district_id``,
        ``district_name`` and ``file_name``, and sort by name with unnamed districts last.
        """
        require_columns(df, ["latitude", "longitude"], "locating records")
        cell_keys = {
            key: F.expr(_cell_index_sql(column, self.cells_per_degree))
            for key, column in _CELL_COORDINATE_COLUMNS.items()
        }
        return (
            join_lookup(df.withColumns(cell_keys), self.cells, list(cell_keys))
            .withColumn(
                "_met",
                F.expr(
                    f"IF({HAS_COORDINATES} AND _rings IS NOT NULL, {_MATCHING_RINGS}, array())"
                ),
            )
            .withColumn("districts", F.expr(_CONTAINING_DISTRICTS))
            .drop("_rings", "_met", *cell_keys)
        )

    def nearest(self, points: DataFrame, within_degrees: float) -> DataFrame:
        """Return the nearest district and ``distance_degrees`` to its boundary for each distinct ``point``.

        Points with no boundary within ``within_degrees`` are omitted. Distances are planar in longitude and latitude,
        rounded to nine decimal places. Ties are broken by the lowest district ID.
        """
        search_radius = within_degrees + 1e-9
        candidate_cells = points.select("point").distinct()
        for axis in "xy":
            min_cell, max_cell = (
                _cell_index_sql(
                    f"point.{axis} {sign} {search_radius!r}D", self.cells_per_degree
                )
                for sign in "-+"
            )
            candidate_cells = candidate_cells.selectExpr(
                "*", f"explode(sequence({min_cell}, {max_cell})) AS _cell_{axis}"
            )
        return (
            join_lookup(
                candidate_cells, self.cells, list(_CELL_COORDINATE_COLUMNS), "inner"
            )
            .selectExpr("point", "inline(_rings)")
            .filter("size(edges) > 0")
            .selectExpr(
                "point",
                f"round(array_min(transform(edges, edge -> {_EDGE_DISTANCE})), 9) AS distance_degrees",
                "district.*",
            )
            .groupBy("point")
            .agg(
                F.expr(
                    "min(struct(distance_degrees, district_id, district_name)) AS closest"
                )
            )
            .select("point", "closest.*")
            .filter(f"distance_degrees <= {within_degrees!r}D")
        )


def _edges_by_cell(layer: DataFrame, cells_per_degree: int) -> DataFrame:
    """Explode polygons into one row per edge and cell in its bounding box. Open rings get a closing edge."""
    next_vertices = "slice(concat(vertices, vertices), 2, size(vertices))"
    return (
        layer.selectExpr("*", "posexplode_outer(polygons) AS (polygon, rings)")
        .selectExpr("*", "posexplode(rings) AS (ring, vertices)")
        .selectExpr(
            *_RING_KEYS,
            f"inline(arrays_zip(vertices, {next_vertices})) AS (start, stop)",
        )
        .selectExpr(
            *_RING_KEYS,
            "IF(start[1] <= stop[1], start[0], stop[0]) AS x1",
            "least(start[1], stop[1]) AS y1",
            "IF(start[1] <= stop[1], stop[0], start[0]) AS x2",
            "greatest(start[1], stop[1]) AS y2",
        )
        .selectExpr(
            "*",
            *(
                f"{_cell_index_sql(coord, cells_per_degree)} AS cell_{coord}"
                for coord in ("x1", "y1", "x2", "y2")
            ),
        )
        .selectExpr("*", "explode(sequence(cell_y1, cell_y2)) AS _cell_y")
        .selectExpr("*", "explode(sequence(cell_x1, cell_x2)) AS column")
        .selectExpr(
            "_cell_y",
            "column",
            *_RING_KEYS,
            "column = least(cell_x1, cell_x2) AND cell_y2 > _cell_y AS leaves_row",
            """struct(
                x1, y1, x2, y2,
                int(cell_y1 = _cell_y AND cell_x1 > column) AS lower_is_east,
                int(cell_y2 = _cell_y AND cell_x2 > column) AS upper_is_east
            ) AS edge""",
        )
    )


def _build_grid_cells(edges: DataFrame) -> DataFrame:
    """Aggregate edges into one row per cell, with ``_rings`` holding the overlapping rings and their edges in the cell.

    Every aggregation and window is keyed by grid row, so a single shuffle on ``_cell_y`` is enough.
    """
    east_to_west_window = "PARTITION BY _cell_y, file_name, district_id, polygon, ring ORDER BY column DESC"
    ring_struct = """struct(
        struct(district_name IS NULL AS is_unnamed, district_name, district_id, file_name) AS district,
        polygon,
        ring > 0 AS is_hole,
        beyond,
        IF(_cell_x = column, edges, array()) AS edges
    )"""
    return (
        edges.repartition(edges.sparkSession.sparkContext.defaultParallelism, "_cell_y")
        .groupBy(*_RING_KEYS, "_cell_y", "column")
        .agg(
            F.expr("collect_list(edge) AS edges"),
            F.expr("count_if(leaves_row) AS leaving"),
        )
        .selectExpr(
            "*",
            f"int((sum(leaving) OVER ({east_to_west_window}) - leaving) % 2) AS beyond",
            f"lag(column) OVER ({east_to_west_window}) AS next_column",
        )
        # Odd crossing parity to the east means the cells up to the ring's next edge are fully inside the ring.
        .selectExpr(
            "*",
            "explode(sequence(column, IF(beyond = 1, next_column - 1, column))) AS _cell_x",
        )
        .groupBy("_cell_x", "_cell_y")
        .agg(F.expr(f"collect_list({ring_struct}) AS _rings"))
    )


def join_within(
    points: DataFrame, grid: DistrictGrid, on_overlap: OverlapPolicy = "all"
) -> DataFrame:
    """Add ``district_id``, ``school_district`` and ``district_count``, keeping unmatched rows with a null district.

    Elementary and high school districts overlap. With ``"all"`` a row is repeated for each district that contains it;
    with ``"first"`` it appears once, with the district whose name sorts first.
    """
    if on_overlap not in ("all", "first"):
        raise ValueError(f"on_overlap must be 'all' or 'first', not {on_overlap!r}")
    district_expr = (
        "explode_outer(districts)" if on_overlap == "all" else "array_min(districts)"
    )
    return (
        grid.locate(points)
        .withColumn("_district", F.expr(district_expr))
        .withColumns(
            {
                "district_id": F.expr("_district.district_id"),
                "school_district": F.expr("_district.district_name"),
                "district_count": F.expr("bigint(size(districts))"),
            }
        )
        .drop("districts", "_district")
    )


def _count_sales_sql(condition: str) -> str:
    """Return SQL that counts matching sales. A sale in n districts has n joined rows, so each is weighted by 1/n."""
    return f"bigint(round(coalesce(sum(double({condition}) / greatest(district_count, 1)), 0)))"


# Aggregates over the output of `join_within`.
MATCH_RATE_AGGREGATES = {
    "located_sales": _count_sales_sql(HAS_COORDINATES),
    "joined_rows": f"count_if({HAS_COORDINATES})",
    "matched_rows": "count(school_district)",
    "match_share": f"try_divide(count(school_district), count_if({HAS_COORDINATES}))",
    "matched_sales": _count_sales_sql("district_count >= 1"),
    "multi_district_sales": _count_sales_sql("district_count >= 2"),
}


def spatial_match_rate(joined_df: DataFrame) -> DataFrame:
    """Compute district match metrics for geocoded sales in :func:`join_within`'s output, by joined row and by sale."""
    return summarize(joined_df, [], **MATCH_RATE_AGGREGATES)

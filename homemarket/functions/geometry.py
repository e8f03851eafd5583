"""Geometry as nested arrays: a list of polygons, each a list of rings (exterior first), each a list of ``[x, y]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homemarket.functions.logic import Expression, as_column, is_true
from homemarket.schema import CALIFORNIA_BOUNDS, BoundingBox

POLYGON_TYPE = "array<array<array<double>>>"
POLYGONS_TYPE = f"array<{POLYGON_TYPE}>"

MEAN_EARTH_RADIUS_METRES = 6_371_000.0
MERCATOR_RADIUS_METRES = 6_378_137.0

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def in_bounds(bbox: BoundingBox = CALIFORNIA_BOUNDS) -> Column:
    """Check whether ``latitude`` and ``longitude`` are within the bounding box. Returns false if either is null."""
    return is_true(
        f"latitude BETWEEN {bbox.south}D AND {bbox.north}D AND longitude BETWEEN {bbox.west}D AND {bbox.east}D"
    )


def grid_cell(degrees: Expression, cells_per_degree: int | Column) -> Column:
    """Return the grid row or column index for a coordinate."""
    return F.floor(as_column(degrees) * cells_per_degree)


def parse_polygons(geometry_type: Expression, coordinates: Expression) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon coordinates into an array of polygons. Returns null for other types."""
    geometry_type = as_column(geometry_type)
    coordinates = as_column(coordinates)
    polygons_json = F.when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    ).when(geometry_type == "MultiPolygon", coordinates)
    parsed = F.from_json(polygons_json, POLYGONS_TYPE, STRICT_JSON)
    return F.get(F.filter(F.array(parsed), _has_finite_vertices), 0)


def _has_finite_vertices(polygons: Column) -> Column:
    vertices = F.flatten(F.flatten(polygons))
    return F.forall(
        vertices,
        lambda vertex: F.abs(F.get(vertex, 0) + F.get(vertex, 1)) < float("inf"),
    )


def mercator_to_degrees(polygons: Expression) -> Column:
    """Reproject polygons from spherical Mercator metres (EPSG:3857) to longitude and latitude."""

    def reproject(vertex: Column) -> Column:
        x = vertex[0] / MERCATOR_RADIUS_METRES
        y = vertex[1] / MERCATOR_RADIUS_METRES
        return F.array(F.degrees(x), F.degrees(F.atan(F.sinh(y))))

    return F.transform(
        as_column(polygons),
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, reproject)),
    )


def great_circle_metres(
    lat1: Expression, lon1: Expression, lat2: Expression, lon2: Expression
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat1, lat2 = as_column(lat1), as_column(lat2)
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (
        2 * MEAN_EARTH_RADIUS_METRES
    )

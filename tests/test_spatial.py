import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from homemarket.functions.geometry import POLYGONS_TYPE
from homemarket.operators.spatial import DistrictGrid, join_within, spatial_match_rate
from homemarket.plans.districts import match_districts
from homemarket.plans.features import features
from homemarket.session import create_small_dataframe
from homemarket.sources.boundaries import (
    read_boundaries,
    write_boundaries,
    layer_from_table,
    normalize_crs,
    store_layer,
)
from tests.support import get_executed_plan, rows, write_files

LAYER_SCHEMA = f"district_id bigint, district_name string, polygons {POLYGONS_TYPE}"
SQUARE = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
HOLE = [[0.25, 0.25], [0.5, 0.25], [0.5, 0.5], [0.25, 0.5], [0.25, 0.25]]
WEDGE = [[0.5, 0.75], [2.0, 0.5], [2.0, 1.0]]


def locate_point_in_ring(x: Fraction, y: Fraction, ring: list) -> str:
    """Classify a point as "inside", "outside" or "border" using northward ray casting with exact arithmetic."""
    crossings = 0
    vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
    for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
        is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            is_collinear
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return "border"
        crossings += (x1 > x) != (x2 > x) and y1 + (x - x1) / (x2 - x1) * (y2 - y1) > y
    return "inside" if crossings % 2 else "outside"


def contains(polygons: list, x: float, y: float) -> bool:
    locations = [
        [locate_point_in_ring(Fraction(x), Fraction(y), ring) for ring in rings]
        for rings in polygons
    ]
    is_inside = any(
        shell == "inside" and "inside" not in holes for shell, *holes in locations
    )
    return is_inside and not any(
        "border" in ring_locations for ring_locations in locations
    )


@pytest.mark.parametrize("cells_per_degree", [1, 4, 11])
def test_grid_join_matches_brute_force_on_self_intersecting_polygons(
    spark, cells_per_degree
):
    """Align vertices and points to the same lattice as the grid lines to exercise boundary edge cases."""
    rng = random.Random(cells_per_degree)

    def make_ring() -> list[list[float]]:
        return [
            [rng.randint(-6, 6) / 4, rng.randint(-6, 6) / 4]
            for _ in range(rng.randint(3, 9))
        ]

    layer = [
        (
            n,
            f"d{n}",
            [[make_ring() for _ in range(1 + n % 3)] for _ in range(1 + n % 2)],
        )
        for n in range(8)
    ]
    points = [(x / 8, y / 8) for x in range(-13, 14) for y in range(-13, 14)]
    grid = DistrictGrid.build(
        create_small_dataframe(spark, layer, LAYER_SCHEMA), cells_per_degree
    )
    joined_df = join_within(
        create_small_dataframe(spark, points, "longitude double, latitude double"), grid
    )
    expected = [
        (x, y, n)
        for x, y in points
        for n, _, polygons in layer
        if contains(polygons, x, y)
    ]
    assert len(expected) > 200
    assert (
        rows(
            joined_df.filter("district_id IS NOT NULL"),
            "longitude",
            "latitude",
            "district_id",
        )
        == expected
    )


@pytest.fixture(scope="module")
def grid(spark):
    layer = [
        (1, "Square", [[SQUARE, HOLE]]),
        (2, None, [[WEDGE]]),
        (3, "Empty", []),
        (4, "Missing", None),
    ]
    return DistrictGrid.build(create_small_dataframe(spark, layer, LAYER_SCHEMA))


@pytest.fixture(scope="module")
def homes(spark):
    points = {
        "both": (0.9, 0.75),
        "edge": (1.0, 0.25),
        "hole": (0.3, 0.3),
        "nan": (math.nan, 0.1),
        "off the globe": (1e300, -1e300),
        "one": (0.1, 0.1),
        "unlocated": (None, 0.1),
        "vertex": (0.0, 0.0),
    }
    return create_small_dataframe(
        spark,
        [(name, *xy) for name, xy in points.items()],
        "home string, longitude double, latitude double",
    )


def test_spatial_join_fans_out_on_overlaps_and_leaves_boundary_points_unmatched(
    grid, homes
):
    joined_df = join_within(homes, grid)
    assert rows(joined_df.filter("district_id > 0"), "home", "district_id") == [
        ("both", 1),
        ("both", 2),
        ("one", 1),
    ]
    assert joined_df.count() == 9
    assert rows(spatial_match_rate(joined_df)) == [(6, 7, 2, 2 / 7, 2, 1)]


def test_on_overlap_first_prefers_named_district(grid, homes):
    joined_df = join_within(homes, grid, on_overlap="first")
    assert rows(joined_df, "home", "school_district", "district_count")[:2] == [
        ("both", "Square", 2),
        ("edge", None, 0),
    ]


def test_spatial_join_does_not_shuffle_points(grid, homes):
    plan = get_executed_plan(join_within(homes, grid))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def collection(properties: dict, **members) -> str:
    geojson_features = [
        {
            "type": "Feature",
            "properties": properties,
            "geometry": {"type": "Polygon", "coordinates": [SQUARE, HOLE]},
        },
        {
            "type": "Feature",
            "properties": {},
            "geometry": {"type": "MultiPolygon", "coordinates": [[WEDGE], [HOLE]]},
        },
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features, **members}
    )


def test_stored_layer_is_complete_and_reused(spark, tmp_path, caplog):
    files = {
        "named.geojson": collection({"NAME": "Second choice", "District": "Peña"}),
        "unnamed.geojson": collection({"Title": "Fallback", "Code": 1}),
        "projected.geojson": collection({}, crs={"properties": {"name": "EPSG:3310"}}),
        "cut.geojson": collection({})[:-9],
    }
    source_dir = write_files(tmp_path / "source", files, "utf-8")
    store_dir = str(tmp_path / "store")
    first_run = store_layer(spark, source_dir, store_dir)
    stored_rows = rows(first_run.layer)
    assert stored_rows == rows(read_boundaries(spark, source_dir))
    assert stored_rows[:2] == [
        ("named.geojson", 0, "Peña", [[SQUARE, HOLE]]),
        ("named.geojson", 1, None, [[WEDGE], [HOLE]]),
    ]
    assert (
        first_run.rejected.keys() == {"cut.geojson", "projected.geojson"}
        and "EPSG:3310" in caplog.text
    )
    assert "unnamed.geojson has no known name property" in caplog.text

    for path in (source_dir, str(tmp_path / "gone")):
        rerun = store_layer(spark, path, store_dir)
        assert (
            rerun.was_reused
            and not first_run.was_reused
            and rows(rerun.layer) == stored_rows
        )

    write_files(tmp_path / "source", {"named.geojson": collection({"NAME": "Renamed"})})
    assert rows(store_layer(spark, source_dir, store_dir).layer)[0][2] == "Renamed"


def test_geojson_with_trailing_content_is_rejected(spark, tmp_path):
    suffixes = {
        "html": "<html>oops",
        "second": collection({})[:40],
        "comma": ",{}",
        "brackets": "]}",
        "blank": "\n \n",
    }
    source_dir = write_files(
        tmp_path / "source",
        {name: collection({}) + suffix for name, suffix in suffixes.items()},
    )
    stored = store_layer(spark, source_dir, str(tmp_path / "store"))
    assert stored.rejected == dict.fromkeys(
        suffixes.keys() - {"blank"}, "not valid GeoJSON"
    )
    assert rows(stored.layer, "file_name") == [("blank",)] * 2
    assert rows(
        layer_from_table(make_district_df(spark, "A", tail="oops")), "polygons"
    ) == [(None,)]


def make_district_df(spark, name: str, tail: str = ""):
    geometry = json.dumps({"type": "Polygon", "coordinates": [SQUARE]}) + tail
    return create_small_dataframe(
        spark,
        [(1, name, geometry)],
        "district_id bigint, district_name string, geometry_json string",
    )


def test_matches_districts_per_boundary_file_from_source_or_stored_layer(
    spark, tmp_path, homes
):
    files = {
        name: collection({"NAME": "Same"})
        for name in ("elementary.geojson", "high.geojson")
    }
    source_dir = write_files(tmp_path / "source", files)
    output_dir = str(tmp_path / "out")
    write_boundaries(read_boundaries(spark, source_dir), str(tmp_path / "sunk"))
    assert rows(read_boundaries(spark, str(tmp_path / "sunk"))) == rows(
        read_boundaries(spark, source_dir)
    )
    runs = [
        (source_dir, False, False),
        (f"{output_dir}/layer", False, True),
        (source_dir, True, False),
    ]
    for boundaries_dir, refresh, expect_reuse in runs:
        result = match_districts(
            spark,
            homes.filter("home IN ('one', 'edge')"),
            boundaries_dir,
            output_dir,
            refresh=refresh,
        )
        assert result.report == {"rejected": {}, "reused": expect_reuse}
        assert rows(
            result.datasets["matches"], "home", "boundary_file", "district_id"
        ) == [
            ("edge", None, None),
            ("one", "elementary.geojson", 0),
            ("one", "high.geojson", 0),
        ]


def test_feature_job_uses_updated_district_table(spark, tmp_path, homes):
    for name in ("Old", "New"):
        result = features(
            spark,
            homes.filter("home = 'one'"),
            make_district_df(spark, name),
            str(tmp_path),
        )
        assert rows(result.datasets["sold"], "school_district") == [(name,)]


def test_normalize_crs_raises_on_unsupported_crs(spark):
    projected_df = create_small_dataframe(
        spark, [("EPSG:3310", [[SQUARE]])], f"crs string, polygons {POLYGONS_TYPE}"
    )
    with pytest.raises(SparkRuntimeException, match="EPSG:3310"):
        normalize_crs(projected_df).collect()

"""Load school district boundaries and spatially join homes to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import in_bounds
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.sizing import join_lookup
from homemarket.operators.spatial import DistrictGrid, make_points, spatial_match_rate
from homemarket.operators.tables import zero_fill_counts
from homemarket.plans.districts import MATCHES_DATASET, match_districts
from homemarket.queries import inputs
from homemarket.queries.exports.loads import BOUNDARY_FILE
from homemarket.queries.exports.restore import restore_boundaries
from homemarket.session import run_concurrently
from homemarket.sources.boundaries import read_boundaries, store_layer
from homemarket.sources.scratch import materialize, scratch_folder
from homemarket.sources.warehouse import read_table

NEARBY_DEGREES = 0.05


def load_boundary_layers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save the GeoJSON files for all years as one layer, and return each feature's name, size and bounding box."""
    layer_df = store_layer(
        spark, restore_boundaries(spark, warehouse), scratch_folder(spark, "layer")
    ).layer
    vertices = "flatten(flatten(polygons))"
    return layer_df.selectExpr(
        "file_name",
        "district_id AS feature_index",
        "district_name",
        "bigint(coalesce(array_size(polygons), 0)) AS polygon_count",
        "bigint(coalesce(array_size(flatten(polygons)), 0)) AS ring_count",
        f"bigint(coalesce(array_size({vertices}), 0)) AS vertex_count",
        *(
            f"array_{bound}(transform({vertices}, vertex -> vertex[{axis}])) AS {bound}_{coordinate}"
            for bound in ("min", "max")
            for axis, coordinate in enumerate(("longitude", "latitude"))
        ),
    )


def match_sales_to_stored_layers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save the district boundaries for all years once, then match each sale to its districts in the saved layer."""
    layer_path = scratch_folder(spark, "layer")
    store_layer(spark, restore_boundaries(spark, warehouse), layer_path)
    sales_df = inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES)
    matches_df = match_districts(
        spark, sales_df, layer_path, scratch_folder(spark, "district-matches")
    ).datasets[MATCHES_DATASET]
    return matches_df.selectExpr(
        "row_id",
        "boundary_file AS file_name",
        "district_id AS feature_index",
        "district_name",
    )


def one_district_per_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each residential listing its first district by name, to avoid join fan-out where districts overlap."""
    listings_df = inputs.listings(spark, warehouse, "row_id", *inputs.COORDINATES)
    return inputs.with_districts(warehouse, listings_df, on_overlap="first").drop(
        *inputs.COORDINATES
    )


def district_match_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the district match rate for sales with coordinates, both per joined row and per sale."""
    return spatial_match_rate(
        inputs.with_districts(
            warehouse, inputs.sales(spark, warehouse, *inputs.COORDINATES)
        )
    )


def district_market_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the sales count, median prices and mean days on market per district, including those with no sales."""
    sales_df = inputs.read_priced_sales(
        spark, warehouse, "living_area", "days_on_market", *inputs.COORDINATES
    )
    matched_df = inputs.with_districts(warehouse, sales_df).filter(
        "district_id IS NOT NULL"
    )
    summary_df = summarize(
        materialize(
            matched_df.select(
                "district_id", "close_price", "living_area", "days_on_market"
            )
        ),
        ["district_id"],
        closed_sales="count(*)",
        median_close_price=median("close_price"),
        median_price_per_sq_ft=median(
            "IF(living_area > 0, close_price / living_area, NULL)"
        ),
        avg_days_on_market="avg(days_on_market) FILTER (WHERE days_on_market >= 0)",
    )
    districts_df = read_table(spark, warehouse, "school_districts").drop(
        "geometry_json"
    )
    return zero_fill_counts(
        districts_df.join(summary_df, "district_id", "left"), ["closed_sales"]
    )


def district_double_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the pairs of districts that share sales and so cause fan-out in the district join.

    Sales are pre-aggregated by their set of matching districts, so pairs are generated once per set, not per sale.
    """
    sales_df = inputs.sales(spark, warehouse, *inputs.COORDINATES)
    district_sets_df = (
        inputs.district_grid(spark, warehouse)
        .locate(sales_df)
        .selectExpr("sort_array(districts.district_id) AS ids")
    )
    set_counts_df = materialize(summarize(district_sets_df, ["ids"], sales="count(*)"))
    exploded_df = set_counts_df.selectExpr(
        "ids", "sales", "explode(ids) AS district_id_a"
    )
    totals_df = summarize(exploded_df, ["district_id_a"], sales_a="sum(sales)")
    pairs_df = exploded_df.selectExpr(
        "*", "explode(filter(ids, id -> id > district_id_a)) AS district_id_b"
    )
    return (
        summarize(
            pairs_df, ["district_id_a", "district_id_b"], shared_sales="sum(sales)"
        )
        .join(totals_df, "district_id_a")
        .join(totals_df.toDF("district_id_b", "sales_b"), "district_id_b")
        .select("district_id_a", "district_id_b", "shared_sales", "sales_a", "sales_b")
    )


def nearest_district_for_unmatched(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the nearest district within 0.05 degrees for each unmatched sale.

    Unmatched sales typically lie on a boundary, in a lake or just outside the covered area.
    """
    sales_df = inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES).filter(
        in_bounds()
    )
    grid = inputs.district_grid(spark, warehouse)
    unmatched_df = materialize(
        make_points(grid.locate(sales_df).filter("size(districts) = 0")).select(
            "row_id", "point"
        )
    )
    return join_lookup(
        unmatched_df, grid.nearest(unmatched_df, NEARBY_DEGREES), ["point"]
    ).selectExpr(
        "row_id", "district_id", "district_name AS school_district", "distance_degrees"
    )


def district_changes_between_layers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the district names each sale gained or lost between the previous boundary file and the current layer."""
    sales_df = inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES)

    def build_old_grid() -> DistrictGrid:
        return DistrictGrid.build(
            read_boundaries(spark, restore_boundaries(spark, warehouse, BOUNDARY_FILE))
        )

    grids = run_concurrently(
        spark,
        {"old": build_old_grid, "new": lambda: inputs.district_grid(spark, warehouse)},
    )
    enriched_df = sales_df
    for layer, grid in grids.items():
        enriched_df = grid.locate(enriched_df).withColumn(
            layer, F.expr("array_compact(districts.district_name)")
        )
    changes_expr = "stack(2, 'gained', array_except(new, old), 'lost', array_except(old, new)) AS (change_type, names)"
    return enriched_df.selectExpr("row_id", changes_expr).selectExpr(
        "row_id", "explode(names) AS district_name", "change_type"
    )

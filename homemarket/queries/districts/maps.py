"""Spatial analysis of sales, independent of city and district boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import grid_cell, in_bounds
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.comparables import find_comparables
from homemarket.operators.components import label_hotspots
from homemarket.operators.history import current_versions
from homemarket.queries import inputs

ZOOM_LEVELS = (4, 16, 64)


def price_map_grid(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return sales counts and median prices per grid cell at three zoom levels, for a heat map."""
    zoom = F.col("cells_per_degree")
    cells_df = (
        inputs.read_priced_sales(spark, warehouse, "living_area", *inputs.COORDINATES)
        .filter(in_bounds())
        .withColumn("cells_per_degree", F.explode(F.lit(list(ZOOM_LEVELS))))
        .withColumns(
            {
                "cell_x": grid_cell("longitude", zoom),
                "cell_y": grid_cell("latitude", zoom),
            }
        )
    )
    return summarize(
        cells_df,
        ["cells_per_degree", "cell_x", "cell_y"],
        closed_sales="count(*)",
        median_close_price=median("close_price"),
        median_price_per_sq_ft=median(
            "IF(living_area > 0, close_price / living_area, NULL)"
        ),
    )


def sales_hotspots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return contiguous areas of high sales density, each with its cell count, sales count and median price."""
    sales_df = inputs.read_priced_sales(spark, warehouse, *inputs.COORDINATES).filter(
        in_bounds()
    )
    return summarize(
        label_hotspots(sales_df),
        ["anchor_x", "anchor_y", "cell_count"],
        closed_sales="count(*)",
        median_close_price=median("close_price"),
    )


def comparable_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's five nearest comparables of the same subtype, within 2 km and the preceding 180 days."""
    columns = (
        *inputs.VERSION_COLUMNS,
        "property_sub_type",
        "close_date",
        "close_price",
        *inputs.COORDINATES,
    )
    sales_df = current_versions(inputs.sales(spark, warehouse, *columns))
    is_valid = (
        "close_price > 0 AND close_date IS NOT NULL AND property_sub_type IS NOT NULL"
    )
    return find_comparables(sales_df.filter(is_valid).filter(in_bounds()))

"""Queries that filter and sort rows and select, rename and drop columns."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators import cleaning, profiling, quality, tables
from homemarket.operators.aggregation import summarize
from homemarket.queries import inputs
from homemarket.schema import LISTING, SOLD

PREVIEW_ROWS = 10


def filter_property_type(spark: SparkSession, warehouse: str) -> DataFrame:
    """Filter the listing records to residential properties."""
    listings = tables.filter_property_type(inputs.records(spark, warehouse, LISTING))
    return listings.select(
        "row_id", "listing_key", "property_type", "property_sub_type"
    )


def select_present(spark: SparkSession, warehouse: str) -> DataFrame:
    """Select the profiled numeric columns that exist in the residential sales."""
    return tables.select_existing_columns(
        inputs.sales(spark, warehouse), ["row_id", *profiling.PROFILE_FIELDS]
    )


def rename_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's location and price, with columns renamed to match the export headers."""
    sales = inputs.sales(
        spark, warehouse, "listing_key", "city", "postal_code", "close_price"
    )
    return tables.rename_columns(
        sales, ["ListingKey", "City", "PostalCode", "ClosePrice"]
    )


def drop_null_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Drop residential listings with a null latitude or longitude."""
    return tables.drop_null_rows(
        inputs.listings(spark, warehouse, "row_id", *inputs.COORDINATES),
        inputs.COORDINATES,
    )


def drop_twin_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Drop the second copy of each duplicated column from the residential sales."""
    return cleaning.drop_twin_columns(inputs.sales(spark, warehouse))


def drop_listed_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Drop duplicate columns and the fourteen unused columns from the residential sales."""
    return cleaning.drop_listed_columns(drop_twin_columns(spark, warehouse))


def filter_unflagged(spark: SparkSession, warehouse: str) -> DataFrame:
    """Filter out sales flagged with an invalid price. Null prices are not flagged."""
    flagged_sales = quality.flag_invalid_values(
        inputs.sales(spark, warehouse, "row_id", "close_price")
    )
    return tables.filter_unflagged(flagged_sales, "invalid_price_flag").select(
        "row_id", "close_price"
    )


def sort_by_metric(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sort cities by residential sale count in descending order."""
    city_counts = summarize(
        inputs.residential(spark, warehouse, SOLD), ["city"], closed_sales="count(*)"
    )
    return tables.sort_by_metric(city_counts, "closed_sales", ["city"])


def sort_by_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sort residential sales by county, city and postal code."""
    sort_keys = ("county_or_parish", "city", "postal_code", "row_id")
    return tables.sort_by_keys(
        inputs.sales(spark, warehouse, *sort_keys, "close_price"), sort_keys
    )


def first_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten sales with the lowest positive prices, to help spot missing digits."""
    return tables.first_rows(
        inputs.read_priced_sales(spark, warehouse, "row_id"),
        PREVIEW_ROWS,
        ["close_price", "row_id"],
    )


def last_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten sales with the highest prices, to help spot duplicated digits."""
    return tables.last_rows(
        inputs.read_priced_sales(spark, warehouse, "row_id"),
        PREVIEW_ROWS,
        ["close_price", "row_id"],
    )

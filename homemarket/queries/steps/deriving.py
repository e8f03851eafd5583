"""Queries that compute derived columns for residential sales."""

from pyspark.sql import DataFrame, SparkSession

from homemarket import functions
from homemarket.operators import features, rates, spatial, tables
from homemarket.queries import inputs


def month_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first day of each sale's closing month, the join key for mortgage rates."""
    return inputs.sales(spark, warehouse).select(
        "row_id", functions.month_key("close_date").alias("year_month")
    )


def month_label(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format each sale's closing month as a dashboard label."""
    return inputs.sales(spark, warehouse).select(
        "row_id", functions.month_label("close_date").alias("yr_mo")
    )


def days_between(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the number of whole days from listing to closing for each sale."""
    days = functions.days_between("listing_contract_date", "close_date")
    return inputs.sales(spark, warehouse).select(
        "row_id", days.alias("listing_to_close_days")
    )


def safe_divide(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the feature job's ratio of close price to original list price, allowing negative list prices."""
    ratio = functions.safe_divide("close_price", "original_list_price")
    return inputs.sales(spark, warehouse).select("row_id", ratio.alias("price_ratio"))


def positive_ratio(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the dashboard's ratio of close price to original list price, for positive list prices only."""
    ratio = functions.positive_ratio("close_price", "original_list_price")
    return inputs.sales(spark, warehouse).select("row_id", ratio.alias("price_ratio"))


def round_half_even(spark: SparkSession, warehouse: str) -> DataFrame:
    """Round each sale's lot size to two decimals with the half-even rounding used in reports."""
    acres = functions.round_half_even("lot_size_acres", 2)
    return inputs.sales(spark, warehouse).select(
        "row_id", acres.alias("lot_size_acres")
    )


def core_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each sale's price ratios, month and durations."""
    return features.add_core_metrics(inputs.sales(spark, warehouse)).select(
        "row_id", *features.CORE_METRICS
    )


def join_monthly_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join each sale to the mean mortgage rate for its closing month."""
    sales = inputs.sales(spark, warehouse, "row_id", "close_date")
    return rates.join_monthly_rate(
        sales, inputs.monthly_rates(spark, warehouse), "close_date"
    )


def month_range(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the earliest and latest closing months, the range the rate series must cover."""
    return rates.month_range(month_key(spark, warehouse))


def make_points(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the point used for each sale in the district spatial join, excluding null points."""
    points = spatial.make_points(
        inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES)
    )
    return points.filter("point IS NOT NULL").select("row_id", "point.*")


def join_within(spark: SparkSession, warehouse: str) -> DataFrame:
    """Spatially join each geocoded sale to every school district that contains it."""
    geocoded_sales = tables.drop_null_rows(
        inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES),
        inputs.COORDINATES,
    )
    return inputs.with_districts(warehouse, geocoded_sales).select(
        "row_id", "district_id", "school_district"
    )


def join_back(spark: SparkSession, warehouse: str) -> DataFrame:
    """Left join all sales to their district matches on ``row_id``, retaining sales without coordinates."""
    sales = inputs.sales(spark, warehouse, "row_id", "city", "close_price")
    return tables.left_join_matches(sales, join_within(spark, warehouse), "row_id")

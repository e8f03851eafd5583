"""Queries that compute each dashboard summary metric separately, from its own input rows."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators import market, quality, tables
from homemarket.queries import inputs


def _read_flagged_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.flag_invalid_values(
        inputs.sales(spark, warehouse, *market.SALE_INPUTS)
    )


def new_listings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count new listings by location, subtype and month."""
    return market.new_listings(
        inputs.listings(spark, warehouse, *market.LISTING_INPUTS)
    )


def price_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the median price and closed sale count by location, subtype and month."""
    return market.price_metrics(_read_flagged_sales(spark, warehouse))


def dom_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the mean days on market by location, subtype and month."""
    return market.dom_metrics(_read_flagged_sales(spark, warehouse))


def ratio_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the mean sale-to-list ratio by location, subtype and month."""
    return market.ratio_metrics(_read_flagged_sales(spark, warehouse))


def join_metrics_outer(spark: SparkSession, warehouse: str) -> DataFrame:
    """Outer join the dashboard metrics. Counts are null where a metric has no row for the group."""
    metric_dfs = [
        query(spark, warehouse)
        for query in (new_listings, price_metrics, dom_metrics, ratio_metrics)
    ]
    return tables.join_metrics_outer(metric_dfs, market.SUMMARY_KEYS)


def zero_fill_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fill null counts in the joined metrics with zero. The result matches the dashboard summary."""
    return tables.zero_fill_counts(
        join_metrics_outer(spark, warehouse), ["new_listings", "closed_sales"]
    )

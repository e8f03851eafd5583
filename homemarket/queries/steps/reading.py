"""Queries that read, write and union tables."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators import inference, tables
from homemarket.operators.sizing import ensure_parallelism
from homemarket.queries import inputs
from homemarket.queries.exports.restore import restore_exports
from homemarket.schema import LISTING, SOLD
from homemarket.sources import csv, exports
from homemarket.sources.scratch import scratch_folder


def csv_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the listings to CSV and read them back with inferred column types."""
    path = scratch_folder(spark, "extract")
    csv.write_csv(ensure_parallelism(inputs.records(spark, warehouse, LISTING)), path)
    return inference.infer_types(csv.read_csv(spark, path))


def monthly_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all monthly sold exports as string columns, without filtering by property type."""
    records = exports.monthly_scan(restore_exports(spark, warehouse), SOLD)
    return tables.select_or_null(
        records,
        ["file_name", "listing_key", "property_type", "close_date", "close_price"],
    )


def union_by_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union list prices from listings with close prices from sales by column name."""
    listings = inputs.listings(
        spark, warehouse, "listing_key", "exported_at", "list_price"
    )
    return tables.union_by_name(
        [
            listings,
            inputs.sales(spark, warehouse, "close_price", "exported_at", "listing_key"),
        ]
    )

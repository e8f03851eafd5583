"""Shared warehouse readers that provide the input DataFrames for queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import clean_records, with_types
from homemarket.operators.rates import resample_monthly
from homemarket.operators.sizing import ensure_parallelism
from homemarket.operators.spatial import DistrictGrid, OverlapPolicy, join_within
from homemarket.operators.tables import filter_property_type, union_with_label
from homemarket.schema import DATASETS, LISTING, SOLD
from homemarket.session import run_concurrently
from homemarket.sources.boundaries import layer_from_table
from homemarket.sources.warehouse import RECORD_TABLES, read_table, table_path

# First and last month of reports that cover a fixed date range.
REPORTING_MONTHS = ("2024-01", "2026-06")

COORDINATES = ("latitude", "longitude")
VERSION_COLUMNS = ("listing_key", "exported_at", "row_id")
HOME_COLUMNS = ("postal_code", "unparsed_address")


def get_record_paths(warehouse: str) -> dict[str, str]:
    return {
        dataset: table_path(warehouse, table)
        for dataset, table in RECORD_TABLES.items()
    }


def records(spark: SparkSession, warehouse: str, dataset: str) -> DataFrame:
    """Read all raw rows of a dataset."""
    return read_table(spark, warehouse, RECORD_TABLES[dataset])


def residential(spark: SparkSession, warehouse: str, dataset: str) -> DataFrame:
    """Read the raw residential rows of a dataset, including duplicates."""
    return filter_property_type(records(spark, warehouse, dataset))


def read_typed_records(
    spark: SparkSession, warehouse: str, dataset: str, *columns: str
) -> DataFrame:
    """Read the given columns (default: all) of the residential rows, parsing dates and numbers."""
    return with_types(
        residential(spark, warehouse, dataset).selectExpr(*columns or ["*"])
    )


def listings(spark: SparkSession, warehouse: str, *columns: str) -> DataFrame:
    return read_typed_records(spark, warehouse, LISTING, *columns)


def sales(spark: SparkSession, warehouse: str, *columns: str) -> DataFrame:
    return read_typed_records(spark, warehouse, SOLD, *columns)


def read_priced_sales(spark: SparkSession, warehouse: str, *columns: str) -> DataFrame:
    """Read ``close_price`` and the given columns for residential sales with a positive close price."""
    return sales(spark, warehouse, "close_price", *columns).filter("close_price > 0")


def cleaned(spark: SparkSession, warehouse: str, dataset: str) -> DataFrame:
    return clean_records(residential(spark, warehouse, dataset))


def report_per_dataset(
    spark: SparkSession,
    warehouse: str,
    report_fn: Callable[[DataFrame], DataFrame],
    view: Callable[[SparkSession, str, str], DataFrame] = residential,
) -> DataFrame:
    """Run a report on the given view of each dataset and union the results, with a leading ``dataset`` column."""
    report_tasks = {
        dataset: partial(report_fn, view(spark, warehouse, dataset))
        for dataset in DATASETS
    }
    return union_with_label(run_concurrently(spark, report_tasks))


def read_combined_datasets(
    spark: SparkSession, warehouse: str, *columns: str
) -> DataFrame:
    """Union the raw residential listings and sales, returning ``dataset`` and the given columns (default: all)."""
    return union_with_label(
        {
            dataset: residential(spark, warehouse, dataset).selectExpr(
                *columns or ["*"]
            )
            for dataset in DATASETS
        }
    )


def monthly_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    return resample_monthly(read_table(spark, warehouse, "mortgage_rates"))


def district_grid(spark: SparkSession, warehouse: str) -> DistrictGrid:
    return DistrictGrid.build(
        layer_from_table(read_table(spark, warehouse, "school_districts"))
    )


def with_districts(
    warehouse: str, points: DataFrame, on_overlap: OverlapPolicy = "all"
) -> DataFrame:
    """Spatially join points to the current school districts, by default emitting one row per containing district."""
    return join_within(
        ensure_parallelism(points),
        district_grid(points.sparkSession, warehouse),
        on_overlap,
    )

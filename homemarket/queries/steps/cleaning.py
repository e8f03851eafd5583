"""Queries that parse, fill and flag residential sales and report cleaning statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators import cleaning, features, outliers, profiling, quality
from homemarket.queries import inputs
from homemarket.schema import DATE_COLUMNS, NUMBER_COLUMNS, SOLD


def _read_raw_sales(spark: SparkSession, warehouse: str, *columns: str) -> DataFrame:
    return inputs.residential(spark, warehouse, SOLD).select("row_id", *columns)


def _select_added_columns(
    transform: Callable[[DataFrame], DataFrame], sales: DataFrame
) -> DataFrame:
    """Apply ``transform`` and return only ``row_id`` and the columns it adds."""
    return transform(sales).drop(
        *(column for column in sales.columns if column != "row_id")
    )


def parse_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse the four sale date columns as timestamps. Unparseable values become null."""
    return cleaning.parse_dates(_read_raw_sales(spark, warehouse, *DATE_COLUMNS))


def parse_numbers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse the numeric sale columns as finite doubles. Unparseable values become null."""
    return cleaning.parse_numbers(_read_raw_sales(spark, warehouse, *NUMBER_COLUMNS))


def fill_defaults(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fill each sale's missing amenity values with defaults meaning "none"."""
    return cleaning.fill_defaults(_read_raw_sales(spark, warehouse, *cleaning.DEFAULTS))


def fill_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the missing values in each amenity column."""
    return cleaning.fill_counts(_read_raw_sales(spark, warehouse, *cleaning.DEFAULTS))


def date_parse_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the unparseable values in each date column."""
    return cleaning.date_parse_failures(
        _read_raw_sales(spark, warehouse, *DATE_COLUMNS)
    )


def high_missing_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the sale columns with more than 90 percent missing values."""
    return profiling.high_missing_columns(inputs.residential(spark, warehouse, SOLD))


def row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count sale rows and columns as exported, after the residential filter, and after cleaning."""
    stages = {
        "combined": inputs.records,
        "residential": inputs.residential,
        "cleaned": inputs.cleaned,
    }
    return profiling.row_counts(
        {stage: read(spark, warehouse, SOLD) for stage, read in stages.items()}
    )


def flag_invalid_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's four flags for invalid numeric values."""
    return _select_added_columns(
        quality.flag_invalid_values, inputs.sales(spark, warehouse)
    )


def flag_date_order(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's three flags for out-of-order dates."""
    return _select_added_columns(
        quality.flag_date_order, inputs.sales(spark, warehouse, "row_id", *DATE_COLUMNS)
    )


def flag_coordinates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's four flags for missing or implausible coordinates."""
    return _select_added_columns(
        quality.flag_coordinates,
        inputs.sales(spark, warehouse, "row_id", *inputs.COORDINATES),
    )


def flag_negative_durations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's two flags for negative listing-to-contract and contract-to-close durations."""
    return _select_added_columns(
        features.flag_negative_durations,
        features.add_core_metrics(inputs.sales(spark, warehouse)),
    )


def flag_iqr_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each sale's three IQR outlier flags. The bounds count each sale once, regardless of district matches."""
    sales = inputs.sales(spark, warehouse, "row_id", *outliers.OUTLIER_FIELDS)
    return outliers.flag_iqr_outliers(
        sales, outliers.collect_iqr_bounds(outliers.iqr_bounds(sales))
    )


def flag_any_outlier(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag sales that fall outside any IQR bound or have a non-positive price."""
    flag_columns = [f"flag_outlier_{field}" for field in outliers.OUTLIER_FIELDS]
    return _select_added_columns(
        lambda sales: outliers.flag_any_outlier(sales, flag_columns),
        flag_iqr_outliers(spark, warehouse),
    )

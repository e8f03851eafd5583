"""Imputation and name standardization using values from other records."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import with_types
from homemarket.operators.repair import fill_coordinates, build_standard_name_mapping
from homemarket.queries import inputs
from homemarket.sources.datasets import save_dataset
from homemarket.sources.scratch import scratch_folder


def fill_missing_coordinates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing coordinates, save all residential listings, and return those that needed imputation."""
    columns = (*inputs.HOME_COLUMNS, *inputs.COORDINATES)
    donors = with_types(inputs.read_combined_datasets(spark, warehouse, *columns))
    imputed = save_dataset(
        fill_coordinates(inputs.listings(spark, warehouse), donors),
        scratch_folder(spark, "located"),
    )
    return imputed.filter("fill_source != 'recorded'").select(
        "row_id", *inputs.COORDINATES, "fill_source", "donor_count"
    )


def standardize_names(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save and return a mapping from city and office spellings to canonical names, so variants aggregate together."""
    unpivot_sql = "stack(3, 'city', city, 'office', list_office_name, 'office', buyer_office_name) AS (name_kind, raw_name)"
    raw_names = inputs.report_per_dataset(
        spark, warehouse, lambda df: df.selectExpr(unpivot_sql), view=inputs.records
    )
    return save_dataset(
        build_standard_name_mapping(raw_names), scratch_folder(spark, "names")
    )

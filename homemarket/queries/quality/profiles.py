"""Profiling of the raw datasets before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.correlation import correlations
from homemarket.operators.profiling import (
    PROFILE_FIELDS,
    approx_percentiles,
    missing_report,
    value_counts,
)
from homemarket.plans.profile import CATEGORY_FIELDS, profile
from homemarket.queries import inputs
from homemarket.sources.scratch import scratch_folder


def profile_residential_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the profiling job and return the exact distributions of the nine key numeric fields in each dataset."""
    return profile(
        spark, inputs.get_record_paths(warehouse), scratch_folder(spark, "profile")
    ).datasets["distributions"]


def approx_numeric_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate the profile's percentiles in a single pass, with a relative rank error of at most 0.0001."""
    return inputs.report_per_dataset(spark, warehouse, approx_percentiles)


def property_type_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count property types and subtypes across all rows, to show the residential share and inconsistent spellings."""
    return inputs.report_per_dataset(
        spark,
        warehouse,
        lambda df: value_counts(df, CATEGORY_FIELDS),
        view=inputs.records,
    )


def missing_value_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report missing values per column of the residential rows, flagging columns over 90% missing for removal."""
    return inputs.report_per_dataset(spark, warehouse, missing_report)


def numeric_field_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correlate the nine key numeric fields by value and by rank. Rank correlation is robust to data entry errors."""
    return inputs.report_per_dataset(
        spark, warehouse, lambda df: correlations(df, PROFILE_FIELDS)
    )

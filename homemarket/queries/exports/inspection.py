"""Inspect the delivered export files without ingesting them."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.plans.export_reports import (
    export_manifest,
    export_schema,
    diff_replacement_exports,
)
from homemarket.plans.quarantine import QUARANTINE_DATASET, quarantine
from homemarket.queries.exports.restore import FIRST_LOAD_MONTHS, restore_exports
from homemarket.sources.scratch import scratch_folder


def export_file_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each month's effective file with its column and record counts, including months with no file."""
    return export_manifest(restore_exports(spark, warehouse), FIRST_LOAD_MONTHS)


def infer_export_schema(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report schema drift by listing every export column with the months it appears in and its inferred type."""
    return export_schema(restore_exports(spark, warehouse), FIRST_LOAD_MONTHS)


def replacement_file_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the listings that each replacement file adds or removes, or whose price or coordinates it corrects."""
    return diff_replacement_exports(restore_exports(spark, warehouse))


def quarantine_export_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate all exports, and return truncated or unparseable records with their file, record number and errors."""
    return quarantine(
        restore_exports(spark, warehouse), scratch_folder(spark, "screened")
    ).datasets[QUARANTINE_DATASET]

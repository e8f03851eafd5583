"""Restore files archived in the warehouse to disk for file-based jobs."""

from pyspark.sql import SparkSession

from homemarket.sources.archive import StagedFiles, stage_documents, stage_exports
from homemarket.sources.csv import write_csv
from homemarket.sources.exports import ExportFolder, month_span
from homemarket.sources.scratch import scratch_folder
from homemarket.sources.warehouse import read_table

# Month ranges for the initial full load and for all deliveries to date.
FIRST_LOAD_MONTHS = month_span("202401", "202604")
ALL_MONTHS = month_span("202401", "202606")


def staged_exports(spark: SparkSession, warehouse: str) -> StagedFiles:
    files_df, records_df = (
        read_table(spark, warehouse, table)
        for table in ("export_files", "export_records")
    )
    return stage_exports(files_df, records_df, scratch_folder(spark, "staged-exports"))


def restore_exports(spark: SparkSession, warehouse: str) -> ExportFolder:
    folder = ExportFolder(spark, scratch_folder(spark, "exports"))
    staged_exports(spark, warehouse).deliver(folder.path)
    return folder


def get_delivery_times(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Map each export file name to its delivery time as an ISO string, earliest first."""
    rows = (
        read_table(spark, warehouse, "export_files")
        .selectExpr("string(delivered_at)", "file_name")
        .collect()
    )
    return {file_name: delivered_at for delivered_at, file_name in sorted(rows)}


def restore_boundaries(
    spark: SparkSession, warehouse: str, file_name: str | None = None
) -> str:
    """Restore the named GeoJSON file, or all of them by default, and return the file or directory path."""
    files_df = read_table(spark, warehouse, "boundary_files")
    output_dir = scratch_folder(spark, "boundaries")
    if file_name is not None:
        files_df = files_df.filter(files_df.file_name == file_name)
    stage_documents(
        files_df, "geojson", scratch_folder(spark, "staged-boundaries")
    ).deliver(output_dir)
    return output_dir if file_name is None else f"{output_dir}/{file_name}"


def restore_rate_file(spark: SparkSession, warehouse: str) -> str:
    """Write the weekly mortgage rates in their published two-column CSV format and return the path."""
    path = scratch_folder(spark, "rates")
    write_csv(read_table(spark, warehouse, "mortgage_rates"), path)
    return path

"""Spatially join sales to the districts in one or more boundary layers."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.sizing import ensure_parallelism
from homemarket.operators.spatial import DistrictGrid
from homemarket.plans.job import JobResult, JobOutput
from homemarket.sources.boundaries import store_layer
from homemarket.sources.datasets import FileFormat, Source, load_dataset

MATCHES_DATASET = "matches"


def match_districts(
    spark: SparkSession,
    sales: Source,
    boundaries: str,
    output: str,
    layer_store: str | None = None,
    refresh: bool = False,
    file_format: FileFormat = "parquet",
) -> JobResult:
    """Overwrite ``matches`` with one row per sale and containing feature. Unmatched sales appear once, with nulls.

    Features are identified by ``boundary_file``, ``district_id`` and ``district_name``. ``boundaries`` is a GeoJSON
    file, a directory of GeoJSON files, or a stored layer. Converted files are cached in ``layer_store`` (by default
    under ``output``) and reused unless they change or ``refresh`` is set. Invalid files are reported and skipped.
    """
    out = JobOutput(spark, output, file_format)
    stored_layer = store_layer(
        spark, boundaries, layer_store or f"{output.rstrip('/')}/layer", refresh
    )
    points = ensure_parallelism(
        parse_numbers(load_dataset(spark, sales), ["latitude", "longitude"])
    )
    column_to_field = {
        "boundary_file": "file_name",
        "district_id": "district_id",
        "district_name": "district_name",
    }
    matches = (
        DistrictGrid.build(stored_layer.layer)
        .locate(points)
        .withColumn("_district", F.explode_outer("districts"))
        .withColumns(
            {
                column: F.col("_district")[field]
                for column, field in column_to_field.items()
            }
        )
        .drop("districts", "_district")
    )
    return out.finish(
        {MATCHES_DATASET: out.save(MATCHES_DATASET, matches)},
        {"rejected": stored_layer.rejected, "reused": stored_layer.was_reused},
    )

"""Per-sale metrics and segment summaries. A sale is counted once per school district that contains it."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.features import (
    CORE_METRICS,
    DURATION_FLAGS,
    SEGMENT_METRICS,
    SEGMENTS,
    add_core_metrics,
)
from homemarket.operators.sizing import materialize_if_large
from homemarket.plans.features import features, publish_segment
from homemarket.plans.job import JobOutput
from homemarket.queries import inputs
from homemarket.schema import SOLD
from homemarket.sources.scratch import scratch_folder
from homemarket.sources.warehouse import read_table


def engineer_sale_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the feature job and return price ratios, month and durations, with one row per sale and district."""
    districts = read_table(spark, warehouse, "school_districts")
    result = features(
        spark,
        inputs.cleaned(spark, warehouse, SOLD),
        districts,
        scratch_folder(spark, "features"),
    )
    return result.datasets[SOLD].select(
        "row_id", "district_id", "school_district", *CORE_METRICS, *DURATION_FLAGS
    )


def _build_segment_summary(
    spark: SparkSession, warehouse: str, segmentation: str
) -> DataFrame:
    columns = (*SEGMENTS[segmentation], *SEGMENT_METRICS)
    sales = add_core_metrics(inputs.sales(spark, warehouse)).select(
        *columns, *inputs.COORDINATES
    )
    district_sales = materialize_if_large(
        inputs.with_districts(warehouse, sales).select(*columns)
    )
    return publish_segment(
        JobOutput(spark, scratch_folder(spark, "segments")),
        segmentation,
        district_sales,
    )


def segments_by_property_type(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate price and timing metrics by property type and subtype (low-cardinality keys, very large groups)."""
    return _build_segment_summary(spark, warehouse, "by_property_type")


def segments_by_county_area(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate price and timing metrics by county and market area."""
    return _build_segment_summary(spark, warehouse, "by_county_area")


def segments_by_office_pair(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate price and timing metrics by listing and buyer office (high-cardinality, heavily skewed keys)."""
    return _build_segment_summary(spark, warehouse, "by_office_pair")

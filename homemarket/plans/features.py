"""Add market metrics and school districts to cleaned sales, and aggregate them by segment."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import with_types
from homemarket.operators.features import (
    DURATION_FLAGS,
    SEGMENTS,
    add_sale_features,
    segment_summary,
)
from homemarket.operators.sizing import ensure_parallelism
from homemarket.operators.spatial import (
    MATCH_RATE_AGGREGATES,
    DistrictGrid,
    OverlapPolicy,
)
from homemarket.operators.tables import get_existing_columns
from homemarket.plans.job import JobResult, JobOutput, ObservedMetrics
from homemarket.schema import SOLD
from homemarket.session import run_concurrently
from homemarket.sources.boundaries import store_layer
from homemarket.sources.datasets import FileFormat, Source, load_dataset

log = logging.getLogger(__name__)


def features(
    spark: SparkSession,
    sales: Source,
    boundaries: str | DataFrame,
    output: str,
    layer_store: str | None = None,
    on_overlap: OverlapPolicy = "all",
    file_format: FileFormat = "parquet",
    refresh: bool = False,
) -> JobResult:
    """Overwrite ``sold`` with the cleaned sales and their features, and write the three segment summaries.

    ``boundaries`` is GeoJSON or a district table. It is converted, cached in ``layer_store`` (by default under
    ``output``) and reused until it changes or ``refresh`` is set. By default a sale appears, and counts in the
    summaries, once per district that contains it; ``on_overlap="first"`` keeps one row per sale.
    """
    out = JobOutput(spark, output, file_format)
    sales = with_types(load_dataset(spark, sales))
    grid = _load_district_grid(
        sales, boundaries, layer_store or f"{output.rstrip('/')}/layer", refresh
    )
    features_df = add_sale_features(ensure_parallelism(sales), grid, on_overlap)
    flags = get_existing_columns(features_df, DURATION_FLAGS)
    negative_duration_aggs = {
        flag: {"flagged_rows": f"count_if({flag})", "total_rows": "count(*)"}
        for flag in flags
    }
    match_rate_aggs = {} if grid is None else MATCH_RATE_AGGREGATES
    metrics = ObservedMetrics(
        {
            "rows": {SOLD: "count(*)"},
            "negative_durations": negative_duration_aggs,
            "district_match": match_rate_aggs,
        }
    )
    saved_df = out.save(SOLD, metrics.watch(features_df))
    summaries = run_concurrently(
        spark,
        {name: partial(publish_segment, out, name, saved_df) for name in SEGMENTS},
    )
    published_summaries = {
        name: summary for name, summary in summaries.items() if summary is not None
    }
    return out.finish({SOLD: saved_df} | published_summaries, metrics.result())


def publish_segment(out: JobOutput, name: str, sales: DataFrame) -> DataFrame | None:
    """Overwrite the summary for one ``SEGMENTS`` entry, or return None if ``sales`` lacks the required columns."""
    summary = segment_summary(sales, SEGMENTS[name])
    return (
        None
        if summary is None
        else out.publish(name, summary, get_existing_columns(summary, SEGMENTS[name]))
    )


def _load_district_grid(
    sales: DataFrame, boundaries: str | DataFrame, layer_store: str, refresh: bool
) -> DistrictGrid | None:
    if len(get_existing_columns(sales, ["latitude", "longitude"])) < 2:
        log.warning(
            "Skipping the district match, which needs the columns latitude and longitude"
        )
        return None
    stored_layer = store_layer(sales.sparkSession, boundaries, layer_store, refresh)
    if stored_layer.rejected:
        raise ValueError(f"the boundaries can't be used: {stored_layer.rejected}")
    return DistrictGrid.build(stored_layer.layer)

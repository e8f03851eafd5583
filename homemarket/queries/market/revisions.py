"""Reliability of dashboard metrics: revision history and shrinkage estimates for small groups."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.functions import month_label
from homemarket.operators.aggregation import summarize
from homemarket.operators.market import DIMENSIONS, SUMMARY_KEYS
from homemarket.operators.outliers import (
    collect_iqr_bounds,
    flag_iqr_outliers,
    iqr_bounds,
)
from homemarket.operators.revisions import (
    compute_metric_revisions,
    with_validity_intervals,
)
from homemarket.operators.sizing import materialize_if_large
from homemarket.operators.tables import drop_null_rows
from homemarket.queries import inputs

# Prior weight of the county ratio in a group's shrinkage estimate, as an equivalent number of sales.
COUNTY_WEIGHT = 5


def market_figure_revisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Track how late-arriving and corrected records revise each county's monthly sales and median price, per export."""
    versions = inputs.sales(
        spark,
        warehouse,
        *inputs.VERSION_COLUMNS,
        "county_or_parish",
        "close_date",
        "close_price",
    )
    valid_sales = drop_null_rows(
        with_validity_intervals(versions), ["county_or_parish", "close_date"]
    ).filter("close_price > 0")
    return compute_metric_revisions(
        valid_sales.withColumn("yr_mo", month_label("close_date")),
        ["county_or_parish", "yr_mo"],
    )


def stabilize_small_group_ratios(spark: SparkSession, warehouse: str) -> DataFrame:
    """Shrink dashboard sale-to-list ratios toward the county mean, excluding outliers. Smaller groups shrink more."""
    sales = inputs.read_priced_sales(
        spark, warehouse, *DIMENSIONS, "close_date", "original_list_price"
    )
    ratios = materialize_if_large(
        drop_null_rows(sales, DIMENSIONS)
        .filter("original_list_price > 0")
        .withColumn("yr_mo", month_label("close_date"))
        .selectExpr(*SUMMARY_KEYS, "close_price / original_list_price AS ratio")
    )
    (bounds,) = collect_iqr_bounds(iqr_bounds(ratios, ["ratio"]))
    group_stats = summarize(
        flag_iqr_outliers(ratios, [bounds]),
        SUMMARY_KEYS,
        ratio_count="count(*)",
        raw_ratio="avg(ratio)",
        typical_count=f"count_if(NOT {bounds.flag})",
        typical_sum=f"sum(IF({bounds.flag}, 0, ratio))",
    )
    county_window = "OVER (PARTITION BY county_or_parish, yr_mo)"
    return group_stats.selectExpr(
        "* EXCEPT (typical_sum)",
        f"try_divide(sum(typical_sum) {county_window}, sum(typical_count) {county_window}) AS county_ratio",
        f"(typical_sum + {COUNTY_WEIGHT} * county_ratio) / (typical_count + {COUNTY_WEIGHT}) AS steady_ratio",
    )

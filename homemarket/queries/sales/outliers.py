"""Outlier detection for sales and the impact of outlier filtering."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.aggregation import median, summarize, summarize_each
from homemarket.operators.features import add_core_metrics, add_sale_features
from homemarket.operators.outliers import (
    ANY_OUTLIER_FLAG,
    OUTLIER_FIELDS,
    IqrBounds,
    outlier_report,
    summarize_filter_impact,
    collect_iqr_bounds,
    flag_outliers,
    iqr_bounds,
    find_group_outliers,
    find_magnitude_errors,
)
from homemarket.operators.quality import flag_invalid_values
from homemarket.operators.sizing import materialize_if_large, ensure_parallelism
from homemarket.operators.tables import (
    filter_unflagged,
    union_with_label,
    union_by_name,
)
from homemarket.plans.outliers import outliers
from homemarket.queries import inputs
from homemarket.schema import LISTING, RESIDENTIAL, SOLD
from homemarket.sources.datasets import save_dataset
from homemarket.sources.scratch import materialize, scratch_folder

QUARTILE_ACCURACY = 10_000


def flag_and_filter_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Add sale features, run the outlier job, and return the flags for each sale and district."""
    sales = ensure_parallelism(inputs.cleaned(spark, warehouse, SOLD))
    sales_with_features = add_sale_features(
        sales, inputs.district_grid(spark, warehouse)
    )
    flagged = outliers(
        spark, sales_with_features, scratch_folder(spark, "outliers")
    ).datasets["flagged"]
    flag_columns = (f"flag_outlier_{field}" for field in OUTLIER_FIELDS)
    return flagged.select(
        "row_id",
        "district_id",
        "flag_invalid_close_price",
        *flag_columns,
        ANY_OUTLIER_FLAG,
    )


def _flagged_with_districts(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, list[IqrBounds]]:
    """Return the outlier job's input rows, projected to ``OUTLIER_FIELDS`` and flagged, and the IQR bounds used."""
    sales = inputs.sales(spark, warehouse, *OUTLIER_FIELDS, *inputs.COORDINATES)
    district_sales = materialize(
        inputs.with_districts(warehouse, sales).select(*OUTLIER_FIELDS)
    )
    bounds = collect_iqr_bounds(iqr_bounds(district_sales))
    return flag_outliers(district_sales, bounds), bounds


def iqr_fences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report exact quartiles, IQR bounds and outlier counts for price, living area and days on market."""
    return outlier_report(*_flagged_with_districts(spark, warehouse)).drop(
        "value_count", "kept_rows"
    )


def outlier_filter_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare row counts and medians before and after outlier removal."""
    flagged, _ = _flagged_with_districts(spark, warehouse)
    return summarize_filter_impact(flagged)


def approx_outlier_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save the sales within approximate IQR bounds and return those bounds with exact outlier counts."""
    sales = inputs.sales(spark, warehouse)
    bounds = collect_iqr_bounds(iqr_bounds(sales, accuracy=QUARTILE_ACCURACY))
    flagged = flag_outliers(sales, bounds)
    save_dataset(
        filter_unflagged(flagged, ANY_OUTLIER_FLAG), scratch_folder(spark, "filtered")
    )
    return outlier_report(flagged, bounds).drop("iqr")


def local_price_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find likely price errors using bounds per county and subtype, so typical homes in expensive areas still pass."""
    group_keys = ("county_or_parish", "property_sub_type")
    metrics = ("close_price", "price_ratio", "price_per_sq_ft")
    sales = add_core_metrics(inputs.sales(spark, warehouse)).select(
        "row_id", *group_keys, *metrics
    )
    return find_group_outliers(sales, group_keys, metrics).drop(*group_keys, *metrics)


def price_entry_errors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect order-of-magnitude price entry errors and suggest a corrected value for each.

    If two of a sale's three prices agree and the third is off by a factor of about 10, 100 or 1,000, the third is
    flagged. A few such errors can inflate a segment's mean sale-to-list ratio far above 1.
    """
    price_columns = ("original_list_price", "list_price", "close_price")
    sales = inputs.sales(spark, warehouse, "row_id", *price_columns)
    return find_magnitude_errors(sales, price_columns).drop(*price_columns)


def district_overlap_bias(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure the bias in each county's median price caused by join fan-out from overlapping districts."""
    sales = inputs.read_priced_sales(
        spark, warehouse, "county_or_parish", *inputs.COORDINATES
    )
    located = inputs.district_grid(spark, warehouse).locate(
        sales.filter("county_or_parish IS NOT NULL")
    )
    exploded = located.selectExpr(
        "county_or_parish",
        "close_price",
        "posexplode_outer(districts) AS (copy, district)",
    )
    medians = summarize(
        materialize_if_large(
            exploded.selectExpr(
                "county_or_parish", "close_price", "(copy > 0) IS TRUE AS is_extra"
            )
        ),
        ["county_or_parish"],
        closed_sales="count_if(NOT is_extra)",
        joined_rows="count(*)",
        median_per_sale=median("IF(is_extra, NULL, close_price)"),
        median_per_row=median("close_price"),
    )
    return medians.selectExpr(
        "*", "median_per_row / median_per_sale - 1 AS median_bias"
    )


def stage_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count rows at each pipeline stage, from the combined exports through outlier removal."""

    def count_by_stage(df: DataFrame, **predicates: str) -> DataFrame:
        return summarize_each(
            df,
            "stage",
            {
                stage: {"row_count": f"count_if({predicate})"}
                for stage, predicate in predicates.items()
            },
        )

    def count_input_stages(dataset: str) -> DataFrame:
        return count_by_stage(
            inputs.records(spark, warehouse, dataset),
            combined="true",
            residential=f"property_type = '{RESIDENTIAL}'",
        )

    sales = flag_invalid_values(
        inputs.sales(spark, warehouse, "close_price", "days_on_market")
    )
    district_sales, _ = _flagged_with_districts(spark, warehouse)
    sold_stage_counts = [
        count_input_stages(SOLD),
        count_by_stage(
            sales,
            price_valid="NOT invalid_price_flag",
            dom_valid="NOT invalid_dom_flag",
        ),
        count_by_stage(
            district_sales,
            with_districts="true",
            without_outliers=f"NOT {ANY_OUTLIER_FLAG}",
        ),
    ]
    return union_with_label(
        {LISTING: count_input_stages(LISTING), SOLD: union_by_name(sold_stage_counts)}
    )

"""The dashboard summary, its variants and its rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import month_key, month_label
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.history import current_versions
from homemarket.operators.market import (
    LISTING_INPUTS,
    SALE_INPUTS,
    market_events,
    market_summary,
)
from homemarket.operators.quality import flag_invalid_values
from homemarket.operators.sampling import listing_sketches, merge_listing_sketches
from homemarket.operators.sizing import materialize_if_large
from homemarket.operators.tables import drop_null_rows, union_by_name
from homemarket.plans.incremental import MarketSummaryStore
from homemarket.plans.market_summary import SUMMARY, publish_market_summary
from homemarket.queries import inputs
from homemarket.sources.datasets import save_dataset
from homemarket.sources.scratch import scratch_folder

# Date of the stored summary's last full build.
LAST_FULL_BUILD = "2026-06-01"

# Grouping columns for each level of the geographic rollup.
GEO_LEVELS = {
    "market": (),
    "county": ("county_or_parish",),
    "city": ("county_or_parish", "city"),
    "postal_code": ("county_or_parish", "city", "postal_code"),
}


def _read_summary_inputs(
    spark: SparkSession, warehouse: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    listings = inputs.listings(spark, warehouse, *LISTING_INPUTS, *extra_columns)
    return listings, flag_invalid_values(
        inputs.sales(spark, warehouse, *SALE_INPUTS, *extra_columns)
    )


def monthly_market_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish and return the dashboard table: supply, sales, price and timing per location, subtype and month."""
    listings, sales = _read_summary_inputs(spark, warehouse)
    return publish_market_summary(
        spark, listings, sales, scratch_folder(spark, "market")
    ).datasets[SUMMARY]


def market_summary_without_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the dashboard table after deduplicating listings and sales to their latest exported version."""
    input_dfs = _read_summary_inputs(spark, warehouse, *inputs.VERSION_COLUMNS)
    deduplicated_dfs = (
        current_versions(df, keep_unkeyed=True).drop(*inputs.VERSION_COLUMNS)
        for df in input_dfs
    )
    return market_summary(*map(materialize_if_large, deduplicated_dfs))


def refresh_market_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store the dashboard's last full build, incrementally merge later exports, and return rows with change status."""
    store = MarketSummaryStore(spark, scratch_folder(spark, "market-store"))
    listings, sales = _read_summary_inputs(spark, warehouse, "exported_at")
    for batch_id, comparison_op in (("full-build", "<"), ("since", ">=")):
        batch_filter = f"exported_at {comparison_op} TIMESTAMP_NTZ '{LAST_FULL_BUILD}'"
        store.merge(
            market_events(listings.filter(batch_filter), sales.filter(batch_filter)),
            batch_id,
        )
    return store.read()


def market_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up monthly metrics by postal code, city, county and whole market, with an exact median at each level."""
    geo_columns = GEO_LEVELS["postal_code"]
    listings = inputs.listings(spark, warehouse, *geo_columns, "listing_contract_date")
    sales = inputs.read_priced_sales(
        spark, warehouse, *geo_columns, "close_date", "days_on_market"
    )
    events = union_by_name(
        [
            listings.withColumn("yr_mo", month_label("listing_contract_date")),
            sales.withColumn("yr_mo", month_label("close_date")),
        ]
    )

    def stack_row_sql(level: str) -> str:
        level_keys = GEO_LEVELS[level]
        not_null_sql = (
            " AND ".join(f"{key} IS NOT NULL" for key in level_keys) or "true"
        )
        return ", ".join(
            [
                not_null_sql,
                f"'{level}'",
                *(key if key in level_keys else "NULL" for key in geo_columns),
            ]
        )

    stack_args = ", ".join(map(stack_row_sql, GEO_LEVELS))
    stack_sql = f"stack({len(GEO_LEVELS)}, {stack_args}) AS (is_placed, geo_level, {', '.join(geo_columns)})"
    return summarize(
        events.selectExpr(stack_sql, "yr_mo", "close_price", "days_on_market").filter(
            "is_placed"
        ),
        ["geo_level", *geo_columns, "yr_mo"],
        new_listings="count_if(close_price IS NULL)",
        closed_sales="count(close_price)",
        median_close_price=median("close_price"),
        avg_days_on_market="avg(days_on_market) FILTER (WHERE days_on_market >= 0)",
    )


def approx_market_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct listings and offices and median list price per county and year from stored monthly sketches."""
    required_columns = ["county_or_parish", "listing_contract_date"]
    listings = drop_null_rows(
        inputs.listings(
            spark,
            warehouse,
            *required_columns,
            "listing_key",
            "list_office_name",
            "list_price",
        ),
        required_columns,
    )
    monthly_sketches = listing_sketches(
        listings.withColumn("month", month_key("listing_contract_date")),
        ["county_or_parish", "month"],
    )
    stored_sketches = save_dataset(monthly_sketches, scratch_folder(spark, "sketches"))
    return merge_listing_sketches(
        stored_sketches.withColumn("listing_year", F.year("month")),
        ["county_or_parish", "listing_year"],
    )

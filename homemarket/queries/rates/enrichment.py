"""Mortgage rate enrichment for listings and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.operators.rates import (
    daily_rates,
    join_monthly_rate,
    join_rate_in_force,
    rate_coverage,
)
from homemarket.operators.tables import first_rows, last_rows, union_with_label
from homemarket.plans.enrich import check_coverage, enrich_rates
from homemarket.queries import inputs
from homemarket.queries.exports.restore import restore_rate_file
from homemarket.schema import MONTH_DATE
from homemarket.sources.scratch import checkpoint, scratch_folder
from homemarket.sources.warehouse import read_table

PREVIEW_ROWS = 10


def enrich_with_mortgage_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the enrichment job and return the month and mean rate for every residential listing and sale."""
    rate_file = restore_rate_file(spark, warehouse)
    output_dir = scratch_folder(spark, "enriched")
    enriched_datasets = enrich_rates(
        spark, inputs.get_record_paths(warehouse), rate_file, output_dir
    ).datasets
    return union_with_label(
        {
            dataset: df.select("row_id", "year_month", "rate_30yr_fixed")
            for dataset, df in enriched_datasets.items()
        }
    )


def monthly_mortgage_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the monthly rate lookup table used by other jobs, flagging the ten most recent months."""
    monthly_rates = inputs.monthly_rates(spark, warehouse)
    cutoff_month = (
        last_rows(monthly_rates, PREVIEW_ROWS, ["year_month"])
        .agg(F.min("year_month"))
        .scalar()
    )
    return monthly_rates.withColumn("is_recent", F.col("year_month") >= cutoff_month)


def rate_coverage_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report monthly rate coverage and the month range of each dataset's residential rows. Missing rates only warn."""
    monthly_rates = inputs.monthly_rates(spark, warehouse)
    enriched_datasets = {
        dataset: join_monthly_rate(
            inputs.read_typed_records(spark, warehouse, dataset, date_column),
            monthly_rates,
            date_column,
        )
        for dataset, date_column in MONTH_DATE.items()
    }
    coverage = checkpoint(rate_coverage(enriched_datasets))
    check_coverage(coverage)
    return coverage


def earliest_and_latest_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten earliest and ten latest sales with their rates, to help spot mistyped years and missing rates."""
    sales = inputs.sales(
        spark, warehouse, "close_date", "row_id", "close_price"
    ).filter("close_date IS NOT NULL")
    sort_keys = ["close_date", "row_id"]
    preview_sales = union_with_label(
        {
            "first": first_rows(sales, PREVIEW_ROWS, sort_keys),
            "last": last_rows(sales, PREVIEW_ROWS, sort_keys),
        },
        "side",
    )
    rank_sql = """bigint(IF(
        side = 'first',
        row_number() OVER (PARTITION BY side ORDER BY close_date, row_id),
        row_number() OVER (PARTITION BY side ORDER BY close_date DESC, row_id DESC)
    )) AS place"""
    ranked_sales = preview_sales.selectExpr(
        "side", rank_sql, "row_id", "close_date", "close_price"
    )
    return join_monthly_rate(
        ranked_sales, inputs.monthly_rates(spark, warehouse), "close_date"
    ).drop("year_month")


def rate_at_contract(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join the weekly rate as of each sale's contract and close dates, with a maximum lookback of two weeks."""
    rates_by_day = daily_rates(read_table(spark, warehouse, "mortgage_rates"))
    return (
        inputs.sales(spark, warehouse, "row_id", "purchase_contract_date", "close_date")
        .transform(
            join_rate_in_force, rates_by_day, "purchase_contract_date", "contract_rate"
        )
        .transform(join_rate_in_force, rates_by_day, "close_date", "close_rate")
        .drop("purchase_contract_date", "close_date")
    )

"""Inventory and time-on-market metrics. Listings are deduplicated to their latest exported version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemarket.functions import month_key, month_label, months_from
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.history import current_versions
from homemarket.operators.sizing import materialize_if_large
from homemarket.operators.tables import drop_null_rows, union_by_name
from homemarket.queries import inputs

QUICK_SALE_DAYS = 90


def inventory_and_supply(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each county's month-end active inventory and months of supply at that month's sales rate.

    Listings are pre-aggregated by start and end month, so only the counts are exploded across the reporting months.
    """
    date_columns = (
        "listing_contract_date",
        "purchase_contract_date",
        "contract_status_change_date",
    )
    listings = current_versions(
        inputs.listings(
            spark,
            warehouse,
            *inputs.VERSION_COLUMNS,
            "county_or_parish",
            "mls_status",
            *date_columns,
        )
    )
    sales = current_versions(
        inputs.sales(
            spark, warehouse, *inputs.VERSION_COLUMNS, "county_or_parish", "close_date"
        )
    )
    listing_intervals = listings.select(
        "county_or_parish",
        month_key("listing_contract_date").alias("started"),
        month_key(
            "coalesce(purchase_contract_date, contract_status_change_date)"
        ).alias("ended"),
        F.expr("mls_status = 'Active' AS is_open"),
    )
    closings = sales.select("county_or_parish", month_key("close_date").alias("closed"))
    counts = union_by_name(
        summarize(df, df.columns, rows="count(*)")
        for df in (listing_intervals, closings)
    )
    monthly_counts = summarize(
        counts.filter("county_or_parish IS NOT NULL").withColumn(
            "month", F.explode(months_from(*inputs.REPORTING_MONTHS))
        ),
        ["county_or_parish", "month"],
        active_listings="sum(IF(started <= month AND (is_open OR ended > month), rows, 0))",
        closed_sales="sum(IF(closed = month, rows, 0))",
    )
    return monthly_counts.select(
        "county_or_parish",
        month_label("month").alias("yr_mo"),
        "active_listings",
        "closed_sales",
        F.expr("try_divide(active_listings, closed_sales) AS months_of_supply"),
    )


def listing_cohort_conversion(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the share of listings matched in the sold export and their days to close, per county and cohort month."""
    cohort_columns = ["county_or_parish", "listing_contract_date"]
    listings = drop_null_rows(
        current_versions(
            inputs.listings(spark, warehouse, *inputs.VERSION_COLUMNS, *cohort_columns)
        ),
        cohort_columns,
    )
    sales = current_versions(
        inputs.sales(spark, warehouse, *inputs.VERSION_COLUMNS, "close_date")
    )
    closings = sales.selectExpr("listing_key", "close_date", "true AS is_sold")
    listing_outcomes = listings.join(closings, "listing_key", "left").select(
        "county_or_parish",
        month_label("listing_contract_date").alias("cohort_month"),
        "is_sold",
        F.expr("datediff(date(close_date), date(listing_contract_date)) AS days"),
    )
    return summarize(
        materialize_if_large(listing_outcomes),
        ["county_or_parish", "cohort_month"],
        listing_count="count(*)",
        sold_count="count(is_sold)",
        sold_share="count(is_sold) / count(*)",
        sold_in_90_days=f"count_if(days BETWEEN 0 AND {QUICK_SALE_DAYS})",
        median_days_to_close=median("IF(days >= 0, days, NULL)"),
    )


def time_to_contract_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each county's Kaplan-Meier survival curve: the share of listings still unsold by days on market.

    Open and withdrawn listings are right-censored at their observed days on market.
    """
    columns = (
        *inputs.VERSION_COLUMNS,
        "county_or_parish",
        "days_on_market",
        "purchase_contract_date",
    )
    listings = (
        current_versions(inputs.listings(spark, warehouse, *columns))
        .filter("county_or_parish IS NOT NULL AND days_on_market >= 0")
        .withColumn("duration_days", F.floor("days_on_market"))
    )
    window = Window.partitionBy("county_or_parish")
    return (
        summarize(
            listings,
            ["county_or_parish", "duration_days"],
            ended="count(*)",
            contracts="count(purchase_contract_date)",
        )
        .withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("duration_days")))
        )
        .filter("contracts > 0")
        .withColumn(
            "unsold_share",
            F.product(F.expr("1 - contracts / at_risk")).over(
                window.orderBy("duration_days")
            ),
        )
        .select(
            "county_or_parish", "duration_days", "at_risk", "contracts", "unsold_share"
        )
    )

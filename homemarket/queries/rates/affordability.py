"""Mortgage payments and the sensitivity of sales and prices to mortgage rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import month_key, month_label, months_from
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.rates import join_monthly_rate, monthly_payment
from homemarket.operators.tables import drop_null_rows
from homemarket.queries import inputs

LONGEST_LAG_MONTHS = 3


def mortgage_payment_by_city(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the median payment on homes sold per city and month, for an 80% LTV, 30-year loan at that month's rate.

    The payment is proportional to the price, so the median payment equals the payment on the median price.
    """
    city_keys = ["county_or_parish", "city"]
    sales = drop_null_rows(
        inputs.read_priced_sales(spark, warehouse, *city_keys, "close_date"),
        [*city_keys, "close_date"],
    )
    monthly_stats = summarize(
        sales.withColumn("month", month_key("close_date")),
        [*city_keys, "month"],
        closed_sales="count(*)",
        price=median("close_price"),
    )
    return join_monthly_rate(
        monthly_stats, inputs.monthly_rates(spark, warehouse), "month"
    ).select(
        *city_keys,
        month_label("month").alias("yr_mo"),
        "closed_sales",
        "rate_30yr_fixed",
        monthly_payment("price", "rate_30yr_fixed").alias("median_payment"),
    )


def rate_sensitivity_by_county(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correlate each county's monthly sales and median price with the mortgage rate at lags of zero to three months."""
    reporting_months = months_from(*inputs.REPORTING_MONTHS)
    sales = (
        inputs.read_priced_sales(spark, warehouse, "county_or_parish", "close_date")
        .withColumn("month", month_key("close_date"))
        .filter(
            F.isnotnull("county_or_parish")
            & F.array_contains(reporting_months, F.col("month"))
        )
    )
    monthly_stats = summarize(
        sales,
        ["county_or_parish", "month"],
        sales="count(*)",
        price=median("close_price"),
    )
    lagged_stats = (
        summarize(
            monthly_stats,
            ["county_or_parish"],
            by_month="map_from_entries(collect_list(struct(month, struct(sales, price))))",
        )
        .withColumn("month", F.explode(reporting_months))
        .selectExpr(
            "county_or_parish",
            "month",
            "coalesce(try_element_at(by_month, month).sales, 0) AS sales",
            "try_element_at(by_month, month).price AS price",
            f"explode(sequence(0, {LONGEST_LAG_MONTHS})) AS lag_months",
        )
        .withColumn("rate_month", F.expr("add_months(month, -lag_months)"))
    )
    return summarize(
        join_monthly_rate(
            lagged_stats, inputs.monthly_rates(spark, warehouse), "rate_month"
        ),
        ["county_or_parish", "lag_months"],
        month_count="count(rate_30yr_fixed)",
        sales_correlation=_correlation_sql("sales", "rate_30yr_fixed"),
        price_correlation=_correlation_sql("price", "rate_30yr_fixed"),
    )


def _correlation_sql(y: str, x: str) -> str:
    """Build SQL for Pearson correlation over non-null pairs; null for fewer than three pairs or a constant series."""
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({column}) {pair_filter} < max({column}) {pair_filter}"
        for column in (x, y)
    )
    coefficient = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return f"IF(regr_count({y}, {x}) >= 3 AND {has_variance}, {coefficient}, NULL)"

"""Price trends and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import month_key, month_label
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.tables import drop_null_rows
from homemarket.queries import inputs

TRAILING_MONTHS = 3
PRICE_BAND = 100_000


def sold_above_below_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count homes sold above, at and below their final list price, per county and month."""
    sales = (
        inputs.read_priced_sales(
            spark, warehouse, "county_or_parish", "close_date", "list_price"
        )
        .filter("list_price > 0 AND county_or_parish IS NOT NULL")
        .withColumn("yr_mo", month_label("close_date"))
    )
    return summarize(
        sales,
        ["county_or_parish", "yr_mo"],
        above_list="count_if(close_price > list_price)",
        at_list="count_if(close_price = list_price)",
        below_list="count_if(close_price < list_price)",
        above_share="count_if(close_price > list_price) / count(*)",
        below_share="count_if(close_price < list_price) / count(*)",
        median_close_to_list=median("close_price / list_price"),
    )


def city_price_trends(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each city's monthly median price, its MoM and YoY change, and the pooled three-month trailing median."""
    city_keys = ["county_or_parish", "city"]
    # Explode each sale into its close month (age 0) and the later months whose trailing window includes it.
    exploded_sales = (
        drop_null_rows(
            inputs.read_priced_sales(spark, warehouse, *city_keys, "close_date"),
            [*city_keys, "close_date"],
        )
        .withColumn("month", month_key("close_date"))
        .withColumn("age", F.expr(f"explode(sequence(0, {TRAILING_MONTHS - 1}))"))
        .withColumn("month", F.expr("add_months(month, age)"))
    )
    monthly_stats = summarize(
        exploded_sales,
        [*city_keys, "month"],
        closed_sales="count_if(age = 0)",
        median_close_price=median("IF(age = 0, close_price, NULL)"),
        trailing_median=median("close_price"),
    ).filter("closed_sales > 0")

    def price_change_sql(lag_months: int) -> str:
        window_spec = "PARTITION BY county_or_parish, city ORDER BY year(month) * 12 + month(month)"
        window_frame = (
            f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        )
        return f"median_close_price / max(median_close_price) OVER ({window_spec} {window_frame}) - 1"

    return monthly_stats.withColumn("yr_mo", month_label("month")).selectExpr(
        *city_keys,
        "yr_mo",
        "closed_sales",
        "median_close_price",
        "trailing_median",
        f"{price_change_sql(1)} AS mom_change",
        f"{price_change_sql(12)} AS yoy_change",
    )


def price_band_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bin each county's sales into price bands of 100,000, with cumulative share and median days on market."""
    sales = (
        inputs.read_priced_sales(spark, warehouse, "county_or_parish", "days_on_market")
        .filter("county_or_parish IS NOT NULL")
        .withColumn(
            "band_start", F.expr(f"floor(close_price) div {PRICE_BAND} * {PRICE_BAND}")
        )
    )
    band_stats = summarize(
        sales,
        ["county_or_parish", "band_start"],
        closed_sales="count(*)",
        median_days_on_market=median("IF(days_on_market >= 0, days_on_market, NULL)"),
    )
    by_county = "PARTITION BY county_or_parish"
    share_sql = f"sum(closed_sales) OVER ({by_county} ORDER BY band_start) / sum(closed_sales) OVER ({by_county})"
    return band_stats.selectExpr(
        "county_or_parish",
        "band_start",
        "closed_sales",
        f"{share_sql} AS cumulative_share",
        "median_days_on_market",
    )

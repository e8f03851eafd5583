"""Market-level models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import month_key, month_label
from homemarket.models.forecast import seasonal_forecast
from homemarket.models.regression import least_squares, repeat_sales_index
from homemarket.models.submarkets import Submarkets
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.tables import drop_null_rows, zero_fill_counts
from homemarket.plans.job import JobOutput
from homemarket.queries import inputs
from homemarket.queries.history.homes import repeat_sale_pairs
from homemarket.sources.files import Location
from homemarket.sources.scratch import materialize, scratch_folder

VALUATION_YEAR = 2026
MIN_SALES_TO_FIT = 30
MIN_SALES_TO_CLUSTER = 5
FORECAST_HISTORY = ("2024-01", "2025-12")
FORECAST_HORIZON = ("2026-01", "2026-06")


def hedonic_price_factors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress log price on log living area, bedrooms, bathrooms and age for each county."""
    columns = (
        "county_or_parish",
        "living_area",
        "bedrooms_total",
        "bathrooms_total_integer",
        "year_built",
    )
    sales_df = inputs.read_priced_sales(spark, warehouse, *columns).filter(
        "county_or_parish IS NOT NULL AND living_area > 0 AND bedrooms_total >= 0 AND bathrooms_total_integer >= 0"
        f" AND year_built BETWEEN 1800 AND {VALUATION_YEAR}"
    )
    regressors = {
        "area_coef": "ln(living_area)",
        "bedroom_coef": "bedrooms_total",
        "bathroom_coef": "bathrooms_total_integer",
        "age_coef": f"{VALUATION_YEAR} - year_built",
    }
    coefficients_df = least_squares(
        sales_df, ["county_or_parish"], "ln(close_price)", regressors
    )
    return coefficients_df.filter(f"row_count >= {MIN_SALES_TO_FIT}").withColumnRenamed(
        "row_count", "sale_count"
    )


def repeat_sales_price_index(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index per county, which controls for the mix of homes sold."""
    return repeat_sales_index(repeat_sale_pairs(spark, warehouse))


def cluster_postal_submarkets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster postal codes into five submarkets by median price, living area and days on market."""
    sales_df = inputs.read_priced_sales(
        spark, warehouse, "postal_code", "living_area", "days_on_market"
    ).filter("postal_code IS NOT NULL AND living_area > 0 AND days_on_market >= 0")
    medians = {
        f"median_{column}": median(column)
        for column in ("close_price", "living_area", "days_on_market")
    }
    features_df = summarize(
        sales_df, ["postal_code"], closed_sales="count(*)", **medians
    )
    features_df = materialize(
        features_df.filter(
            f"closed_sales >= {MIN_SALES_TO_CLUSTER}"
        ).sortWithinPartitions("postal_code")
    )
    model_path = Location(spark, scratch_folder(spark, "submarkets")) / "model.json"
    Submarkets.fit(features_df, list(medians)).save(model_path)
    return Submarkets.load(model_path).assign(features_df)


def forecast_county_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forecast six months of sales per county from two years of history, alongside actual and prior-year sales."""
    job_output = JobOutput(spark, scratch_folder(spark, "forecast"))
    keys = ["county_or_parish", "month"]
    sales_df = drop_null_rows(
        inputs.read_priced_sales(spark, warehouse, "county_or_parish", "close_date"),
        keys[:1],
    )
    counts_df = materialize(
        summarize(
            sales_df.withColumn("month", month_key("close_date")),
            keys,
            sales="count(*)",
        )
    )
    evaluation_df = (
        seasonal_forecast(
            counts_df, "county_or_parish", FORECAST_HISTORY, FORECAST_HORIZON
        )
        .join(counts_df.toDF(*keys, "actual_sales"), keys, "left")
        .join(
            counts_df.withColumn("month", F.add_months("month", 12)).toDF(
                *keys, "last_year_sales"
            ),
            keys,
            "left",
        )
        .transform(zero_fill_counts, ["actual_sales", "last_year_sales"])
        .select(
            "county_or_parish",
            month_label("month").alias("yr_mo"),
            "actual_sales",
            "last_year_sales",
            "forecast_sales",
        )
    )
    saved_df = job_output.save("forecast", evaluation_df)
    error_exprs = {
        name: f"try_divide(sum(abs({column} - actual_sales)), sum(actual_sales))"
        for name, column in (
            ("model_error", "forecast_sales"),
            ("baseline_error", "last_year_sales"),
        )
    }
    job_output.finish(
        {"forecast": saved_df}, summarize(saved_df, [], **error_exprs).first().asDict()
    )
    return saved_df

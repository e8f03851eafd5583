"""Monthly market summary for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import UNDATED, month_label, positive_ratio, round_half_even
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.cleaning import with_types
from homemarket.operators.tables import (
    drop_null_rows,
    filter_unflagged,
    is_unflagged,
    get_existing_columns,
    select_existing_columns,
)
from homemarket.schema import require_columns

DIMENSIONS = ("city", "county_or_parish", "postal_code", "property_sub_type")
SUMMARY_KEYS = (*DIMENSIONS, "yr_mo")

LISTING_INPUTS = (*DIMENSIONS, "listing_contract_date")
SALE_INPUTS = (
    *DIMENSIONS,
    "close_date",
    "close_price",
    "original_list_price",
    "days_on_market",
)
PRICE_FLAG = "invalid_price_flag"
DAYS_FLAG = "invalid_dom_flag"

# Aggregate expression over events and display precision for each summary column.
_MEASURES = {
    "new_listings": "count_if(is_listing)",
    "median_close_price": median("close_price"),
    "closed_sales": "count(close_price)",
    "avg_days_on_market": "avg(days_on_market)",
    "avg_close_to_original_list_ratio": "avg(close_to_original_list_ratio)",
}
_DECIMALS = {
    "median_close_price": 0,
    "avg_days_on_market": 1,
    "avg_close_to_original_list_ratio": 4,
}
SUMMARY_MEASURES = tuple(_MEASURES)


def listing_events(listings: DataFrame, null_label: str | None = UNDATED) -> DataFrame:
    """Return one event per listing, in the month it was listed. Data quality flags are ignored."""
    require_columns(listings, LISTING_INPUTS, "the market summary of listings")
    events = with_types(listings.select(*LISTING_INPUTS)).select(
        *DIMENSIONS,
        month_label("listing_contract_date", null_label).alias("yr_mo"),
        F.expr("true AS is_listing"),
    )
    return drop_null_rows(events, SUMMARY_KEYS)


def sale_events(sales: DataFrame, null_label: str | None = UNDATED) -> DataFrame:
    """Return one event per sale, in the month it closed, with values flagged as invalid set to null.

    Price and days on market are validated independently, so a sale with an invalid price still counts towards days on
    market. Sales failing both checks are dropped and cannot create a group. A missing flag column means all valid.
    """
    require_columns(sales, SALE_INPUTS, "the market summary of sales")
    sales = with_types(
        select_existing_columns(sales, [*SALE_INPUTS, PRICE_FLAG, DAYS_FLAG])
    )
    price_valid = is_unflagged(sales, PRICE_FLAG)
    days_valid = is_unflagged(sales, DAYS_FLAG)
    events = sales.filter(price_valid | days_valid).select(
        *DIMENSIONS,
        month_label("close_date", null_label).alias("yr_mo"),
        F.expr("false AS is_listing"),
        F.when(price_valid, F.col("close_price")).alias("close_price"),
        F.when(days_valid, F.col("days_on_market")).alias("days_on_market"),
        F.when(price_valid, positive_ratio("close_price", "original_list_price")).alias(
            "close_to_original_list_ratio"
        ),
    )
    return drop_null_rows(events, SUMMARY_KEYS)


def market_events(
    listings: DataFrame, sales: DataFrame, null_label: str | None = UNDATED
) -> DataFrame:
    """Union listing and sale events into one narrow table. Pass ``null_label=None`` to drop undated records."""
    return listing_events(listings, null_label).unionByName(
        sale_events(sales, null_label), allowMissingColumns=True
    )


def summarize_events(
    events: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Aggregate the given measures by location, subtype and month."""
    return round_for_display(
        summarize(events, SUMMARY_KEYS, **{name: _MEASURES[name] for name in measures})
    )


def round_for_display(summary: DataFrame) -> DataFrame:
    """Round the summary measures to the precision shown on dashboards."""
    return summary.withColumns(
        {
            name: round_half_even(name, _DECIMALS[name])
            for name in get_existing_columns(summary, _DECIMALS)
        }
    )


def market_summary(
    listings: DataFrame, sales: DataFrame, null_label: str | None = UNDATED
) -> DataFrame:
    """Compute new listings, closed sales, median price, days on market and sale-to-list ratio.

    Groups by location, subtype and month. The measures cover different rows but share one aggregation and one shuffle.
    """
    return summarize_events(market_events(listings, sales, null_label))


def new_listings(listings: DataFrame) -> DataFrame:
    """Compute only the new listing count of :func:`market_summary`."""
    return summarize_events(listing_events(listings), ["new_listings"])


def price_metrics(sales: DataFrame) -> DataFrame:
    """Compute the median close price and count of sales with a valid price."""
    return summarize_events(
        sale_events(filter_unflagged(sales, PRICE_FLAG)),
        ["median_close_price", "closed_sales"],
    )


def dom_metrics(sales: DataFrame) -> DataFrame:
    """Compute the mean of valid days-on-market values, regardless of price validity."""
    return summarize_events(
        sale_events(filter_unflagged(sales, DAYS_FLAG)), ["avg_days_on_market"]
    )


def ratio_metrics(sales: DataFrame) -> DataFrame:
    """Compute the mean close-to-original-list ratio of sales with a valid price (not a ratio of sums)."""
    return summarize_events(
        sale_events(filter_unflagged(sales, PRICE_FLAG)),
        ["avg_close_to_original_list_ratio"],
    )

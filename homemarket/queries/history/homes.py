"""Track each home's history across its listings."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import with_types
from homemarket.operators.components import resolve_home_ids
from homemarket.operators.history import listing_spells, resale_pairs
from homemarket.queries import inputs


def repeat_sale_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return pairs of consecutive sales of the same home, with the holding period and resale gain."""
    columns = (
        *inputs.VERSION_COLUMNS,
        *inputs.HOME_COLUMNS,
        "county_or_parish",
        "close_date",
        "close_price",
    )
    return resale_pairs(inputs.sales(spark, warehouse, *columns))


def relisting_spells(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessionize each home's listings into spells, or continuous periods on the market.

    Relisting resets days on market, so each spell reports the cumulative total.
    """
    columns = (
        *inputs.VERSION_COLUMNS,
        *inputs.HOME_COLUMNS,
        "mls_status",
        "listing_contract_date",
        "days_on_market",
    )
    return listing_spells(inputs.listings(spark, warehouse, *columns))


def resolve_home_identities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign one ID to all listings of the same physical home, tolerating spelling variants and missing coordinates."""
    columns = (
        "listing_key",
        *inputs.HOME_COLUMNS,
        *inputs.COORDINATES,
        "living_area",
        "year_built",
    )
    return resolve_home_ids(
        with_types(inputs.read_combined_datasets(spark, warehouse, *columns))
    )

"""Track each listing's history across exports."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.history import reconcile, version_history
from homemarket.plans.incremental import CurrentListings
from homemarket.queries import inputs
from homemarket.schema import LISTING
from homemarket.sources.datasets import save_dataset
from homemarket.sources.scratch import scratch_folder

# Backfill batches in merge order; the 2025 batch arrives late.
BACKFILL_BATCHES = {
    "until-2024": "exported_at < TIMESTAMP_NTZ '2025-01-01'",
    "from-2026": "exported_at >= TIMESTAMP_NTZ '2026-01-01'",
    "2025": "exported_at >= TIMESTAMP_NTZ '2025-01-01' AND exported_at < TIMESTAMP_NTZ '2026-01-01'",
}


def upsert_current_listings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the exports batch by batch into a current-state listings table, and return its main columns."""
    table = CurrentListings(spark, scratch_folder(spark, "current-listings"))
    records_df = inputs.records(spark, warehouse, LISTING)
    records_df = parse_numbers(
        records_df, [name for name, dtype in records_df.dtypes if dtype == "double"]
    )
    for batch_id, predicate in BACKFILL_BATCHES.items():
        table.merge(records_df.filter(predicate), batch_id)
    state_columns = ("mls_status", "property_type", "list_price", "close_price")
    return table.read().select(
        "listing_key", "row_id", "exported_at", *state_columns, "first_exported_at"
    )


def listing_version_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save and return each listing's status and list price history, with each version's validity period."""
    listings_df = inputs.listings(
        spark, warehouse, *inputs.VERSION_COLUMNS, "mls_status", "list_price"
    )
    return save_dataset(
        version_history(listings_df), scratch_folder(spark, "listing-history")
    )


def reconcile_listings_with_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the listings with discrepancies between the listing export and the sold export."""
    columns = (*inputs.VERSION_COLUMNS, "mls_status", "close_price", "close_date")
    return reconcile(
        inputs.listings(spark, warehouse, *columns),
        inputs.sales(spark, warehouse, *columns),
    )

"""Queries that replay historical warehouse data through a streaming job in batches and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.market import LISTING_INPUTS, SALE_INPUTS
from homemarket.operators.quality import CHECKS, with_quality_checks
from homemarket.operators.tables import select_or_null
from homemarket.queries import inputs
from homemarket.queries.exports.restore import get_delivery_times, staged_exports
from homemarket.schema import LISTING, SOLD
from homemarket.sources.exports import ExportFolder
from homemarket.sources.scratch import checkpoint, scratch_folder
from homemarket.streaming.enrichment import OutlierRoutingJob, SaleEnrichmentJob
from homemarket.streaming.events import SaleDeduplicationJob, PriceChangeAlertJob
from homemarket.streaming.exports import ExportWatcher
from homemarket.streaming.job import finish
from homemarket.streaming.matches import ListingSaleMatchJob
from homemarket.streaming.replay import NUM_DELIVERIES, replay
from homemarket.streaming.summaries import MarketSummaryJob, SalesPaceJob

# Sales exported before this date determine the outlier bounds applied to later sales.
SCREENING_START = "2025-01-01"


def _read_export_records(
    spark: SparkSession, warehouse: str, dataset: str, *columns: str
) -> DataFrame:
    """Read all raw records of a dataset, selecting the columns every job needs plus ``columns``."""
    return inputs.records(spark, warehouse, dataset).select(
        *inputs.VERSION_COLUMNS, "property_type", *columns
    )


def stream_export_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest all exports and their replacements from a watched folder and return the combined residential records."""
    staged = staged_exports(spark, warehouse)
    file_names = list(get_delivery_times(spark, warehouse))
    folder = ExportFolder(spark, scratch_folder(spark, "exports"))
    watcher = ExportWatcher(
        spark, scratch_folder(spark, "export-watcher"), folder=folder
    )
    for delivery in range(NUM_DELIVERIES):
        staged.deliver(
            folder.path,
            [
                name
                for i, name in enumerate(file_names)
                if i * NUM_DELIVERIES // len(file_names) == delivery
            ],
        )
        finish(watcher.start())
    return select_or_null(
        watcher.store.read(),
        ["dataset", "file_name", "listing_key", "city", "close_price", "latitude"],
    )


def stream_clean_and_enrich_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each residential sale exactly once, enriched with quality checks, mortgage rate and school district."""
    job = SaleEnrichmentJob(spark, scratch_folder(spark, "sale-enricher"))
    sales = inputs.records(spark, warehouse, SOLD)
    rates = checkpoint(inputs.monthly_rates(spark, warehouse))
    grid = inputs.district_grid(spark, warehouse)
    replay(lambda stream: job.start(stream, rates, grid), sales)
    return with_quality_checks(job.sales()).select(
        "row_id",
        *CHECKS,
        "yr_mo",
        "price_per_sq_ft",
        "rate_30yr_fixed",
        "school_district",
    )


def stream_market_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the dashboard summary, updated incrementally from the listing and sale streams."""
    job = MarketSummaryJob(spark, scratch_folder(spark, "live-market"))
    replay(
        job.start,
        _read_export_records(spark, warehouse, LISTING, *LISTING_INPUTS),
        _read_export_records(spark, warehouse, SOLD, *SALE_INPUTS),
    )
    return job.summary()


def stream_first_report_of_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate closed sales, keeping the first report of each and dropping later re-exports."""
    job = SaleDeduplicationJob(spark, scratch_folder(spark, "first-reports"))
    replay(
        job.start,
        _read_export_records(spark, warehouse, SOLD, "close_date", "close_price"),
    )
    return job.reports()


def stream_listing_sale_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join open listings to their sales within 180 days, with the ratio of close price to the matched list price."""
    job = ListingSaleMatchJob(spark, scratch_folder(spark, "listing-sale-matches"))
    listings = _read_export_records(
        spark, warehouse, LISTING, "mls_status", "list_price"
    )
    sales = _read_export_records(spark, warehouse, SOLD, "close_price")
    replay(job.start, listings, sales)
    return job.matches()


def stream_price_change_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return an alert for each list price change between consecutive exports of a listing."""
    job = PriceChangeAlertJob(spark, scratch_folder(spark, "price-changes"))
    replay(job.start, _read_export_records(spark, warehouse, LISTING, "list_price"))
    return job.alerts()


def stream_outlier_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the outlier values of sales routed to review, using fixed bounds computed from earlier years."""
    job = OutlierRoutingJob(spark, scratch_folder(spark, "outlier-screen"))
    sales = inputs.records(spark, warehouse, SOLD)
    job.set_fences(sales.filter(f"exported_at < TIMESTAMP_NTZ '{SCREENING_START}'"))
    replay(job.start, sales.filter(f"exported_at >= TIMESTAMP_NTZ '{SCREENING_START}'"))
    return job.review().selectExpr("row_id", "inline(alerts)")


def stream_sales_pace(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return sale count and volume by county in four-week windows starting each Monday, excluding late data."""
    job = SalesPaceJob(spark, scratch_folder(spark, "sales-pace"))
    replay(
        job.start,
        _read_export_records(
            spark, warehouse, SOLD, "county_or_parish", "close_date", "close_price"
        ),
    )
    return job.windows()

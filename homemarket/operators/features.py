"""Per-sale market metrics and their summaries by segment. Steps with missing columns are skipped with a warning."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from homemarket.functions import days_between, finite, is_true, month_label, safe_divide
from homemarket.operators.aggregation import median, summarize
from homemarket.operators.spatial import DistrictGrid, OverlapPolicy, join_within
from homemarket.operators.tables import drop_null_rows, get_existing_columns

log = logging.getLogger(__name__)


def _ratio(dividend: str, divisor: str) -> Column:
    return finite(safe_divide(dividend, divisor))


# Maps each metric to the function that computes it and its input columns.
_METRICS = {
    "price_ratio": (_ratio, "close_price", "original_list_price"),
    "price_per_sq_ft": (_ratio, "close_price", "living_area"),
    "yr_mo": (month_label, "close_date"),
    "close_to_original_list_ratio": (_ratio, "close_price", "original_list_price"),
    "listing_to_contract_days": (
        days_between,
        "listing_contract_date",
        "purchase_contract_date",
    ),
    "contract_to_close_days": (days_between, "purchase_contract_date", "close_date"),
}
CORE_METRICS = tuple(_METRICS)
DURATIONS = ("listing_to_contract_days", "contract_to_close_days")
DURATION_FLAGS = tuple(f"{duration}_invalid" for duration in DURATIONS)

SEGMENT_METRICS = ("price_ratio", "price_per_sq_ft", "days_on_market", *DURATIONS)
SEGMENTS = {
    "by_property_type": ("property_type", "property_sub_type"),
    "by_county_area": ("county_or_parish", "mls_area_major"),
    "by_office_pair": ("list_office_name", "buyer_office_name"),
}


def add_core_metrics(sales: DataFrame) -> DataFrame:
    """Add the price ratios, the closing month and the two durations to typed sales."""
    metric_exprs = {}
    for metric, (compute, *input_columns) in _METRICS.items():
        if get_existing_columns(sales, input_columns) == input_columns:
            metric_exprs[metric] = compute(*input_columns)
        else:
            log.warning(
                "Skipping %s, which needs the columns %s",
                metric,
                ", ".join(input_columns),
            )
    return sales.withColumns(metric_exprs)


def flag_negative_durations(sales: DataFrame) -> DataFrame:
    """Add ``{duration}_invalid`` for each duration column present. A negative duration suggests a mistyped date."""
    return sales.withColumns(
        {
            f"{duration}_invalid": is_true(f"{duration} < 0")
            for duration in get_existing_columns(sales, DURATIONS)
        }
    )


def add_sale_features(
    sales: DataFrame, grid: DistrictGrid | None, on_overlap: OverlapPolicy = "all"
) -> DataFrame:
    """Enrich typed sales with metrics, duration flags and, if a grid is provided, school districts."""
    enriched_df = sales if grid is None else join_within(sales, grid, on_overlap)
    return flag_negative_durations(add_core_metrics(enriched_df))


def segment_summary(
    sales: DataFrame, keys: Sequence[str], metrics: Sequence[str] = SEGMENT_METRICS
) -> DataFrame | None:
    """Compute each metric's count, mean and exact median per segment, including flagged rows and excluding null keys.

    Missing key and metric columns are skipped. Returns None if no keys or no metrics remain.
    """
    missing_columns = [
        column for column in (*keys, *metrics) if column not in sales.columns
    ]
    available_keys = get_existing_columns(sales, keys)
    available_metrics = get_existing_columns(sales, metrics)
    if not available_keys or not available_metrics:
        log.warning(
            "Skipping the summary by %s for lack of %s",
            ", ".join(keys),
            ", ".join(missing_columns),
        )
        return None
    if missing_columns:
        log.warning(
            "The summary by %s goes without %s",
            ", ".join(keys),
            ", ".join(missing_columns),
        )

    measures = {}
    for metric in available_metrics:
        measures[f"{metric}_count"] = f"count({metric})"
        measures[f"{metric}_mean"] = f"avg({metric})"
        measures[f"{metric}_median"] = median(metric)
    return summarize(drop_null_rows(sales, available_keys), available_keys, **measures)

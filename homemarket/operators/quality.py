"""Data quality flags for typed records.

Invalid rows are flagged rather than dropped, so each consumer can decide what to filter out. Flags are never null: a
comparison with a missing value counts as false.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from homemarket.functions import any_of, in_bounds, is_true, quoted
from homemarket.operators.aggregation import summarize_each
from homemarket.operators.tables import get_existing_columns
from homemarket.schema import CALIFORNIA_BOUNDS, BoundingBox

# Maps each flag to the columns it checks and the condition that makes each one invalid.
_INVALID_VALUE_RULES = {
    "invalid_price_flag": {"close_price": "<= 0"},
    "invalid_area_flag": {"living_area": "<= 0"},
    "invalid_dom_flag": {"days_on_market": "< 0"},
    "invalid_beds_baths_flag": {
        "bedrooms_total": "< 0",
        "bathrooms_total_integer": "< 0",
    },
}

_DATE_ORDER_RULES = {
    "listing_after_close_flag": "listing_contract_date > close_date",
    "purchase_after_close_flag": "purchase_contract_date > close_date",
    "negative_timeline_flag": "listing_contract_date > purchase_contract_date",
}

_COORDINATE_RULES = {
    "missing_coord_flag": "latitude IS NULL OR longitude IS NULL",
    "zero_coord_flag": "latitude = 0 OR longitude = 0",
    "positive_lng_flag": "longitude > 0",
}
_OUT_OF_BOUNDS_FLAG = "out_of_ca_bounds_flag"

QUALITY_FLAGS = (
    *_INVALID_VALUE_RULES,
    *_DATE_ORDER_RULES,
    *_COORDINATE_RULES,
    _OUT_OF_BOUNDS_FLAG,
)

# Maps each quality check to the flags that trigger it.
CHECKS = {
    "invalid_value": tuple(_INVALID_VALUE_RULES),
    "date_disorder": tuple(_DATE_ORDER_RULES),
    "bad_coordinates": (_OUT_OF_BOUNDS_FLAG,),
}


def flag_invalid_values(table: DataFrame) -> DataFrame:
    """Add four flags for invalid numeric values. A column missing from the table never sets a flag."""
    return table.withColumns(
        {
            flag: any_of(
                f"{column} {conditions[column]}"
                for column in get_existing_columns(table, conditions)
            )
            for flag, conditions in _INVALID_VALUE_RULES.items()
        }
    )


def flag_date_order(table: DataFrame) -> DataFrame:
    """Add three flags for listing, contract and closing dates that are out of order. Equal dates are valid."""
    return table.withColumns(
        {flag: is_true(rule) for flag, rule in _DATE_ORDER_RULES.items()}
    )


def flag_coordinates(
    table: DataFrame, box: BoundingBox = CALIFORNIA_BOUNDS
) -> DataFrame:
    """Add four flags for missing or implausible coordinates. Missing coordinates also count as out of bounds."""
    coordinate_flags = {flag: is_true(rule) for flag, rule in _COORDINATE_RULES.items()}
    return table.withColumns(coordinate_flags | {_OUT_OF_BOUNDS_FLAG: ~in_bounds(box)})


def with_quality_checks(cleaned: DataFrame) -> DataFrame:
    """Roll up the flags of a cleaned table into ``invalid_value``, ``date_disorder`` and ``bad_coordinates``."""
    return cleaned.withColumns(
        {check: is_true(" OR ".join(flags)) for check, flags in CHECKS.items()}
    )


def flag_counts(table: DataFrame, flags: Iterable[str] | None = None) -> DataFrame:
    """Count flagged and total rows for each flag (by default, every column ending in ``_flag``)."""
    flags = (
        [column for column in table.columns if column.endswith("_flag")]
        if flags is None
        else flags
    )
    measures = {
        flag: {"flagged_rows": f"count_if({quoted(flag)})", "total_rows": "count(*)"}
        for flag in flags
    }
    return summarize_each(table, "flag", measures)

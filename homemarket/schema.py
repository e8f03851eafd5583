"""Schema definitions for multiple listing service (MLS) records.

The schema is open: the columns listed here are typed and interpreted, and all others pass through unchanged.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

LISTING = "listing"
SOLD = "sold"
DATASETS = (LISTING, SOLD)

RESIDENTIAL = "Residential"

# The date column that determines a record's month in each dataset.
MONTH_DATE = {LISTING: "listing_contract_date", SOLD: "close_date"}

DATE_COLUMNS = (
    "listing_contract_date",
    "purchase_contract_date",
    "close_date",
    "contract_status_change_date",
)

NUMBER_COLUMNS = (
    "original_list_price",
    "list_price",
    "close_price",
    "living_area",
    "lot_size_acres",
    "year_built",
    "days_on_market",
    "bedrooms_total",
    "bathrooms_total_integer",
    "latitude",
    "longitude",
    "below_grade_finished_area",
)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive bounds for plausible coordinates, in degrees."""

    south: float
    north: float
    west: float
    east: float


CALIFORNIA_BOUNDS = BoundingBox(south=32.0, north=42.0, west=-125.0, east=-114.0)


class MissingColumnsError(ValueError):
    """Raised when a step's input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> None:
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{step} needs columns that the input lacks: {', '.join(missing_columns)}"
        )

"""Column expressions that use only Spark built-in functions and work with ANSI mode on or off."""

from homemarket.functions.dates import (
    UNDATED,
    as_instant,
    days_between,
    month_key,
    month_label,
    months_from,
)
from homemarket.functions.geometry import grid_cell, in_bounds, parse_polygons
from homemarket.functions.logic import (
    Expression,
    any_of,
    as_column,
    is_true,
    quoted,
    text_literal,
)
from homemarket.functions.numeric import (
    finite,
    positive_ratio,
    round_half_even,
    safe_divide,
)
from homemarket.functions.parsing import parse_number, parse_timestamp
from homemarket.functions.text import (
    fingerprint,
    home_key,
    repair_encoding,
    squeeze_spaces,
)

__all__ = [
    "UNDATED",
    "Expression",
    "any_of",
    "as_column",
    "as_instant",
    "days_between",
    "fingerprint",
    "finite",
    "grid_cell",
    "home_key",
    "in_bounds",
    "is_true",
    "month_key",
    "month_label",
    "months_from",
    "parse_number",
    "parse_polygons",
    "parse_timestamp",
    "positive_ratio",
    "quoted",
    "repair_encoding",
    "round_half_even",
    "safe_divide",
    "squeeze_spaces",
    "text_literal",
]

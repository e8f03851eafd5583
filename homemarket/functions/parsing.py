"""Strict parsers for date and numeric strings.

Spark's casts are too lenient for manually entered data: they accept ``1d`` as a number and ``0202-5`` as a date.
Values are therefore validated with a regex, and the cast is used only for conversion.
"""

from pyspark.sql import Column

from homemarket.functions.logic import Expression, as_column, only_if
from homemarket.functions.numeric import finite

# Years outside this range are typos or placeholders, and overflow the timestamp types of most analysis tools.
FIRST_YEAR = 1678
LAST_YEAR = 2261

TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def parse_timestamp(text: Expression) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional ``HH:MM:SS`` as ``TIMESTAMP_NTZ``; null if invalid."""
    text = as_column(text)
    is_valid = text.between(str(FIRST_YEAR), str(LAST_YEAR + 1)) & text.rlike(
        TIMESTAMP_PATTERN
    )
    return only_if(is_valid, text.try_cast("timestamp_ntz"))


def parse_number(text: Expression) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces; null if invalid."""
    text = as_column(text)
    return only_if(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))

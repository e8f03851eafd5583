"""Type casting and default filling for raw records, with audit counts of affected values. No rows are dropped."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import finite, parse_number, parse_timestamp, quoted
from homemarket.operators.aggregation import summarize_each
from homemarket.operators.quality import (
    flag_coordinates,
    flag_date_order,
    flag_invalid_values,
)
from homemarket.operators.tables import get_existing_columns
from homemarket.schema import (
    CALIFORNIA_BOUNDS,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    BoundingBox,
    require_columns,
)

REQUIRED_COLUMNS = (
    "listing_contract_date",
    "purchase_contract_date",
    "close_date",
    "latitude",
    "longitude",
)

# Columns that are (nearly) empty in the exports or that duplicate other fields.
UNNEEDED_COLUMNS = (
    "above_grade_finished_area",
    "builder_name",
    "building_area_total",
    "business_type",
    "buyer_agency_compensation",
    "buyer_agency_compensation_type",
    "co_buyer_agent_first_name",
    "covered_spaces",
    "elementary_school_district",
    "fireplaces_total",
    "lot_size_dimensions",
    "middle_or_junior_school_district",
    "tax_annual_amount",
    "tax_year",
)

# Agents populate these columns only if the home has the feature, so a missing value implies the default below.
DEFAULTS = {"waterfront_yn": "N", "basement_yn": "N", "below_grade_finished_area": 0.0}

_KNOWN_COLUMNS = {
    *DATE_COLUMNS,
    *NUMBER_COLUMNS,
    *UNNEEDED_COLUMNS,
    *DEFAULTS,
    "property_type",
}


def as_number(column: str, dtype: str) -> Column:
    """Cast a column of Spark type ``dtype`` to a finite double or null."""
    return (
        parse_number(quoted(column))
        if dtype == "string"
        else finite(f"double({quoted(column)})")
    )


def as_timestamp(column: str, dtype: str) -> Column:
    """Cast a column of Spark type ``dtype`` to ``timestamp_ntz`` or null."""
    return (
        parse_timestamp(quoted(column))
        if dtype == "string"
        else F.expr(f"CAST({quoted(column)} AS timestamp_ntz)")
    )


def parse_dates(table: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Cast the given columns, if present, to timestamps; unparseable strings become null."""
    dtypes = dict(table.dtypes)
    return table.withColumns(
        {
            column: as_timestamp(column, dtypes[column])
            for column in get_existing_columns(table, columns)
        }
    )


def parse_numbers(
    table: DataFrame, columns: Iterable[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Cast the given columns, if present, to doubles; unparseable strings, NaN and infinities become null."""
    dtypes = dict(table.dtypes)
    return table.withColumns(
        {
            column: as_number(column, dtypes[column])
            for column in get_existing_columns(table, columns)
        }
    )


def with_types(table: DataFrame) -> DataFrame:
    """Cast all known date and numeric columns to their types. This operation is idempotent."""
    return parse_numbers(parse_dates(table))


def find_duplicate_columns(table: DataFrame) -> dict[str, str]:
    """Map each duplicate column created by a repeated header to its original column name.

    Matches any ``X.1``, and ``X_1`` if ``X`` is in the table or is a known column. ``address_line_1`` does not match.
    """
    originals = _KNOWN_COLUMNS | set(table.columns)
    return {
        column: column[:-2]
        for column in table.columns
        if column.endswith(".1") or column.endswith("_1") and column[:-2] in originals
    }


def drop_twin_columns(table: DataFrame) -> DataFrame:
    """Drop duplicate columns, even if the original is missing. Their values are not coalesced into the original."""
    return table.drop(*find_duplicate_columns(table))


def drop_listed_columns(
    table: DataFrame, columns: Iterable[str] = UNNEEDED_COLUMNS
) -> DataFrame:
    return table.drop(*columns)


def fill_defaults(
    table: DataFrame, defaults: Mapping[str, str | float] = DEFAULTS
) -> DataFrame:
    """Fill missing values with defaults, skipping absent columns. Each column is cast to the type of its default."""
    return table.withColumns(
        {
            column: F.coalesce(value, F.lit(defaults[column]))
            for column, value in _typed_defaults(table, defaults).items()
        }
    )


def _typed_defaults(
    table: DataFrame, defaults: Mapping[str, str | float]
) -> dict[str, Column]:
    """Build expressions that cast each column with a default to that default's type."""
    dtypes = dict(table.dtypes)
    return {
        name: (
            F.expr(f"string({quoted(name)})")
            if isinstance(defaults[name], str)
            else as_number(name, dtypes[name])
        )
        for name in get_existing_columns(table, defaults)
    }


def clean_records(
    table: DataFrame,
    bounds: BoundingBox = CALIFORNIA_BOUNDS,
    raw_text_columns: Iterable[str] = (),
) -> DataFrame:
    """Drop redundant columns, cast types, fill defaults and add the eleven quality flags, all in one projection.

    Columns in ``raw_text_columns`` are flagged and filled like the others, but keep their raw values as strings.
    """
    require_columns(table, REQUIRED_COLUMNS, "cleaning")
    if preserved_columns := get_existing_columns(table, raw_text_columns):
        cleaned_df = clean_records(
            table.withColumn("_as_written", F.struct(*preserved_columns)), bounds
        )
        restore_exprs = {
            name: F.expr(f"coalesce(string(_as_written.{name}), string({name}))")
            for name in preserved_columns
        }
        return cleaned_df.withColumns(restore_exprs).drop("_as_written")
    return (
        table.transform(drop_twin_columns)
        .transform(drop_listed_columns)
        .transform(with_types)
        .transform(fill_defaults)
        .transform(flag_invalid_values)
        .transform(flag_date_order)
        .transform(flag_coordinates, bounds)
    )


def twin_mismatches(table: DataFrame) -> DataFrame:
    """For each duplicated column, count rows where both copies are set, where they differ, and with only the duplicate.

    Numbers compare by value, so ``1746`` equals ``1746.0``; everything else compares as raw strings.
    """
    return summarize_each(table, "column_name", duplicate_column_measures(table))


def duplicate_column_measures(table: DataFrame) -> dict[str, dict[str, Column]]:
    """Build the aggregate expressions for :func:`twin_mismatches`, keyed by column."""
    dtypes = dict(table.dtypes)
    measures = {}
    for duplicate, original in find_duplicate_columns(table).items():
        if original not in dtypes:
            continue
        is_numeric = original in NUMBER_COLUMNS or dtypes[original] == "double"
        original_value, duplicate_value = (
            (
                as_number(name, dtypes[name])
                if is_numeric
                else F.expr(f"string({quoted(name)})")
            )
            for name in (original, duplicate)
        )
        measures[original] = {
            "both_present": F.count(original_value == duplicate_value),
            "mismatches": F.count_if(original_value != duplicate_value),
            "twin_only": F.count_if(
                original_value.isNull() & duplicate_value.isNotNull()
            ),
        }
    return measures


def _filled(table: DataFrame, defaults: Mapping[str, str | float]) -> dict[str, Column]:
    return {
        column: F.count_if(F.isnull(value))
        for column, value in _typed_defaults(table, defaults).items()
    }


def _parse_failure_counts(
    table: DataFrame, columns: Iterable[str], parse: Callable[[str], Column]
) -> dict[str, Column]:
    dtypes = dict(table.dtypes)
    return {
        name: F.count(quoted(name)) - F.count(parse(quoted(name)))
        for name in columns
        if dtypes.get(name) == "string"
    }


def _issue_measures(**issues: Mapping[str, Column]) -> dict[str, dict[str, Column]]:
    return {
        column: {"issue": F.lit(issue), "affected_rows": count}
        for issue, counts in issues.items()
        for column, count in counts.items()
    }


def fill_counts(
    table: DataFrame, defaults: Mapping[str, str | float] = DEFAULTS
) -> DataFrame:
    """Count the values that :func:`fill_defaults` replaces in each column."""
    return summarize_each(
        table, "column_name", _issue_measures(filled=_filled(table, defaults))
    )


def date_parse_failures(
    table: DataFrame, columns: Iterable[str] = DATE_COLUMNS
) -> DataFrame:
    """Count the values that :func:`parse_dates` fails to parse in each string date column."""
    return summarize_each(
        table,
        "column_name",
        _issue_measures(
            unreadable_date=_parse_failure_counts(table, columns, parse_timestamp)
        ),
    )


def audit_measures(table: DataFrame) -> dict[str, dict[str, Column]]:
    """Build the aggregate expressions for :func:`cleaning_audit`, keyed by column."""
    return _issue_measures(
        filled=_filled(table, DEFAULTS),
        unreadable_date=_parse_failure_counts(table, DATE_COLUMNS, parse_timestamp),
        unreadable_number=_parse_failure_counts(
            table, [c for c in NUMBER_COLUMNS if c not in DEFAULTS], parse_number
        ),
    )


def cleaning_audit(table: DataFrame) -> DataFrame:
    """Count the values that cleaning fills or fails to parse in each column of a raw table, in a single scan."""
    return summarize_each(table, "column_name", audit_measures(table))

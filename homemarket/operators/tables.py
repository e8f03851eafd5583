"""Relational helpers for DataFrames with varying schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemarket.functions import is_true, quoted, text_literal
from homemarket.schema import RESIDENTIAL, require_columns


def filter_property_type(
    table: DataFrame, property_type: str = RESIDENTIAL
) -> DataFrame:
    """Filter to rows that match the property type exactly. Other spellings and nulls are excluded."""
    require_columns(table, ["property_type"], "the property type filter")
    return table.filter(f"property_type = {text_literal(property_type)}")


def get_existing_columns(table: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the table, in the order given."""
    existing = set(table.columns)
    return [column for column in columns if column in existing]


def select_existing_columns(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    return table.select(*map(quoted, get_existing_columns(table, columns)))


def select_or_null(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, adding any missing ones as null string columns."""
    existing = set(table.columns)
    return table.selectExpr(
        *(
            quoted(c) if c in existing else f"string(NULL) AS {quoted(c)}"
            for c in columns
        )
    )


def rename_columns(
    table: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using a mapping from old to new name."""
    return (
        table.withColumnsRenamed(dict(names))
        if isinstance(names, Mapping)
        else table.toDF(*names)
    )


def drop_null_rows(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return table.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def is_unflagged(table: DataFrame, flag: str) -> Column:
    """Return a predicate that is true if the flag is false, zero or null, or if the column does not exist."""
    return (
        ~is_true(f"try_cast({quoted(flag)} AS boolean)")
        if flag in table.columns
        else F.lit(True)
    )


def filter_unflagged(table: DataFrame, flag: str) -> DataFrame:
    return table.filter(is_unflagged(table, flag))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with nulls."""
    tables = list(tables)
    if not tables:
        raise ValueError("there is no table to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "dataset"
) -> DataFrame:
    """Union tables with :func:`union_by_name`, prepending a column that identifies each row's source table."""
    return union_by_name(
        table.selectExpr(f"{text_literal(name)} AS {label_column}", "*")
        for name, table in tables.items()
    )


def left_join_matches(table: DataFrame, matches: DataFrame, join_key: str) -> DataFrame:
    """Left join matches computed on a projection of the table. The join key must be unique in ``table``.

    Unmatched rows are kept, and rows with multiple matches appear once per match.
    """
    return table.join(matches, join_key, "left")


def join_metrics_outer(
    tables: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join summary tables that each have one row per join key."""
    return reduce(lambda left, right: left.join(right, list(join_keys), "full"), tables)


def zero_fill_counts(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the null counts produced by an outer join with 0."""
    return table.withColumns(
        {column: F.expr(f"bigint(coalesce({quoted(column)}, 0))") for column in columns}
    )


def sort_by_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.orderBy(*map(F.asc_nulls_last, keys))


def sort_by_metric(
    table: DataFrame, metric: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by the metric in descending order, with nulls last."""
    return table.orderBy(F.desc_nulls_last(metric), *tie_breakers)


def first_rows(table: DataFrame, num_rows: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order``. Each task keeps only its top N, avoiding a global sort."""
    return sort_by_keys(table, order).limit(num_rows)


def last_rows(table: DataFrame, num_rows: int, order: Sequence[str]) -> DataFrame:
    """Return the last ``num_rows`` rows by ``order``, sorted ascending."""
    return sort_by_keys(
        table.orderBy(*map(F.desc_nulls_first, order)).limit(num_rows), order
    )

"""Data profiling: row counts, value frequencies, missing values and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import quoted, round_half_even, text_literal
from homemarket.operators.aggregation import Quantile, summarize_each
from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.sampling import sketch_quantiles
from homemarket.operators.sizing import join_lookup, has_small_inputs
from homemarket.operators.tables import select_existing_columns, union_with_label
from homemarket.sources.scratch import materialize

# Numeric property and sale columns profiled by default.
PROFILE_FIELDS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
    "year_built",
)
PERCENTILES = (25, 50, 75, 90, 95)
HIGH_MISSING_PERCENT = 90

_ORDER_BY_FREQUENCY = "ORDER BY row_count DESC, category"


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    counts_by_stage = {
        name: table.selectExpr(
            "count(*) AS row_count", f"{len(table.columns)}L AS column_count"
        )
        for name, table in stages.items()
    }
    return union_with_label(counts_by_stage, "stage")


def value_counts(table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the count, share and rank (1 is most frequent) of the non-null values of each string field."""
    counts = (
        table.unpivot([], list(fields), "field", "category")
        .filter("category IS NOT NULL")
        .groupBy("field", "category")
        .agg(F.expr("count(*) AS row_count"))
    )
    if not has_small_inputs(table):
        return _rank_by_range_partition(counts)
    return counts.selectExpr(
        "*",
        "row_count / sum(row_count) OVER (PARTITION BY field) AS share",
        f"bigint(row_number() OVER (PARTITION BY field {_ORDER_BY_FREQUENCY})) AS frequency_rank",
    )


def _rank_by_range_partition(counts: DataFrame) -> DataFrame:
    """Rank values within range partitions, then offset each rank by the sizes of the preceding partitions.

    Free-text fields have about as many distinct values as rows, too many to rank in a single task.
    """
    repartitioned = counts.repartitionByRange("field", F.desc("row_count"), "category")
    partitioned = materialize(repartitioned.withColumn("slice", F.spark_partition_id()))
    offsets = (
        partitioned.groupBy("field", "slice")
        .agg(F.expr("count(*) AS categories"), F.expr("sum(row_count) AS slice_rows"))
        .selectExpr(
            "field",
            "slice",
            "sum(categories) OVER (PARTITION BY field ORDER BY slice) - categories AS ranked_before",
            "sum(slice_rows) OVER (PARTITION BY field) AS field_rows",
        )
    )
    return join_lookup(partitioned, offsets, ["field", "slice"], "inner").selectExpr(
        *counts.columns,
        "row_count / field_rows AS share",
        f"ranked_before + row_number() OVER (PARTITION BY field, slice {_ORDER_BY_FREQUENCY}) AS frequency_rank",
    )


def valid_count_exprs(table: DataFrame) -> dict[str, str]:
    """Return a SQL aggregate per column that counts the values that aren't null, NaN or infinite."""

    def build_count_sql(column: str, dtype: str) -> str:
        return (
            f"count_if(abs({column}) < double('inf'))"
            if dtype in ("double", "float")
            else f"count({column})"
        )

    return {name: build_count_sql(quoted(name), dtype) for name, dtype in table.dtypes}


def missing_report(
    table: DataFrame, threshold: float = HIGH_MISSING_PERCENT
) -> DataFrame:
    """Report the columns with missing values (null, NaN or infinite), ranked by descending missing percentage."""
    return missing_report_from_counts(
        table, "count(*)", valid_count_exprs(table), threshold
    )


def missing_report_from_counts(
    table: DataFrame,
    rows: str | int,
    values: Mapping[str, str | int],
    threshold: float = HIGH_MISSING_PERCENT,
) -> DataFrame:
    """Build a :func:`missing_report` from a row count and per-column counts of valid values.

    Counts are SQL aggregates over ``table``, or may be integers if it has a single row.
    """
    map_entries = ", ".join(
        f"{text_literal(column)}, bigint({count})" for column, count in values.items()
    )
    # There is only one row per column at this point, so the rows can be ranked in a single array.
    sorted_columns = "sort_array(collect_list(struct(-missing_pct, column_name, missing_count, missing_pct)))"
    return (
        table.selectExpr(f"bigint({rows}) AS rows", f"map({map_entries}) AS counts")
        .selectExpr("rows", "explode(counts) AS (column_name, value_count)")
        .withColumn("missing_count", F.expr("rows - value_count"))
        .filter("missing_count > 0")
        .withColumn("missing_pct", round_half_even("missing_count / rows * 100", 2))
        .agg(F.expr(f"{sorted_columns} AS columns"))
        .selectExpr("posexplode(columns) AS (position, entry)")
        .selectExpr(
            "entry.column_name",
            "entry.missing_count",
            "entry.missing_pct",
            f"entry.missing_pct > {threshold} AS high_missing",
            "position + 1L AS missing_rank",
        )
    )


def high_missing_columns(
    table: DataFrame, threshold: float = HIGH_MISSING_PERCENT
) -> DataFrame:
    """Return candidates for removal: columns whose missing percentage, to two decimals, exceeds the threshold."""
    return missing_report(table, threshold).filter("high_missing").drop("high_missing")


def numeric_summary(
    table: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact percentiles of each existing field, to two decimals."""
    numeric_df = parse_numbers(select_existing_columns(table, fields), fields)

    def build_aggs(column: str) -> dict:
        return {
            "value_count": f"count({column})",
            "mean_value": f"avg({column})",
            "std_value": f"stddev_samp({column})",
            "min_value": f"min({column})",
            **{
                f"p{percent}": Quantile(column, percent / 100)
                for percent in PERCENTILES
            },
            "max_value": f"max({column})",
        }

    summary = summarize_each(
        numeric_df,
        "field",
        {field: build_aggs(quoted(field)) for field in numeric_df.columns},
    )
    return summary.withColumns(
        {
            name: round_half_even(name, 2)
            for name, dtype in summary.dtypes
            if dtype == "double"
        }
    )


def approx_percentiles(
    table: DataFrame, fields: Sequence[str] = PROFILE_FIELDS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the percentiles of :func:`numeric_summary` in one pass, with a rank error of about ``1 / accuracy``."""
    numeric_df = parse_numbers(select_existing_columns(table, fields), fields)
    percents = ", ".join(map(str, PERCENTILES))
    return (
        sketch_quantiles(
            numeric_df,
            numeric_df.columns,
            [percent / 100 for percent in PERCENTILES],
            accuracy,
        )
        .selectExpr(
            "field",
            "value_count",
            f"explode(map_from_arrays(array({percents}), estimates)) AS (pct, estimate)",
        )
        .select("field", "pct", "value_count", "estimate")
    )

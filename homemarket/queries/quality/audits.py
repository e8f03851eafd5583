"""Record cleaning and data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import fingerprint, month_label, quoted
from homemarket.operators.aggregation import summarize
from homemarket.operators.cleaning import (
    DEFAULTS,
    clean_records,
    cleaning_audit,
    twin_mismatches,
    with_types,
)
from homemarket.operators.quality import (
    CHECKS,
    QUALITY_FLAGS,
    flag_coordinates,
    flag_counts,
    with_quality_checks,
)
from homemarket.operators.sampling import stratified_sample
from homemarket.operators.sizing import materialize_if_large
from homemarket.operators.tables import union_with_label
from homemarket.plans.clean import clean
from homemarket.queries import inputs
from homemarket.schema import DATE_COLUMNS
from homemarket.sources.scratch import scratch_folder

REVIEW_SAMPLE_SIZE = 50


def clean_and_flag_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the cleaning job and return each residential row's parsed and filled values with its eleven quality flags."""
    cleaned_datasets = clean(
        spark, inputs.get_record_paths(warehouse), scratch_folder(spark, "cleaned")
    ).datasets
    columns = (
        "row_id",
        *DATE_COLUMNS,
        "bedrooms_total",
        "bathrooms_total_integer",
        *DEFAULTS,
        *QUALITY_FLAGS,
    )
    return union_with_label(
        {dataset: df.selectExpr(*columns) for dataset, df in cleaned_datasets.items()}
    )


def quality_flag_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count residential rows per quality flag: invalid numbers, out-of-order dates and implausible coordinates."""
    return inputs.report_per_dataset(
        spark, warehouse, lambda df: flag_counts(clean_records(df))
    )


def twin_column_mismatches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report mismatches between duplicate columns, to show the data lost by dropping the second copy."""
    return inputs.report_per_dataset(spark, warehouse, twin_mismatches)


def fill_and_parse_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the values that are filled with a default or fail to parse during cleaning."""
    return inputs.report_per_dataset(spark, warehouse, cleaning_audit)


def missing_coordinates_by_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count missing and out-of-bounds coordinates per listing status, to check for geocoding lag in open listings."""
    records = with_types(
        inputs.read_combined_datasets(
            spark, warehouse, "mls_status", *inputs.COORDINATES
        )
    )
    return summarize(
        flag_coordinates(records),
        ["dataset", "mls_status"],
        row_count="count(*)",
        missing_rows="count_if(missing_coord_flag)",
        missing_share="count_if(missing_coord_flag) / count(*)",
        misplaced_rows="count_if(out_of_ca_bounds_flag AND NOT missing_coord_flag)",
    )


def export_quality_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count flagged, duplicate, re-exported and late-arriving rows per monthly export.

    Rows are compared by listing key, export timestamp and a 128-bit content hash to avoid shuffling wide rows.
    """
    raw_df = inputs.read_combined_datasets(spark, warehouse)
    hash_columns = fingerprint(
        *(quoted(column) for column in raw_df.columns if column != "row_id")
    )
    checked_df = with_quality_checks(clean_records(raw_df.withColumns(hash_columns)))

    version_keys = ["dataset", "listing_key", "exported_at"]
    count_exprs = {
        "row_count": "count(*)",
        "flagged_rows": f"count_if({' OR '.join(CHECKS)})",
        "late_rows": "count_if(date(close_date) < trunc(date(exported_at), 'month'))",
    }
    hash_counts = summarize(checked_df, [*version_keys, *hash_columns], **count_exprs)
    version_counts = summarize(
        hash_counts,
        version_keys,
        distinct_rows="count(*)",
        **{name: f"sum({name})" for name in count_exprs},
    )
    reexport_sql = "listing_key IS NOT NULL AND exported_at > min(exported_at) OVER (PARTITION BY dataset, listing_key)"
    return summarize(
        version_counts.withColumns(
            {
                "is_reexport": F.expr(reexport_sql),
                "export_month": month_label("exported_at"),
            }
        ),
        ["dataset", "export_month"],
        row_count="sum(row_count)",
        flagged_rows="sum(flagged_rows)",
        repeated_rows="sum(row_count - distinct_rows)",
        reexported_rows="sum(IF(is_reexport, row_count, 0))",
        late_rows="sum(late_rows)",
    )


def review_sample_by_flag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Draw a reproducible stratified sample of fifty flagged rows per dataset and quality check for manual review."""
    records = with_quality_checks(
        clean_records(inputs.read_combined_datasets(spark, warehouse))
    )
    flags_sql = ", ".join(f"IF({check}, '{check}', NULL)" for check in CHECKS)
    flagged = records.selectExpr(
        "dataset", "row_id", f"explode(array({flags_sql})) AS flag"
    ).filter("flag IS NOT NULL")
    sample = stratified_sample(
        materialize_if_large(flagged), ["dataset", "flag"], "row_id", REVIEW_SAMPLE_SIZE
    )
    return sample.selectExpr(
        "dataset",
        "flag",
        "draw_no",
        "row_id",
        "stratum_rows AS flagged_rows",
        "sample_weight",
    )

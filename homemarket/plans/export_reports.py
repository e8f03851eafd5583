"""Read-only reports on a folder of monthly exports."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.operators.aggregation import summarize
from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.inference import column_types
from homemarket.operators.tables import select_or_null
from homemarket.schema import DATASETS
from homemarket.session import create_small_dataframe
from homemarket.sources.exports import ExportFolder, dataset_of_file, month_of_file


def export_manifest(folder: ExportFolder, months: Sequence[str]) -> DataFrame:
    """List the file ``variant`` selected for loading (filled, plain or missing) and its size, per dataset and month."""
    selected_files = {
        (file.dataset, file.month): file for file in folder.choose(months)
    }

    def build_manifest_row(dataset: str, month: str) -> tuple:
        file = selected_files.get((dataset, month))
        if file is None:
            return dataset, month, "missing", None, None
        return (
            dataset,
            month,
            "filled" if file.is_replacement else "plain",
            file.name,
            len(folder.header(file)),
        )

    manifest = create_small_dataframe(
        folder.spark,
        [
            build_manifest_row(dataset, month)
            for dataset in DATASETS
            for month in months
        ],
        "dataset string, file_month string, variant string, file_name string, column_count bigint",
    )
    record_counts = summarize(
        folder.scan(list(selected_files.values())), ["file_name"], records="count(*)"
    )
    return manifest.join(record_counts, "file_name", "left").selectExpr(
        *manifest.columns, "coalesce(records, 0) AS record_count"
    )


def export_schema(folder: ExportFolder, months: Sequence[str]) -> DataFrame:
    """Report the file coverage, value counts and inferred type of each source column, per dataset."""
    files = folder.choose(months)
    column_mapping = folder.column_names(files)
    months_by_column = defaultdict(list)
    for file in files:
        for raw_name in folder.header(file):
            months_by_column[file.dataset, raw_name, column_mapping[raw_name]].append(
                file.month
            )
    headers = create_small_dataframe(
        folder.spark,
        [
            (*key, len(file_months), min(file_months), max(file_months))
            for key, file_months in months_by_column.items()
        ],
        "dataset string, written string, column_name string, file_count bigint, first_month string, last_month string",
    )
    records = folder.scan(files).withColumn("file_name", dataset_of_file())
    inferred_types = column_types(records, keys=["file_name"]).withColumnRenamed(
        "file_name", "dataset"
    )
    return headers.join(inferred_types, ["dataset", "column_name"], "left").selectExpr(
        "dataset",
        "written AS column_name",
        "file_count",
        "first_month",
        "last_month",
        "coalesce(value_count, 0) AS value_count",
        "coalesce(number_count, 0) AS number_count",
        "coalesce(inferred_type, 'empty') AS inferred_type",
    )


def diff_replacement_exports(
    folder: ExportFolder,
    numeric_columns: Sequence[str] = ("close_price", "latitude", "longitude"),
) -> DataFrame:
    """Return the listings that a replacement export added, removed or changed in any of ``numeric_columns``.

    Only months with both an original and a replacement file are compared. Each file is deduplicated by listing key,
    keeping the last record. Both versions are computed in a single aggregation to avoid a join.
    """
    files_by_month = defaultdict(list)
    for file in folder.files():
        files_by_month[file.dataset, file.month].append(file)
    paired_files = [
        file for files in files_by_month.values() if len(files) == 2 for file in files
    ]
    records = select_or_null(
        folder.scan(paired_files, ordered=True),
        ["file_name", "record_order", "listing_key", *numeric_columns],
    )
    records = (
        parse_numbers(records, numeric_columns)
        .filter("listing_key IS NOT NULL")
        .withColumns({"dataset": dataset_of_file(), "file_month": month_of_file()})
        .withColumn(
            "is_new",
            F.col("file_name").isin(
                [file.name for file in paired_files if file.is_replacement]
            ),
        )
    )
    latest_expr = f"max_by(struct({', '.join(numeric_columns)}), record_order)"
    group_keys = ["dataset", "file_month", "listing_key"]
    return (
        summarize(
            records,
            group_keys,
            old=f"{latest_expr} FILTER (WHERE NOT is_new)",
            new=f"{latest_expr} FILTER (WHERE is_new)",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *group_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"{version}.{column} AS {version}_{column}"
                for column in numeric_columns
                for version in ("old", "new")
            ),
        )
    )

"""Validate the monthly exports before loading and quarantine invalid records."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import parse_number, parse_timestamp, quoted
from homemarket.operators.aggregation import summarize
from homemarket.operators.sizing import join_lookup
from homemarket.plans.job import JobResult, JobOutput, to_report_dict
from homemarket.schema import DATASETS
from homemarket.session import run_concurrently
from homemarket.sources.csv import SOURCE_COLUMNS
from homemarket.sources.datasets import FileFormat
from homemarket.sources.exports import (
    ExportFile,
    ExportFolder,
    dataset_of_file,
    standing_files,
)
from homemarket.sources.headers import camel_case
from homemarket.sources.scratch import materialize, temporary_scratch

log = logging.getLogger(__name__)

QUARANTINE_DATASET = "quarantine"

# Columns whose non-null values must parse, in the order that parse failures are reported.
_VALIDATED_DATE_COLUMNS = (
    "close_date",
    "purchase_contract_date",
    "listing_contract_date",
    "contract_status_change_date",
)
_VALIDATED_NUMERIC_COLUMNS = (
    "close_price",
    "living_area",
    "days_on_market",
    "bedrooms_total",
    "bathrooms_total_integer",
)


@temporary_scratch()
def quarantine(
    folder: ExportFolder, output: str, file_format: FileFormat = "parquet"
) -> JobResult:
    """Overwrite ``quarantine`` with truncated or unparseable records, and each dataset with its valid records.

    Validates the effective file for every month in the folder, across all property types. Each quarantined record
    includes its file name, record number, validation errors and raw text. The report counts accepted and quarantined
    records per file.
    """
    job_output = JobOutput(folder.spark, output, file_format)
    files = standing_files(folder.files())
    column_names = folder.column_names(files)
    validated_df = materialize(
        _validate_records(folder.scan(files, ordered=True, verbatim=True))
    )

    def select_valid_records(
        dataset: str, dataset_files: Sequence[ExportFile]
    ) -> DataFrame:
        columns = dict.fromkeys(
            column_names[name] for file in dataset_files for name in folder.header(file)
        )
        valid_df = validated_df.filter(dataset_of_file() == dataset).filter(
            "NOT is_faulty"
        )
        return valid_df.select(
            "file_name", *(f"fields.{quoted(column)}" for column in columns)
        )

    output_dfs = {
        dataset: select_valid_records(
            dataset, [file for file in files if file.dataset == dataset]
        )
        for dataset in DATASETS
    }
    output_dfs[QUARANTINE_DATASET] = _number_invalid_records(validated_df)
    saved_dfs = run_concurrently(
        folder.spark,
        {name: partial(job_output.save, name, df) for name, df in output_dfs.items()},
    )

    counts_df = summarize(
        validated_df,
        ["file_name"],
        accepted="count_if(NOT is_faulty)",
        quarantined="count_if(is_faulty)",
    )
    counts_by_file = {
        file.name: {"accepted": 0, "quarantined": 0} for file in files
    } | to_report_dict(counts_df)
    if quarantined_count := sum(
        counts["quarantined"] for counts in counts_by_file.values()
    ):
        log.warning("Set %d faulty records aside in %s", quarantined_count, output)
    return job_output.finish(saved_dfs, {"records": counts_by_file})


def _validate_records(df: DataFrame) -> DataFrame:
    """Return each record's source metadata and errors, with its ``fields`` if valid or its raw text if invalid."""
    parsers = dict.fromkeys(_VALIDATED_DATE_COLUMNS, parse_timestamp) | dict.fromkeys(
        _VALIDATED_NUMERIC_COLUMNS, parse_number
    )
    parse_failures = [
        F.when(F.col(column).isNotNull() & parse(column).isNull(), camel_case(column))
        for column, parse in parsers.items()
        if column in df.columns
    ]
    fields = [
        quoted(column) for column in df.columns if column not in SOURCE_COLUMNS[1:]
    ]
    return (
        df.select(
            *SOURCE_COLUMNS,
            F.expr(
                f"string({'listing_key' if 'listing_key' in df.columns else 'NULL'}) AS listing_key"
            ),
            F.nullif(F.concat_ws(",", *parse_failures), F.lit("")).alias(
                "unreadable_fields"
            ),
            F.struct(*fields).alias("fields"),
        )
        .withColumn(
            "is_faulty",
            F.expr("(missing_fields > 0) IS TRUE OR unreadable_fields IS NOT NULL"),
        )
        .withColumn("record_text", F.expr("IF(is_faulty, record_text, NULL)"))
        .withColumn("fields", F.expr("IF(is_faulty, NULL, fields)"))
    )


def _number_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their 1-based record number in the source file.

    Positions are consecutive within a partition, so offsets can be derived from partition sizes alone.
    """
    positions_df = validated_df.select("*", "record_order.*")
    offsets_df = summarize(
        positions_df, ["file_name", "part"], first="min(position)", size="count(*)"
    ).selectExpr(
        "file_name",
        "part",
        "sum(size) OVER (PARTITION BY file_name ORDER BY part) - size - first AS shift",
    )
    return join_lookup(
        positions_df.filter("is_faulty"), offsets_df, ["file_name", "part"], "inner"
    ).selectExpr(
        "file_name",
        "position + shift + 1 AS record_no",
        *("listing_key", "missing_fields", "unreadable_fields", "record_text"),
    )

"""Clean the residential datasets and add data quality flags."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.cleaning import (
    audit_measures,
    clean_records,
    duplicate_column_measures,
)
from homemarket.operators.quality import QUALITY_FLAGS
from homemarket.operators.sizing import ensure_parallelism
from homemarket.operators.tables import filter_property_type
from homemarket.plans.job import JobResult, JobOutput, ObservedMetrics
from homemarket.session import run_concurrently
from homemarket.sources.datasets import FileFormat, Source, load_dataset

log = logging.getLogger(__name__)


def clean(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    file_format: FileFormat = "parquet",
) -> JobResult:
    """Clean each dataset's residential rows, add the eleven quality flags and overwrite the output.

    No residential rows are dropped. The report counts values that were lost with a duplicate column, filled with a
    default, or could not be parsed. All metrics are observed during the write, so each dataset is read once.
    """
    out = JobOutput(spark, output, file_format)
    raw_dfs = {
        dataset: filter_property_type(load_dataset(spark, source))
        for dataset, source in sources.items()
    }

    def build_plan(df: DataFrame) -> tuple[DataFrame, ObservedMetrics, ObservedMetrics]:
        input_metrics = ObservedMetrics(
            {
                "rows": "count(*)",
                "twins": duplicate_column_measures(df),
                "changed_values": audit_measures(df),
            }
        )
        output_metrics = ObservedMetrics(
            {"flags": {flag: f"count_if({flag})" for flag in QUALITY_FLAGS}}
        )
        return (
            output_metrics.watch(
                clean_records(input_metrics.watch(ensure_parallelism(df)))
            ),
            input_metrics,
            output_metrics,
        )

    plans = run_concurrently(
        spark, {dataset: partial(build_plan, df) for dataset, df in raw_dfs.items()}
    )

    def write_cleaned(dataset: str) -> tuple[DataFrame, dict]:
        cleaned_df, input_metrics, output_metrics = plans[dataset]
        saved_df = out.save(dataset, cleaned_df)
        metrics = input_metrics.result() | output_metrics.result()
        for column, duplicate_stats in metrics["twins"].items():
            if duplicate_stats["mismatches"]:
                log.warning(
                    "%s and its dropped twin differ in %d %s rows",
                    column,
                    duplicate_stats["mismatches"],
                    dataset,
                )
        dropped_columns = [
            column
            for column in raw_dfs[dataset].columns
            if column not in saved_df.columns
        ]
        return saved_df, metrics | {
            "columns": len(saved_df.columns),
            "dropped_columns": dropped_columns,
        }

    results = run_concurrently(
        spark, {dataset: partial(write_cleaned, dataset) for dataset in raw_dfs}
    )
    report: dict[str, dict] = {}
    for dataset, (_, metrics) in results.items():
        for metric_name, value in metrics.items():
            report.setdefault(metric_name, {})[dataset] = value
    return out.finish(
        {dataset: saved_df for dataset, (saved_df, _) in results.items()}, report
    )

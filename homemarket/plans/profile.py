"""Profile the raw datasets before cleaning."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.profiling import (
    numeric_summary,
    missing_report_from_counts,
    value_counts,
    valid_count_exprs,
)
from homemarket.operators.tables import filter_property_type, union_with_label
from homemarket.plans.job import JobResult, JobOutput, ObservedMetrics
from homemarket.schema import require_columns
from homemarket.session import run_concurrently
from homemarket.sources.datasets import FileFormat, Source, load_dataset

CATEGORY_FIELDS = ("property_type", "property_sub_type")


def profile(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    file_format: FileFormat = "parquet",
) -> JobResult:
    """Overwrite the residential datasets and the tables ``categories``, ``missing_values`` and ``distributions``.

    Categories are counted before the residential filter to expose inconsistent spellings. Numeric columns missing
    from a dataset are skipped.
    """
    job_output = JobOutput(spark, output, file_format)
    source_dfs = {
        dataset: load_dataset(spark, source) for dataset, source in sources.items()
    }
    for dataset, df in source_dfs.items():
        require_columns(df, CATEGORY_FIELDS, f"profiling the {dataset} dataset")
    residential_dfs = {
        dataset: filter_property_type(df) for dataset, df in source_dfs.items()
    }

    observations = {
        name: ObservedMetrics({"rows": "count(*)", "values": valid_count_exprs(df)})
        for name, df in residential_dfs.items()
    }

    def write_distributions() -> DataFrame:
        summaries = run_concurrently(
            spark,
            {
                name: partial(numeric_summary, df)
                for name, df in residential_dfs.items()
            },
        )
        return job_output.save("distributions", union_with_label(summaries))

    # Missing values are counted during the writes, so only a few columns need a second scan.
    categories_df = union_with_label(
        {
            dataset: value_counts(df, CATEGORY_FIELDS)
            for dataset, df in source_dfs.items()
        }
    )
    output_dfs = {
        name: observations[name].watch(df) for name, df in residential_dfs.items()
    } | {"categories": categories_df}
    write_tasks = {
        name: partial(job_output.save, name, df) for name, df in output_dfs.items()
    }
    saved_dfs = run_concurrently(
        spark, write_tasks | {"distributions": write_distributions}
    )
    metrics = {
        dataset: observation.result() for dataset, observation in observations.items()
    }
    single_row_df = spark.range(1, numPartitions=1)
    missing_df = job_output.save(
        "missing_values",
        union_with_label(
            {
                name: missing_report_from_counts(single_row_df, **counts)
                for name, counts in metrics.items()
            }
        ),
    )

    mostly_missing = {dataset: {} for dataset in source_dfs}
    for row in missing_df.filter("high_missing").collect():
        mostly_missing[row.dataset][row.column_name] = {"missing_pct": row.missing_pct}
    report = {
        "rows": {dataset: counts["rows"] for dataset, counts in metrics.items()},
        "mostly_missing": mostly_missing,
    }
    return job_output.finish(saved_dfs | {"missing_values": missing_df}, report)

"""Enrich listings and sales with the monthly average mortgage rate."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homemarket.operators.rates import (
    join_monthly_rate,
    rate_coverage,
    resample_monthly,
)
from homemarket.operators.sizing import ensure_parallelism
from homemarket.operators.tables import filter_property_type
from homemarket.plans.job import JobResult, JobOutput, to_report_dict
from homemarket.schema import MONTH_DATE
from homemarket.session import run_concurrently
from homemarket.sources.datasets import FileFormat, Source, load_dataset
from homemarket.sources.rates import read_weekly_rates

log = logging.getLogger(__name__)


def enrich_rates(
    spark: SparkSession,
    sources: Mapping[str, Source],
    rate_file: str,
    output: str,
    file_format: FileFormat = "parquet",
) -> JobResult:
    """Add ``year_month`` and ``rate_30yr_fixed`` to each dataset's residential rows and overwrite the output.

    Listings are joined on their listing month and sales on their closing month. Rows with no matching rate are kept.
    """
    out = JobOutput(spark, output, file_format)
    monthly_rates = resample_monthly(read_weekly_rates(spark, rate_file))
    residential_dfs = {
        dataset: filter_property_type(load_dataset(spark, source))
        for dataset, source in sources.items()
    }
    enriched_dfs = {
        dataset: join_monthly_rate(
            ensure_parallelism(df), monthly_rates, MONTH_DATE[dataset]
        )
        for dataset, df in residential_dfs.items()
    }
    saved_dfs = run_concurrently(
        spark,
        {
            dataset: partial(out.save, dataset, df)
            for dataset, df in enriched_dfs.items()
        },
    )
    coverage = check_coverage(rate_coverage(saved_dfs))
    row_counts = {dataset: stats["row_count"] for dataset, stats in coverage.items()}
    return out.finish(saved_dfs, {"rows": row_counts, "coverage": coverage})


def check_coverage(coverage_df: DataFrame) -> dict[str, dict]:
    """Return rate coverage per dataset. Missing rates only log a warning, as the latest month often has no rate yet."""
    report = to_report_dict(coverage_df)
    for dataset, stats in report.items():
        if stats["null_rates"]:
            log.warning(
                "%d of %d %s rows have no mortgage rate",
                stats["null_rates"],
                stats["row_count"],
                dataset,
            )
    return report

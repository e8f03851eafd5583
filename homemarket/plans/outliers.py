"""Flag sales that are outliers in price, area or days on market, and write a filtered copy without them."""

from pyspark.sql import SparkSession

from homemarket.operators.cleaning import parse_numbers
from homemarket.operators.outliers import (
    ANY_OUTLIER_FLAG,
    IQR_MULTIPLIER,
    OUTLIER_FIELDS,
    outlier_report,
    summarize_filter_impact,
    collect_iqr_bounds,
    flag_outliers,
    iqr_bounds,
)
from homemarket.operators.sizing import materialize_if_large
from homemarket.operators.tables import filter_unflagged, select_existing_columns
from homemarket.plans.job import JobResult, JobOutput, to_report_dict
from homemarket.session import run_concurrently
from homemarket.sources.datasets import FileFormat, Source, load_dataset


def outliers(
    spark: SparkSession,
    sales: Source,
    output: str,
    multiple: float = IQR_MULTIPLIER,
    accuracy: int | None = None,
    file_format: FileFormat = "parquet",
) -> JobResult:
    """Overwrite ``flagged`` with every sale and its outlier flags, and ``filtered`` with the unflagged sales.

    The IQR bounds are computed once over all rows, including invalid ones. Quartiles are exact unless ``accuracy``
    is given.
    """
    job_output = JobOutput(spark, output, file_format)
    sales_df = parse_numbers(load_dataset(spark, sales), OUTLIER_FIELDS)
    numeric_df = select_existing_columns(sales_df, OUTLIER_FIELDS)
    if accuracy is None:
        numeric_df = materialize_if_large(numeric_df)
    bounds = collect_iqr_bounds(
        iqr_bounds(numeric_df, multiple=multiple, accuracy=accuracy)
    )
    flagged_df = job_output.save("flagged", flag_outliers(sales_df, bounds))
    results = run_concurrently(
        spark,
        {
            "filtered": lambda: job_output.save(
                "filtered", filter_unflagged(flagged_df, ANY_OUTLIER_FLAG)
            ),
            "fences": lambda: to_report_dict(outlier_report(flagged_df, bounds)),
            "impact": lambda: to_report_dict(summarize_filter_impact(flagged_df)),
        },
    )
    impact = results["impact"][OUTLIER_FIELDS[0]]
    counts = {"flagged": impact["rows_before"], "filtered": impact["rows_after"]}
    return job_output.finish(
        {"flagged": flagged_df, "filtered": results.pop("filtered")},
        {"rows": counts} | results,
    )

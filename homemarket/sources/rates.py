"""Reader for the published weekly mortgage-rate series, a CSV file with date and rate columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import parse_number, parse_timestamp
from homemarket.sources.csv import read_csv


def read_weekly_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read ``observation_date`` and ``rate_30yr_fixed``, dropping rows where either is missing.

    Columns are selected by position because the publisher names the rate column after the series.
    """
    raw_df = read_csv(spark, path, multiline=False)
    if len(raw_df.columns) != 2:
        raise ValueError(
            f"{path} must have two columns, a date and a rate, but has {raw_df.columns}"
        )
    return (
        raw_df.toDF("day", "rate")
        .select(
            F.to_date(parse_timestamp("day")).alias("observation_date"),
            parse_number("rate").alias("rate_30yr_fixed"),
        )
        .dropna()
    )

"""Load and save datasets passed between jobs: Parquet by default, CSV for tools that need it."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from homemarket.functions import quoted
from homemarket.sources.csv import read_csv, write_csv
from homemarket.sources.files import Location
from homemarket.sources.headers import map_headers_to_columns, snake_case

# A job input: either a dataset path or a DataFrame.
Source = str | DataFrame
FileFormat = Literal["parquet", "csv"]


def load_dataset(
    spark: SparkSession, source: Source, multiline: bool = True
) -> DataFrame:
    """Read Parquet, or UTF-8 CSV if the file extension is ``.csv``. CSV headers may be CamelCase or snake_case.

    Pass ``multiline=False`` if no CSV field contains a line break, so Spark can split a large file across tasks.
    """
    if isinstance(source, DataFrame):
        return source
    if next(Location(spark, source).entries(), source).endswith(".csv"):
        df = read_csv(spark, source, multiline=multiline)
        column_mapping = map_headers_to_columns(
            df.columns, {name: name for name in df.columns if name == snake_case(name)}
        )
        return df.toDF(*map(column_mapping.get, df.columns))
    return spark.read.parquet(source)


def save_dataset(
    df: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back with the same column types."""
    spark = df.sparkSession
    if file_format == "parquet":
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if file_format == "csv":
        write_csv(df, path)
        cast_exprs = (
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
        return read_csv(spark, path).selectExpr(*cast_exprs)
    raise ValueError(f"unknown file format {file_format!r}; use 'parquet' or 'csv'")

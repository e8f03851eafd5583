"""Type inference for string columns, based on a full scan of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.functions import parse_number, quoted, text_literal
from homemarket.functions.parsing import INTEGER_PATTERN
from homemarket.operators.aggregation import summarize

# Codes that look numeric but must stay strings to preserve leading zeros.
CODE_COLUMNS = ("postal_code", "PostalCode")


def column_types(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits each string column per group of ``keys``, skipping all-null columns.

    The type is ``integer``, ``number``, ``boolean`` or ``text``. ``longest`` is the maximum value length in bytes.
    """
    columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    names, values = (
        f"CAST(array({', '.join(map(fmt, columns))}) AS array<string>)"
        for fmt in (text_literal, quoted)
    )
    unpivoted = df.selectExpr(
        *keys, f"posexplode({values}) AS (position, value)"
    ).filter("value IS NOT NULL")
    counts = summarize(
        unpivoted.withColumn("column_name", F.expr(f"{names}[position]")),
        [*keys, "column_name"],
        value_count="count(*)",
        number_count=F.count(parse_number("value")),
        integer_count=F.count_if(F.col("value").rlike(INTEGER_PATTERN)),
        boolean_count="count_if(value IN ('True', 'False'))",
        longest="max(octet_length(value))",
    )
    inferred = F.when(F.col("column_name").isin(*CODE_COLUMNS), "text")
    for type_name in ("integer", "number", "boolean"):
        inferred = inferred.when(F.expr(f"{type_name}_count = value_count"), type_name)
    return counts.withColumn("inferred_type", inferred.otherwise("text")).drop(
        "integer_count", "boolean_count"
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type without losing values. Triggers one full scan."""
    spark_types = {"integer": "bigint", "number": "double", "boolean": "boolean"}
    casts = {}
    for name, type_name, max_length in (
        column_types(df).select("column_name", "inferred_type", "longest").collect()
    ):
        may_overflow = type_name == "integer" and max_length > 18
        if type_name in spark_types and not may_overflow:
            casts[name] = F.expr(f"CAST({quoted(name)} AS {spark_types[type_name]})")
    return df.withColumns(casts)

from collections import Counter

import numpy as np
import pandas as pd

from homemarket.operators import profiling
from homemarket.session import create_small_dataframe
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    with_read_counter,
    get_executed_plan,
    rows,
)


def test_missing_threshold_applies_to_rounded_percentage(spark):
    null_counts = {
        "complete": 0,
        "ninety": 90_000,
        "just_over": 90_004,
        "clearly_over": 91_000,
    }
    df = spark.range(100_000).selectExpr(
        *(f"IF(id < {n}, NULL, id) AS {name}" for name, n in null_counts.items())
    )
    assert rows(
        profiling.missing_report(df), "missing_rank", "column_name", "missing_pct"
    ) == [
        (1, "clearly_over", 91.0),
        (2, "just_over", 90.0),
        (3, "ninety", 90.0),
    ]
    assert rows(profiling.high_missing_columns(df), "column_name") == [
        ("clearly_over",)
    ]


def test_numeric_summary_matches_pandas_describe(spark):
    prices = np.random.default_rng(5).lognormal(13, 0.7, 333)
    df = create_small_dataframe(
        spark,
        [(price,) for price in prices] + [(None,), (np.inf,)],
        "close_price double",
    )
    expected = (
        pd.Series(prices).describe(percentiles=[0.25, 0.5, 0.75, 0.9, 0.95]).round(2)
    )
    assert rows(profiling.numeric_summary(df)) == [("close_price", *expected)]


def test_single_value_has_null_stddev_and_missing_columns_are_skipped(spark):
    df = create_small_dataframe(
        spark,
        [("3", None), ("three", None)],
        "bedrooms_total string, year_built double",
    )
    assert rows(profiling.numeric_summary(df)) == [
        ("bedrooms_total", 1, 3.0, None, *[3.0] * 7),
        ("year_built", 0, *[None] * 9),
    ]


def test_each_report_scans_input_once(spark, sample_warehouse):
    sales_df = spark.read.parquet(f"{sample_warehouse}/mls_sold.parquet")
    reports = (
        profiling.missing_report,
        profiling.numeric_summary,
        lambda df: profiling.value_counts(df, ["city", "mls_status"]),
    )
    assert [
        get_executed_plan(report(sales_df)).count("FileScan") for report in reports
    ] == [1, 1, 1]


def test_high_cardinality_values_are_ranked_with_partitioned_windows_in_one_scan(spark):
    data = [
        (f"street {n * n % 401}", None if n % 9 == 0 else f"kind {n % 4}")
        for n in range(1500)
    ]
    expected = []
    for column_name, column_values in zip(("address", "kind"), zip(*data)):
        counts = Counter(filter(None, column_values))
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value)), start=1
        ):
            expected.append(
                (
                    column_name,
                    value,
                    counts[value],
                    counts[value] / counts.total(),
                    rank,
                )
            )
    df, rows_read = with_read_counter(
        create_small_dataframe(spark, data, "address string, kind string")
    )
    with configured(spark, LARGE_INPUT_CONF):
        ranked_df = profiling.value_counts(df, ["address", "kind"])
        assert rows(ranked_df) == sorted(expected) and rows_read.value == len(data)
        assert all(
            "slice#" in line
            for line in get_executed_plan(ranked_df).splitlines()
            if "row_number" in line
        )
        assert rows(profiling.value_counts(df.limit(0), ["kind"])) == []

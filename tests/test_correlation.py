from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from homemarket.operators.correlation import correlations
from homemarket.session import create_small_dataframe
from tests.support import get_executed_plan, rows


def test_aggregates_without_exploding_rows_per_column_pair(spark):
    df = spark.range(50).selectExpr("id AS a", "id % 7 AS b", "id * id AS c")
    plan = get_executed_plan(correlations(df, df.columns))
    assert "Generate" not in plan[plan.rindex("HashAggregate") :]


def test_correlations_match_pandas_on_pairwise_complete_rows(spark):
    """The data has ties, missing values that depend on another column, a mean far from zero, and duplicate rows."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": 1e6 + base,
            "b": np.where(base > 0.5, np.nan, np.round(base + rng.normal(size=300))),
            "c": np.where(rng.random(300) < 0.3, np.nan, -np.exp(4 * base)),
        }
    )
    pdf = pd.concat([pdf, pdf.head(40)])
    pearson = pdf.corr()
    spearman = pdf.corr("spearman")
    df = create_small_dataframe(
        spark, pdf.values.tolist(), "a double, b double, c double"
    )
    assert rows(correlations(df, df.columns)) == [
        pytest.approx(
            (a, b, len(pdf[[a, b]].dropna()), pearson[a][b], spearman[a][b]), abs=1e-9
        )
        for a, b in combinations(pdf.columns, 2)
    ]


def test_correlation_is_null_for_zero_variance_or_fewer_than_two_rows(spark):
    """``a`` varies overall but is constant wherever ``b`` is finite. The non-numeric string is synthetic."""
    values = [
        (0.1, 1.0, None),
        (0.1, 2.0, "three"),
        (0.1, 7.0, None),
        (1.0, np.inf, "0"),
        (None, None, None),
    ]
    df = create_small_dataframe(spark, values, "a double, b double, c string")
    assert rows(correlations(df, df.columns)) == [
        ("a", "b", 3, None, None),
        ("a", "c", 1, None, None),
        ("b", "c", 0, None, None),
    ]
    assert rows(correlations(df.limit(0), ["a", "b"])) == [("a", "b", 0, None, None)]

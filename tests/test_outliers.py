import pytest

from homemarket.operators import outliers
from homemarket.session import create_small_dataframe
from tests.support import rows


@pytest.fixture(scope="module")
def sales(spark):
    data = [(price, 1000.0, None) for price in (1.0, 2.0, 3.0, 10.0, None)]
    return create_small_dataframe(
        spark, data, "close_price double, living_area double, days_on_market double"
    )


def test_iqr_bounds_use_interpolated_quartiles(sales):
    assert outliers.collect_iqr_bounds(outliers.iqr_bounds(sales)) == [
        outliers.IqrBounds("close_price", 4, 1.75, 4.75, 3.0, -2.75, 9.25),
        outliers.IqrBounds("living_area", 5, 1000.0, 1000.0, 0.0, 1000.0, 1000.0),
        outliers.IqrBounds("days_on_market", 0, None, None, None, None, None),
    ]


def test_null_and_constant_values_are_not_outliers(sales):
    flagged_df = outliers.flag_outliers(
        sales, outliers.collect_iqr_bounds(outliers.iqr_bounds(sales))
    )
    assert dict(rows(flagged_df, "close_price", "flag_any_outlier")) == {
        None: False,
        1: False,
        2: False,
        3: False,
        10: True,
    }
    assert rows(outliers.summarize_filter_impact(flagged_df))[0] == (
        "close_price",
        5,
        4,
        1,
        20.0,
        2.5,
        2.0,
    )


def test_zero_price_is_flagged_even_within_iqr_bounds(spark, sales):
    zero_price_df = sales.limit(1).selectExpr(
        "0D AS close_price", "living_area", "days_on_market"
    )
    flagged_df = outliers.flag_outliers(
        zero_price_df, outliers.collect_iqr_bounds(outliers.iqr_bounds(sales))
    )
    flag_columns = (
        "flag_outlier_close_price",
        "flag_invalid_close_price",
        "flag_any_outlier",
    )
    assert rows(flagged_df, *flag_columns) == [(False, True, True)]


def test_detects_magnitude_error_when_other_prices_agree(spark):
    cases = [
        (500.0, 490.0, 51_000.0),
        (5.1, 490.0, 500.0),
        (500.0, 490.0, 1500.0),
        (5.0, 50.0, 500.0),
        (0.0, 5.0, 5.0),
    ]
    errors_df = outliers.find_magnitude_errors(
        create_small_dataframe(spark, cases, "a double, b double, c double"),
        ("a", "b", "c"),
    )
    assert rows(errors_df, "field", "likely_value") == [
        ("a", pytest.approx(510)),
        ("c", pytest.approx(510)),
    ]

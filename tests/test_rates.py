from datetime import date

import pytest

from homemarket.operators import rates
from homemarket.operators.cleaning import parse_dates
from homemarket.session import create_small_dataframe
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def weekly(spark):
    data = [
        (date(2024, 1, 4), 6.0),
        (date(2024, 1, 11), 7.0),
        (date(2024, 1, 18), None),
        (date(2024, 2, 1), None),
    ]
    return create_small_dataframe(
        spark, data, "observation_date date, rate_30yr_fixed double"
    )


def make_close_dates_df(spark, *close_dates):
    return create_small_dataframe(
        spark, list(enumerate(close_dates)), "n int, close_date string"
    )


def test_missing_monthly_rate_is_not_forward_filled(spark, weekly):
    sales_df = make_close_dates_df(spark, "2024-01-31", "2024-02-01", "TBD")
    enriched_df = rates.join_monthly_rate(
        sales_df, rates.resample_monthly(weekly), "close_date"
    )
    assert rows(enriched_df) == [
        (0, "2024-01-31", date(2024, 1, 1), 6.5),
        (1, "2024-02-01", date(2024, 2, 1), None),
        (2, "TBD", None, None),
    ]
    assert "BroadcastHashJoin" in get_executed_plan(enriched_df)
    assert rows(
        rates.join_monthly_rate(
            enriched_df, rates.resample_monthly(weekly), "close_date"
        )
    ) == rows(enriched_df)


def test_rate_coverage_passes_only_if_all_datasets_pass(spark, weekly):
    monthly_df = rates.resample_monthly(weekly)
    matched_df, unmatched_df = (
        rates.join_monthly_rate(
            make_close_dates_df(spark, day), monthly_df, "close_date"
        )
        for day in ("2024-01-09", None)
    )
    assert rows(rates.rate_coverage({"a": matched_df, "b": matched_df}), "passed") == [
        (True,),
        (True,),
    ]
    assert rows(
        rates.rate_coverage({"a": matched_df, "b": unmatched_df}),
        "null_rates",
        "passed",
    ) == [(0, False), (1, False)]


def test_daily_rate_is_forward_filled_for_at_most_two_weeks(spark, weekly):
    sales_df = parse_dates(
        make_close_dates_df(
            spark,
            "2024-01-03",
            "2024-01-10",
            "2024-01-11",
            "2024-01-25 23:00:00",
            "2024-01-26",
        )
    )
    enriched_df = rates.join_rate_in_force(
        sales_df, rates.daily_rates(weekly), "close_date", "rate"
    )
    assert [rate for _, rate in rows(enriched_df, "n", "rate")] == [
        None,
        6.0,
        7.0,
        7.0,
        None,
    ]


def test_monthly_payment_with_and_without_interest(spark):
    payments_df = spark.range(1).select(
        rates.monthly_payment("125000D", "6D"), rates.monthly_payment("450D", "0D")
    )
    assert tuple(payments_df.first()) == pytest.approx((599.55, 1.0), abs=0.005)

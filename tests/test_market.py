from homemarket.operators.cleaning import clean_records
from homemarket.operators.market import SUMMARY_MEASURES, market_summary
from homemarket.queries import inputs
from tests.support import configured, get_executed_plan, make_records_df, rows


def test_invalid_rows_are_filtered_per_measure(spark):
    listings_df = make_records_df(spark, {"city": "listed only"}, {"city": None})
    sales_df = make_records_df(
        spark,
        {"city": "bad price", "close_price": 0.0, "days_on_market": 10.0},
        {"city": "bad twice", "close_price": 0.0, "days_on_market": -1.0},
        {
            "city": "mixed",
            "close_price": 2.0,
            "original_list_price": 3.0,
            "days_on_market": -1.0,
        },
        {
            "city": "mixed",
            "close_price": 3.0,
            "original_list_price": -1.0,
            "days_on_market": 0.0,
        },
        {"city": "mixed", "close_price": None, "days_on_market": 0.5},
    )
    assert rows(
        market_summary(listings_df, clean_records(sales_df)), "city", *SUMMARY_MEASURES
    ) == [
        ("bad price", 0, None, 0, 10.0, None),
        ("listed only", 1, None, 0, None, None),
        ("mixed", 0, 2.0, 2, 0.2, 0.6667),
    ]


def test_sales_are_treated_as_valid_when_flag_columns_are_missing(spark):
    sales_df = make_records_df(spark, {"close_price": -4.0, "days_on_market": -1.0})
    assert rows(
        market_summary(sales_df.limit(0), sales_df),
        "median_close_price",
        "avg_days_on_market",
    ) == [(-4.0, -1.0)]


def test_null_dates_are_grouped_separately_unless_null_label_is_none(spark):
    records_df = make_records_df(spark, {"close_date": "TBD"})
    assert rows(market_summary(records_df, records_df), "yr_mo") == [
        ("2025-01",),
        ("NaT",),
    ]
    assert rows(market_summary(records_df, records_df, null_label=None), "yr_mo") == [
        ("2025-01",)
    ]


def test_plan_has_one_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_warehouse
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(
            market_summary(
                *(
                    inputs.cleaned(spark, sample_warehouse, name)
                    for name in ("listing", "sold")
                )
            )
        )
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan
    assert (
        plan.count("EqualTo(property_type,Residential)")
        == plan.count("IsNotNull(city)")
        == 2
    )
    assert "public_remarks" not in plan and "latitude" not in plan

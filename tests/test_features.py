from homemarket.operators import features
from homemarket.operators.cleaning import with_types
from homemarket.session import create_small_dataframe
from tests.support import make_records_df, rows


def test_adds_core_metrics_and_duration_flags(spark):
    invalid_values = {
        "original_list_price": -250_000.0,
        "living_area": 0.0,
        "purchase_contract_date": "2025-01-09 23:00:00",
    }
    sales_df = with_types(
        make_records_df(spark, {}, invalid_values | {"close_date": "TBD"})
    )
    assert rows(
        features.add_sale_features(sales_df, None),
        "row_id",
        *features.CORE_METRICS,
        *features.DURATION_FLAGS,
    ) == [
        (1, 1.0, 500.0, "2025-03", 1.0, 22, 32, False, False),
        (2, -2.0, None, "NaT", -2.0, -1, None, True, False),
    ]


def test_skips_metrics_with_missing_input_columns(spark, caplog):
    sales_df = make_records_df(spark, {}).select("close_price", "living_area")
    assert features.add_sale_features(sales_df, None).columns == [
        "close_price",
        "living_area",
        "price_per_sq_ft",
    ]
    assert "Skipping price_ratio" in caplog.text


def test_segment_summary_ignores_null_keys_and_missing_columns(spark):
    values = [("a", 1.0), ("a", 2.0), ("a", 9.0), ("a", None), ("b", None), (None, 5.0)]
    sales_df = create_small_dataframe(
        spark, values, "area string, days_on_market double"
    )
    summary_df = features.segment_summary(sales_df, ["absent", "area"])
    assert summary_df.columns == [
        "area",
        "days_on_market_count",
        "days_on_market_mean",
        "days_on_market_median",
    ]
    assert rows(summary_df) == [("a", 3, 4.0, 2.0), ("b", 0, None, None)]
    assert features.segment_summary(sales_df, ["absent"]) is None
    assert features.segment_summary(sales_df, ["area"], ["absent"]) is None

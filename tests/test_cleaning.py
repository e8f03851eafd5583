import math

import pytest

from homemarket.operators import cleaning, quality
from homemarket.schema import BoundingBox, MissingColumnsError
from homemarket.session import create_small_dataframe
from tests.support import get_executed_plan, make_records_df, rows

OUT_OF_BOUNDS = "out_of_ca_bounds_flag"

# Each case is (overrides for a valid sale record, expected quality flags).
FLAG_CASES = [
    ({}, set()),
    ({"close_price": 0.0}, {"invalid_price_flag"}),
    ({"close_price": None, "living_area": math.nan, "days_on_market": 0.0}, set()),
    (
        {"living_area": -1.0, "days_on_market": -1.0},
        {"invalid_area_flag", "invalid_dom_flag"},
    ),
    (
        {"bedrooms_total": "three", "bathrooms_total_integer": "-1"},
        {"invalid_beds_baths_flag"},
    ),
    (
        {"listing_contract_date": "2025-03-05", "purchase_contract_date": "2025-03-05"},
        set(),
    ),
    ({"purchase_contract_date": "2025-03-05 00:00:01"}, {"purchase_after_close_flag"}),
    (
        {"listing_contract_date": "2042-01-10"},
        {"listing_after_close_flag", "negative_timeline_flag"},
    ),
    ({"listing_contract_date": "9999-12-31"}, set()),
    ({"latitude": 32.0, "longitude": -125.0}, set()),
    ({"latitude": None}, {"missing_coord_flag", OUT_OF_BOUNDS}),
    ({"latitude": 0.0, "longitude": 0.0}, {"zero_coord_flag", OUT_OF_BOUNDS}),
    ({"longitude": 118.0}, {"positive_lng_flag", OUT_OF_BOUNDS}),
    ({"longitude": math.nan}, {"missing_coord_flag", OUT_OF_BOUNDS}),
]


def test_quality_flags_match_rules_and_are_never_null(spark):
    cleaned_df = cleaning.clean_records(
        make_records_df(spark, *(overrides for overrides, _ in FLAG_CASES))
    )
    expected = [
        (n, *(flag in flags for flag in quality.QUALITY_FLAGS))
        for n, (_, flags) in enumerate(FLAG_CASES, 1)
    ]
    assert rows(cleaned_df, "row_id", *quality.QUALITY_FLAGS) == expected


def test_clean_records_is_idempotent_and_does_not_shuffle(spark, sample_warehouse):
    cleaned_df = cleaning.clean_records(
        spark.read.parquet(f"{sample_warehouse}/mls_sold.parquet")
    )
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert cleaning.clean_records(cleaned_df).exceptAll(cleaned_df).isEmpty()


def test_clean_records_accepts_custom_bounding_box(spark):
    cleaned_df = cleaning.clean_records(
        make_records_df(spark, {}, {"latitude": 47.0}), BoundingBox(45, 49, -125, -116)
    )
    assert rows(cleaned_df, "row_id", OUT_OF_BOUNDS) == [(1, True), (2, False)]


def test_allows_missing_optional_columns_and_preserves_unknown_columns(spark):
    input_df = make_records_df(spark, {}).selectExpr(
        *cleaning.REQUIRED_COLUMNS, "'-1' AS bedrooms_total", "2 AS `pool.size`"
    )
    cleaned_df = cleaning.clean_records(input_df)
    assert rows(
        cleaned_df, "pool.size", "invalid_price_flag", "invalid_beds_baths_flag"
    ) == [(2, False, True)]


def test_missing_required_columns_raise_error(spark):
    with pytest.raises(MissingColumnsError, match="close_date, latitude"):
        cleaning.clean_records(make_records_df(spark).drop("latitude", "close_date"))


def test_duplicate_columns_are_audited_and_dropped_without_coalescing(spark):
    values = [("a", "a", "y", "z"), ("a", "b", "y", "z"), (None, "b", "y", "z")]
    df = create_small_dataframe(
        spark, values, "x string, `x.1` string, `y.1` string, `x.2` string"
    )
    assert rows(cleaning.twin_mismatches(df)) == [("x", 2, 1, 1)]
    assert rows(cleaning.drop_twin_columns(df)) == [(None, "z"), ("a", "z"), ("a", "z")]


def test_duplicate_numeric_columns_are_compared_numerically(spark):
    df = create_small_dataframe(
        spark,
        [("1746", "1746.0"), ("1", "2")],
        "living_area string, living_area_1 string",
    )
    assert rows(cleaning.twin_mismatches(df)) == [("living_area", 2, 1, 0)]


def test_missing_values_are_filled_with_defaults_and_counted(spark):
    df = make_records_df(
        spark,
        {"basement_yn": "True", "below_grade_finished_area": math.nan},
        {"waterfront_yn": ""},
    )
    assert rows(cleaning.fill_defaults(df), *cleaning.DEFAULTS) == [
        ("", "N", 0.0),
        ("N", "True", 0.0),
    ]
    assert dict(rows(cleaning.fill_counts(df), "column_name", "affected_rows")) == {
        "waterfront_yn": 1,
        "basement_yn": 1,
        "below_grade_finished_area": 2,
    }

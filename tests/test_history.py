from datetime import date, datetime, timedelta

import pytest

from homemarket.operators import history
from homemarket.operators.cleaning import with_types
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    get_executed_plan,
    make_records_df,
    rows,
)

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 28) for month in (1, 2, 3, 4))


def test_current_versions_keeps_latest_row_including_null_values(spark):
    records_df = make_records_df(
        spark,
        {"listing_key": 1, "exported_at": FEBRUARY},
        {"listing_key": 1, "exported_at": FEBRUARY, "city": None},
        {"listing_key": 1, "exported_at": JANUARY},
        {"listing_key": None},
        {"listing_key": None},
    )
    assert rows(history.current_versions(records_df), "row_id", "city") == [(2, None)]
    assert rows(history.current_versions(records_df, keep_unkeyed=True), "row_id") == [
        (2,),
        (4,),
        (5,),
    ]


def test_reverting_to_previous_values_creates_new_version(spark):
    prices = zip(
        (JANUARY, FEBRUARY, FEBRUARY, MARCH, APRIL), (None, 9.0, None, 5.0, None)
    )
    listings_df = make_records_df(
        spark,
        *({"listing_key": 1, "exported_at": t, "list_price": p} for t, p in prices),
    )
    assert rows(
        history.version_history(listings_df),
        "version_no",
        "list_price",
        "valid_to",
        "export_count",
    ) == [
        (1, None, MARCH, 2),
        (2, 5.0, APRIL, 1),
        (3, None, None, 1),
    ]


def test_listing_spells_span_partition_boundaries(spark, as_if_large):
    """All listings share one home key, start 40 days apart and last 10 days, except one that ends early. Three close."""
    listings = [
        {
            "unparsed_address": "1 Main St",
            "listing_contract_date": str(date(2000, 1, 1) + timedelta(days=40 * n)),
            "days_on_market": 9.9 if n == 50 else 10.0,
            "mls_status": "Closed" if n in (20, 21, 22) else "Expired",
        }
        for n in range(1, 101)
    ]
    spells_df = history.listing_spells(with_types(make_records_df(spark, *listings)))
    with configured(spark, {"spark.sql.shuffle.partitions": 12}):
        actual = rows(
            spells_df,
            "first_listing_key",
            "last_listing_key",
            "listing_count",
            "cumulative_days",
        )
    assert actual == [
        (1, 20, 20, 200),
        (21, 21, 1, 10),
        (22, 22, 1, 10),
        (23, 50, 28, 279),
        (51, 100, 50, 500),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_listing_spells_uses_two_shuffles_for_unskewed_input(spark, settings):
    listings_df = with_types(
        make_records_df(
            spark, *({"unparsed_address": f"{n % 10} Main St"} for n in range(30))
        )
    )
    with configured(spark, settings):
        assert (
            get_executed_plan(history.listing_spells(listings_df)).count("Exchange")
            == 2
        )


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_listing_spells_handles_edge_cases_with_skewed_home_key(spark, settings):
    """The addresses and the unparseable date are synthetic."""
    listings = [
        {"listing_key": 1, "row_id": 1},
        {"listing_key": 1, "row_id": 1},
        {"listing_key": 2, "unparsed_address": " 1  MAIN st", "mls_status": None},
        {"listing_key": 3, "days_on_market": 0.9},
        {"listing_key": 4, "exported_at": JANUARY},
        {"listing_key": 4, "unparsed_address": "2 Main St"},
        {"listing_key": 5, "exported_at": JANUARY},
        {"listing_key": 5, "unparsed_address": None},
        {"listing_key": 6, "unparsed_address": " "},
        {"listing_key": 7, "postal_code": None},
        {"listing_key": 8, "listing_contract_date": "TBD"},
        {"listing_key": 9, "days_on_market": -0.5},
        {"listing_key": None},
        *(
            {"listing_key": key, "unparsed_address": "Unknown"}
            for key in range(101, 121)
        ),
    ]
    defaults = {
        "unparsed_address": "1 Main St",
        "mls_status": "Expired",
        "days_on_market": 10.0,
    }
    listings_df = with_types(
        make_records_df(spark, *(defaults | listing for listing in listings))
    )
    with configured(spark, settings):
        spells_df = history.listing_spells(listings_df)
        assert ("rangepartitioning" in get_executed_plan(spells_df)) == bool(settings)
        assert rows(
            spells_df,
            "first_listing_key",
            "last_listing_key",
            "listing_count",
            "cumulative_days",
        ) == [
            (1, 3, 3, 20),
            (4, 4, 1, 10),
            (101, 120, 20, 200),
        ]
        assert rows(history.listing_spells(listings_df.limit(0))) == []
